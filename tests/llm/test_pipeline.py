import glob
import os
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tillroll.llm import queries, simhash
from tillroll.llm.queries import read


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


def test_stages_keep_the_columns_and_lose_no_clean_document(spark, folder):
    docs = read(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, folder)
        assert docs.columns == before.columns, name
        assert docs.count() > 0.6 * before.count(), name


def test_run_gives_the_ids_of_what_is_left(spark, folder):
    out = corpus_pipeline.run(spark, folder)
    rows = out.collect()
    assert out.columns == ["doc_id", "ids"] and len({r.doc_id for r in rows}) == len(rows) > 300
    assert all(r.ids[0] == 1 and r.ids[-1] == 2 for r in rows)


@pytest.mark.parametrize("job", [queries.toxic_documents, queries.document_quality, queries.source_quality])
def test_scores_cover_every_document(spark, folder, job):
    out = job(spark, folder)
    assert out.count() == read(spark, folder, "documents").count()
    assert out.where("doc_id is null").count() == 0


def test_extra_columns_named_like_internal_ones(spark, folder):
    """Every name that a stage uses inside, as an extra column of the documents."""
    files = glob.glob(os.path.join(os.path.dirname(simhash.__file__), "*.py"))
    names = {n for f in files for n in re.findall(r'"([a-z][a-z_0-9]*)"', Path(f).read_text())}
    docs = read(spark, folder, "documents").where("doc_id < 150").unionByName(read(spark, folder, "documents").where("doc_id < 9"))
    for first in range(2):
        extra = [F.lit("clash").alias(n) for n in sorted(names - set(docs.columns))[first::2]]
        before = docs.select("*", *extra)
        for name, stage in corpus_pipeline.STAGES:
            after = stage(spark, before, folder)
            assert name == "piece encoding" or after.columns == before.columns
            assert after.count() > 50, name
            before = after
