"""Each corpus job bound to a data-set folder: ``fn(spark, data_dir) -> DataFrame``.

The folder holds ``documents`` and, for the jobs that use them, ``labels``, ``benchmark`` and
``pages``, each as ``<name>.parquet``.  Vocabulary files come from ``tokenizer_dir``, by default the folder
that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import leaks, pieces, pii, quality_rules, repeats, search, simhash, site_quality, token_files, toxicity, warc
from tillroll.sources.dataset import table_path

BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def vocabulary(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, exactly or slightly edited, with its place in them."""
    return leaks.find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document."""
    return toxicity.toxicity_report(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the quality rules measure in every document, and whether they keep it."""
    docs = read(spark, data_dir, "documents")
    return quality_rules.quality_report(docs, quality_rules.quality_model(docs, read(spark, data_dir, "labels")))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near copies it belongs to."""
    return simhash.near_duplicate_report(read(spark, data_dir, "documents"), shingle=3, radius=2)


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as searchable token files; list where each stands in them."""
    return token_files.token_report(read(spark, data_dir, "documents"), vocabulary(BYTE_BPE), end_id=2)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data, and of what kind."""
    return pii.span_report(read(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats 100 bytes or more of what came before."""
    return repeats.repeat_digest(read(spark, data_dir, "documents"), length=100)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document into pieces and back, with digests of both."""
    return pieces.piece_digest(read(spark, data_dir, "documents"), vocabulary(PIECE_BPE))


def source_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality, judged together with its source and the language section there."""
    return site_quality.source_quality(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def benchmark_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that are most like each benchmark item in their words."""
    return search.best_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), k=10)


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives, read these back and list the record of each page."""
    return warc.archive_digest(read(spark, data_dir, "pages"))
