import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece

from tillroll.llm.pieces import PieceModel, encode_documents, piece_digest

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def lib():
    return sentencepiece.SentencePieceProcessor(model_file=PATH)


@pytest.fixture(scope="module")
def own():
    with open(PATH, "rb") as file:
        return PieceModel(file.read())


ODD = ["", " ", "  ", "a", " a", "a ", "a  b   c    d", "\n\n x\ty", "▁x ▁▁ y", "naïve café 漢字 かな 😀👍🏽", "<s>x</s><unk><0x0A>", "\x00\x01", "é",
       "a" * 3000, " " * 1000 + "x", "ab" * 2000, "!?" * 500, "0123456789" * 300, "THE " * 50, "ananananan banana", "----====----"]


def random_texts(n=1500):
    rng = random.Random(11)
    letters = "aabcdeeefghiilmnoorsttuy" * 3 + "ABCÉéü  ñ.,!?'0123456789\n-=_/漢字😀"
    return ["".join(rng.choice(letters) for _ in range(rng.choice([3, 10, 40, 300]))) for _ in range(n)]


def test_ids_and_text_equal_the_library(lib, own):
    batch = ODD + random_texts()
    expected = lib.encode(batch, add_bos=True, add_eos=True)
    for text, ids, right in zip(batch, own.encode(batch), expected):
        assert ids.tolist() == right, text[:80]
        assert own.decode(ids) == lib.decode(right), text[:80]


def test_any_ids_decode_like_the_library(lib, own):
    rng = random.Random(2)
    for _ in range(3000):
        ids = [rng.choice([rng.randrange(32000), rng.randrange(260), rng.randrange(259, 700)]) for _ in range(rng.randint(0, 8))]
        assert own.decode(np.array(ids, np.uint32)) == lib.decode(ids), ids


def test_real_text(lib, own, spark, data_root):
    batch = [r.text or "" for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("text").collect()]
    assert [i.tolist() for i in own.encode(batch)] == lib.encode(batch, add_bos=True, add_eos=True)


def test_digest_of_documents(spark, lib):
    rows = [(1, "Hello  wörld\n", 5), (2, None, 6), (None, "", 7), (1, "Hello  wörld\n", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    got = piece_digest(docs, PATH).collect()
    ids = lib.encode(rows[0][1], add_bos=True, add_eos=True)
    digest = lambda data: hashlib.sha256(data).hexdigest()
    full = (1, len(ids), digest(np.array(ids, "<u4").tobytes()), digest(rows[0][1].encode()))
    bare = (2, digest(np.array([1, 2], "<u4").tobytes()), digest(b""))
    assert sorted(map(tuple, got), key=str) == sorted([full, full, (2, *bare), (None, *bare)], key=str)
    assert {tuple(r.ids) for r in encode_documents(docs, PATH).collect()} == {tuple(ids), (1, 2)}
    assert piece_digest(docs.limit(0), PATH).count() == 0
