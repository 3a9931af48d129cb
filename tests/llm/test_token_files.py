import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillroll.llm import token_files
from tillroll.llm.token_files import WordTokenizer, open_segment, token_report, write_tokens
from tillroll.llm.wavelet import WaveletMatrix

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("length,width", [(0, 3), (1, 1), (700, 5), (5000, 17)])
def test_wavelet_matrix_answers_like_a_list(length, width):
    rng = np.random.default_rng(length)
    ids = rng.integers(0, 1 << width, length) & rng.integers(0, 1 << width, length)
    matrix = WaveletMatrix.build(ids, width)
    assert matrix.decode().tolist() == ids.tolist()
    listed = ids.tolist()
    for at in rng.integers(0, length, 40) if length else []:
        value = listed[at]
        places = [i for i, v in enumerate(listed) if v == value]
        assert matrix.access(int(at)) == value
        assert matrix.count(value, int(at)) == sum(p < at for p in places)
        k = int(rng.integers(len(places)))
        assert matrix.occurrence(value, k) == places[k] and matrix.occurrence(value, len(places)) == -1


def test_word_by_word_equals_whole_text():
    rng = random.Random(4)
    odd = ["", " ", "  ", "a  b", "a \n b\n  c ", "　 x\xa0 y", "\x1c z", "it's  I'LL", "<|endoftext|> x", "see <|endoftext|> here", "a<|endoftext|>", "é漢 😀 ", "\0 a", " \0 a", "a \0 b"]
    chars = "ab'sé1.,漢<|>\0" + " \n\t\xa0 \x1c\x85" + "  "
    batch = odd + ["".join(rng.choice(chars) for _ in range(rng.randint(1, 60))) for _ in range(5000)]
    library = Tokenizer.from_file(PATH)
    with open(PATH, encoding="utf-8") as file:
        own = WordTokenizer(file.read())
    expected = [e.ids for e in library.encode_batch(batch, add_special_tokens=False)]
    for text, a, b in zip(batch, own.encode(batch), expected):
        assert a.tolist() == b, repr(text)


def test_plain_words_with_signs_and_line_ends_need_no_run_through_the_library(monkeypatch):
    rng = random.Random(5)
    signs = ["", ".", "&&&", "?!", "***", "$$$", "--", "_", '"', ")."]
    word = lambda: "".join(rng.choice("abcdeéüñTHS") for _ in range(rng.randint(1, 9))) + rng.choice(signs)
    batch = [" ".join(word() + rng.choice(["", "\n" + word()]) for _ in range(rng.randint(2, 40))) for _ in range(500)]
    library = Tokenizer.from_file(PATH)
    with open(PATH, encoding="utf-8") as file:
        own = WordTokenizer(file.read())
    runs, whole = [], own._whole
    monkeypatch.setattr(own, "_whole", lambda texts: runs.extend(t for t in texts if t.count(" ") > 1) or whole(texts))
    for text, ids in zip(batch, own.encode(batch), strict=True):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)
    assert not runs


def test_files_hold_every_document_in_order(spark, monkeypatch, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    rows = sorted((r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect())
    library, start, expected = Tokenizer.from_file(PATH), 0, []
    for doc, text in rows:
        ids = [*library.encode(text, add_special_tokens=False).ids, 2]
        expected.append((doc, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_report(docs, PATH).collect())) == expected


def test_missing_ids_repeated_rows_and_lookup(spark):
    docs = spark.createDataFrame([(3, "b b", 1), (None, "x", 2), (3, "b b", 1), (4, None, 0)], "doc_id long, text string, n_tokens int")
    got = sorted(map(tuple, token_report(docs.coalesce(1), PATH).collect()), key=lambda r: r[1])
    assert [r[:3] for r in got] == [(None, 0, 2), (3, 2, 3), (3, 5, 3), (4, 8, 1)]
    files = write_tokens(docs.coalesce(1), PATH, 2)
    path = os.path.dirname(files.inputFiles()[0])
    shards = [r.shard for r in files.select("shard").collect()]
    assert sum(open_segment(spark, path, s, 0).count(2) for s in shards) == 4
    assert token_report(docs.limit(0), PATH).count() == 0
    assert token_files.SEGMENT >= 1
