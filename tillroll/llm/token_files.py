"""Writing a corpus as token ids in compact files that can be searched without decoding them.

Documents are laid out in ascending order of id over shards, one Parquet file each.  A shard is
a series of segments of about ``SEGMENT`` tokens, each a wavelet matrix (see ``wavelet``) with
the ids and ends of its documents.  Any Parquet reader opens the files, Spark's commit protocol
makes a rerun or a lost executor harmless, and no segment is larger than its bound plus one
document.
"""

from __future__ import annotations

import re
import string
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import filterfalse, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tillroll.llm.arrow import map_columns, slices, texts
from tillroll.llm.store import stored
from tillroll.llm.wavelet import WaveletMatrix

SEGMENT = 1 << 20
# A worker's memory of words; past it, the newer half goes.
KNOWN_WORDS = 700_000
WORDS_AT_ONCE = 1000
# Text encoded together, in bytes: the more, the fewer words are looked up twice.
BATCH = 8 << 20

SCHEMA = (
    "shard int, segment int, tokens_before long, n_tokens long, width int,"
    " doc_ids array<long>, doc_ends array<int>, planes binary, counts binary"
)

# Characters that the tokenizer's split pattern, or Python, takes for white space.
_SPACES = [chr(c) for c in range(0x3001) if chr(c).isspace()]
_AFTER_SPACE = f"[{''.join(rf'\x{{{ord(c):x}}}' for c in _SPACES)}] "
_CUT = re.compile(r"(?<!\s) ")
# An apostrophe may belong to the letters around it.
_STOPS = string.punctuation.replace("'", "")
KNOWN_STOPS = 10_000
_LATIN_END = "\u0250"
# Byte-level vocabularies write a byte as a visible character: itself, or one from U+0100 on.
_VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
SPACE = "\u0120"
_BYTE_SIGNS = {b: 0x100 + i for i, b in enumerate(b for b in range(256) if b not in _VISIBLE)}


def _latin(word: str) -> bool:
    return word.isalpha() and (word.isascii() or max(word) < _LATIN_END)


class WordTokenizer:
    """Byte-level BPE with a memory of words.

    The tokenizer's split pattern lets no token run from a visible character into white space,
    so a text can be cut before every space that follows one, and each part be encoded once.
    Texts that hold the string of an added token, such as an end mark, are encoded whole.
    """

    def __init__(self, definition: str) -> None:
        self.library = Tokenizer.from_str(definition)
        self.size = self.library.get_vocab_size()
        self.type, self.code = (np.uint16, "H") if self.size <= 1 << 16 else (np.uint32, "I")
        self.added = [t.content for t in self.library.get_added_tokens_decoder().values()]
        # In a byte-level vocabulary each character of a token stands for one byte.
        self.lengths = np.zeros(self.size, np.int64)
        for token, i in self.library.get_vocab().items():
            self.lengths[i] = len(token)
        self.known: dict[str, bytes] = {}
        self.stops: dict[str, bytes] = {}

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, self.type) for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def _token_ids(self, piece: str, before: str = "") -> bytes:
        """The ids of a piece that the split pattern doesn't divide, and of ``before`` in the vocabulary's own signs."""
        piece = before + (piece if piece.isascii() else piece.encode().decode("latin-1").translate(_BYTE_SIGNS))
        return array(self.code, [t.id for t in self.library.model.tokenize(piece)]).tobytes()

    def _stops(self, stops: str) -> bytes:
        """The ids of signs, with or without a line end, that follow a letter."""
        if stops not in self.stops:
            if len(self.stops) >= KNOWN_STOPS:
                self.stops = {}
            self.stops[stops] = self._whole(["a" + stops])[0][1:].tobytes()
        return self.stops[stops]

    def _over_line_end(self, word: str) -> bytes | None:
        """The ids of two words of Latin letters with a line end between them; None for all else."""
        first, _, second = word.partition("\n")
        before, after = first.rstrip(_STOPS), second.rstrip(_STOPS)
        if not (_latin(before) and _latin(after)):
            return None
        ids = self.known.get(before) or self._token_ids(before, before=SPACE)
        return ids + self._stops(first[len(before) :] + "\n") + self._token_ids(after) + self._stops(second[len(after) :])

    def _learn(self, words: list[str]) -> None:
        """Encode new words: a word of Latin letters by itself, most others in long runs that are cut by the tokens' lengths."""
        rest = []
        for word in words:
            letters = word.rstrip(_STOPS)
            if _latin(letters):
                # No split pattern divides such a word, nor joins it to the stops after it.
                ids = self.known.get(letters) or self._token_ids(letters, before=SPACE)
                self.known[letters] = ids
                if letters != word:
                    self.known[word] = ids + self._stops(word[len(letters) :])
            elif ids := self._over_line_end(word):
                self.known[word] = ids
            else:
                rest.append(word)
        alone = [w for w in rest if w.startswith("\0 ") or not w or w[-1].isspace()]
        for word, found in zip(alone, self._whole([w[2:] if w.startswith("\0 ") else " " + w for w in alone]), strict=True):
            self.known[word] = found.tobytes()
        rest = list(filterfalse(set(alone).__contains__, rest))
        for at in range(0, len(rest), WORDS_AT_ONCE):
            some = rest[at : at + WORDS_AT_ONCE]
            ids = self._whole(["".join([" " + w for w in some])])[0]
            ends = np.cumsum([len(w.encode()) + 1 for w in some])
            cuts = (np.searchsorted(np.cumsum(self.lengths[ids]), ends) + 1) * ids.itemsize
            flat, start = ids.tobytes(), 0
            for word, end in zip(some, cuts.tolist(), strict=True):
                self.known[word] = flat[start:end]
                start = end

    def _recall(self, words: list[str]) -> list[bytes]:
        """The ids of different words, new ones learned."""
        if len(self.known) + len(words) > KNOWN_WORDS:
            # Common words are met early: the older half stays.
            self.known = dict(islice(self.known.items(), KNOWN_WORDS // 2))
        self._learn(list(filterfalse(self.known.__contains__, words)))
        return list(map(self.known.__getitem__, words))

    def _joined(self, parts: pa.ListArray) -> list[bytes]:
        """The ids of each list of words.  Each different word is looked up once."""
        words = parts.flatten().dictionary_encode()
        ids = self._recall(words.dictionary.to_numpy(zero_copy_only=False).tolist()).__getitem__
        index, ends = words.indices.to_numpy().tolist(), np.cumsum(parts.value_lengths().fill_null(0).to_numpy()).tolist()
        return [b"".join(map(ids, index[a:b])) for a, b in zip([0, *ends], ends)]

    def encode(self, batch: list[str]) -> list[np.ndarray]:
        """The ids of each text, as the library gives them."""
        out: list = [None] * len(batch)
        whole = [i for i, text in enumerate(batch) if any(t in text for t in self.added)]
        for i, ids in zip(whole, self._whole([batch[i] for i in whole]), strict=True):
            out[i] = ids
        spaced = pc.match_substring_regex(pa.array(batch, pa.string()), _AFTER_SPACE).to_pylist()
        odd = [i for i, found in enumerate(spaced) if found and out[i] is None]
        cut = {i: _CUT.split(batch[i]) for i in odd}
        even = [i for i in range(len(batch)) if out[i] is None and i not in cut]
        tails = [batch[i].partition(" ")[1:] for i in even]
        split = pc.split_pattern(pa.array([tail if space else None for space, tail in tails], pa.string()), " ")
        # The first part of a text has no space before it: it is kept under a key of its own.
        heads = ["\0 " + (cut[i][0] if i in cut else batch[i].partition(" ")[0]) for i in odd + even]
        firsts = dict(zip(known := list(dict.fromkeys(heads)), self._recall(known), strict=True))
        rest = self._joined(pa.array([cut[i][1:] for i in odd], pa.list_(pa.string()))) + self._joined(split)
        for i, head, ids in zip(odd + even, heads, rest, strict=True):
            out[i] = np.frombuffer(firsts[head] + ids, self.type)
        return out


@lru_cache(maxsize=2)
def load_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer per worker process, kept between tasks.  Spark runs a task per core already."""
    import os

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(definition)


def _segments(definition, end_id: int):
    arrow = to_arrow_schema(StructType.fromDDL(SCHEMA))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(definition.value)
        width = max(tokenizer.size - 1, end_id).bit_length()
        end = np.array([end_id], tokenizer.type)
        shard, segment, before = TaskContext.get().partitionId(), 0, 0
        docs, ends, held, size = [], [], [], 0

        def row() -> pa.RecordBatch:
            planes, counts = WaveletMatrix.build(np.concatenate(held), width).to_bytes()
            values = (shard, segment, before, size, width, docs, ends, planes, counts)
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, arrow, strict=True)], schema=arrow)

        for piece in slices(batches, max_bytes=BATCH, max_rows=BATCH):
            for doc, ids in zip(piece.column("doc_id").to_pylist(), tokenizer.encode(texts(piece, "text")), strict=True):
                held += [ids, end]
                size += len(ids) + 1
                docs.append(doc)
                ends.append(size)
                if size >= SEGMENT:
                    yield row()
                    segment, before = segment + 1, before + size
                    docs, ends, held, size = [], [], [], 0
        if docs:
            yield row()

    return run


def write_tokens(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every row of ``docs``, write the shards to the shared folder and return them as read back.

    ``end_id`` closes each document.  A missing text is empty.  A missing id comes first; rows
    that share an id stand next to each other.  Other columns of ``docs`` are not read.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        # A vocabulary file of fixed size, whatever the corpus.
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    placed = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(placed.mapInArrow(_segments(definition, end_id), SCHEMA), "tokens")


def document_tokens(segments: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, from the planes in the files.

    ``start`` counts the tokens of all documents before; the checksum is over the ids as 32-bit
    little-endian integers.
    """
    # One row for each file, small enough for every task.
    shards = segments.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    shards = shards.select("shard", (F.sum("total").over(Window.orderBy("shard")) - F.col("total")).alias("shard_start"))

    def run(piece: pa.RecordBatch) -> dict:
        out: dict[str, list] = {c: [] for c in ("doc_id", "start", "n_tokens", "ids_crc32")}
        for row in piece.to_pylist():
            ids = WaveletMatrix(row["n_tokens"], row["width"], row["planes"], row["counts"]).decode().astype("<u4")
            start = 0
            for doc, end in zip(row["doc_ids"], row["doc_ends"], strict=True):
                out["doc_id"].append(doc)
                out["start"].append(row["shard_start"] + row["tokens_before"] + start)
                out["n_tokens"].append(end - start)
                out["ids_crc32"].append(zlib.crc32(ids[start:end]))
                start = end
        return out

    return map_columns(segments.join(F.broadcast(shards), "shard"), run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def open_segment(spark: SparkSession, path: str, shard: int, segment: int) -> WaveletMatrix:
    """The wavelet matrix of one segment, for looking up tokens, counts and occurrences."""
    row = spark.read.parquet(path).where((F.col("shard") == shard) & (F.col("segment") == segment)).first()
    return WaveletMatrix(row.n_tokens, row.width, bytes(row.planes), bytes(row.counts))


def token_report(docs: DataFrame, tokenizer_path: str, end_id: int = 2) -> DataFrame:
    """Write the token files of ``docs`` and list its documents as the files hold them."""
    return document_tokens(write_tokens(docs, tokenizer_path, end_id))
