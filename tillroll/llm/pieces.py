"""Encoding and decoding text with a SentencePiece BPE model, vectorised over whole batches.

The texts of a batch are split at word starts, where no piece of the model reaches across.
The words not met before are laid out as one flat array of symbols.  Each round looks up the
pair with the best score in every word at once, merges it at its leftmost places, and compacts
the arrays, until no word has a pair left.  The ids are those that the sentencepiece library
gives without sampling.
"""

from __future__ import annotations

import codecs
import re
from functools import lru_cache
from itertools import filterfalse

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrow import map_columns, texts

SPACE = "▁"
NO_PAIR = np.iinfo(np.int32).max
# A worker's memory of words, as a number of words and of characters; past it, it starts afresh.
KNOWN_WORDS, KNOWN_CHARS = 500_000, 8_000_000

_WORDS = re.compile(f"{SPACE}+[^{SPACE}]*")


def _one_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("one_byte", _one_byte)


class PieceModel:
    """The vocabulary of a model as flat tables."""

    def __init__(self, model: bytes) -> None:
        lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = lib.get_piece_size()
        if lib.normalize("ａ  b\n") != f"{SPACE}ａ{SPACE}{SPACE}b\n":
            raise ValueError("only models that leave text as it is, but for marking spaces, are supported")
        normal = [i for i in range(size) if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i))]
        pieces = {lib.id_to_piece(i): i for i in normal}
        if any(lib.is_unused(i) for i in normal) or any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("models with unused pieces or pieces across words are not supported")
        self.bos, self.eos = lib.bos_id(), lib.eos_id()
        self.bytes = np.array([lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.uint32)

        # Symbols are pieces, then single characters that only occur inside pieces, then one for all others.
        symbols = dict(pieces)
        for char in sorted({c for p in pieces for c in p}):
            symbols.setdefault(char, size + len(symbols) - len(pieces))
        self.n_pieces, self.other = size, size + len(symbols) - len(pieces)
        self.width = self.other + 1
        self.of_char = np.full(0x110000, self.other, np.int32)
        for text, symbol in symbols.items():
            if len(text) == 1:
                self.of_char[ord(text)] = symbol

        scores = {p: lib.get_score(i) for p, i in pieces.items()}
        ranks = {s: r for r, s in enumerate(sorted(set(scores.values()), reverse=True))}
        pairs = [
            (symbols[p[:k]] * self.width + symbols[p[k:]], ranks[scores[p]], i)
            for p, i in pieces.items()
            for k in range(1, len(p))
            if p[:k] in symbols and p[k:] in symbols
        ]
        table = np.array(sorted(pairs), np.int64).reshape(-1, 3)
        self.key_type = np.uint32 if self.width < 1 << 16 else np.int64
        self.keys = table[:, 0].astype(self.key_type)
        self.ranks, self.merged = table[:, 1].astype(np.int32), table[:, 2].astype(np.int32)

        def surface(i: int) -> bytes:
            if lib.is_byte(i):
                return bytes([int(lib.id_to_piece(i)[3:5], 16)])
            if lib.is_unknown(i):
                return " ⁇ ".encode()
            return b"" if lib.is_control(i) else lib.id_to_piece(i).replace(SPACE, " ").encode()

        surfaces = [surface(i) for i in range(size)]
        self.surface = np.frombuffer(b"".join(surfaces), np.uint8)
        self.lengths = np.array([len(s) for s in surfaces])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.silent = np.array([lib.is_control(i) for i in range(size)])
        self.spaced = np.array([not lib.is_unknown(i) and lib.id_to_piece(i).startswith(SPACE) for i in range(size)])
        self.known: dict[str, bytes] = {}
        self.known_chars = 0

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of merging each pair; ``NO_PAIR`` where the model has no such piece."""
        keys = left.astype(self.key_type) * self.key_type(self.width) + right.astype(self.key_type)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        found = self.keys[at] == keys
        return np.where(found, self.ranks[at], np.int32(NO_PAIR)), self.merged[at]

    def _merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of many words.  Returns the symbols left and the place of each."""
        size = len(symbols)
        place = np.arange(size, dtype=np.int32)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        rank, result = np.full(len(symbols), NO_PAIR, np.int32), np.zeros(len(symbols), np.int32)
        fresh = np.arange(len(symbols))
        while len(symbols):
            fresh = fresh[fresh < len(symbols) - 1]
            fresh = fresh[word[fresh] == word[fresh + 1]]
            rank[fresh], result[fresh] = self._look_up(symbols[fresh], symbols[fresh + 1])
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            sizes = np.diff(np.r_[starts, len(word)])
            best = np.minimum.reduceat(rank, starts)
            open_ = np.repeat(best != NO_PAIR, sizes)
            if not open_.all():
                done.append((symbols[~open_], place[~open_]))
                symbols, word, place, rank, result = (x[open_] for x in (symbols, word, place, rank, result))
                sizes, best = sizes[best != NO_PAIR], best[best != NO_PAIR]
            if not len(symbols):
                break
            best = np.repeat(best, sizes)
            at = np.flatnonzero(rank == best)
            # Of pairs that share a symbol, every other one from the left.
            run = np.flatnonzero(np.r_[True, np.diff(at) != 1])
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.r_[run, len(at)]))) % 2 == 0]
            at = self._in_order(symbols, word, result, best, at)
            symbols[at] = result[at]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            changed = np.zeros(len(symbols), bool)
            changed[at] = True
            symbols, word, place, rank, result, changed = (x[keep] for x in (symbols, word, place, rank, result, changed))
            changed[:-1] |= changed[1:]
            fresh = np.flatnonzero(changed)
            rank[fresh] = NO_PAIR
        symbols, place = (np.concatenate(x) for x in zip(*done, strict=True)) if done else (symbols, place)
        by_place = np.full(size, -1, np.int32)
        by_place[place] = symbols
        place = np.flatnonzero(by_place >= 0)
        return by_place[place], place

    def _in_order(self, symbols, word, result, best, at) -> np.ndarray:
        """The merges that may be made at once.  Where one of several in a word makes a pair that
        would come before the next, only the leftmost is made in this round."""
        first = np.r_[True, word[at[1:]] != word[at[:-1]]]
        if first.all():
            return at
        several = np.flatnonzero(~(first & np.r_[first[1:], True]))
        merged, here = symbols.copy(), at[several]
        merged[here] = merged[here + 1] = result[here]
        sooner = np.zeros(len(here), bool)
        for there, left in ((here - 1, True), (here + 2, False)):
            inside = np.flatnonzero((there >= 0) & (there < len(symbols)))
            inside = inside[word[there[inside]] == word[here[inside]]]
            new, other = result[here[inside]], there[inside]
            rank, _ = self._look_up(merged[other], new) if left else self._look_up(new, symbols[other])
            sooner[inside] |= rank <= best[here[inside]]
        return at[first | ~np.isin(word[at], word[here[sooner]])] if sooner.any() else at

    def _learn(self, words: list[str]) -> None:
        """Encode words, each given without the mark it starts with."""
        chars = np.frombuffer("".join(SPACE + w for w in words).encode("utf-32-le"), np.uint32)
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        owner = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
        symbols, place = self._merge(self.of_char[chars], owner)
        code = chars[place]
        plain = symbols < self.n_pieces
        n_bytes = np.where(plain, 1, 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF))
        ids = np.repeat(np.where(plain, symbols, 0), n_bytes).astype(np.uint32)
        if not plain.all():
            raw = code[~plain].astype(np.uint32).tobytes().decode("utf-32-le").encode()
            ids[np.repeat(~plain, n_bytes)] = self.bytes[np.frombuffer(raw, np.uint8)]
        ends = np.cumsum(np.bincount(owner[place], n_bytes, len(words)).astype(np.int64)) * 4
        flat, start = ids.tobytes(), 0
        for word, end in zip(words, ends.tolist(), strict=True):
            self.known[word] = flat[start:end]
            start = end

    def encode(self, batch: list[str]) -> list[np.ndarray]:
        """The ids of each text, with begin and end."""
        split = []
        for text in batch:
            if not text:
                split.append([])
            elif text[0] == " " or "  " in text or SPACE in text:
                split.append([w[1:] for w in _WORDS.findall(SPACE + text.replace(" ", SPACE))])
            else:
                split.append(text.split(" "))
        new = list(filterfalse(self.known.__contains__, set().union(*split)))
        if new:
            chars = sum(map(len, new))
            if len(self.known) + len(new) > KNOWN_WORDS or self.known_chars + chars > KNOWN_CHARS:
                self.known, self.known_chars = {}, 0
                new = list(set().union(*split))
                chars = sum(map(len, new))
            self._learn(new)
            self.known_chars += chars
        begin, end = (np.array([i], np.uint32).tobytes() for i in (self.bos, self.eos))
        return [np.frombuffer(b"".join([begin, *map(self.known.__getitem__, words), end]), np.uint32) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids.  Bytes that form no character become U+FFFD, one for each."""
        ids = ids[~self.silent[ids]]
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        raw = self.surface[np.repeat(self.starts[ids] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)].tobytes()
        return raw[int(len(ids) > 0 and self.spaced[ids[0]]) :].decode("utf-8", "one_byte")


@lru_cache(maxsize=2)
def load_model(model: bytes) -> PieceModel:
    """One model per worker process, kept between tasks."""
    return PieceModel(model)


def _mapped(docs: DataFrame, model_path: str, work, schema: str, id_col: str, text_col: str) -> DataFrame:
    with open(model_path, "rb") as file:
        # A vocabulary file, under a megabyte for 32,000 pieces whatever the corpus.
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(piece: pa.RecordBatch) -> dict:
        pieces = load_model(model.value)
        return {"doc_id": piece.column("doc_id"), **work(pieces, pieces.encode(texts(piece, "text")))}

    return map_columns(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), run, schema)


def encode_documents(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids): the ids of every row's whole text, with begin and end.

    A missing or empty text gives these two alone.  Rows are treated one by one, so repeated
    rows give equal results; other columns of ``docs`` are not read.
    """
    work = lambda pieces, ids: {"ids": [i.astype(np.int32) for i in ids]}
    return _mapped(docs, model_path, work, f"doc_id {docs.schema[id_col].dataType.simpleString()}, ids array<int>", id_col, text_col)


def piece_digest(docs: DataFrame, model_path: str) -> DataFrame:
    """Per document the number of ids and digests of the ids and of the text decoded from them."""
    from hashlib import sha256

    def work(pieces: PieceModel, ids: list[np.ndarray]) -> dict:
        return {
            "n_tokens": [len(i) for i in ids],
            "ids_sha256": [sha256(i.tobytes()).hexdigest() for i in ids],
            "decoded_sha256": [sha256(pieces.decode(i).encode()).hexdigest() for i in ids],
        }

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return _mapped(docs, model_path, work, schema, "doc_id", "text")
