"""A wavelet matrix over token ids: bit planes that answer access, count and occurrence queries.

Plane 0 holds the top bit of every id in text order.  Each next plane holds the next bit, in the
order that puts the ids with a zero in the plane before first and keeps the order otherwise.
Counts of set bits, stored for every ``BLOCK`` bits, make rank and select cheap, so one token,
the count of an id up to a position, or its k-th occurrence is found without decoding the rest.
"""

from __future__ import annotations

import numpy as np

BLOCK = 512


class WaveletMatrix:
    def __init__(self, length: int, width: int, planes: bytes, counts: bytes) -> None:
        self.length, self.width = length, width
        self.planes = np.frombuffer(planes, np.uint8).reshape(width, -1)
        self.counts = np.frombuffer(counts, np.uint32).reshape(width, -1)
        self.zeros = length - self.counts[:, -1].astype(np.int64)

    @classmethod
    def build(cls, ids: np.ndarray, width: int) -> WaveletMatrix:
        """``width`` is the number of bits of the largest id possible."""
        ids = ids.astype(np.uint16 if width <= 16 else np.uint32)
        n_blocks = -(-len(ids) // BLOCK)
        planes = np.zeros((width, n_blocks * BLOCK // 8), np.uint8)
        counts = np.zeros((width, n_blocks + 1), np.uint32)
        for level in range(width):
            ones = (ids & ids.dtype.type(1 << (width - 1 - level))) != 0
            packed = np.packbits(ones, bitorder="little")
            planes[level, : len(packed)] = packed
            counts[level, 1:] = np.cumsum(np.bitwise_count(planes[level].view(np.uint64)).reshape(-1, BLOCK // 64).sum(axis=1))
            ids = np.concatenate((np.compress(~ones, ids), np.compress(ones, ids)))
        return cls(len(ids), width, planes.tobytes(), counts.tobytes())

    def to_bytes(self) -> tuple[bytes, bytes]:
        return self.planes.tobytes(), self.counts.tobytes()

    def _bit(self, level: int, at: int) -> int:
        return int(self.planes[level, at >> 3]) >> (at & 7) & 1

    def _ones_before(self, level: int, at: int) -> int:
        block = at // BLOCK
        bits = np.unpackbits(self.planes[level, block * BLOCK // 8 : (at + 7) // 8], bitorder="little")
        return int(self.counts[level, block]) + int(bits[: at - block * BLOCK].sum())

    def _find(self, level: int, bit: int, k: int) -> int:
        """The position of the k-th (from 0) bit with this value in a plane."""
        counts = self.counts[level].astype(np.int64)
        if not bit:
            counts = np.arange(len(counts)) * BLOCK - counts
        block = int(np.searchsorted(counts, k, side="right")) - 1
        bits = np.unpackbits(self.planes[level, block * BLOCK // 8 : (block + 1) * BLOCK // 8], bitorder="little")
        return block * BLOCK + int(np.flatnonzero(bits == bit)[k - int(counts[block])])

    def access(self, at: int) -> int:
        """The id at a position."""
        value = 0
        for level in range(self.width):
            bit, ones = self._bit(level, at), self._ones_before(level, at)
            value = value << 1 | bit
            at = int(self.zeros[level]) + ones if bit else at - ones
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the copies of ``value`` among the first ``end`` ids stand below the last plane."""
        start = 0
        for level in range(self.width):
            a, b = self._ones_before(level, start), self._ones_before(level, end)
            if value >> (self.width - 1 - level) & 1:
                start, end = int(self.zeros[level]) + a, int(self.zeros[level]) + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, value: int, end: int | None = None) -> int:
        """How often an id occurs before position ``end``."""
        start, stop = self._range(value, self.length if end is None else end)
        return stop - start

    def occurrence(self, value: int, k: int) -> int:
        """The position of the k-th (from 0) occurrence of an id; -1 if there are fewer."""
        start, end = self._range(value, self.length)
        if not 0 <= k < end - start:
            return -1
        at = start + k
        for level in reversed(range(self.width)):
            bit = value >> (self.width - 1 - level) & 1
            at = self._find(level, bit, at - int(self.zeros[level]) if bit else at)
        return at

    def decode(self) -> np.ndarray:
        """All ids in order."""
        ids = np.zeros(self.length, np.uint16 if self.width <= 16 else np.uint32)
        for level in reversed(range(self.width)):
            ones = np.unpackbits(self.planes[level], count=self.length, bitorder="little").view(bool)
            above = np.empty_like(ids)
            zeros = int(self.zeros[level])
            above[~ones] = ids[:zeros]
            above[ones] = ids[zeros:] | ids.dtype.type(1 << (self.width - 1 - level))
            ids = above
        return ids
