"""Naming every fixed-length substring of a byte buffer by doubling.

A name stands for a substring.  Names of single bytes come from a table; the name of 2L bytes
at position i is made from the pair (name of L bytes at i, name of L bytes at i + L), the step
that prefix doubling repeats at growing offsets.  Equal substrings always get equal names;
unequal ones get equal 64-bit names only by chance.
"""

from __future__ import annotations

import numpy as np

BYTE_NAMES = np.random.default_rng(20231).integers(1, 2**63, 256, dtype=np.uint64)
STEP = np.uint64(0x9E3779B97F4A7C15)
FOLD = np.uint64(31)


def pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The names of the pairs (left, right); the order of the two matters."""
    out = left * STEP
    out ^= out >> FOLD
    out += right
    out *= STEP
    return out


def substring_names(data: np.ndarray, length: int) -> np.ndarray:
    """The name of the ``length`` bytes at every position of ``data`` that has so many."""
    names, have = BYTE_NAMES[data], 1
    while have * 2 <= length and len(names) > have:
        names = pair(names[:-have], names[have:])
        have *= 2
    if have < length:
        names = pair(names[: -(length - have)], names[length - have :]) if len(names) > length - have else names[:0]
    return names


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    have = 1
    while have * 2 <= width and len(values) > have:
        values = np.minimum(values[:-have], values[have:])
        have *= 2
    rest = width - have
    if rest:
        values = np.minimum(values[:-rest], values[rest:]) if len(values) > rest else values[:0]
    return values
