"""Whole text columns as numpy arrays: bytes, words and names of byte strings.

An Arrow text column already holds all its texts in one UTF-8 buffer. The functions here work
on that buffer at once, so operators that run in Arrow batches never build a Python object per
word. A *name* is a 64-bit number that stands for a byte string: equal strings have equal names,
and different strings have different names but for a chance of about 2^-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_RNG = np.random.default_rng(20)
_CODE = _RNG.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = int(_RNG.integers(1, 2**63)) * 8 + 5  # odd, so that it has an inverse modulo 2^64
_BASE %= 2**64
_STEP = np.uint64(0x9E3779B97F4A7C15)

#: Bytes that separate words: space and the five control characters from tab to return.
IS_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _grown(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, for positions 0 to n."""
    global _powers
    if len(_powers[0]) <= n:
        size = max(n + 1, 1 << 20)
        steps = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            step = np.full(size, base, np.uint64)
            step[0] = 1
            steps.append(np.cumprod(step, dtype=np.uint64))
        _powers = (steps[0], steps[1])
    return _powers


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the offset at which each text begins, with the end last.

    A null counts as an empty text.
    """
    if column.null_count:
        column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, ends, data = column.buffers()
    if ends is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    kind = np.int64 if wide else np.int32
    offsets = np.frombuffer(ends, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    body = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return body[offsets[0] : offsets[-1]], offsets - offsets[0]


def runs(offsets: np.ndarray, most: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Splits the texts into runs [i, j) of at most ``most`` bytes; a longer text is a run alone."""
    i = 0
    while i < len(offsets) - 1:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + most, "right")) - 1)
        yield i, j
        i = j


def mixed(names: np.ndarray) -> np.ndarray:
    """Scrambles names so that every bit depends on all bits."""
    names = names ^ (names >> np.uint64(32))
    names = names * _STEP
    return names ^ (names >> np.uint64(29))


class Names:
    """Names of any byte strings within one buffer, each found in constant time."""

    def __init__(self, data: np.ndarray) -> None:
        power, self._inverse = _grown(len(data))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODE[data] * power[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverse[starts]

    def every(self, length: int) -> np.ndarray:
        """Names of the strings of this length that start at 0, 1, 2, ..."""
        count = len(self._sums) - length
        if count <= 0:
            return np.zeros(0, np.uint64)
        return (self._sums[length:] - self._sums[:count]) * self._inverse[:count]


def words(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the index of its first word (end last).

    Words lie between bytes that ``gaps`` marks, a table of 256 truth values.
    """
    inside = ~gaps[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    first[offsets[:-1][filled]] = inside[offsets[:-1][filled]]
    last[offsets[1:][filled] - 1] = inside[offsets[1:][filled] - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """For each text the sorted names of its distinct shingles of ``size`` lower-case words.

    A text with fewer words has its whole word sequence as one shingle; one without words has none.
    """
    data = LOWER[data]
    starts, ends, of_text = words(data, offsets)
    names = mixed(Names(data).of(starts, ends))
    joined = names.copy()
    sets = []
    for k in range(1, size):
        joined[: len(names) - k] = joined[: len(names) - k] * _STEP + names[k:]
    joined = mixed(joined)
    for a, b in zip(of_text[:-1].tolist(), of_text[1:].tolist(), strict=True):
        if b - a >= size:
            sets.append(np.unique(joined[a : b - size + 1]))
        elif b > a:
            whole = np.uint64(b - a)
            with np.errstate(over="ignore"):
                for name in names[a:b]:
                    whole = whole * _STEP + name
            sets.append(np.array([whole], np.uint64))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
