"""Words and word windows of whole Arrow batches, hashed with numpy.

Texts stay UTF-8 bytes. A batch is cut into slices of about a megabyte (a
longer text is a slice of its own), and every step runs over all texts of a
slice at once, so the cost per word is a few array operations and memory is
bounded by the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE_BYTES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

_SPACE = np.zeros(256, dtype=bool)
_SPACE[list(SPACE_BYTES)] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A"):ord("Z") + 1] += 32
_BYTE_VALUES = np.random.default_rng(20_240_131).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


class Powers:
    """Powers of an odd number modulo 2**64 and of its inverse, extended as needed."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES + 4096)
            for name, base in (("up", self.base), ("down", self.inverse)):
                powers = np.full(size, base, dtype=np.uint64)
                powers[0] = 1
                setattr(self, name, np.multiply.accumulate(powers))
        return self.up[:n], self.down[:n]


_BYTE_POWERS = Powers(0x9E3779B97F4A7C15)
_WORD_POWERS = Powers(0xD1342543DE82EF95)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole result."""
    x = x + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) % (1 << 64))
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _spans(values: np.ndarray, powers: Powers, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each span, the same wherever the span lies."""
    up, down = powers.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return (sums[ends] - sums[starts]) * down[starts]


@dataclass
class Words:
    """The words of the texts of one slice, in order.

    ``first`` has, per text, the index of its first word, and one more entry
    at the end; ``hashes`` has one 64-bit value per word, and ``places`` the
    byte at which it starts.
    """

    first: np.ndarray
    hashes: np.ndarray
    places: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def starts(self, length: int) -> np.ndarray:
        """Where a run of ``length`` words begins that lies within one text."""
        n = len(self.hashes) - length + 1
        if n <= 0:
            return np.zeros(0, dtype=np.int64)
        rows = self.rows
        return np.flatnonzero(rows[:n] == rows[length - 1:])

    def runs(self, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
        """A 64-bit hash of the words of each run; another seed gives an independent one."""
        values = mix(self.hashes, seed) if seed else self.hashes
        return mix(_spans(values, _WORD_POWERS, starts, ends), seed)


def split_words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False) -> Words:
    """Words (runs of bytes other than white space) of texts ``data[offsets[i]:offsets[i + 1]]``."""
    if fold_case:
        data = _FOLD[data]
    solid = ~_SPACE[data]
    begins, closes = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    closes[:-1] &= ~solid[1:]
    full = offsets[:-1] < offsets[1:]
    heads, tails = offsets[:-1][full], offsets[1:][full] - 1
    begins[heads], closes[tails] = solid[heads], solid[tails]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    hashes = mix(_spans(_BYTE_VALUES[data], _BYTE_POWERS, starts, ends))
    return Words(np.searchsorted(starts, offsets), hashes, starts)


def text_slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First row, end row, bytes and offsets of consecutive slices of a string column; NULL is empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, dtype=np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        end = min(end, len(column))
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end
