"""Words of whole texts as numpy arrays, for functions that work on Arrow batches.

A word is a run of bytes other than the six ASCII white-space characters, kept
as it is.  Words and sequences of words are compared by 64-bit hashes, taken
from running sums, so that the hash of any span costs the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

BYTE_BASE = 0x9E3779B97F4A7C15 | 5
WORD_BASE = 0xD1342543DE82EF95
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(WORD_BASE))


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i below ``n`` at least."""
    known = _POWERS.get(base)
    if known is None or len(known[0]) < n:
        size = max(n, 1 << 16)
        made = []
        for b in (base, pow(base, -1, 1 << 64)):
            row = np.full(size, b, np.uint64)
            row[0] = 1
            made.append(np.cumprod(row, dtype=np.uint64))
        known = _POWERS[base] = (made[0], made[1])
    return known


def text_slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cuts a text column into groups of whole rows of about ``most`` bytes.

    Yields the first row's number, the group's UTF-8 bytes and where each row
    begins in them, with the end of the last row.  NULL counts as empty text.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    stored = column.buffers()[2]
    data = np.frombuffer(stored, np.uint8) if stored is not None and stored.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


class Words:
    """The words of some texts: byte spans, hashes and each text's first word."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        inside = ~IS_SPACE[data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edge = offsets[offsets < len(data)]
        begins[edge] = inside[edge]
        edge = offsets[offsets > 0] - 1
        ends[edge] = inside[edge]
        self.data = data
        self.starts = np.flatnonzero(begins)
        self.stops = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.first)
        self.hashes = hash_bytes(data, self.starts, self.stops)

    def __len__(self) -> int:
        return len(self.starts)

    def text_of_word(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def hash_bytes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A hash of each byte span; spans are in order and do not overlap."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(stops, starts[i] + SLICE_BYTES, "right")))
        low, high = int(starts[i]), int(stops[j - 1])
        up, down = powers(BYTE_BASE, high - low)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(BYTE_VALUE[data[low:high]] * up[: high - low], out=sums[1:])
        out[i:j] = (sums[stops[i:j] - low] - sums[starts[i:j] - low]) * down[starts[i:j] - low]
        i = j
    return mix(out + (stops - starts).astype(np.uint64))


class Sequences:
    """Hashes of any spans of consecutive words."""

    def __init__(self, hashes: np.ndarray):
        up, self.down = powers(WORD_BASE, len(hashes) + 1)
        self.sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * up[: len(hashes)], out=self.sums[1:])

    def of(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mix((self.sums[stops] - self.sums[starts]) * self.down[starts] + (stops - starts).astype(np.uint64))

    def grams(self, n: int) -> np.ndarray:
        """The hash of each ``n`` consecutive words, texts not regarded."""
        starts = np.arange(max(0, len(self.sums) - n))
        return self.of(starts, starts + n)


def leftmost_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """For each ``width`` neighbours, the index of their smallest value, the first of equals."""
    if len(values) < width:
        return np.zeros(0, np.int64)
    best, span = np.arange(len(values)), 1

    def lower(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(values[b] < values[a], b, a)

    while 2 * span <= width:
        best = lower(best[:-span], best[span:])
        span *= 2
    return lower(best[: len(values) - width + 1], best[width - span :]) if span < width else best
