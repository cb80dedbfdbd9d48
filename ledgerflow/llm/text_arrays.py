"""Whole columns of text as numpy arrays, for the steps that run in Arrow batches.

A batch is cut into slices of about ``SLICE_BYTES`` of text, so the arrays
derived from it (eight bytes or more for each byte of text) stay small
whatever the batch size.  A text longer than that is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
SLICE_ROWS = 1 << 14

_PRIME = 0x9E3779B97F4A7C15
_INVERSE = pow(_PRIME, -1, 1 << 64)
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))

# Lower-cased byte of each word byte (digits, letters, all of non-ASCII), 0 for all others.
WORD_BYTE = np.zeros(256, np.uint8)
for _first, _last in (("0", "9"), ("a", "z")):
    WORD_BYTE[ord(_first):ord(_last) + 1] = np.arange(ord(_first), ord(_last) + 1)
WORD_BYTE[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
WORD_BYTE[128:] = np.arange(128, 256)


class Words(NamedTuple):
    """Words of a slice: byte range and hash of each, and each row's first word (one more at the end)."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def slices(batch: pa.RecordBatch, *columns: str) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose texts in ``columns`` hold about ``SLICE_BYTES`` together."""
    size = np.zeros(batch.num_rows, np.int64)
    for name in columns:
        size += pc.fill_null(pc.binary_length(batch.column(name)), 0).to_numpy(zero_copy_only=False)
    total, begin = np.concatenate([[0], np.cumsum(size)]), 0
    while begin < batch.num_rows:
        end = int(np.searchsorted(total, total[begin] + SLICE_BYTES, "right")) - 1
        end = min(max(end, begin + 1), begin + SLICE_ROWS)
        yield batch.slice(begin, end - begin)
        begin = end


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts on end, and where each begins (one more at the end); null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(value: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits."""
    value = value ^ (value >> np.uint64(30))
    value = value * np.uint64(0xBF58476D1CE4E5B9)
    value ^= value >> np.uint64(27)
    value *= np.uint64(0x94D049BB133111EB)
    return value ^ (value >> np.uint64(31))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < size:
        tables = []
        for base in (_PRIME, _INVERSE):
            table = np.full(max(size, SLICE_BYTES), base, np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=np.uint64))
        _powers = (tables[0], tables[1])
    return _powers


class SpanHash:
    """Hashes of any byte ranges of one array, from running sums."""

    def __init__(self, data: np.ndarray) -> None:
        self.sums = np.zeros(len(data) + 1, np.uint64)
        up, self.down = _power_tables(len(data) + 1)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """The lower-cased words (runs of letters, digits and non-ASCII characters) of each row."""
    folded = WORD_BYTE[data]
    inside = folded != 0
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = np.flatnonzero(np.diff(offsets))
    begins[offsets[filled]] = inside[offsets[filled]]
    ends[offsets[filled + 1] - 1] = inside[offsets[filled + 1] - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(start, end, SpanHash(folded)(start, end), np.searchsorted(start, offsets))


def word_runs(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every ``width`` consecutive words; a shorter row is one run of all its words."""
    count = len(words.hash)
    row = words.row
    limit = words.first[row + 1]
    place = np.arange(count)
    total = np.zeros(count, np.uint64)
    padded = np.concatenate([words.hash, np.zeros(width, np.uint64)])
    factor = 1
    for step in range(width):
        total += np.where(place + step < limit, padded[step:step + count], np.uint64(0)) * np.uint64(factor)
        factor = factor * _PRIME % (1 << 64)
    whole = (place + width <= limit) | (place == words.first[row])
    return row[whole], mix(total[whole])


def row_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of each row's values, 0 for rows without any; ``first`` as in :class:`Words`."""
    sums = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype)])
    return sums[first[1:]] - sums[first[:-1]]
