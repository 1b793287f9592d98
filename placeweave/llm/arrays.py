"""Whole Arrow batches of text as flat numpy arrays: words, hashes, n-grams.

A batch of strings is one byte buffer with offsets.  The functions here find
word borders and 64-bit word hashes for the whole buffer at once, so no
Python loop runs over characters, words or rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_U = np.uint64

#: The bytes of ``[\x20\x09-\x0D]``.
WHITE = np.zeros(256, dtype=bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True

#: Every byte as itself, with A-Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

#: Bytes hashed at once; the running sums then stay in a core's cache.
BLOCK_BYTES = 1 << 16

_BYTE_CODES = np.random.Generator(np.random.PCG64(20)).integers(1, 2**63, 256, dtype=np.uint64) | _U(1)
_STEP = _U(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> _U(30)
    x *= _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its row offsets; a null row is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    text = np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]]
    return text, bounds - bounds[0]


def parts(batch: pa.RecordBatch, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch with about ``most`` bytes of ``text`` each; a longer row stands alone."""
    for low, high in row_groups(column_bytes(batch["text"])[1], most):
        yield batch.slice(low, high - low)


def row_groups(bounds: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Borders of consecutive rows with about ``most`` bytes together; a longer row stands alone."""
    low = 0
    while low < len(bounds) - 1:
        high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + most, side="right")) - 1)
        yield low, high
        low = high


@dataclass
class Words:
    """The words of a batch in order: byte borders, hash, and the row each belongs to.

    ``first`` holds, for each row, the index of its first word, and one more
    entry with the number of all words.
    """

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words(text: np.ndarray, bounds: np.ndarray, separators: np.ndarray = WHITE, fold: np.ndarray = LOWER) -> Words:
    """Split the rows of a byte buffer into maximal runs without separators.

    ``fold`` maps each byte before hashing.  Rows never share a word, even
    where the buffer has no separator between them.
    """
    n = len(text)
    rows = len(bounds) - 1
    if n == 0:
        none = np.zeros(0, dtype=np.int64)
        return Words(none, none, np.zeros(0, dtype=np.uint64), np.zeros(rows + 1, dtype=np.int64))
    inside = ~separators[text]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    row_starts = bounds[:-1][bounds[:-1] < bounds[1:]]
    begins[row_starts] = inside[row_starts]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    row_ends = row_starts[1:] - 1
    ends[row_ends] = inside[row_ends]
    start = np.flatnonzero(begins)
    end = np.flatnonzero(ends) + 1
    return Words(start, end, span_hashes(text, start, end, fold), np.searchsorted(start, bounds))


def span_hashes(text: np.ndarray, start: np.ndarray, end: np.ndarray, fold: np.ndarray = LOWER) -> np.ndarray:
    """64-bit hashes of byte spans, the same for the same bytes wherever they stand.

    A running sum of ``code(byte) * step ** position`` gives every span by one
    subtraction; multiplying by the inverse power removes its position.
    Spans must be in order and not overlap.
    """
    out = np.zeros(len(start), dtype=np.uint64)
    codes, low = _BYTE_CODES[fold], 0
    while low < len(start):
        base = int(start[low])
        high = max(low + 1, int(np.searchsorted(end, base + BLOCK_BYTES, side="right")))
        size = int(end[high - 1]) - base
        power, inverse = _powers(size + 1)
        total = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(codes[text[base : base + size]] * power[:size], out=total[1:])
        first, last = start[low:high] - base, end[low:high] - base
        out[low:high] = (total[last] - total[first]) * inverse[first]
        low = high
    return mix(out + (end - start).astype(np.uint64) * _STEP)


_POWERS: list[np.ndarray] = []


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 .. n-1 of an odd step modulo 2**64, and of its inverse."""
    if not _POWERS or len(_POWERS[0]) < n:
        size = max(n, 2 * BLOCK_BYTES)
        _POWERS[:] = [_power_row(int(_STEP), size), _power_row(pow(int(_STEP), -1, 1 << 64), size)]
    return _POWERS[0], _POWERS[1]


def _power_row(step: int, n: int) -> np.ndarray:
    row = np.full(n, step, dtype=np.uint64)
    row[0] = 1
    return np.cumprod(row, dtype=np.uint64)


def ngrams(found: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``n`` words and the row of each; shorter rows give one run of all their words."""
    counts = np.diff(found.first)
    runs = np.where(counts >= n, counts - n + 1, (counts > 0).astype(np.int64))
    row = np.repeat(np.arange(len(counts)), runs)
    begin = np.repeat(found.first[:-1] - np.concatenate(([0], np.cumsum(runs)[:-1])), runs) + np.arange(len(row))
    size = np.minimum(counts, n)[row]
    out = np.zeros(len(row), dtype=np.uint64)
    for k in range(n):
        there = size > k
        out[there] = mix(out[there] * _STEP + found.hash[begin[there] + k] + _U(k + 1))
    return out, row


def distinct_per_row(values: np.ndarray, row: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct values in ascending order, end to end, and the row bounds.

    ``row`` is ascending.
    """
    bounds = np.searchsorted(row, np.arange(rows + 1))
    values = values.copy()
    for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[low:high].sort()
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (row[1:] != row[:-1])
    return values[new], np.concatenate(([0], np.cumsum(new)))[bounds]


def as_signed(values: np.ndarray) -> pa.Array:
    """Unsigned 64-bit hashes as a bigint column with the same bits."""
    return pa.array(values.view(np.int64))


def as_lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A list column whose rows are the values between consecutive bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))
