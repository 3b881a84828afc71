"""Word hashing over Arrow text columns, shared by the operators of this package.

Words are maximal runs of characters other than ASCII white space, with A-Z lower-cased.
They are found and hashed with whole-array NumPy steps, so no Python object is made per
word. A hash has 64 bits; two different words share one with a probability of about
2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_powers: list[np.ndarray] = []

# Every ASCII byte that is neither a letter nor a digit separates terms.
TERM_GAPS = np.zeros(256, dtype=bool)
TERM_GAPS[:128] = True
TERM_GAPS[[*range(48, 58), *range(65, 91), *range(97, 123)]] = False


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(29))) * _MIX
    return h ^ (h >> np.uint64(32))


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, at least n of each."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            factors = np.full(size, base, dtype=np.uint64)
            factors[0] = 1
            tables.append(np.multiply.accumulate(factors))
        _powers[:] = tables
    return _powers


def text_slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about SLICE_BYTES.

    Yields (first row, end row, UTF-8 bytes, row offsets into the bytes). A null counts as
    an empty text. One text longer than the slice size forms a slice of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + n + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < n:
        hi = int(np.searchsorted(offsets, offsets[lo] + SLICE_BYTES, side="right")) - 1
        hi = min(max(hi, lo + 1), n)
        yield lo, hi, data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]
        lo = hi


def word_hashes(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash the words of a slice: (hash of each word, word offsets of the rows)."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(rows), np.int64)
    gap = _SPACE[data]
    begins = ~gap
    begins[1:] &= gap[:-1]
    row_starts = rows[:-1][rows[:-1] < len(data)]
    begins[row_starts] = ~gap[row_starts]
    first = np.flatnonzero(begins)
    if not len(first):
        return np.zeros(0, np.uint64), np.zeros(len(rows), np.int64)
    power, inverse = _power_tables(len(data))
    values = (_LOWER[data].astype(np.uint64) + np.uint64(1)) * power[:len(data)]
    values[gap] = 0
    hashes = np.add.reduceat(values, first) * inverse[first]
    return mix(hashes), np.searchsorted(first, rows)


def runs(gap: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of bytes that are no gap, never across rows.

    Returns the first byte of each run, the byte after it, and run offsets of the rows.
    """
    inside = np.zeros(len(gap) + 2, dtype=bool)
    inside[1:-1] = ~gap
    edges = rows[1:-1]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    begins[edges[edges < len(gap)]] |= inside[1:-1][edges[edges < len(gap)]]
    ends[edges[edges > 0] - 1] |= inside[1:-1][edges[edges > 0] - 1]
    first = np.flatnonzero(begins)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(first, rows)


def substring_hashes(data: np.ndarray):
    """A function that hashes data[start:end], A-Z lower-cased, for arrays of starts and ends."""
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1)) * power[:len(data)], out=sums[1:])
    return lambda start, end: mix((sums[end] - sums[start]) * inverse[start])
