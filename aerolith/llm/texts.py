"""Words and byte positions of many texts at once, as numpy arrays over Arrow columns.

A word is a maximal run of characters outside ``[\\x20\\x09-\\x0D]``. Words are named by a
64-bit hash, so counting, comparing and looking up words needs no string per word. Two
different words of one corpus share a hash with a chance of about V^2 / 2^65 for V words.

Texts are taken in slices of about one megabyte, which bounds memory whatever the batch; a text
longer than that is a slice of its own and is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_FACTOR = 0x9E3779B97F4A7C15
_POWERS = np.empty(0, np.uint64)
_INVERSES = np.empty(0, np.uint64)

_LOWER = bytes(range(256)).lower()  # changes A to Z only


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of the hash factor modulo 2^64, and their inverses."""
    global _POWERS, _INVERSES
    if len(_POWERS) < size:
        steps = np.full(max(size, SLICE_BYTES + 1), _FACTOR, np.uint64)
        steps[0] = 1
        inverse = np.full(len(steps), pow(_FACTOR, -1, 1 << 64), np.uint64)
        inverse[0] = 1
        _POWERS, _INVERSES = np.cumprod(steps), np.cumprod(inverse)
    return _POWERS, _INVERSES


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can serve as a bucket."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class Words:
    """The words of the texts ``first_row`` to ``first_row + len(bounds) - 2`` of a column."""

    first_row: int
    data: np.ndarray        # bytes of the texts, one after the other
    offsets: np.ndarray     # of each text in data, and the end
    starts: np.ndarray      # of each word in data
    ends: np.ndarray
    bounds: np.ndarray      # index of each text's first word, and the number of words
    hashes: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.bounds) - 1

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.texts), np.diff(self.bounds))


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are one of ``[\\x20\\x09-\\x0D]``."""
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; NULL counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    values = column.buffers()[2]
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.empty(0, np.uint8)
    return data, offsets if len(column) else np.zeros(1, np.int64)


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, bytes and offsets of runs of whole texts, each run about ``size`` bytes long."""
    data, offsets = column_bytes(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        stop = min(stop, rows)
        yield row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


def byte_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums of weighted bytes, and the factors by which a difference of two becomes independent of its place."""
    powers, inverses = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(0x51)) * powers[:len(data)], out=sums[1:])
    return sums, inverses


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of every byte range [start, end); starts and ends must not decrease."""
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = int(starts[at])
        stop = max(at + 1, int(np.searchsorted(ends, low + SLICE_BYTES, "right")))
        high = int(ends[stop - 1])
        sums, inverses = byte_sums(data[low:high])
        begin, end = starts[at:stop] - low, ends[at:stop] - low
        hashes[at:stop] = mix((sums[end] - sums[begin]) * inverses[begin] + (end - begin).astype(np.uint64))
        at = stop
    return hashes


def word_slices(column: pa.Array, fold_case: bool = True) -> Iterator[Words]:
    """The words of a string column, slice by slice; ``fold_case`` lower-cases A to Z first."""
    for row, data, offsets in text_slices(column):
        if fold_case:
            data = np.frombuffer(data.tobytes().translate(_LOWER), np.uint8)
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = ~is_space(data)
        first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        borders = offsets[1:-1]
        borders = borders[(borders > 0) & (borders < len(data))]
        first[borders] = inside[1:-1][borders]           # a text's end also ends its last word
        last[borders - 1] = inside[1:-1][borders - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        yield Words(row, data, offsets, starts, ends, np.searchsorted(starts, offsets), range_hashes(data, starts, ends))


def windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words within a text, and the index of each run's first word."""
    count = len(words.hashes) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    hashes = np.zeros(count, np.uint64)
    for step in range(length):
        hashes = (hashes + words.hashes[step:step + count]) * np.uint64(_FACTOR)
    ends = np.repeat(words.bounds[1:], np.diff(words.bounds))[:count]
    first = np.flatnonzero(np.arange(count) + length <= ends)
    return mix(hashes[first]), first
