"""Texts of an Arrow batch as one byte array, and hashes of any part of it.

The hash of a byte range comes from prefix sums, so hashing every word or
every 50-byte window of a batch costs a few passes over its bytes. Batches are
worked off in slices of bounded size: memory does not grow with batch size,
only with the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 500_000

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.isin(np.arange(256), [32, *range(9, 14)])

_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_VALUES = np.random.default_rng(20_240_517).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


def _powers(base: int, count: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.full(count, base, np.uint64)]).cumprod(dtype=np.uint64)


class RangeHasher:
    """64-bit hashes of byte ranges of one array; equal bytes, equal hash."""

    _up = _powers(_BASE, 0)
    _down = _up

    def __init__(self, data: np.ndarray) -> None:
        if len(RangeHasher._up) <= len(data):
            size = max(len(data) + 1, SLICE_BYTES + 1)
            RangeHasher._up = _powers(_BASE, size)
            RangeHasher._down = _powers(pow(_BASE, -1, 2**64), size)
        values = _BYTE_VALUES[data]
        values *= RangeHasher._up[: len(data)]
        self._prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values, out=self._prefix[1:])

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._prefix[ends] - self._prefix[starts]) * RangeHasher._down[starts])

    def windows(self, width: int) -> np.ndarray:
        """Hash of every range of ``width`` bytes, by start."""
        if len(self._prefix) <= width:
            return np.zeros(0, np.uint64)
        values = self._prefix[width:] - self._prefix[:-width]
        values *= RangeHasher._down[: len(values)]
        return mix(values)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def marked_runs(offsets: np.ndarray, marked: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of marked bytes within each text, and the number of runs before each text."""
    if not len(marked):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    filled = offsets[:-1] < offsets[1:]
    first = np.concatenate([[True], ~marked[:-1]])
    first[offsets[:-1][filled]] = True
    last = np.concatenate([~marked[1:], [True]])
    last[offsets[1:][filled] - 1] = True
    starts = np.flatnonzero(marked & first)
    return starts, np.flatnonzero(marked & last) + 1, np.searchsorted(starts, offsets)


def slices(batch: pa.RecordBatch, column: str) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield (rows, offsets, bytes) for runs of rows with about SLICE_BYTES of text.

    ``offsets`` has one entry more than there are rows and starts at 0; a NULL
    text is empty.
    """
    texts = pc.fill_null(batch.column(batch.schema.get_field_index(column)).cast(pa.large_binary()), b"")
    if not len(texts):
        return
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1
        stop = min(max(stop, start + 1), len(texts))
        yield slice(start, stop), offsets[start : stop + 1] - offsets[start], data[offsets[start] : offsets[stop]]
        start = stop
