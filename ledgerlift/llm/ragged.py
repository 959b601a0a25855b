"""Ragged arrays (variable-length rows stored in one flat array) and vectorised hashing."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_GOLDEN_GAMMA = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        bounds = np.zeros(len(lengths) + 1, np.int64)
        np.cumsum(lengths, out=bounds[1:])
        return cls(values, bounds)

    @classmethod
    def from_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype: np.dtype = np.uint8
    ) -> RaggedArray:
        """View each string or binary value as a row of ``dtype``. Values must not be null."""
        column = column.cast(pa.large_binary())
        dtype = np.dtype(dtype)
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(np.zeros(0, dtype), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(memoryview(data or b"")[bounds[0] : bounds[-1]], dtype)
        return cls(values, (bounds - bounds[0]) // dtype.itemsize)

    @classmethod
    def ranges(cls, starts: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        """Build rows of ``lengths[i]`` consecutive integers starting at ``starts[i]``."""
        rows = cls.from_lengths(np.arange(lengths.sum()), lengths)
        np.add(
            rows.values, np.repeat(starts - rows.bounds[:-1], lengths), out=rows.values
        )
        return rows

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return self.bounds[1:] - self.bounds[:-1]

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def with_values(self, values: np.ndarray) -> RaggedArray:
        return RaggedArray(values, self.bounds)

    def take(self, rows: np.ndarray) -> RaggedArray:
        indices = RaggedArray.ranges(
            self.bounds[rows], self.bounds[rows + 1] - self.bounds[rows]
        )
        return indices.with_values(self.values[indices.values])

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.bounds))

    def joined(self, bounds: np.ndarray) -> RaggedArray:
        """Concatenate rows ``bounds[i]:bounds[i + 1]`` into output row ``i``."""
        return RaggedArray(self.values, self.bounds[bounds])

    def sums(self) -> np.ndarray:
        non_empty = np.flatnonzero(self.lengths)
        sums = np.zeros(len(self), self.values[:0].sum().dtype)
        sums[non_empty] = np.add.reduceat(
            self.values, self.bounds[non_empty], dtype=sums.dtype
        )
        return sums

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each row."""
        values = np.ascontiguousarray(self.values)
        width = values.itemsize * int(np.prod(values.shape[1:]))
        buffers = [
            None,
            pa.py_buffer(self.bounds * width),
            pa.py_buffer(values.reshape(-1)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)


def splitmix64(seeds: np.ndarray, step: int = 0) -> np.ndarray:
    """Return the SplitMix64 output at index ``step`` for each seed."""
    state = seeds.astype(np.uint64) + np.uint64((step + 1) * _GOLDEN_GAMMA % 2**64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        state ^= state >> np.uint64(shift)
        state *= np.uint64(multiplier)
    return state ^ (state >> np.uint64(31))


def window_hashes(rows: RaggedArray, width: int) -> RaggedArray:
    """Hash every sliding window of ``width`` values within each row of 64-bit hashes."""
    num_windows = max(len(rows.values) - width + 1, 0)
    hashes = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        hashes *= np.uint64(_GOLDEN_GAMMA)
        hashes += rows.values[offset : offset + num_windows]
    indices = RaggedArray.ranges(
        rows.bounds[:-1], np.maximum(rows.lengths - width + 1, 0)
    )
    return indices.with_values(splitmix64(hashes[indices.values]))
