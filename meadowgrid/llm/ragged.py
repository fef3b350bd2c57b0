"""Ragged arrays: variable-length rows stored in flat NumPy arrays for vectorized batch processing."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def split_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Split rows into slices with a total weight of at most ``max_weight``. A heavier row gets its own slice."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.Array) -> RaggedArray:
        """Convert an Arrow list array. Null lists become empty rows."""
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls(pc.list_flatten(lists).to_numpy(), lengths_to_offsets(lengths))

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def with_values(self, values: np.ndarray) -> RaggedArray:
        return RaggedArray(values, self.bounds)

    def keep(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.bounds))

    def take(self, rows: np.ndarray) -> RaggedArray:
        starts = self.bounds[rows]
        lengths = self.bounds[rows + 1] - starts
        return RaggedArray(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def expand(self, lists: pa.ListArray) -> RaggedArray:
        """Replace each value ``i`` with the elements of ``lists[i]``, flattened within its row."""
        selected = RaggedArray.from_arrow(lists.take(self.values))
        return RaggedArray(selected.values, selected.bounds[self.bounds])

    def sums(self) -> np.ndarray:
        """Return the sum of each row. Values may be vectors."""
        is_nonempty = self.lengths > 0
        nonempty_sums = np.add.reduceat(
            self.values, self.bounds[:-1][is_nonempty], axis=0
        )
        sums = np.zeros((len(self), *nonempty_sums.shape[1:]), nonempty_sums.dtype)
        sums[is_nonempty] = nonempty_sums
        return sums


def count_by_row(*arrays: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Return each row's sorted distinct values across ``arrays``, and their counts. Values must be below 2**40."""
    keys = np.concatenate(
        [array.owners << 40 | array.values.astype(np.int64) for array in arrays]
    )
    keys.sort()
    offsets = run_offsets(keys)
    keys = keys[offsets[:-1]]
    return RaggedArray(
        keys & (2**40 - 1), np.searchsorted(keys, np.arange(len(arrays[0]) + 1) << 40)
    ), np.diff(offsets)
