"""Variable-length rows stored in flat arrays, so that a task can process a whole batch without a Python loop."""

from dataclasses import dataclass
from typing import Self

import numpy as np


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + size - 1`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal ``values``."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective 64-bit mix in which every input bit affects every output bit."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows spanning all of ``values``, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> Self:
        return cls(values, sizes_to_offsets(sizes))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def take(self, rows: np.ndarray) -> Self:
        starts = self.offsets[rows]
        sizes = self.offsets[rows + 1] - starts
        return self.of_sizes(self.values[concat_ranges(starts, sizes)], sizes)

    def heads(self, sizes: np.ndarray | int) -> Self:
        """Return each row truncated to at most ``sizes`` values."""
        sizes = np.minimum(self.sizes, sizes)
        return self.of_sizes(
            self.values[concat_ranges(self.offsets[:-1], sizes)], sizes
        )

    def without(self, drop_mask: np.ndarray) -> Self:
        """Return the same rows, excluding values where ``drop_mask`` is true."""
        return type(self)(
            self.values[~drop_mask],
            self.offsets - np.flatnonzero(drop_mask).searchsorted(self.offsets),
        )

    def joined(self, row_offsets: np.ndarray) -> Self:
        """Concatenate the rows between each pair of consecutive ``row_offsets`` into a single row."""
        return type(self)(self.values, self.offsets[row_offsets])

    def as_sets(self) -> Self:
        """Return each row deduplicated and sorted in ascending order."""
        sorted_rows = type(self)(self.values.copy(), self.offsets)
        for row in range(len(sorted_rows)):
            sorted_rows[row].sort()
        is_duplicate = np.zeros(len(self.values) + 1, bool)
        is_duplicate[1:-1] = sorted_rows.values[1:] == sorted_rows.values[:-1]
        is_duplicate[self.offsets] = False
        return sorted_rows.without(is_duplicate[:-1])
