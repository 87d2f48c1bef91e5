"""Plan sequence packing from a length histogram using non-negative least squares (Krell et al., 2021).

The plan describes ranges of sequences with the same layout rather than individual pieces, so its size and cost
depend only on the window, not on the corpus. Each length splits at most a few ranges, and each greedy slot either
exhausts a length or halves a range's remaining capacity, so the plan has ``O(window * log(window))`` slots.
"""

import heapq
from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Lengths are rounded up into at most this many classes for the least-squares fit; pieces keep their actual lengths.
_MAX_CLASSES = 256
_TOLERANCE = 1e-10


class Slot(NamedTuple):
    """The placement of pieces of one ``length`` with ranks in ``[first_rank, end_rank)``.

    They fill consecutive sequences from ``first_sequence``, with ``copies`` pieces per sequence starting at ``offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    copies: int
    offset: int


def plan_slots(histogram: np.ndarray, depth: int) -> list[Slot]:
    """Plan slots for ``histogram[n]`` pieces of length ``n`` in sequences of up to ``len(histogram) - 1`` tokens."""
    window = len(histogram) - 1
    class_width = next(
        width
        for width in range(-(-window // _MAX_CLASSES), window + 1)
        if window % width == 0
    )
    class_counts = histogram[1:].reshape(-1, class_width).sum(axis=1)
    strategies = list(iter_integer_partitions(len(class_counts), depth))
    packing_matrix = np.stack(
        [
            np.bincount(strategy, minlength=len(class_counts) + 1)[1:]
            for strategy in strategies
        ],
        axis=1,
    )
    # Leftover short pieces are easy to pack, so residuals in the longer classes get more weight.
    weights = np.sqrt(np.arange(1, len(class_counts) + 1))
    repeats = np.rint(
        non_negative_least_squares(
            packing_matrix * weights[:, None], class_counts * weights
        )
    ).astype(np.int64)

    allocator = _SlotAllocator(histogram)
    for index in heapq.nlargest(
        np.count_nonzero(repeats), range(len(repeats)), repeats.__getitem__
    ):
        allocator.repeat(
            [
                range(size * class_width, (size - 1) * class_width, -1)
                for size in strategies[index]
            ],
            int(repeats[index]),
        )
    allocator.fit_the_rest()
    return allocator.slots


def iter_integer_partitions(
    total: int, depth: int, max_part: int | None = None
) -> Iterator[tuple[int, ...]]:
    """Yield every integer partition of ``total`` into at most ``depth`` parts, with parts in descending order."""
    if total == 0:
        yield ()
        return
    for first in range(min(total, max_part or total), (total - 1) // depth, -1):
        for rest in iter_integer_partitions(total - first, depth - 1, first):
            yield first, *rest


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the ``x >= 0`` that minimises ``|matrix @ x - target|``, using the Lawson-Hanson active set method.

    The solution has at most as many non-zero entries as the matrix has rows, so rounding it adds little error.
    """
    passive_set, solution = np.empty(0, np.int64), np.empty(0)
    residual, previous_error = target, np.inf
    gradient_tolerance = _TOLERANCE * np.abs(target @ matrix).max()
    while (
        neg_gradient := residual @ matrix
    ).max() > gradient_tolerance and residual @ residual < previous_error:
        previous_error = residual @ residual
        passive_set, solution = np.append(
            passive_set, neg_gradient.argmax()
        ), np.append(solution, 0)
        while ((candidate := _least_squares(matrix[:, passive_set], target)) < 0).any():
            infeasible = np.flatnonzero(candidate < 0)
            step_sizes = solution[infeasible] / (
                solution[infeasible] - candidate[infeasible]
            )
            solution = solution + step_sizes.min() * (candidate - solution)
            passive_set, solution = (
                np.delete(array, infeasible[step_sizes.argmin()])
                for array in (passive_set, solution)
            )
        solution = candidate
        residual = target - matrix[:, passive_set] @ solution
    return np.bincount(passive_set, solution, matrix.shape[1])


def _least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    return np.linalg.solve(matrix.T @ matrix, target @ matrix)


class _SlotAllocator:
    """Tracks allocated slots and the remaining capacity of each range of sequences."""

    def __init__(self, histogram: np.ndarray):
        self.slots: list[Slot] = []
        self._window = len(histogram) - 1
        self._left = histogram.tolist()
        self._sequences = 0
        # Tuples of (remaining capacity, first sequence, sequence count), sorted ascending.
        self._open: list[tuple[int, int, int]] = []

    def repeat(self, strategy: list[range], count: int) -> None:
        """Open up to ``count`` sequences with one piece from each length class, limited by the pieces available."""
        count = min(
            count,
            *(
                sum(self._left[n] for n in lengths) // strategy.count(lengths)
                for lengths in strategy
            ),
        )
        seq_ranges = [self._start(count)]
        for lengths in strategy:
            seq_ranges = [
                subrange
                for seq_range in seq_ranges
                for subrange in self._fill(seq_range, lengths)
            ]
        for seq_range in seq_ranges:
            insort(self._open, seq_range)

    def fit_the_rest(self) -> None:
        """Pack the remaining pieces using best-fit decreasing."""
        for length in range(self._window, 0, -1):
            while remaining := self._left[length]:
                best_fit = bisect_left(self._open, (length,))
                if best_fit < len(self._open):
                    capacity, first_seq, count = self._open.pop(best_fit)
                else:
                    capacity, first_seq, count = self._start(
                        max(1, remaining // (self._window // length))
                    )
                copies = min(capacity // length, remaining)
                n_used = min(count, remaining // copies)
                insort(
                    self._open, self._place(length, copies, capacity, first_seq, n_used)
                )
                if n_used < count:
                    insort(self._open, (capacity, first_seq + n_used, count - n_used))

    def _start(self, count: int) -> tuple[int, int, int]:
        self._sequences += count
        return self._window, self._sequences - count, count

    def _fill(
        self, seq_range: tuple[int, int, int], lengths: range
    ) -> Iterator[tuple[int, int, int]]:
        capacity, first_seq, count = seq_range
        for length in lengths:
            if n_used := min(count, self._left[length]):
                yield self._place(length, 1, capacity, first_seq, n_used)
                first_seq = first_seq + n_used
                count = count - n_used

    def _place(
        self, length: int, copies: int, capacity: int, first_seq: int, count: int
    ) -> tuple[int, int, int]:
        end_rank = self._left[length]
        self._left[length] -= copies * count
        self.slots.append(
            Slot(
                length,
                self._left[length],
                end_rank,
                first_seq,
                copies,
                self._window - capacity,
            )
        )
        return capacity - copies * length, first_seq, count
