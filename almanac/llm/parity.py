"""Exact Jaccard similarity verification, with parity sketches as a prefilter.

Each token flips the sketch bit selected by its hash. Tokens common to two sets cancel out, so the Hamming
distance between their sketches is a lower bound on the size of their symmetric difference. Sets are grouped into
size bands bounded by consecutive powers of two, and all sketches in a band use the same block layout. Each pair
is compared in the band of its smaller set.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from almanac.llm.ragged import RaggedArray, concat_ranges

# Minimum bits per token in a dense sketch, so that collisions rarely cancel out differences.
_BITS_PER_TOKEN = 8
_WORDS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class Jaccard:
    """The minimum similarity for a match, stored as the integer ratio ``shared / total`` so that ties are exact."""

    shared: int
    total: int

    @classmethod
    def at_least(cls, threshold: float) -> "Jaccard":
        if not 0 < threshold <= 1:
            raise ValueError(
                f"A similarity threshold lies above 0 and at most at 1, not at {threshold}."
            )
        return cls(*Fraction(threshold).limit_denominator(1_000_000).as_integer_ratio())

    def max_difference(self, smaller_sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference size of a matching pair, given the size of its smaller set."""
        return smaller_sizes * (self.total - self.shared) // self.shared

    def allows(self, difference: np.ndarray, summed_sizes: np.ndarray) -> np.ndarray:
        return difference * (self.total + self.shared) <= summed_sizes * (
            self.total - self.shared
        )

    def bands(self, sizes: np.ndarray) -> RaggedArray:
        """Return the bands in which each set can have a match, ascending up to its own. An empty set has none."""
        min_bands = size_band(-(-sizes * self.shared // self.total))
        band_counts = np.where(sizes > 0, size_band(sizes) - min_bands + 1, 0)
        return RaggedArray.of_sizes(concat_ranges(min_bands, band_counts), band_counts)


def size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the band of each size. Band ``b`` covers sizes from ``2 ** (b - 1)`` to ``2 ** b - 1``."""
    return np.frexp(sizes)[1].astype(np.int64)


def xor_blocks(
    sets: RaggedArray, block_counts: np.ndarray, bitmasks: np.ndarray
) -> tuple[RaggedArray, np.ndarray]:
    """Split each set by hash range into ``block_counts`` blocks; return each block's bitmask XOR and token count."""
    first_block = np.repeat(np.cumsum(block_counts) - block_counts, sets.sizes)
    block_indices = first_block + (
        (sets.values >> 33).astype(np.int64) * np.repeat(block_counts, sets.sizes) >> 31
    )
    token_counts = np.bincount(block_indices, minlength=block_counts.sum())
    # Sets are sorted, so each block's tokens are contiguous and a single prefix XOR covers all blocks.
    prefix_xor = np.pad(np.bitwise_xor.accumulate(bitmasks), (1, 0))
    ends = np.cumsum(token_counts)
    return (
        RaggedArray.of_sizes(
            prefix_xor[ends] ^ prefix_xor[ends - token_counts], block_counts
        ),
        token_counts,
    )


class JaccardVerifier:
    """Checks exactly which pairs of ``sets`` meet the threshold. Sizes and dense sketches prune most pairs first."""

    def __init__(self, sets: RaggedArray, threshold: Jaccard):
        self._sets = sets
        self._sizes = sets.sizes
        self._threshold = threshold
        self._bands = threshold.bands(sets.sizes)
        banded_sets = sets.take(self._bands.owners())
        self._sketches, _ = xor_blocks(
            banded_sets,
            _sketch_word_count(self._bands.values),
            1 << (banded_sets.values & 63),
        )

    def __call__(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        smaller_sizes = np.minimum(self._sizes[one], self._sizes[other])
        summed_sizes = self._sizes[one] + self._sizes[other]
        is_match = (smaller_sizes > 0) & self._threshold.allows(
            summed_sizes - 2 * smaller_sizes, summed_sizes
        )
        for distance_fn in (self._hamming_distances, self._symmetric_differences):
            is_match[is_match] = self._threshold.allows(
                distance_fn(one[is_match], other[is_match]), summed_sizes[is_match]
            )
        return is_match

    def _hamming_distances(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        bands = size_band(np.minimum(self._sizes[one], self._sizes[other]))
        distances = np.empty(len(one), np.int64)
        for band in np.unique(bands):
            n_words = _sketch_word_count(band)
            band_pairs = np.flatnonzero(bands == band)
            sketch_windows = np.lib.stride_tricks.sliding_window_view(
                self._sketches.values, n_words
            )
            for pairs in np.array_split(
                band_pairs, len(band_pairs) * n_words // _WORDS_PER_BATCH + 1
            ):
                diff_bits = (
                    sketch_windows[self._start(one[pairs], band)]
                    ^ sketch_windows[self._start(other[pairs], band)]
                )
                distances[pairs] = np.bitwise_count(diff_bits).sum(axis=1)
        return distances

    def _start(self, rows: np.ndarray, band: int) -> np.ndarray:
        band_offsets = self._bands.offsets[rows]
        return self._sketches.offsets[
            band_offsets + band - self._bands.values[band_offsets]
        ]

    def _symmetric_differences(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        differences = np.empty(len(one), np.int64)
        for pair_index, pair_rows in enumerate(zip(one.tolist(), other.tolist())):
            tokens = np.concatenate([self._sets[row] for row in pair_rows])
            tokens.sort()
            differences[pair_index] = len(tokens) - 2 * np.count_nonzero(
                tokens[1:] == tokens[:-1]
            )
        return differences


def _sketch_word_count(band: np.ndarray) -> np.ndarray:
    return np.maximum(1, (_BITS_PER_TOKEN << band) // 64)
