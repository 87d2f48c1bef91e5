"""MinHash signatures of character shingles, split into LSH bands that serve as join keys.

Uses one permutation hashing (Li, Owen and Zhang, 2012): the hash range is split into bins, each keeping its
minimum. Densification (Shrivastava, 2017) fills each empty bin from the first non-empty bin in its own fixed
random probe order, so the collision probability equals the Jaccard similarity even for short texts.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from almanac.llm.parity import Jaccard, JaccardVerifier
from almanac.llm.ragged import RaggedArray, mix64
from almanac.llm.shingles import character_shingles

_EMPTY_BIN = np.iinfo(np.uint64).max


def compute_signatures(shingles: RaggedArray, n_bins: int) -> np.ndarray:
    """Compute a MinHash signature of length ``n_bins`` for each row of shingles."""
    bin_idx = (shingles.values >> 33).view(np.int64) * n_bins >> 31
    minima = np.full(len(shingles) * n_bins, _EMPTY_BIN, np.uint64)
    np.minimum.at(
        minima,
        np.repeat(np.arange(len(shingles)) * n_bins, shingles.sizes) + bin_idx,
        shingles.values,
    )

    signatures = minima.copy()
    empty_idx = np.flatnonzero(minima == _EMPTY_BIN)
    for probe_bins in (
        mix64(np.arange(n_bins * n_bins)).reshape(n_bins, n_bins).argsort(axis=0)
    ):
        if not len(empty_idx):
            break
        empty_bins = empty_idx % n_bins
        signatures[empty_idx] = minima[empty_idx - empty_bins + probe_bins[empty_bins]]
        empty_idx = empty_idx[signatures[empty_idx] == _EMPTY_BIN]
    return signatures.reshape(len(shingles), n_bins)


@dataclass(frozen=True)
class MinHashBands:
    """MinHash LSH: texts match if they share a band key and their exact Jaccard similarity meets ``threshold``."""

    shingle_characters: int
    threshold: Jaccard
    bands: int
    band_rows: int

    def keys(
        self, texts: pa.Array, uses: Callable[[np.ndarray], np.ndarray] | None
    ) -> RaggedArray:
        keys = self._band_keys(character_shingles(texts, self.shingle_characters))
        return RaggedArray.of_sizes(keys.ravel(), np.full(len(texts), self.bands))

    def matcher(
        self, texts: pa.Array
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        shingles = character_shingles(texts, self.shingle_characters)
        keys = self._band_keys(shingles)
        verify = JaccardVerifier(shingles.as_sets(), self.threshold)

        def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            # Texts can share a tile without sharing a band. Matching those would make the result depend on the tiling.
            is_match = (keys[left] == keys[right]).any(axis=1)
            is_match[is_match] = verify(left[is_match], right[is_match])
            return is_match

        return is_similar

    def _band_keys(self, shingles: RaggedArray) -> np.ndarray:
        n_bins = self.bands * self.band_rows
        weighted = compute_signatures(shingles, n_bins) * (
            mix64(np.arange(n_bins) + 1) | 1
        )
        return weighted.reshape(-1, self.bands, self.band_rows).sum(axis=2)
