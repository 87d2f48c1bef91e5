"""Hashed document features for linear classifiers: words, word prefixes, and document-level statistics."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from almanac.llm.batches import text_bytes
from almanac.llm.ragged import RaggedArray, mix64
from almanac.llm.shingles import code_points, string_hashes
from almanac.llm.words import tokenize_words

# Prefixes of these lengths approximate a word's stem, so that unseen inflections still match.
_STEM_LENGTHS = (3, 4, 5, 6, 7)
_SHAPE_STEPS = 20
# A feature's strength is its log frequency per thousand words, quantized to one byte with this step size.
STRENGTH_STEP = 1 / 32


class TextFeatures:
    """Extracts hashed features from a chunk of texts. Null is treated as empty."""

    def __init__(self, texts: pa.Array):
        vocabulary, self._words = tokenize_words(texts)
        self._of_word = np.column_stack(
            [string_hashes(vocabulary), *_hash_stems(vocabulary)]
        ).astype(np.int32)
        self._distinct = self._words.as_sets()
        self._shapes = self._shapes_of(text_bytes(texts), vocabulary)

    def present(self) -> RaggedArray:
        """Return the distinct features of each text."""
        word_features = RaggedArray(
            self._of_word[self._distinct.values].ravel(),
            self._distinct.offsets * self._of_word.shape[1],
        )
        word_features = word_features.as_sets()
        n_shapes = self._shapes.shape[1]
        values = np.insert(
            word_features.values,
            np.repeat(word_features.offsets[1:], n_shapes),
            self._shapes.ravel(),
        )
        return RaggedArray.of_sizes(values, word_features.sizes + n_shapes)

    def strengths(self, feature_ids: np.ndarray) -> np.ndarray:
        """Return a uint8 text-by-feature matrix of strengths. ``feature_ids`` must be sorted in ascending order."""
        is_selected = (
            pc.is_in(self._of_word.ravel(), pa.array(feature_ids))
            .to_numpy(False)
            .reshape(self._of_word.shape)
        )
        word_columns = RaggedArray.of_sizes(
            feature_ids.searchsorted(self._of_word[is_selected]),
            is_selected.sum(axis=1),
        )
        text_columns = word_columns.take(self._words.values).joined(self._words.offsets)
        flat_indices, counts = np.unique(
            text_columns.owners() * len(feature_ids) + text_columns.values,
            return_counts=True,
        )
        per_thousand = (
            1000 * counts / self._words.sizes[flat_indices // max(1, len(feature_ids))]
        )
        strengths = np.zeros((len(self._words), len(feature_ids)), np.uint8)
        strengths.reshape(-1)[flat_indices] = np.rint(
            np.log1p(per_thousand) / STRENGTH_STEP
        )
        rows, shape_columns = np.nonzero(np.isin(self._shapes, feature_ids))
        strengths[rows, feature_ids.searchsorted(self._shapes[rows, shape_columns])] = (
            np.log1p(1000) / STRENGTH_STEP
        )
        return strengths

    def _shapes_of(self, raw_bytes: RaggedArray, vocabulary: pa.Array) -> np.ndarray:
        """Bin and hash each text's word count and distinct-word, letter and uppercase ratios, one feature each."""
        n_words = np.maximum(self._words.sizes, 1)
        n_bytes = np.maximum(raw_bytes.sizes, 1)
        word_bytes = pc.binary_length(vocabulary).to_numpy()[self._words.values]
        n_letters = np.bincount(self._words.owners(), word_bytes, len(raw_bytes))
        n_uppercase = np.diff(
            np.flatnonzero(
                raw_bytes.values - ord("A") <= ord("Z") - ord("A")
            ).searchsorted(raw_bytes.offsets)
        )
        ratios = np.column_stack(
            [self._distinct.sizes / n_words, n_letters / n_bytes, n_uppercase / n_bytes]
        )
        bins = np.column_stack([np.log2(n_words), ratios * _SHAPE_STEPS]).astype(
            np.int64
        )
        return mix64(1 + bins * bins.shape[1] + np.arange(bins.shape[1])).astype(
            np.int32
        )


def _hash_stems(words: pa.Array) -> list[np.ndarray]:
    """Return one array of word prefix hashes for each length in ``_STEM_LENGTHS``."""
    chars = code_points(pc.binary_join_element_wise(words, "", " "))
    running_hash = np.zeros(len(words), np.uint64)
    prefix_hashes = []
    for position in range(max(_STEM_LENGTHS)):
        # Short words are padded by repeating their trailing space.
        running_hash = mix64(
            running_hash
            + chars.values[
                np.minimum(chars.offsets[:-1] + position, chars.offsets[1:] - 1)
            ]
        )
        prefix_hashes.append(running_hash)
    return [prefix_hashes[length - 1] for length in _STEM_LENGTHS]
