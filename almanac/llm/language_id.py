"""Word-based language identification with character n-gram backoff (based on Jauhiainen et al., 2016).

A word in any language's vocabulary is scored by its log frequency in each language. Out-of-vocabulary words back
off to the mean score of their longest known n-grams. A word is a lowercased run of Unicode letters and marks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almanac.llm.batches import (
    configure_arrow_batch_size,
    split_batches,
    iter_text_chunks,
)
from almanac.llm.columns import select_with_passthrough, restore_columns
from almanac.llm.ragged import RaggedArray, concat_ranges, run_offsets
from almanac.llm.shingles import character_shingles, string_hashes
from almanac.llm.words import WORD_CHUNK_BYTES, tokenize_words
from almanac.sources.scratch import materialize, temporary_tables

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000

# Feature levels in backoff order: whole words, then n-grams of decreasing length.
_WORD_LEVEL = 0
_NGRAM_LEVELS = (_WORD_LEVEL, 5, 4, 3, 2, 1)
# Smoothing frequency assumed for a feature that is unseen in a language.
_UNSEEN_FREQUENCY = 1e-8
_SCORES_PER_BATCH = 1 << 24
_WORD_BATCHES_PER_CHUNK = 5


@dataclass(frozen=True)
class LanguageModel:
    """A sparse feature-by-language matrix of log-likelihood ratios relative to an unseen feature.

    ``features`` holds sorted hashes. ``offsets`` delimits each feature's entries in ``speakers`` (indices into
    ``languages``) and ``gains`` (the log-likelihood ratios).
    """

    languages: tuple[str, ...]
    features: np.ndarray
    offsets: np.ndarray
    speakers: np.ndarray
    gains: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most likely language and its softmax probability over the mean per-word scores."""
        if not len(self.features):
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        vocabulary, words = tokenize_words(texts)
        text_idx = words.owners()
        sums = [
            np.bincount(text_idx, scores[words.values], len(words))
            for scores in self._word_scores(vocabulary).T
        ]
        means = np.stack(sums, axis=1) / np.maximum(words.sizes, 1)[:, None]
        confidence = 1 / np.exp(means - means.max(axis=1, keepdims=True)).sum(axis=1)
        has_letter = pc.match_substring_regex(texts.fill_null(""), r"\pL").to_numpy(
            zero_copy_only=False
        )
        return (
            np.where(
                has_letter, np.array(self.languages)[means.argmax(axis=1)], UNDETERMINED
            ),
            confidence * has_letter,
        )

    def _word_scores(self, vocabulary: pa.Array) -> np.ndarray:
        scores = np.zeros((len(vocabulary), len(self.languages)))
        unscored = np.arange(len(vocabulary))
        for level in _NGRAM_LEVELS:
            features = _hash_ngram_features(vocabulary.take(unscored), level)
            feature_idx = self.features[:-1].searchsorted(features.values)
            known = RaggedArray(feature_idx, features.offsets).without(
                self.features[feature_idx] != features.values
            )
            starts = self.offsets[known.values]
            sizes = self.offsets[known.values + 1] - starts
            entry_idx = concat_ranges(starts, sizes)
            word_idx = np.repeat(known.owners(), sizes)
            flat_idx = (
                unscored[word_idx] * len(self.languages) + self.speakers[entry_idx]
            )
            np.add.at(
                scores.reshape(-1),
                flat_idx,
                self.gains[entry_idx] / known.sizes[word_idx],
            )
            unscored = unscored[known.sizes == 0]
        return scores


@temporary_tables()
def fit_language_model(
    labelled: DataFrame, *, max_entries: int = 1_200_000
) -> LanguageModel:
    """Fit a model from word and n-gram counts per ``lang``, using the full ``text`` of each row.

    Rows with a null in either column are ignored, and duplicate rows are counted each time. The model keeps the
    most frequent features, with ``max_entries`` split evenly across languages and levels. This bounds the data
    collected and broadcast, at 22 bytes per entry. Features tied across the cutoff are all dropped.
    """
    configure_arrow_batch_size(labelled.sparkSession)
    texts = labelled.select(F.col("lang").cast("string"), "text").dropna()
    words = texts.mapInArrow(_count_words, "lang string, word string, n bigint")
    words = materialize(words.groupBy("lang", "word").agg(F.sum("n").alias("n")))
    languages = sorted(
        row.lang
        for row in words.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {MAX_LANGUAGES} values; does it hold languages?"
        )

    counts = words.mapInArrow(
        _count_features, "lang string, level int, feature bigint, n bigint"
    )
    counts = materialize(
        counts.groupBy("lang", "level", "feature").agg(F.sum("n").alias("n"))
    )
    max_features = max_entries // (max(1, len(languages)) * len(_NGRAM_LEVELS))
    entries = (
        counts.join(
            F.broadcast(_compute_count_thresholds(counts, max_features)),
            ["lang", "level"],
        )
        .withColumn(
            "gain", F.log(F.col("n") / F.col("total") / _UNSEEN_FREQUENCY).cast("float")
        )
        .filter("n >= least AND gain > 0")
        .select("feature", "lang", "gain")
        .toArrow()
    )
    entries = entries.take(entries["feature"].to_numpy().view(np.uint64).argsort())
    features = entries["feature"].to_numpy().view(np.uint64)
    offsets = run_offsets(features)
    lang_idx = (
        pc.index_in(entries["lang"], pa.array(languages, pa.string()))
        .to_numpy()
        .astype(np.int16)
    )
    return LanguageModel(
        tuple(languages),
        features[offsets[:-1]],
        offsets,
        lang_idx,
        entries["gain"].to_numpy(),
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` in [0, 1], based only on the full ``text``. Requires no shuffle.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is empty.
    Ties, such as for an unknown script, are broken alphabetically. All input rows are preserved.
    """
    configure_arrow_batch_size(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))
    chunk_bytes = min(
        WORD_CHUNK_BYTES, _SCORES_PER_BATCH // max(1, len(model.languages))
    )

    @F.arrow_udf("lang string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        languages = np.empty(len(texts), object)
        scores = np.empty(len(texts))
        for chunk in iter_text_chunks(texts, chunk_bytes):
            languages[chunk], scores[chunk] = LanguageModel(
                **broadcast_model.value
            ).predict(texts[chunk])
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), pa.array(scores)], ["lang", "score"]
        )

    # Mark the UDF nondeterministic so a filter on its result is not pushed down, which would run the model twice.
    prediction = predict_language.asNondeterministic()("text")
    return restore_columns(
        select_with_passthrough(docs, best=prediction),
        docs,
        lang_pred="best.lang",
        score="best.score",
    )


def _compute_count_thresholds(counts: DataFrame, max_features: int) -> DataFrame:
    """Compute the ``total`` count and the cutoff (``least``) keeping at most ``max_features`` per language and level."""
    # Each window partition has one row per distinct count, so at most sqrt(2 * total) rows.
    window = Window.partitionBy("lang", "level")
    histogram = counts.groupBy("lang", "level", "n").agg(F.count("*").alias("features"))
    ranked = histogram.withColumn(
        "rank", F.sum("features").over(window.orderBy(F.desc("n")))
    )
    return ranked.groupBy("lang", "level").agg(
        F.sum(F.col("n") * F.col("features")).alias("total"),
        F.min(F.when(F.col("rank") <= max_features, F.col("n"))).alias("least"),
    )


def _hash_ngram_features(words: pa.Array, level: int) -> RaggedArray:
    """Hash each word's features at the given level. For n > 1, words are space-padded to mark their boundaries."""
    if level == _WORD_LEVEL:
        return RaggedArray(string_hashes(words), np.arange(len(words) + 1))
    padding = " " if level > 1 else ""
    return character_shingles(
        pc.binary_join_element_wise(padding, words, padding, ""), level
    )


def _group_by_language(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for lang in batch["lang"].unique():
        yield lang, batch.filter(pc.equal(batch["lang"], lang))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, rows in _group_by_language(batch):
            for chunk in split_batches([rows], WORD_CHUNK_BYTES):
                vocabulary, words = tokenize_words(chunk["text"])
                counts = np.bincount(words.values, minlength=len(vocabulary))
                word_counts = pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(counts)),
                        "word": vocabulary,
                        "n": counts,
                    }
                )
                yield word_counts.filter(counts > 0)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch_group in batched(batches, _WORD_BATCHES_PER_CHUNK):
        for lang, rows in _group_by_language(pa.concat_batches(batch_group)):
            for level in _NGRAM_LEVELS:
                features = _hash_ngram_features(rows["word"], level)
                encoded = pa.array(features.values.view(np.int64)).dictionary_encode()
                counts = np.bincount(
                    encoded.indices.to_numpy(),
                    np.repeat(rows["n"].to_numpy(), features.sizes),
                )
                labels = {
                    "lang": pa.repeat(lang, len(counts)),
                    "level": np.full(len(counts), level, np.int32),
                }
                yield pa.record_batch(
                    {
                        **labels,
                        "feature": encoded.dictionary,
                        "n": counts.astype(np.int64),
                    }
                )
