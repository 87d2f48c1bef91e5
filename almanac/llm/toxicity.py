"""Multi-label toxicity classification with a classifier chain (Read et al., 2011).

Each category has a logistic model whose inputs are the text features and the probabilities of the preceding
categories. Training uses out-of-fold probabilities to avoid target leakage, which would make later models rely
on them more than their accuracy on unseen text justifies.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.llm.batches import iter_text_chunks
from almanac.llm.columns import select_with_passthrough, restore_columns
from almanac.llm.text_features import STRENGTH_STEP, TextFeatures
from almanac.llm.words import WORD_CHUNK_BYTES
from almanac.operators.ordering import top_k_per_group
from almanac.sources.scratch import materialize, temporary_tables

# Minimum G-statistic for a candidate feature, corresponding to a p-value of about 1e-4.
_MIN_EVIDENCE = 15.0
_L2_PENALTY = 1.0
_MAX_NEWTON_STEPS = 200
_CONVERGENCE_TOLERANCE = 1e-6
_NO_FOLD = -1


@dataclass(frozen=True)
class LogisticModel:
    """A logistic model with ``weights`` for the selected feature ``columns``, preceding probabilities and intercept."""

    columns: np.ndarray
    weights: np.ndarray

    def probabilities(
        self, strengths: np.ndarray, previous_probs: np.ndarray
    ) -> np.ndarray:
        return _sigmoid(
            _build_design_matrix(strengths, self.columns, previous_probs) @ self.weights
        )


@dataclass(frozen=True)
class ClassifierChain:
    """Per-category models (``links``) in prediction order, and the hashed ``features`` their columns index into."""

    features: np.ndarray
    links: dict[str, LogisticModel]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        strengths = TextFeatures(texts).strengths(self.features)
        probs = np.empty((len(texts), 0))
        for model in self.links.values():
            probs = np.column_stack([probs, model.probabilities(strengths, probs)])
        return probs


@temporary_tables()
def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    *,
    max_rows: int = 12_000,
    max_features: int = 256,
    folds: int = 4,
) -> ClassifierChain:
    """Fit a chain on the full text of at most ``max_rows`` labelled documents, sampled by a hash of ``doc_id``.

    ``labels`` has a 0/1 or boolean column for each category. Spark counts the features and selects the top
    ``max_features`` for each model. Only their strengths are collected to the driver, at one byte each.

    A null label excludes its row from that category's model only. Duplicate labels are merged, and are positive
    if any is. Documents are deduplicated by id, keeping the minimum text. Null and unmatched ids are not sampled.
    A category with no labels always gets a probability of 0.5.
    """
    sample = materialize(
        _sample_labelled_documents(docs, labels, categories, max_rows, folds)
    )
    # No model depends on the last category, so it needs no out-of-fold predictions.
    last_idx = len(categories) - 1
    model_keys = [
        (idx, fold) for idx in range(last_idx) for fold in (_NO_FOLD, *range(folds))
    ] + [(last_idx, _NO_FOLD)]
    selected_features = _select_features(sample, model_keys, max_features)
    features = np.unique(np.concatenate(list(selected_features.values())))
    rows = (
        sample.withColumn("strengths", _feature_strengths(features))
        .drop("text")
        .toArrow()
        .sort_by("doc_id")
    )
    strengths = np.frombuffer(
        b"".join(rows["strengths"].to_pylist()), np.uint8
    ).reshape(len(rows), len(features))
    targets = np.array(rows["labels"].to_pylist(), float).reshape(
        len(rows), len(categories)
    )
    fold_ids = rows["fold"].to_numpy()
    oof_probs = np.zeros_like(targets)
    models = {}

    for idx, fold in model_keys:
        columns = features.searchsorted(selected_features[idx, fold])
        is_held_out = fold_ids == fold
        is_train = ~np.isnan(targets[:, idx]) & ~is_held_out
        inputs = _build_design_matrix(
            strengths[is_train], columns, oof_probs[is_train, :idx]
        )
        model = LogisticModel(columns, _fit_logistic(inputs, targets[is_train, idx]))
        if fold == _NO_FOLD:
            models[categories[idx]] = model
        else:
            oof_probs[is_held_out, idx] = model.probabilities(
                strengths[is_held_out], oof_probs[is_held_out, :idx]
            )
    return ClassifierChain(features, models)


def with_categories(
    docs: DataFrame, chain: ClassifierChain, *, threshold: float = 0.5
) -> DataFrame:
    """Add a ``<category>_score`` probability and a ``<category>`` flag for whether it exceeds ``threshold``.

    Every row is preserved and scored independently on its full ``text``, with null treated as empty. No shuffle
    is needed.
    """

    @F.arrow_udf("array<double>")
    def predict_proba(texts: pa.Array) -> pa.Array:
        scores = np.empty((len(texts), len(chain.links)))
        for chunk in iter_text_chunks(texts, WORD_CHUNK_BYTES):
            scores[chunk] = chain.probabilities(texts[chunk])
        return pa.FixedSizeListArray.from_arrays(scores.ravel(), scores.shape[1]).cast(
            pa.list_(pa.float64())
        )

    new_columns = {}
    for idx, category in enumerate(chain.links):
        new_columns |= {
            category: F.col("scores")[idx] > threshold,
            f"{category}_score": F.col("scores")[idx],
        }
    # Mark the UDF as nondeterministic, or predicate pushdown on the result would run the model a second time.
    return restore_columns(
        select_with_passthrough(
            docs, scores=predict_proba.asNondeterministic()("text")
        ),
        docs,
        **new_columns,
    )


def _sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str], size: int, folds: int
) -> DataFrame:
    flags = F.array(
        *[F.max(F.col(category).cast("boolean").cast("int")) for category in categories]
    )
    sampled = (
        labels.filter(F.isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(flags.alias("labels"))
    )
    sampled = (
        sampled.join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"))
        .limit(size)
    )
    texts = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled), "doc_id")
        .groupBy("doc_id", "labels")
    )
    return texts.agg(F.min("text").alias("text")).withColumn(
        "fold", F.pmod(F.xxhash64("doc_id"), F.lit(folds))
    )


def _select_features(
    sample: DataFrame, model_keys: list[tuple[int, int]], size: int
) -> dict[tuple[int, int], np.ndarray]:
    """Select the top features for each category and held-out fold, by a G-test of presence against the label."""

    @F.arrow_udf("array<int>")
    def extract_features(texts: pa.Array) -> pa.Array:
        feature_sets = (
            TextFeatures(texts[chunk]).present()
            for chunk in iter_text_chunks(texts, WORD_CHUNK_BYTES)
        )
        arrays = [
            pa.ListArray.from_arrays(rows.offsets, rows.values) for rows in feature_sets
        ]
        return pa.chunked_array(arrays, pa.list_(pa.int32())).combine_chunks()

    class_counts = [
        F.count_if(
            (F.col("labels")[category_idx] == label) & (F.col("fold") != fold)
        ).alias(f"n_{model_idx}_{label}")
        for model_idx, (category_idx, fold) in enumerate(model_keys)
        for label in (0, 1)
    ]
    totals = sample.agg(*class_counts).first()
    g_stats = [
        _g_statistic({name: totals[name] for name in (f"n_{i}_0", f"n_{i}_1")})
        for i in range(len(model_keys))
    ]
    candidates = (
        sample.select(
            "fold", "labels", F.explode_outer(extract_features("text")).alias("feature")
        )
        .groupBy("feature")
        .agg(*class_counts)
        .select("feature", F.posexplode(F.array(*g_stats)).alias("model", "evidence"))
        .filter(F.col("evidence") >= _MIN_EVIDENCE)
    )
    top_features = top_k_per_group(
        candidates, ["model"], [F.desc("evidence"), "feature"], size
    ).toArrow()
    features = top_features["feature"].to_numpy()
    model_indices = top_features["model"].to_numpy()
    return {
        key: np.sort(features[model_indices == model_idx])
        for model_idx, key in enumerate(model_keys)
    }


def _g_statistic(class_sizes: dict[str, int]) -> Column:
    """Compute a feature's G-statistic. ``class_sizes`` maps each per-class count column to the size of that class."""

    def log_likelihood(hits: Column, total: int) -> Column:
        terms = [
            F.when(count > 0, count * F.log(count / max(total, 1))).otherwise(0.0)
            for count in (hits, total - hits)
        ]
        return terms[0] + terms[1]

    unpooled_log_likelihood = sum(
        log_likelihood(F.col(name), total) for name, total in class_sizes.items()
    )
    return 2 * (
        unpooled_log_likelihood
        - log_likelihood(sum(map(F.col, class_sizes)), sum(class_sizes.values()))
    )


def _feature_strengths(features: np.ndarray) -> Column:
    @F.arrow_udf("binary")
    def encode_strengths(texts: pa.Array) -> pa.Array:
        chunks = (
            TextFeatures(texts[chunk]).strengths(features)
            for chunk in iter_text_chunks(texts, WORD_CHUNK_BYTES)
        )
        return pa.array([row.tobytes() for rows in chunks for row in rows], pa.binary())

    return encode_strengths("text")


def _build_design_matrix(
    strengths: np.ndarray, columns: np.ndarray, previous_probs: np.ndarray
) -> np.ndarray:
    return np.column_stack(
        [
            strengths[:, columns] * STRENGTH_STEP,
            previous_probs,
            np.ones(len(previous_probs)),
        ]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_logistic(inputs: np.ndarray, truth: np.ndarray) -> np.ndarray:
    """Fit L2-regularised logistic regression weights by Newton's method with backtracking line search."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * truth) * (inputs @ weights)).sum()
            + _L2_PENALTY * weights @ weights / 2
        )

    weights = np.zeros(inputs.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probs = _sigmoid(inputs @ weights)
        gradient = (probs - truth) @ inputs + _L2_PENALTY * weights
        scaled_inputs = inputs * np.sqrt(probs * (1 - probs))[:, None]
        step = np.linalg.solve(
            scaled_inputs.T @ scaled_inputs + _L2_PENALTY * np.eye(len(weights)),
            gradient,
        )
        if step @ gradient < _CONVERGENCE_TOLERANCE:
            return weights
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    raise RuntimeError(
        f"A logistic model has not converged in {_MAX_NEWTON_STEPS} steps."
    )
