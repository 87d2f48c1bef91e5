"""Weighted scores, score distributions and bias-adjusted scores per book. Uses only explicit ratings (1 to 10)."""

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.nulls import all_not_null
from almanac.models.offsets import fit_bias_model
from almanac.plans.ratings.views import (
    MAX_SCORE,
    MIN_SCORE,
    POPULARITY_THRESHOLD,
    is_explicit_rating,
    get_reader_scores,
)
from almanac.sources.scratch import materialize
from almanac.sources.tables import read_ratings


def _read_book_scores(spark: SparkSession, source: str) -> DataFrame:
    return read_ratings(spark, source).filter(
        all_not_null("isbn") & is_explicit_rating()
    )


def weighted_book_scores(
    spark: SparkSession, source: str, *, prior_weight: int = POPULARITY_THRESHOLD
) -> DataFrame:
    """Compute each book's Bayesian average, using a prior of ``prior_weight`` scores at the global mean.

    Books with few scores are shrunk towards the global mean rather than filtered out.
    """
    scores = _read_book_scores(spark, source)
    global_mean = scores.agg(F.avg("book_rating")).scalar()
    total = F.col("total")
    n_scores = F.col("n_scores")
    return (
        scores.groupBy("isbn")
        .agg(F.count("*").alias("n_scores"), F.sum("book_rating").alias("total"))
        .select(
            "isbn",
            n_scores,
            (total / n_scores).alias("mean_score"),
            ((total + prior_weight * global_mean) / (n_scores + prior_weight)).alias(
                "weighted_score"
            ),
        )
    )


def book_score_spread(
    spark: SparkSession, source: str, *, scores_above: int = POPULARITY_THRESHOLD
) -> DataFrame:
    """Compute the score histogram, exact lower median and sample standard deviation for each popular book.

    The statistics are derived from a ten-bin histogram, which avoids collecting or sorting a book's scores.
    """
    score_range = range(MIN_SCORE, MAX_SCORE + 1)
    histograms = (
        _read_book_scores(spark, source)
        .groupBy("isbn")
        .agg(
            F.count("*").alias("n_scores"),
            F.array(
                *[F.count_if(F.col("book_rating") == score) for score in score_range]
            ).alias("score_counts"),
            F.avg("book_rating").alias("mean"),
        )
    )
    n_scores = F.col("n_scores")
    counts = [F.col("score_counts")[index] for index in range(len(score_range))]
    median = F.coalesce(
        *[
            F.when(2 * running_count >= n_scores, score)
            for score, running_count in zip(score_range, accumulate(counts))
        ]
    )
    sum_of_squares = sum(
        count * F.pow(score - F.col("mean"), 2)
        for score, count in zip(score_range, counts)
    )
    return histograms.filter(n_scores > scores_above).select(
        "isbn",
        n_scores,
        "score_counts",
        median.alias("median_score"),
        F.sqrt(F.try_divide(sum_of_squares, n_scores - 1)).alias("stddev_score"),
    )


def bias_adjusted_book_scores(
    spark: SparkSession, source: str, *, penalty: float = 5.0, tolerance: float = 5e-4
) -> DataFrame:
    """Compute book scores adjusted for per-reader rating bias.

    Each ``adjusted_score`` is within ``tolerance`` of the exact regularized least-squares solution.
    """
    scores = materialize(get_reader_scores(read_ratings(spark, source)))
    model = fit_bias_model(
        scores, "user_id", "isbn", "score", penalty=penalty, tolerance=tolerance
    )
    return model.items.select(
        "isbn",
        "n_scores",
        (F.lit(model.mean) + F.col("offset")).alias("adjusted_score"),
    )
