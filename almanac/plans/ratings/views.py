"""Shared constants, column expressions and transformations for ratings, books and the rating feed."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.functions.nulls import all_not_null
from almanac.functions.numeric import band
from almanac.operators.skew import split_by_hot_keys
from almanac.settings import estimate_in_memory_partitions

# A rating of 0 is implicit feedback (read but not scored); 1 to 10 are explicit scores.
IMPLICIT_RATING = 0
MIN_SCORE = 1
MAX_SCORE = 10

# A book is popular, and eligible for ranking, when it has strictly more ratings or readers than this.
POPULARITY_THRESHOLD = 20

# Ages are self-reported; values outside this range are treated as invalid.
MIN_AGE = 5
MAX_AGE = 100
AGE_BAND_WIDTH = 10

# Composite key identifying a reader-book pair.
RATING_KEY = ["user_id", "isbn"]

# Valid change types in the rating feed.
RATE = "rate"
WITHDRAW = "withdraw"


def age_band() -> Column:
    return band(F.col("age"), AGE_BAND_WIDTH).alias("age_band")


def plausible_age() -> Column:
    """Return the reported age if it is within the valid range, otherwise null."""
    return F.when(F.col("age").between(MIN_AGE, MAX_AGE), F.col("age"))


def is_explicit_rating() -> Column:
    return F.col("book_rating").between(MIN_SCORE, MAX_SCORE)


def is_valid_event() -> Column:
    """Check that a feed event has a non-null user ID and ISBN and a valid change type."""
    return all_not_null(*RATING_KEY, "change_type") & F.col("change_type").isin(
        RATE, WITHDRAW
    )


def compute_rating_stats(ratings: DataFrame, *keys: str) -> DataFrame:
    """Compute the count and mean of non-null ratings per key, including zeros and out-of-range values."""
    return ratings.groupBy(*keys).agg(
        F.count("book_rating").alias("num_ratings"),
        F.avg("book_rating").alias("average_book_rating"),
    )


def compute_rating_totals(ratings: DataFrame, *keys: str) -> DataFrame:
    """Compute the count and sum of non-null ratings per key, for ``pooled_stats_exprs`` to roll up after a join."""
    return ratings.groupBy(*keys).agg(
        F.count("book_rating").alias("n_ratings"),
        F.sum("book_rating").alias("rating_sum"),
    )


def pooled_stats_exprs() -> list[Column]:
    """Return aggregate expressions that roll up ``compute_rating_totals`` into the ``compute_rating_stats`` columns."""
    count = F.sum("n_ratings")
    return [
        count.alias("num_ratings"),
        F.try_divide(F.sum("rating_sum"), count).alias("average_book_rating"),
    ]


def deduplicate_titles(books: DataFrame) -> DataFrame:
    """Keep the first title per ISBN in code point order, to prevent join fan-out."""
    return books.groupBy("isbn").agg(F.min("book_title").alias("book_title"))


def with_title(report: DataFrame, books: DataFrame) -> DataFrame:
    """Left join deduplicated titles onto ``report``, which should have only a few rows per ISBN."""
    return report.join(deduplicate_titles(books), "isbn", "left")


def aggregate_clustered_by_book(
    ratings: DataFrame,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    *,
    like: DataFrame | None = None
) -> DataFrame:
    """Apply ``aggregate_fn``, which must group by reader and book, and return the result clustered by ISBN.

    Clustering roughly halves storage and shuffle size. Duplicate pairs are rare, so only hot keys are aggregated
    before the shuffle. ``like`` is a cheaper DataFrame to count and sample in place of ``ratings``.
    """
    sort_columns, (non_hot_ratings, hot_ratings, _) = [
        "isbn",
        "user_id",
    ], split_by_hot_keys(ratings, RATING_KEY, like=like)
    n_partitions = estimate_in_memory_partitions(
        ratings.sparkSession, (ratings if like is None else like).count()
    )
    aggregated = aggregate_fn(
        non_hot_ratings.repartitionByRange(n_partitions, *sort_columns)
    ).sortWithinPartitions(*sort_columns)
    return (
        aggregated
        if hot_ratings is None
        else aggregated.unionByName(aggregate_fn(hot_ratings))
    )


def reading_links(ratings: DataFrame) -> DataFrame:
    """Return the distinct non-null reader-book pairs, regardless of rating value."""
    return ratings.filter(all_not_null(*RATING_KEY)).select(*RATING_KEY).distinct()


def scored_links(ratings: DataFrame) -> DataFrame:
    """Return ``reading_links`` with each pair's highest explicit rating as ``score``, or null if it has none."""
    score = F.max(F.when(is_explicit_rating(), F.col("book_rating")))
    return (
        ratings.filter(all_not_null(*RATING_KEY))
        .groupBy(*RATING_KEY)
        .agg(score.alias("score"))
    )


def get_reader_scores(ratings: DataFrame) -> DataFrame:
    """Return the ``scored_links`` rows with a non-null score."""
    return scored_links(ratings.filter(is_explicit_rating()))
