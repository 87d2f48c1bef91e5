"""Book rankings by average rating and rating count.

Ratings are aggregated to one row per book before any join or sort, so heavily rated books do not skew
downstream stages.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.nulls import all_not_null
from almanac.functions.text import fold
from almanac.operators.joins import skew_join
from almanac.operators.ordering import (
    sort_and_rank,
    top_k_per_group,
    with_running_total,
)
from almanac.plans.ratings.views import (
    POPULARITY_THRESHOLD,
    age_band,
    pooled_stats_exprs,
    compute_rating_stats,
    compute_rating_totals,
    with_title,
)
from almanac.sources.sharing import shared_result
from almanac.sources.tables import read_books, read_ratings, read_readers

_AVG_RATING_COLUMN = "average_book_rating"
_BOOK_COLUMNS = ["isbn", "book_title", "num_ratings", _AVG_RATING_COLUMN]


def best_rated_books(
    spark: SparkSession, source: str, *, ratings_above: int = POPULARITY_THRESHOLD
) -> DataFrame:
    """Rank books with more than ``ratings_above`` ratings by average rating, descending.

    Results match ``ratings_enriched`` grouped by ISBN and title: a book missing from the catalogue has a null
    title, and a title listed twice has double the rating count. Tied books get the same rank.
    """
    return sort_and_rank(
        _get_book_stats_with_titles(spark, source, ratings_above), _AVG_RATING_COLUMN
    )


def worst_rated_books(
    spark: SparkSession, source: str, *, ratings_above: int = POPULARITY_THRESHOLD
) -> DataFrame:
    """Rank the same books as ``best_rated_books`` by average rating, ascending."""
    return sort_and_rank(
        _get_book_stats_with_titles(spark, source, ratings_above),
        _AVG_RATING_COLUMN,
        descending=False,
    )


@shared_result
def _get_book_stats_with_titles(
    spark: SparkSession, source: str, ratings_above: int
) -> DataFrame:
    listing_counts = (
        read_books(spark, source)
        .groupBy("isbn", "book_title")
        .agg(F.count("*").alias("times_listed"))
    )
    return (
        skew_join(
            compute_rating_stats(read_ratings(spark, source), "isbn"),
            listing_counts,
            "isbn",
            "left",
            hot="right",
        )
        .withColumn(
            "num_ratings", F.col("num_ratings") * F.coalesce("times_listed", F.lit(1))
        )
        .filter(F.col("num_ratings") > ratings_above)
        .select(*_BOOK_COLUMNS)
    )


def top_and_bottom_books(
    spark: SparkSession,
    source: str,
    *,
    k: int = 10,
    ratings_above: int = POPULARITY_THRESHOLD
) -> DataFrame:
    """Return the top ``k`` and bottom ``k`` popular books by average rating, breaking ties by ascending ISBN."""
    stats = compute_rating_stats(
        read_ratings(spark, source).filter(all_not_null("isbn")), "isbn"
    )
    popular_books = stats.filter(F.col("num_ratings") > ratings_above)
    candidates = popular_books.withColumn("side", F.explode(F.lit(["best", "worst"])))
    sort_key = F.when(F.col("side") == "best", -F.col(_AVG_RATING_COLUMN)).otherwise(
        F.col(_AVG_RATING_COLUMN)
    )
    ranked_books = top_k_per_group(candidates, ["side"], [sort_key, "isbn"], k)
    return with_title(ranked_books, read_books(spark, source)).select(
        "side", "place", *_BOOK_COLUMNS
    )


def best_books_per_age_band(
    spark: SparkSession,
    source: str,
    *,
    k: int = 10,
    ratings_above: int = POPULARITY_THRESHOLD
) -> DataFrame:
    """Return the ``k`` highest-rated books per ten-year age band, applying ``ratings_above`` within each band."""
    age_bands = (
        read_readers(spark, source)
        .filter(all_not_null("age"))
        .select("user_id", age_band())
    )
    ratings = skew_join(
        read_ratings(spark, source).filter(all_not_null("isbn", "book_rating")),
        age_bands,
        "user_id",
    )
    stats = compute_rating_stats(ratings, "age_band", "isbn").filter(
        F.col("num_ratings") > ratings_above
    )
    top_books = top_k_per_group(
        stats, ["age_band"], [F.desc(_AVG_RATING_COLUMN), "isbn"], k
    )
    return with_title(top_books, read_books(spark, source)).select(
        "age_band", "place", *_BOOK_COLUMNS
    )


def best_works_across_editions(
    spark: SparkSession, source: str, *, ratings_above: int = POPULARITY_THRESHOLD
) -> DataFrame:
    """Rank works by average rating, grouping editions by title and author after normalizing case and whitespace."""
    work_key = ["work_title", "work_author"]
    books = read_books(spark, source).filter(all_not_null("isbn"))
    editions = books.select(
        fold(F.col("book_title")), fold(F.col("book_author")), "isbn"
    ).toDF(*work_key, "isbn")
    stats = (
        skew_join(
            editions.distinct(),
            compute_rating_totals(read_ratings(spark, source), "isbn"),
            "isbn",
            "left",
            like=books,
        )
        .groupBy(*work_key)
        .agg(F.count("*").alias("n_editions"), *pooled_stats_exprs())
        .filter(all_not_null(*work_key) & (F.col("num_ratings") > ratings_above))
    )
    return sort_and_rank(stats, _AVG_RATING_COLUMN)


def rating_concentration(spark: SparkSession, source: str) -> DataFrame:
    """Compute the cumulative count and share of ratings, with books ordered by descending rating count."""
    ratings = read_ratings(spark, source).filter(all_not_null("isbn", "book_rating"))
    counts = ratings.groupBy("isbn").agg(F.count("*").alias("num_ratings"))
    return with_running_total(
        counts,
        [F.desc("num_ratings"), "isbn"],
        "num_ratings",
        position="place",
        total="running_ratings",
        share="running_share",
    )
