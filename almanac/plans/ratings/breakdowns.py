"""Rating and reader aggregates by rating value, age, country and publisher."""

from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.functions.nulls import all_not_null
from almanac.functions.numeric import band
from almanac.functions.text import location_country
from almanac.operators.joins import fits_broadcast, skew_join, materialize_unless_small
from almanac.operators.ordering import top_k_per_group
from almanac.operators.profile import histogram
from almanac.operators.skew import split_by_hot_keys
from almanac.plans.ratings.views import (
    AGE_BAND_WIDTH,
    pooled_stats_exprs,
    compute_rating_totals,
)
from almanac.settings import estimate_in_memory_partitions
from almanac.sources.tables import read_books, read_ratings, read_readers


def rating_histogram(spark: SparkSession, source: str) -> DataFrame:
    """Count ratings by value, reproducing the join fan-out that duplicate ISBNs cause in ``ratings_enriched``."""
    ratings = read_ratings(spark, source)
    isbn_counts = (
        read_books(spark, source)
        .groupBy("isbn")
        .agg(F.count("*").alias("times_listed"))
    )
    duplicate_isbns = materialize_unless_small(
        isbn_counts.filter(F.col("times_listed") > 1)
    )
    if fits_broadcast(duplicate_isbns):
        joined = ratings.withColumn("n_rows", F.lit(1)).join(
            F.broadcast(duplicate_isbns), "isbn", "left"
        )
    else:
        # Pre-aggregating by book adds a shuffle, which is only worthwhile if it reduces the join's shuffle.
        rating_counts = ratings.groupBy("isbn", "book_rating").agg(
            F.count("*").alias("n_rows")
        )
        joined = rating_counts.join(duplicate_isbns, "isbn", "left")
    weight = F.col("n_rows") * F.coalesce("times_listed", F.lit(1))
    return histogram(
        joined, "book_rating", name="book_rating", count="n_ratings", weight=weight
    )


def reader_age_histogram(
    spark: SparkSession, source: str, *, width: int = AGE_BAND_WIDTH
) -> DataFrame:
    """Count distinct readers with ratings by age band; unknown ages fall in the null band."""
    raters = (
        read_ratings(spark, source)
        .filter(all_not_null("user_id"))
        .select("user_id")
        .distinct()
    )
    with_ages = raters.join(read_readers(spark, source), "user_id", "left")
    return histogram(with_ages, "age", name="age_band", count="n_readers", width=width)


def account_age_histogram(
    spark: SparkSession, source: str, *, width: int = AGE_BAND_WIDTH
) -> DataFrame:
    """Count all accounts by age band, including those without ratings, and report the share with ratings."""
    raters = (
        read_ratings(spark, source)
        .select("user_id", F.lit(True).alias("has_rated"))
        .distinct()
    )
    return (
        read_readers(spark, source)
        .join(raters, "user_id", "left")
        .groupBy(band(F.col("age"), width).alias("age_band"))
        .agg(F.count("*").alias("n_accounts"), F.count("has_rated").alias("n_active"))
        .withColumn("active_share", F.col("n_active") / F.col("n_accounts"))
    )


def ratings_by_reader_country(spark: SparkSession, source: str) -> DataFrame:
    """Compute reader count, rating count and mean rating per country, parsed from the reader's location."""
    return (
        compute_rating_totals(read_ratings(spark, source), "user_id")
        .join(read_readers(spark, source), "user_id", "left")
        .groupBy(location_country(F.col("user_location")).alias("reader_country"))
        .agg(F.count("user_id").alias("n_readers"), *pooled_stats_exprs())
    )


def publisher_author_totals(spark: SparkSession, source: str) -> DataFrame:
    """Roll up ratings and distinct readers by publisher and author, with subtotals and a grand total.

    ``grain`` identifies the rollup level. A duplicate ISBN is attributed only to its first publisher and author
    in sort order, so rating counts sum to the same total at every level.
    """
    rollup_cols = ["publisher", "book_author"]
    books = read_books(spark, source).select("isbn", *rollup_cols)
    deduped_books = top_k_per_group(
        books, ["isbn"], [F.asc_nulls_last(name) for name in rollup_cols], 1
    ).drop("place")
    ratings = read_ratings(spark, source).filter(all_not_null("book_rating"))
    non_hot_rows, hot_rows, _ = split_by_hot_keys(
        skew_join(ratings, deduped_books, "isbn", by_hash=True),
        ["user_id"],
        like=ratings,
    )
    rollup_level = F.grouping("publisher") + F.grouping("book_author")

    def compute_rollup(df: DataFrame, n_readers: Column) -> DataFrame:
        return df.rollup(*rollup_cols).agg(
            F.lit(["author", "publisher", "all"])[rollup_level].alias("grain"),
            F.count("*").alias("n_ratings"),
            F.sum("book_rating").alias("rating_sum"),
            n_readers.alias("n_readers"),
        )

    # Sort each reader's ratings and count only the first row per group, so tasks need no in-memory set of ids.
    # Use count_distinct only for hot keys: the few readers with too many ratings for a single task.
    prev_group = F.lag(F.struct(*rollup_cols)).over(
        Window.partitionBy("user_id").orderBy(*rollup_cols)
    )
    by_reader = non_hot_rows.repartition(
        estimate_in_memory_partitions(spark, ratings.count()), "user_id"
    ).withColumn("before", prev_group)
    boundary_flags = [
        F.isnull("before"),
        *[~F.col("before")[name].eqNullSafe(F.col(name)) for name in rollup_cols],
    ]
    reader_counts = [
        F.count_if(all_not_null("user_id") & is_first)
        for is_first in accumulate(boundary_flags, or_)
    ]
    partial_totals = compute_rollup(
        by_reader, F.array(*reversed(reader_counts))[rollup_level]
    )
    if hot_rows is not None:
        partial_totals = partial_totals.unionByName(
            compute_rollup(hot_rows, F.count_distinct("user_id"))
        )
    return (
        partial_totals.groupBy("grain", *rollup_cols)
        .agg(F.sum("n_readers").alias("n_readers"), *pooled_stats_exprs())
        .select(
            "grain", *rollup_cols, "num_ratings", "n_readers", "average_book_rating"
        )
    )
