"""Enrichment of ratings with the book and reader dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.operators.joins import Dimension, enrich, enrich_keeping_key
from almanac.plans.ratings.views import age_band
from almanac.sinks.folders import VersionedTable
from almanac.sources.scratch import resolve_work_folder
from almanac.sources.tables import read_books, read_ratings, read_readers


def ratings_enriched(spark: SparkSession, source: str) -> DataFrame:
    """Left join the book's title and the reader's location and age onto each rating.

    Rows are not deduplicated, so an ISBN that appears twice in the catalogue yields two rows per rating.
    """
    enriched = enrich(
        read_ratings(spark, source),
        Dimension(
            read_readers(spark, source).select("user_id", "user_location", "age"),
            "user_id",
            unique=True,
        ),
        Dimension(read_books(spark, source).select("isbn", "book_title"), "isbn"),
    )
    return enriched.select(
        "isbn", "user_id", "book_rating", "book_title", "user_location", "age"
    )


def ratings_reader_match(spark: SparkSession, source: str) -> DataFrame:
    """Join ratings to accounts, keeping both join keys to distinguish an unmatched reader from a null age."""
    accounts = Dimension(
        read_readers(spark, source).select("user_id", "age"), "user_id", unique=True
    )
    return enrich_keeping_key(read_ratings(spark, source), accounts, "matched_user_id")


def enriched_ratings_publish(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Publish ``enriched_ratings`` partitioned by age band, and return per-band statistics of the written data.

    Each run replaces the whole table, unless nothing has changed. The current version is stored at
    ``VersionedTable(spark, output, "enriched_ratings").path()``.
    """
    table = VersionedTable(
        spark, resolve_work_folder(spark, output, "enriched"), "enriched_ratings"
    )
    # Rebalance so each small band is written as one file while the skewed null band is split across tasks.
    banded = (
        ratings_enriched(spark, source)
        .select("*", age_band())
        .hint("rebalance", "age_band")
    )
    published = table.publish(banded, partition_by=["age_band"])
    return published.groupBy("age_band").agg(
        F.count("*").alias("n_rows"),
        F.count("book_title").alias("n_titled"),
        F.count_distinct("user_id").alias("n_readers"),
        F.coalesce(F.sum("book_rating"), F.lit(0)).alias("rating_sum"),
    )
