"""Reader functions for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from almanac.sources.catalog import read_table


def read_panel(spark: SparkSession, source: str) -> DataFrame:
    """Read country-year observations. All columns are nullable, and ``(country, year)`` may have duplicates."""
    return read_table(spark, source, "country_stats")


def read_revisions(spark: SparkSession, source: str) -> DataFrame:
    """Read published corrections to the panel, one per row. A null metric means that the value is unchanged."""
    return read_table(spark, source, "country_revisions")


def read_prizes(spark: SparkSession, source: str) -> DataFrame:
    """Read prizes, one per row with an array of laureates. Arrays, elements and fields are all nullable."""
    return read_table(spark, source, "prizes")


def read_ratings(spark: SparkSession, source: str) -> DataFrame:
    """Read book ratings, one per row. ``user_id`` and ``isbn`` may be null or unmatched, and rows may be duplicated."""
    return read_table(spark, source, "book_ratings")


def read_books(spark: SparkSession, source: str) -> DataFrame:
    """Read the book catalog, where each row describes an edition. ``isbn`` may have duplicates."""
    return read_table(spark, source, "books")


def read_readers(spark: SparkSession, source: str) -> DataFrame:
    """Read reader accounts, one per row. ``user_id`` is unique and never null."""
    return read_table(spark, source, "book_users")


def read_feed(spark: SparkSession, source: str) -> DataFrame:
    """Read rating events, one row per delivery. Rows with the same ``event_id`` are duplicates."""
    return read_table(spark, source, "rating_feed")
