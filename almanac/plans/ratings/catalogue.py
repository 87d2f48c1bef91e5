"""Jobs that read only the book catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.text import replace_literal
from almanac.operators.ordering import first_rows
from almanac.sources.tables import read_books


def books_preview(spark: SparkSession, source: str, *, k: int = 20) -> DataFrame:
    """Return the first ``k`` books ordered by all columns, so the result is independent of storage layout."""
    return first_rows(read_books(spark, source), k)


def title_literal_replace(
    spark: SparkSession, source: str, *, search: str = "a", replacement: str = "L"
) -> DataFrame:
    """Replace all occurrences of a literal, case-sensitive substring in each title."""
    replaced = replace_literal(F.col("book_title"), search, replacement)
    return read_books(spark, source).select(
        "isbn", "book_title", replaced.alias("title_replaced")
    )
