"""Per-reader ratings as nested arrays, sorted by ISBN and then rating. Duplicates and nulls are preserved."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.arrays import array_mean
from almanac.functions.nulls import all_not_null
from almanac.operators.nested import gather, gather_pages
from almanac.sources.tables import read_ratings, read_readers

_SHELF_FIELDS = ["isbn", "book_rating"]


def reader_shelves(spark: SparkSession, source: str) -> DataFrame:
    """Return a ``shelf`` array of ratings and their mean for each user in the ratings or readers table.

    A shelf is a single array value, limited to about 40 million ratings. ``reader_shelf_pages`` has no such limit.
    """
    shelves = gather(
        read_ratings(spark, source).filter(all_not_null("user_id")),
        ["user_id"],
        _SHELF_FIELDS,
        "shelf",
    )
    all_readers = read_readers(spark, source).join(shelves, "user_id", "full")
    return all_readers.select(
        "user_id",
        "age",
        F.coalesce("shelf", F.array()).alias("shelf"),
        array_mean(F.col("shelf.book_rating")).alias("mean_rating"),
    )


def reader_shelf_pages(
    spark: SparkSession, source: str, *, page_size: int = 50
) -> DataFrame:
    """Paginate each reader's ratings to keep row size bounded regardless of rating count."""
    ratings = read_ratings(spark, source).filter(all_not_null("user_id"))
    return gather_pages(ratings, ["user_id"], _SHELF_FIELDS, "shelf", page_size)
