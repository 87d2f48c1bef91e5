"""Running counts and averages. Spark's state store holds the aggregates, and each batch upserts those that changed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.dates import days_around, utc_date
from almanac.functions.nulls import all_not_null
from almanac.operators.ordering import top_k_per_group
from almanac.plans.ratings.views import (
    RATE,
    POPULARITY_THRESHOLD,
    deduplicate_titles,
    compute_rating_stats,
)
from almanac.sources.scratch import materialize, resolve_work_folder
from almanac.sources.tables import read_books
from almanac.streaming.inputs import stream_table
from almanac.streaming.job import UpsertJob


class WellKnownBooks(UpsertJob):
    """Maintains the rating count and average rating of every book with more than ``ratings_above`` ratings."""

    output_mode = "update"
    schema = (
        "isbn string, book_title string, num_ratings bigint, average_book_rating double"
    )
    key = ("isbn",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        books: DataFrame,
        ratings_above: int = POPULARITY_THRESHOLD,
    ):
        super().__init__(spark, folder)
        self._titles = materialize(deduplicate_titles(books))
        self._ratings_above = ratings_above

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return compute_rating_stats(
            stream_df.filter(all_not_null("isbn")), "isbn"
        ).filter(F.col("num_ratings") > self._ratings_above)

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return batch_df.join(self._titles, "isbn", "left")


class DailyHistogram(UpsertJob):
    """Counts events per rating date and rating value, along with how many arrived more than an hour late."""

    output_mode = "update"
    schema = "rating_day date, book_rating int, n_events bigint, n_late bigint"
    key = ("rating_day", "book_rating")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        is_late = F.col("received_at") > F.col("rated_at") + F.expr("INTERVAL 1 HOUR")
        return (
            stream_df.filter(F.col("change_type") == RATE)
            .withColumns(
                {"rating_day": utc_date(F.col("rated_at")), "is_late": is_late}
            )
            .select("event_id", *self.key, "is_late")
            .dropDuplicates(["event_id"])
            .groupBy(*self.key)
            .agg(F.count("*").alias("n_events"), F.count_if("is_late").alias("n_late"))
        )


class TrendingBooks(UpsertJob):
    """Maintains the ``k`` most rated books per sliding window of ``days`` days, with one starting on each UTC date."""

    output_mode = "update"
    schema = "period_start date, place int, isbn string, n_events bigint"
    key = ("period_start", "place")

    def __init__(self, spark: SparkSession, folder: str, k: int = 10, days: int = 7):
        super().__init__(spark, folder)
        self._k = k
        self._days = days

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.filter((F.col("change_type") == RATE) & all_not_null("isbn"))
            .select("event_id", "isbn", utc_date(F.col("rated_at")).alias("day"))
            .dropDuplicates(["event_id"])
            .withColumn(
                "period_start",
                F.explode(days_around(F.col("day"), before=self._days - 1)),
            )
            .groupBy("period_start", "isbn")
            .agg(F.count("*").alias("n_events"))
        )

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        # Counts never decrease, so a window's new top k must come from its previous top k or the batch's top k.
        candidates_df = self._leaders(batch_df).unionByName(self.table.read())
        return self._leaders(
            candidates_df.groupBy("period_start", "isbn").agg(
                F.max("n_events").alias("n_events")
            )
        )

    def _leaders(self, counts_df: DataFrame) -> DataFrame:
        return top_k_per_group(
            counts_df, ["period_start"], [F.desc("n_events"), "isbn"], self._k
        )


def stream_best_rated_books(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    ratings_above: int = POPULARITY_THRESHOLD
) -> DataFrame:
    """Incrementally update the average rating of books with more than ``ratings_above`` ratings."""
    output = resolve_work_folder(spark, output, "well-known-books")
    job = WellKnownBooks(spark, output, read_books(spark, source), ratings_above)
    return job.catch_up(stream_table(spark, source, "book_ratings", output))


def stream_daily_rating_histogram(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Maintain a daily histogram of rating values, updating earlier days when late events arrive."""
    output = resolve_work_folder(spark, output, "daily-histogram")
    return DailyHistogram(spark, output).catch_up(
        stream_table(spark, source, "rating_feed", output)
    )


def stream_trending_books(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    k: int = 10,
    days: int = 7
) -> DataFrame:
    """Track the ``k`` most rated books in each sliding window. Withdrawals do not decrement the counts."""
    output = resolve_work_folder(spark, output, "trending-books")
    return TrendingBooks(spark, output, k, days).catch_up(
        stream_table(spark, source, "rating_feed", output)
    )
