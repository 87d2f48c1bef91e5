"""Rating history with validity intervals (SCD Type 2)."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from almanac.operators.joins import skew_join
from almanac.operators.series import with_bounded_window
from almanac.plans.ratings.views import RATING_KEY, RATE, is_valid_event
from almanac.sources.scratch import materialize, resolve_work_folder
from almanac.streaming.inputs import stream_table
from almanac.streaming.job import UpsertJob


class RatingHistory(UpsertJob):
    """Stores each event with a validity interval that is closed by the next event for the same reader and book.

    Withdrawals are stored too, because a late rating may need to be inserted before one. A batch recomputes each
    key's history from its earliest new event onward, and writes only new rows and rows whose successor changed.
    """

    schema = (
        "event_id bigint, user_id bigint, isbn string, book_rating int, valid_from timestamp, "
        "valid_to timestamp, ended_by string, change_type string"
    )
    key = (*RATING_KEY, "event_id")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.filter(is_valid_event())
            .drop("received_at")
            .withColumnRenamed("rated_at", "valid_from")
        )

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        interval_end = F.struct("valid_to", "ended_by")
        earliest_times_df = batch_df.groupBy(*RATING_KEY).agg(
            F.min("valid_from").alias("since")
        )
        may_change = F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("since"))
        affected_df = skew_join(
            self.table.read_for(batch_df), earliest_times_df, RATING_KEY
        ).filter(may_change)
        events_df = (
            affected_df.withColumn("stored_ending", interval_end)
            .unionByName(batch_df, allowMissingColumns=True)
            .groupBy(*batch_df.columns)
            .agg(F.max("stored_ending").alias("stored_ending"))
        )

        def build_end_columns(window: WindowSpec) -> dict[str, Column]:
            return {
                "valid_to": F.lead("valid_from").over(window),
                "ended_by": F.lead("change_type").over(window),
            }

        intervals_df = with_bounded_window(
            materialize(events_df),
            RATING_KEY,
            ["valid_from", "event_id"],
            build_end_columns,
            after=1,
        )
        return intervals_df.filter(~interval_end.eqNullSafe(F.col("stored_ending")))

    def result(self) -> DataFrame:
        return (
            self.table.read().filter(F.col("change_type") == RATE).drop("change_type")
        )


def stream_rating_history(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Maintain the validity interval of each rating, correcting it as late updates and withdrawals arrive."""
    output = resolve_work_folder(spark, output, "rating-history")
    return RatingHistory(spark, output).catch_up(
        stream_table(spark, source, "rating_feed", output)
    )
