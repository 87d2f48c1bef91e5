"""Sessionize reader events by inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.nulls import all_not_null
from almanac.operators.joins import skew_join
from almanac.operators.profile import scalar
from almanac.operators.series import with_session_start
from almanac.sinks.upserts import DELETED, UpsertTable
from almanac.sources.scratch import materialize, resolve_work_folder
from almanac.streaming.inputs import stream_table
from almanac.streaming.job import UpsertJob

_LOGGED_EVENT_SCHEMA = (
    "event_id bigint, user_id bigint, isbn string, rated_at timestamp"
)


class ReaderSessions(UpsertJob):
    """Maintain each reader's sessions, recomputing from the earliest one that a new event can affect.

    Without a watermark, Spark's built-in session window would have to emit every session in every batch, and
    it processes all of a reader's events in one task. This job logs the events instead and recomputes only
    the affected part of each reader's history. A late event may extend a session or merge two.
    """

    schema = "user_id bigint, first_at timestamp, last_at timestamp, n_events bigint, n_books bigint"
    key = ("user_id", "first_at")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_pause: timedelta = timedelta(minutes=30),
    ):
        super().__init__(spark, folder)
        self._log = UpsertTable(
            spark,
            f"{folder}/events",
            _LOGGED_EVENT_SCHEMA,
            ("user_id", "rated_at", "event_id"),
        )
        self._max_pause = max_pause

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(all_not_null("user_id")).select(
            "event_id", "user_id", "isbn", "rated_at"
        )

    def changes(self, batch: DataFrame, batch_id: int) -> DataFrame:
        self._log.apply(batch_id, batch.distinct())
        rated_at = F.col("rated_at")
        since = F.col("since")
        batch_starts_df = batch.groupBy("user_id").agg(F.min("rated_at").alias("since"))
        is_affected = F.col("last_at") + self._max_pause >= since
        existing_df = skew_join(self.table.read_for(batch), batch_starts_df, "user_id")
        affected_keys_df = materialize(
            existing_df.filter(is_affected).select(*self.key)
        )

        lower_bounds_df = (
            batch_starts_df.union(affected_keys_df)
            .groupBy("user_id")
            .agg(F.min("since").alias("since"))
        )
        earliest_micros = scalar(lower_bounds_df.agg(F.unix_micros(F.min("since"))))
        # The global lower bound is pushed down to the scan so it can skip older event log files.
        log_df = self._log.read_for(batch).filter(
            rated_at >= F.timestamp_micros(F.lit(earliest_micros).cast("long"))
        )
        events_df = materialize(
            skew_join(log_df, lower_bounds_df, "user_id")
            .filter(rated_at >= since)
            .drop("since")
        )
        sessions_df = (
            with_session_start(
                events_df,
                ["user_id"],
                "rated_at",
                max_pause=self._max_pause,
                name="first_at",
            )
            .groupBy(*self.key)
            .agg(
                F.max("rated_at").alias("last_at"),
                F.count("*").alias("n_events"),
                F.count_distinct("isbn").alias("n_books"),
            )
        )
        return sessions_df.join(affected_keys_df, list(self.key), "full").withColumn(
            DELETED, F.isnull("n_events")
        )


def stream_reader_sessions(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    max_pause_minutes: int = 30,
) -> DataFrame:
    """Sessionize each reader's event stream, ending a session at a gap longer than ``max_pause_minutes``."""
    output = resolve_work_folder(spark, output, "reader-sessions")
    job = ReaderSessions(spark, output, timedelta(minutes=max_pause_minutes))
    return job.catch_up(stream_table(spark, source, "rating_feed", output))
