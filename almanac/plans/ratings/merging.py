"""Incremental merge of the change feed (inserts, updates and deletes) into the stored ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.operators.ordering import top_k_per_group
from almanac.plans.ratings.views import RATING_KEY, RATE, is_valid_event
from almanac.sinks.upserts import UpsertTable
from almanac.sources.schemas import SCHEMAS
from almanac.sources.scratch import materialize, resolve_work_folder
from almanac.sources.tables import read_feed, read_ratings

_STORED_RATING_SCHEMA = f"{SCHEMAS['book_ratings']}, rated_at timestamp, event_id bigint, change_type string"


class CurrentRatings:
    """Ratings table that keeps the latest event per reader and book, by ``rated_at`` and then ``event_id``.

    Each row records the last event applied to it, and deletes are kept as tombstones. A late-arriving
    older event therefore cannot overwrite a newer one.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self._table = UpsertTable(
            spark, f"{base_path}/ratings", _STORED_RATING_SCHEMA, RATING_KEY
        )
        self.quarantine = UpsertTable(
            spark, f"{base_path}/unusable_events", SCHEMAS["rating_feed"], ["event_id"]
        )
        self._merged = UpsertTable(
            spark, f"{base_path}/merged_events", "event_id bigint", ["event_id"]
        )

    def seed(self, ratings: DataFrame) -> None:
        """Load the initial snapshot of ratings that predate the feed, unless already seeded."""
        self._table.seed(ratings.withColumn("change_type", F.lit(RATE)))

    def unmerged(self, feed: DataFrame) -> DataFrame:
        """Return feed rows whose ``event_id`` is not in any completed batch, regardless of arrival time."""
        return feed.join(self._merged.read(), "event_id", "left_anti")

    def merge(self, events: DataFrame) -> None:
        """Merge a batch of events and quarantine the invalid ones. Replayed events have no effect."""
        # Never reuse a batch id, since an interrupted batch may be retried with different events.
        batch_id = 1 + max(
            table.last_batch() or 0
            for table in (self.quarantine, self._table, self._merged)
        )
        self.quarantine.apply(batch_id, events.filter(~is_valid_event()).distinct())

        latest_events = top_k_per_group(
            events.filter(is_valid_event()),
            RATING_KEY,
            [F.desc("rated_at"), F.desc("event_id")],
            1,
        )
        event_version = F.struct("rated_at", "event_id")
        # Skip seeded ratings: they have no event version, so any valid event supersedes them.
        stored = self._table.read_for(events, with_seed=False)
        stored_versions = stored.filter(F.isnotnull("event_id")).select(
            *RATING_KEY, event_version.alias("decided_by")
        )
        is_newer = F.col("decided_by").isNull() | (event_version > F.col("decided_by"))
        self._table.apply(
            batch_id,
            latest_events.join(stored_versions, RATING_KEY, "left").filter(is_newer),
        )
        # Write the ids last, so an event is marked as merged only after it has been processed or quarantined.
        self._merged.apply(batch_id, events.select("event_id").distinct())

    def read(self) -> DataFrame:
        """Return the current ratings, excluding tombstones. Rows the feed never updated have a null ``rated_at``."""
        return (
            self._table.read()
            .filter(F.col("change_type") == RATE)
            .select(*RATING_KEY, "book_rating", "rated_at")
        )


def ratings_feed_merge(
    spark: SparkSession, source: str, *, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge the feed into the stored ratings in ``received_at`` order, and return the updated table.

    Rerunning with the same ``output`` picks up all unmerged events, whether left by an interrupted run or
    added to the feed since, even if their ``received_at`` precedes that of events already merged.
    """
    ratings = CurrentRatings(
        spark, resolve_work_folder(spark, output, "current-ratings")
    )
    ratings.seed(read_ratings(spark, source))
    unmerged = ratings.unmerged(read_feed(spark, source))
    received_at = F.col("received_at")
    # Parquet can push down the batch filter on integers, but not on timestamps in Spark's default INT96 encoding.
    pending = materialize(
        unmerged.withColumn("received_at", F.unix_micros(received_at))
    )

    quantiles = [batch_number / batches for batch_number in range(1, batches + 1)]
    boundaries, max_received_at = pending.agg(
        F.percentile_approx(received_at, quantiles), F.max(received_at)
    ).first()
    for batch_end in (
        [] if max_received_at is None else sorted({*boundaries[:-1], max_received_at})
    ):
        in_batch = received_at <= batch_end
        ratings.merge(
            pending.filter(in_batch).withColumn(
                "received_at", F.timestamp_micros(received_at)
            )
        )
        pending = pending.filter(~in_batch)
    return ratings.read()
