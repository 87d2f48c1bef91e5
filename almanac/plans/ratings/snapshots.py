"""Daily snapshots of per-book rating statistics, built from the rating feed."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.functions.dates import utc_date
from almanac.functions.nulls import all_not_null
from almanac.operators.joins import skew_join
from almanac.plans.ratings.views import RATING_KEY, RATE, is_valid_event
from almanac.sinks.revisions import DailyTable, Revision
from almanac.sources.scratch import resolve_work_folder
from almanac.sources.tables import read_feed

_SNAPSHOT_SCHEMA = "load_day date, isbn string, num_ratings bigint, rating_sum bigint, average_book_rating double"
_LATEST_EVENT_SCHEMA = "load_day date, user_id bigint, isbn string, event struct<rated_at: timestamp, event_id: bigint, rating: bigint>"
_TOTAL_COLUMNS = ("num_ratings", "rating_sum")


class BookStats:
    """Maintains two tables in ``folder``: daily ``snapshots`` and the latest event per reader, book and day.

    New days are computed incrementally from these tables, without rereading older feed rows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.snapshots = DailyTable(
            spark, f"{folder}/book_stats", _SNAPSHOT_SCHEMA, "load_day"
        )
        self._latest_events = DailyTable(
            spark, f"{folder}/latest_events", _LATEST_EVENT_SCHEMA, "load_day"
        )

    def refresh(self, events: DataFrame) -> None:
        """Recompute all days from the first missing or stale one, given the valid ``events``."""
        stored_revisions = self.snapshots.current()
        fingerprints = _compute_daily_fingerprints(events)
        if (
            start_date := _find_first_stale_day(stored_revisions, fingerprints)
        ) is None:
            return
        if days_without_events := [
            str(day)
            for day in stored_revisions
            if day >= start_date and day not in fingerprints
        ]:
            raise ValueError(
                f"The days from {start_date} on must be redone, but no event of {', '.join(days_without_events)} was read."
            )

        # Snapshots are written last and mark a day as committed, so the events table has the highest revision number.
        revision_number = 1 + max(
            (revision.number for revision in self._latest_events.current().values()),
            default=0,
        )
        revisions = {
            day: Revision(revision_number, fingerprint)
            for day, fingerprint in fingerprints.items()
        }
        self._latest_events.write(
            _get_latest_events_per_day(
                filter_received_between(events, start_date, None)
            ),
            revisions,
        )
        self.snapshots.write(
            _build_cumulative_snapshots(self._changes_since(start_date)).filter(
                F.col("load_day") >= start_date
            ),
            revisions,
        )

    def _changes_since(self, start_date: date) -> DataFrame:
        """Return the deltas from ``start_date`` onward, plus each book's latest prior snapshot as a baseline."""
        event_history = self._latest_events.read()
        is_recent = F.col("load_day") >= start_date
        if min(self._latest_events.current()) < start_date:
            event_history = skew_join(
                event_history,
                event_history.filter(is_recent).select(*RATING_KEY).distinct(),
                RATING_KEY,
                "left_semi",
            )
        latest_snapshot_exprs = [
            F.max_by(name, "load_day").alias(name)
            for name in ("load_day", *_TOTAL_COLUMNS)
        ]
        baseline = (
            self.snapshots.read(before=start_date)
            .groupBy("isbn")
            .agg(*latest_snapshot_exprs)
        )
        return (
            _compute_daily_deltas(event_history).filter(is_recent).unionByName(baseline)
        )


def book_stats_daily_refresh(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    since: str | date | None = None,
    through: str | date | None = None,
) -> DataFrame:
    """Write a snapshot of each book's rating count and mean for every day on which it has feed events.

    A snapshot reflects the events received by the end of its day. A rerun with the same ``output`` compares each
    day's event IDs with the stored fingerprint and recomputes from the first missing or changed day. This repairs
    incomplete, backfilled or partially written days and leaves the files of earlier days untouched.
    ``since`` and ``through`` limit the date range read from the feed.
    """
    stats = BookStats(spark, resolve_work_folder(spark, output, "book-stats"))
    stats.refresh(
        filter_received_between(
            read_feed(spark, source).filter(is_valid_event()), since, through
        )
    )
    return stats.snapshots.read().drop("rating_sum")


def filter_received_between(
    events: DataFrame, start_date: str | date | None, end_date: str | date | None
) -> DataFrame:
    """Filter events to an inclusive UTC date range, using timestamp bounds to allow predicate pushdown."""

    def start_of_day(day: str | date) -> datetime:
        return datetime.combine(date.fromisoformat(str(day)), time(), UTC)

    if start_date is not None:
        events = events.filter(F.col("received_at") >= start_of_day(start_date))
    if end_date is not None:
        events = events.filter(
            F.col("received_at") < start_of_day(end_date) + timedelta(days=1)
        )
    return events


def _load_day() -> Column:
    return utc_date(F.col("received_at")).alias("load_day")


def _compute_daily_fingerprints(events: DataFrame) -> dict[date, str]:
    """Return a hash of each day's distinct event IDs."""
    events_by_day = (
        events.select(_load_day(), "event_id").distinct().groupBy("load_day")
    )
    return dict(
        events_by_day.agg(
            F.hex(F.xxhash64(F.count("*"), F.bit_xor(F.xxhash64("event_id"))))
        ).collect()
    )


def _find_first_stale_day(
    stored_revisions: dict[date, Revision], fingerprints: dict[date, str]
) -> date | None:
    """Return the first day that is missing, has a changed fingerprint, or has a lower revision than an earlier day."""
    max_revision_number = 0
    for day in sorted(stored_revisions.keys() | fingerprints.keys()):
        if day not in stored_revisions:
            return day
        revision_number, fingerprint = stored_revisions[day]
        if revision_number < max_revision_number or fingerprint != fingerprints.get(
            day, fingerprint
        ):
            return day
        max_revision_number = revision_number
    return None


def _get_latest_events_per_day(events: DataFrame) -> DataFrame:
    rating = F.when(F.col("change_type") == RATE, F.col("book_rating").cast("long"))
    latest_event = F.max(F.struct("rated_at", "event_id", rating.alias("rating")))
    return events.groupBy(*RATING_KEY, _load_day()).agg(latest_event.alias("event"))


def _compute_daily_deltas(latest_events: DataFrame) -> DataFrame:
    """Compute the daily change in ``num_ratings`` and ``rating_sum`` for each reader-book pair."""
    # Each pair has at most one row per day, so window partition size is bounded by the number of days.
    window = Window.partitionBy(*RATING_KEY).orderBy("load_day")

    def compute_delta(column: Column) -> Column:
        return column - F.lag(column, default=0).over(window)

    return latest_events.withColumn(
        "standing", F.max("event").over(window)["rating"]
    ).select(
        "load_day",
        "isbn",
        compute_delta(all_not_null("standing").cast("long")).alias("num_ratings"),
        compute_delta(F.zeroifnull("standing")).alias("rating_sum"),
    )


def _build_cumulative_snapshots(deltas: DataFrame) -> DataFrame:
    daily_deltas = deltas.groupBy("load_day", "isbn").agg(
        *[F.sum(name).alias(name) for name in _TOTAL_COLUMNS]
    )
    window = Window.partitionBy("isbn").orderBy("load_day")
    snapshots = daily_deltas.withColumns(
        {name: F.sum(name).over(window) for name in _TOTAL_COLUMNS}
    )
    return snapshots.withColumn(
        "average_book_rating", F.try_divide("rating_sum", "num_ratings")
    )
