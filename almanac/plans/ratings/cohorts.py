"""Weekly reader retention by cohort."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.dates import week_start_date, utc_week
from almanac.functions.nulls import all_not_null
from almanac.sources.scratch import materialize
from almanac.sources.tables import read_feed, read_ratings

_COHORT_KEYS = ["first_week", "newcomer"]


def reader_retention_cohorts(spark: SparkSession, source: str) -> DataFrame:
    """Compute weekly retention for cohorts of readers grouped by their first active week.

    New readers (those with no stored rating) form separate cohorts. Any feed event with a ``user_id`` counts as
    activity in the UTC week of its ``rated_at``, regardless of late or duplicate delivery. From its first week on,
    a cohort has a row for every week with any activity in the feed, even if its own retention is zero.
    """
    events = read_feed(spark, source).filter(all_not_null("user_id", "rated_at"))
    # Safe under skew: each set is bounded by the number of weeks, and events are partially aggregated map-side.
    reader_weeks = events.groupBy("user_id").agg(
        F.collect_set(utc_week(F.col("rated_at"))).alias("weeks")
    )
    existing_raters = (
        read_ratings(spark, source)
        .select("user_id")
        .distinct()
        .withColumn("has_rated", F.lit(True))
    )
    weekly_activity = reader_weeks.join(existing_raters, "user_id", "left").select(
        F.array_min("weeks").alias("first_week"),
        F.isnull("has_rated").alias("newcomer"),
        F.explode("weeks").alias("week"),
    )
    active_counts = materialize(
        weekly_activity.groupBy(*_COHORT_KEYS, "week").agg(
            F.count("*").alias("n_active")
        )
    )

    active_weeks = F.lit(active_counts.agg(F.collect_set("week")).first()[0]).cast(
        "array<int>"
    )
    cohorts = active_counts.filter("week = first_week").select(
        *_COHORT_KEYS, F.col("n_active").alias("cohort_size")
    )
    cohort_grid = cohorts.withColumn("week", F.explode(active_weeks)).filter(
        "week >= first_week"
    )
    n_active = F.zeroifnull("n_active")
    return cohort_grid.join(active_counts, [*_COHORT_KEYS, "week"], "left").select(
        week_start_date(F.col("first_week")).alias("cohort_week"),
        "newcomer",
        (F.col("week") - F.col("first_week")).alias("weeks_since"),
        "cohort_size",
        n_active.alias("n_active"),
        (n_active / F.col("cohort_size")).alias("retention"),
    )
