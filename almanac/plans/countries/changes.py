"""Changes in life expectancy between observations."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from almanac.operators.ordering import sort_and_rank, top_k_per_group
from almanac.operators.series import (
    with_lag_difference,
    with_bounded_window,
    with_prior_period,
)
from almanac.plans.countries.panel import YEAR_STEP, deduplicate_life_expectancies
from almanac.sources.tables import read_panel


def life_expectancy_gains(spark: SparkSession, source: str) -> DataFrame:
    """Rank every change in life expectancy since the country's previous observation, largest increase first.

    Observations are ordered by year and then by value, nulls first, regardless of gaps between years.
    """
    observations = read_panel(spark, source).select("country", "year", "life_exp")
    changes = with_lag_difference(
        observations, ["country"], ["year", "life_exp"], "life_exp", "life_exp_diff"
    )
    return sort_and_rank(changes.drop("life_exp"), "life_exp_diff")


def life_expectancy_steps(spark: SparkSession, source: str) -> DataFrame:
    """Add the previous life expectancy, the difference and the elapsed years to every panel row.

    This gives context for ``life_expectancy_gains``: a large increase may simply reflect a long gap.
    """

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        prev_life_exp = F.lag("life_exp").over(window)
        return {
            "prev_life_exp": prev_life_exp,
            "life_exp_diff": F.col("life_exp") - prev_life_exp,
            "years_apart": F.col("year").cast("long") - F.lag("year").over(window),
        }

    order = ["year", "life_exp", "continent", "pop", "gdp_percap"]
    return with_bounded_window(
        read_panel(spark, source), ["country"], order, build_lag_columns, before=1
    )


def prior_period_change(
    spark: SparkSession, source: str, *, years: int = YEAR_STEP
) -> DataFrame:
    """Compare each life expectancy with the country's value exactly ``years`` earlier; a missing year gives null."""
    observations = read_panel(spark, source).select("country", "year", "life_exp")
    joined_df = with_prior_period(
        observations, ["country"], "year", "life_exp", step=years, name="prev_life_exp"
    )
    return joined_df.withColumn(
        "life_exp_diff", F.col("life_exp") - F.col("prev_life_exp")
    )


def top_gains_per_continent(
    spark: SparkSession, source: str, *, k: int = 3, years: int = YEAR_STEP
) -> DataFrame:
    """Return the top ``k`` countries per continent and year by life expectancy gain over ``years``."""
    # Deduplication leaves one row per country and year, so the number of years bounds the window partition size.
    window = Window.partitionBy("continent", "country").orderBy(
        F.col("year").cast("long")
    )
    gains = (
        deduplicate_life_expectancies(read_panel(spark, source), "continent")
        .withColumn(
            "gain",
            F.col("life_exp")
            - F.max("life_exp").over(window.rangeBetween(-years, -years)),
        )
        .filter(F.col("gain").isNotNull())
    )
    top_gains = top_k_per_group(
        gains, ["continent", "year"], [F.desc("gain"), "country"], k
    )
    return top_gains.select("continent", "year", "place", "country", "gain")


def life_expectancy_declines(spark: SparkSession, source: str) -> DataFrame:
    """Find each run of consecutive declines in a country's life expectancy, and its total decrease."""
    # Deduplication leaves one row per country and year, so the number of years bounds the window partition size.
    window = Window.partitionBy("country").orderBy("year")
    is_decline = F.coalesce(F.col("life_exp") < F.col("prev_life_exp"), F.lit(False))
    return (
        deduplicate_life_expectancies(read_panel(spark, source))
        .withColumn("prev_life_exp", F.lag("life_exp").over(window))
        .withColumn("from_year", F.max(F.when(~is_decline, F.col("year"))).over(window))
        .filter(is_decline)
        .groupBy("country", "from_year")
        .agg(
            F.max("year").alias("to_year"),
            F.count("*").alias("n_falls"),
            (F.max("prev_life_exp") - F.min("life_exp")).alias("life_exp_lost"),
        )
    )
