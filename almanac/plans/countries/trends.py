"""Moving averages and gap filling for population time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.nulls import all_not_null
from almanac.operators.ordering import skew_sort
from almanac.operators.series import (
    with_interpolation,
    with_rolling_row_means,
    with_rolling_time_means,
)
from almanac.plans.countries.panel import FIRST_YEAR, LAST_YEAR, YEAR_STEP
from almanac.sources.tables import read_panel

# Population is the tie-breaker for rows with the same or a null year.
_SERIES_ORDER = ["year", "pop"]


def _read_population_series(spark: SparkSession, source: str) -> DataFrame:
    return read_panel(spark, source).select("country", "year", "pop")


def moving_means_by_rows(
    spark: SparkSession, source: str, *, rows_back: Sequence[int] = (4, 5)
) -> DataFrame:
    """Compute population moving averages per country over trailing row-based windows.

    The windows ignore gaps between years, and rows with a null year sort first.
    """
    lookbacks = {f"avg_{n_rows}": n_rows for n_rows in rows_back}
    return with_rolling_row_means(
        _read_population_series(spark, source),
        ["country"],
        _SERIES_ORDER,
        "pop",
        lookbacks,
    )


def moving_means_by_years(
    spark: SparkSession, source: str, *, years_back: Sequence[int] = (20, 25)
) -> DataFrame:
    """Compute population moving averages over year ranges, so gaps and null years cannot widen the window."""
    lookbacks = {f"avg_{n_years}": n_years for n_years in years_back}
    return with_rolling_time_means(
        _read_population_series(spark, source), ["country"], "year", "pop", lookbacks
    )


def country_trend_by_rows(
    spark: SparkSession, source: str, *, country: str = "Bulgaria", rows_back: int = 4
) -> DataFrame:
    """Return one country's population by year with a moving average over the current and preceding rows."""
    series = _read_population_series(spark, source).filter(F.col("country") == country)
    smoothed = with_rolling_row_means(
        series, ["country"], _SERIES_ORDER, "pop", {"pop_moving_avg": rows_back}
    )
    return skew_sort(smoothed, _SERIES_ORDER)


def country_trend_by_years(
    spark: SparkSession, source: str, *, country: str = "Bulgaria", years_back: int = 20
) -> DataFrame:
    """Return one country's population by year with a year-range moving average; null years are kept separate."""
    series = _read_population_series(spark, source).filter(F.col("country") == country)
    smoothed = with_rolling_time_means(
        series, ["country"], "year", "pop", {"pop_moving_avg": years_back}
    )
    return skew_sort(smoothed, _SERIES_ORDER)


def panel_gap_fill(
    spark: SparkSession,
    source: str,
    *,
    years: Sequence[int] = range(FIRST_YEAR, LAST_YEAR + 1, YEAR_STEP),
) -> DataFrame:
    """Return a row per country for each of ``years``, interpolating missing populations.

    Interpolation uses the mean of each year's positive populations, including years outside ``years``. ``origin``
    is "observed", "interpolated" or, outside the observed range, "missing"; nothing is extrapolated.
    """
    series = _read_population_series(spark, source).filter(all_not_null("country"))
    observed = series.filter(all_not_null("year") & (F.col("pop") > 0))
    year_grid = (
        series.select("country")
        .distinct()
        .withColumn("year", F.explode(F.lit(list(years))))
    )
    grouped = observed.unionByName(year_grid, allowMissingColumns=True).groupBy(
        "country", "year"
    )
    filled = with_interpolation(
        grouped.agg(F.avg("pop").alias("pop")), ["country"], "year", "pop", "pop_filled"
    )
    origin = (
        F.when(all_not_null("pop"), "observed")
        .when(all_not_null("pop_filled"), "interpolated")
        .otherwise("missing")
    )
    return filled.filter(F.col("year").isin(list(years))).select(
        "country", "year", "pop_filled", origin.alias("origin")
    )
