"""Imputation of missing years from each country's population and life expectancy trends."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.nulls import all_not_null
from almanac.functions.numeric import is_positive
from almanac.operators.joins import skew_join
from almanac.plans.countries.panel import FIRST_YEAR, LAST_YEAR, YEAR_STEP
from almanac.sources.scratch import materialize
from almanac.sources.tables import read_panel

_PANEL_YEARS = list(range(FIRST_YEAR, LAST_YEAR + 1, YEAR_STEP))
_MEASURES = ["pop", "life_exp"]
# Lower bound on the residual standard error; a perfectly fitted measure would otherwise get infinite weight.
_MIN_SCATTER = 1e-3
# Scores are rounded to this precision so that floating-point summation order cannot affect tie-breaking.
_DECIMAL_PLACES = 6


def with_recovered_year(undated_df: DataFrame, dated_df: DataFrame) -> DataFrame:
    """Add ``recovered_year``: the best-fitting panel year among those missing for the country in ``dated_df``.

    Assumes each country's population and life expectancy grow at constant rates. A candidate year's score is the
    sum of the row's absolute residuals from both log-linear trends, each divided by that measure's mean residual
    standard error. The lowest score is selected, with ties broken by the earlier year. Countries with only one
    known year use the mean growth rate of all countries. Non-positive and non-finite values are ignored. The
    result is null only if the country has no dated rows or no missing years.
    """
    trends = materialize(_fit_country_trends(dated_df))
    avg_trends = trends.agg(
        *[_average_trend(name).alias(name) for name in _MEASURES]
    ).first()

    def get_scaled_residual(name: str, year: Column) -> Column:
        trend = F.col(f"_{name}_line")
        slope = F.coalesce(trend["growth"], F.lit(avg_trends[name].growth or 0.0))
        predicted = trend["level"] + slope * (year - trend["middle"])
        return F.zeroifnull(F.abs(_log_or_null(name) - predicted)) / max(
            avg_trends[name].scatter or 0.0, _MIN_SCATTER
        )

    def score_year(year: Column) -> Column:
        return F.struct(
            F.round(
                sum(get_scaled_residual(name, year) for name in _MEASURES),
                _DECIMAL_PLACES,
            ),
            year.alias("year"),
        )

    best_year = F.array_min(F.transform("_open_years", score_year))["year"]
    return skew_join(undated_df, trends, "country", "left").select(
        *undated_df.columns, best_year.alias("recovered_year")
    )


def erased_year_recovery(
    spark: SparkSession, source: str, *, held_out_digit: int = 7
) -> DataFrame:
    """Impute the year of every undated observation with a non-null country and a positive population.

    Dated rows whose population ends in ``held_out_digit`` are also treated as undated and flagged ``held_out``.
    Their ``year`` is not used, so comparing it with ``recovered_year`` estimates the imputation accuracy.
    Duplicate rows are kept and get the same year.
    """
    has_year = all_not_null("year")
    valid_df = read_panel(spark, source).filter(
        all_not_null("country") & (F.col("pop") > 0)
    )
    is_held_out = has_year & (F.col("pop") % 10 == held_out_digit)
    df = valid_df.select("country", "year", *_MEASURES, is_held_out.alias("held_out"))
    is_dated = has_year & ~F.col("held_out")
    return with_recovered_year(df.filter(~is_dated), df.filter(is_dated))


def _log_or_null(name: str) -> Column:
    return F.when(is_positive(F.col(name)), F.log(name))


def _fit_country_trends(dated_df: DataFrame) -> DataFrame:
    """Return each country's missing years and a log-linear trend per measure, weighting all years equally."""
    yearly_df = dated_df.groupBy("country", "year").agg(
        *[F.avg(_log_or_null(name)).alias(name) for name in _MEASURES]
    )
    observed_years = F.collect_set(
        F.when(F.col("year").isin(_PANEL_YEARS), F.col("year"))
    )
    return yearly_df.groupBy("country").agg(
        F.array_except(F.lit(_PANEL_YEARS), observed_years).alias("_open_years"),
        *[_line(name).alias(f"_{name}_line") for name in _MEASURES],
    )


def _line(name: str) -> Column:
    slope = F.regr_slope(name, "year")
    residual_sum_squares = F.abs(
        F.regr_syy(name, "year") - slope * F.regr_sxy(name, "year")
    )
    return F.struct(
        F.regr_avgx(name, "year").alias("middle"),
        F.avg(name).alias("level"),
        slope.alias("growth"),
        F.sqrt(F.try_divide(residual_sum_squares, F.count(name) - 2)).alias("scatter"),
    )


def _average_trend(name: str) -> Column:
    return F.struct(
        *[
            F.avg(f"_{name}_line.{field}").alias(field)
            for field in ("growth", "scatter")
        ]
    )
