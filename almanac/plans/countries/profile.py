"""Summary statistics for the country panel."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.numeric import finite_or_null, flag_above, pearson
from almanac.functions.sketches import approx_integer_quantile
from almanac.operators.profile import (
    column_means,
    coalesce_for_sketches,
    scalar,
    summarize,
)
from almanac.plans.countries.panel import LIFE_EXPECTANCY_THRESHOLD
from almanac.sources.tables import read_panel


def country_summary(spark: SparkSession, source: str) -> DataFrame:
    """Profile each panel column: count, mean, standard deviation, min, max and approximate quartiles."""
    return summarize(read_panel(spark, source))


def population_extremes(
    spark: SparkSession, source: str, *, continent: str = "Asia"
) -> DataFrame:
    """Return the maximum and minimum population across all observations for one continent."""
    observations = read_panel(spark, source).filter(F.col("continent") == continent)
    return observations.agg(
        F.max("pop").alias("max_pop"), F.min("pop").alias("min_pop")
    )


def population_year_correlation(spark: SparkSession, source: str) -> DataFrame:
    """Compute the Pearson correlation of population and year, both with nulls as 0 and with null rows skipped."""
    pop, year = F.col("pop"), F.col("year")
    return read_panel(spark, source).agg(
        pearson(pop, year, nulls="zero").alias("r_zero"),
        pearson(pop, year, nulls="skip").alias("r_skip"),
    )


def country_column_means(spark: SparkSession, source: str) -> DataFrame:
    """Compute the mean of each numeric panel column, ignoring nulls per column."""
    return column_means(read_panel(spark, source))


def mean_life_expectancy(
    spark: SparkSession, source: str, *, decimals: Sequence[int] = (1, 2)
) -> DataFrame:
    """Return the mean life expectancy at each precision in ``decimals``, using half-even rounding."""
    means = [
        F.bround(F.avg("life_exp"), scale).alias(f"mean_{scale}") for scale in decimals
    ]
    return read_panel(spark, source).agg(*means)


def mean_life_expectancy_value(
    spark: SparkSession, source: str, *, decimals: int = 1
) -> float | None:
    """Return ``mean_life_expectancy`` as a scalar, or ``None`` if there are no non-null values."""
    return scalar(mean_life_expectancy(spark, source, decimals=[decimals]))


def continent_year_profile(spark: SparkSession, source: str) -> DataFrame:
    """Summarise population and life expectancy per continent and year.

    Non-finite life expectancies are treated as null. The weighted mean uses population as the weight,
    while the unweighted mean counts every observation equally.
    """
    life_exp = finite_or_null(F.col("life_exp"))
    pop_weight = F.when(
        life_exp.isNotNull() & (F.col("pop") > 0), F.col("pop").cast("double")
    )
    return (
        read_panel(spark, source)
        .groupBy("continent", "year")
        .agg(
            F.count_distinct("country").alias("n_countries"),
            F.min("pop").alias("min_pop"),
            F.max("pop").alias("max_pop"),
            F.avg(life_exp).alias("mean_life_exp"),
            (F.sum(life_exp * pop_weight) / F.sum(pop_weight)).alias(
                "weighted_life_exp"
            ),
            F.avg(flag_above(life_exp, LIFE_EXPECTANCY_THRESHOLD, missing=None)).alias(
                f"share_above_{LIFE_EXPECTANCY_THRESHOLD}"
            ),
        )
    )


def approx_population_quantiles(
    spark: SparkSession, source: str, *, percents: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate population percentiles per continent and year with quantile sketches, avoiding a per-group sort."""
    pop = F.col("pop")
    quantiles = [
        approx_integer_quantile(pop, percent / 100).alias(f"p{percent}")
        for percent in percents
    ]
    grouped = coalesce_for_sketches(
        read_panel(spark, source).filter(pop.isNotNull())
    ).groupBy("continent", "year")
    return grouped.agg(F.count("*").alias("n_values"), *quantiles)
