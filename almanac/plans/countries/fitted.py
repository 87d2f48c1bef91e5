"""Models fitted to the panel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.nulls import all_not_null
from almanac.functions.numeric import finite_or_null, flag_above, is_finite, is_positive
from almanac.models.clusters import fit_clusters
from almanac.models.regression import fit_logistic_regression, least_squares
from almanac.operators.joins import null_safe_join
from almanac.operators.profile import scalar
from almanac.plans.countries.panel import (
    FIRST_YEAR,
    LAST_YEAR,
    LIFE_EXPECTANCY_THRESHOLD,
    YEAR_STEP,
    deduplicate_populations,
)
from almanac.sources.scratch import materialize
from almanac.sources.tables import read_panel

# Inclusive year ranges of the three eras that describe a country's trajectory.
_ERAS = {
    "life_early": (1952, 1971),
    "life_middle": (1972, 1991),
    "life_late": (1992, 2011),
}

# Smoothing pseudo-count: shrinks the rates of continents with few rows towards the overall rate.
_CONTINENT_PRIOR = 5


def _filter_valid_economic_rows(panel: DataFrame) -> DataFrame:
    return panel.filter(
        all_not_null("year") & (F.col("pop") > 0) & is_positive(F.col("gdp_percap"))
    )


def life_expectancy_regression(spark: SparkSession, source: str) -> DataFrame:
    """Regress life expectancy on years since 1952, log population and log GDP per capita."""
    valid_df = _filter_valid_economic_rows(read_panel(spark, source)).filter(
        is_finite(F.col("life_exp"))
    )
    features = {
        "coef_year": F.col("year").cast("double") - FIRST_YEAR,
        "coef_log_pop": F.log("pop"),
        "coef_log_gdp": F.log("gdp_percap"),
    }
    return least_squares(valid_df, F.col("life_exp"), features)


def life_expectancy_flag_classifier(
    spark: SparkSession, source: str, *, from_year: int = 1997
) -> DataFrame:
    """Predict whether life expectancy exceeds 50 from ``from_year`` onwards, training only on earlier years.

    The model is a logistic regression on continent, year, population and GDP per capita, so it also gives a
    ``probability`` where life expectancy is missing. ``adv_col`` is the true label where it is known.
    """
    label = flag_above(
        finite_or_null(F.col("life_exp")), LIFE_EXPECTANCY_THRESHOLD, missing=None
    )
    df = _filter_valid_economic_rows(read_panel(spark, source)).withColumn(
        "adv_col", label
    )
    train_df = df.filter((F.col("year") < from_year) & all_not_null("adv_col"))

    effects = _continent_effects(train_df)

    def with_continent_effect(panel: DataFrame) -> DataFrame:
        return null_safe_join(panel, effects, ["continent"], "left")

    features = [
        F.col("year").cast("double") - from_year,
        F.log("pop"),
        F.log("gdp_percap"),
        F.zeroifnull("effect"),
    ]
    probability = fit_logistic_regression(
        with_continent_effect(train_df), F.col("adv_col"), features
    )
    test_df = with_continent_effect(df.filter(F.col("year") >= from_year))
    return test_df.select(
        "country", "year", "adv_col", probability.alias("probability")
    )


def _continent_effects(train_df: DataFrame) -> DataFrame:
    """Target-encode each distinct continent value, including null, as its smoothed ``effect`` on the log-odds."""
    n_rows = F.count("*")
    n_positive = F.count_if(F.col("adv_col") == 1)
    base_rate = scalar(train_df.agg((n_positive + 1) / (n_rows + 2)))
    odds = (n_positive + _CONTINENT_PRIOR * base_rate) / (
        n_rows - n_positive + _CONTINENT_PRIOR * (1 - base_rate)
    )
    return materialize(
        train_df.groupBy("continent").agg(
            F.log(odds * (1 - base_rate) / base_rate).alias("effect")
        )
    )


def population_forecast(
    spark: SparkSession, source: str, *, year: int = LAST_YEAR + YEAR_STEP
) -> DataFrame:
    """Forecast population in ``year`` at a constant growth rate for each country with at least two years of data."""
    log_pop = F.log("pop")
    year_offset = F.col("year").cast("double") - year
    return (
        deduplicate_populations(read_panel(spark, source))
        .groupBy("country")
        .agg(
            F.count("*").alias("n_years"),
            F.exp(F.regr_slope(log_pop, year_offset)).alias("yearly_factor"),
            F.exp(F.regr_intercept(log_pop, year_offset)).alias(f"pop_{year}"),
        )
        .filter(F.col("n_years") >= 2)
    )


def country_trajectory_clusters(
    spark: SparkSession, source: str, *, k: int = 4
) -> DataFrame:
    """Group countries into ``k`` clusters by mean life expectancy per era, numbered by ascending first-era mean."""
    means = [
        F.avg(F.when(F.col("year").between(*years), F.col("life_exp"))).alias(era)
        for era, years in _ERAS.items()
    ]
    valid_df = read_panel(spark, source).filter(
        all_not_null("country") & is_finite(F.col("life_exp"))
    )
    trajectories = materialize(
        valid_df.groupBy("country").agg(*means).filter(all_not_null(*_ERAS))
    )
    return trajectories.withColumn(
        "cluster_id", fit_clusters(trajectories, list(_ERAS), k)
    )
