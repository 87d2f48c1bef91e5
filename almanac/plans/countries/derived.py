"""Row-level derived columns. None of these jobs requires a shuffle."""

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.numeric import flag_above
from almanac.functions.routines import make_text_udf
from almanac.plans.countries.panel import LIFE_EXPECTANCY_THRESHOLD
from almanac.sources.tables import read_panel

_REPLACE_A_WITH_L = operator.methodcaller("replace", "a", "L")


def log_of_year(spark: SparkSession, source: str) -> DataFrame:
    """Compute the natural logarithm of the year; non-positive years give null."""
    return read_panel(spark, source).select(
        "country", "year", F.log("year").alias("log_year")
    )


def life_expectancy_flags(
    spark: SparkSession, source: str, *, threshold: float = LIFE_EXPECTANCY_THRESHOLD
) -> DataFrame:
    """Flag life expectancies above ``threshold``; missing values give 0 in one flag and null in the other."""
    life_exp = F.col("life_exp")
    return read_panel(spark, source).withColumns(
        {
            "adv_col": flag_above(life_exp, threshold),
            "adv_col_nullable": flag_above(life_exp, threshold, missing=None),
        }
    )


def life_expectancy_rounded(
    spark: SparkSession, source: str, *, decimals: Sequence[int] = (1, 2)
) -> DataFrame:
    """Round life expectancies for reporting, using half-even rounding: 2.675 becomes 2.68."""
    rounded_cols = [
        F.bround("life_exp", scale).alias(f"rounded_{scale}") for scale in decimals
    ]
    return read_panel(spark, source).select(
        "country", "year", "life_exp", *rounded_cols
    )


def country_name_user_function(
    spark: SparkSession,
    source: str,
    *,
    routine: Callable[[str], str | None] = _REPLACE_A_WITH_L,
) -> DataFrame:
    """Apply ``routine`` to every country name as a Python UDF; the default replaces each "a" with "L"."""
    replaced = make_text_udf(routine)(F.col("country"))
    return read_panel(spark, source).select(
        "country", replaced.alias("country_replaced")
    )


def country_name_pattern_replace(
    spark: SparkSession, source: str, *, pattern: str = "[aA]", replacement: str = "L"
) -> DataFrame:
    """Add the country name with every match of a Java regular expression replaced."""
    replaced = F.regexp_replace("country", pattern, replacement)
    return read_panel(spark, source).withColumn("country_replaced_regex", replaced)
