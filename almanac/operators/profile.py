"""Table profiling. Each summary takes a single pass and shuffles only partial aggregates."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from almanac.functions.numeric import band
from almanac.functions.sketches import distinct_sketch
from almanac.settings import get_shuffle_partitions

_QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
# A quartile's rank error is at most the number of values divided by this accuracy.
_QUARTILE_ACCURACY = 20_000

_STATISTIC_TYPES = {
    **dict.fromkeys(
        ["mean", "stddev", "min_value", *_QUARTILES, "max_value"], "double"
    ),
    **dict.fromkeys(["min_text", "max_text"], "string"),
}


def coalesce_for_sketches(df: DataFrame) -> DataFrame:
    """Coalesce ``df`` to no more partitions than are needed to keep the cluster busy, without a shuffle.

    One task merges a group's sketches from every partition, which is too expensive with one partition per file.
    """
    spark = df.sparkSession
    return df.coalesce(
        max(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))
    )


def summarize(df: DataFrame) -> DataFrame:
    """Return one row per column with its non-null count and type-specific statistics.

    Numeric columns get mean, sample standard deviation, min, max and approximate quartiles, which are always
    values from the data. String columns get their min and max. Nulls are ignored per column.
    """
    profiles = {}
    for field in df.schema:
        value = F.col(field.name)
        type_stats = {}
        if isinstance(field.dataType, NumericType):
            type_stats = _numeric_statistics(value.cast("double"))
        elif isinstance(field.dataType, StringType):
            type_stats = {"min_text": F.min(value), "max_text": F.max(value)}
        stats = {
            name: type_stats.get(name, F.lit(None).cast(dtype))
            for name, dtype in _STATISTIC_TYPES.items()
        }
        profiles[field.name] = {"n_values": F.count(value), **stats}
    return _aggregate_column_profiles(df, profiles)


def _numeric_statistics(value: Column) -> dict[str, Column]:
    # The quantile sketch cannot order NaN. Replace it with infinity, then use counts to distinguish the two.
    estimates = F.percentile_approx(
        F.nanvl(value, F.lit(math.inf)), list(_QUARTILES.values()), _QUARTILE_ACCURACY
    )
    n_values = F.count(value)
    n_nan = F.count_if(F.isnan(value))
    n_infinite = F.count_if(value == math.inf)
    stats = {
        "mean": F.avg(value),
        "stddev": F.stddev_samp(value),
        "min_value": F.min(value),
        "max_value": F.max(value),
    }
    for index, (name, quantile) in enumerate(_QUARTILES.items()):
        in_nan_range = (n_infinite == 0) | (n_values * quantile > n_values - n_nan)
        stats[name] = F.when(
            (estimates[index] == math.inf) & in_nan_range, math.nan
        ).otherwise(estimates[index])
    return stats


def profile_completeness(df: DataFrame) -> DataFrame:
    """Return one row per column with exact non-null and null counts and an approximate distinct count."""
    profiles = {
        name: {
            "n_values": F.count(name),
            "n_nulls": F.count("*") - F.count(name),
            "approx_distinct": F.hll_sketch_estimate(distinct_sketch(F.col(name))),
        }
        for name in df.columns
    }
    return _aggregate_column_profiles(df, profiles)


def _aggregate_column_profiles(
    df: DataFrame, profiles: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    structs = [
        F.struct(
            F.lit(column).alias("column_name"),
            *[stat.alias(name) for name, stat in stats.items()],
        )
        for column, stats in profiles.items()
    ]
    return (
        coalesce_for_sketches(df)
        .agg(F.array(*structs).alias("profiles"))
        .select(F.inline("profiles"))
    )


def column_means(df: DataFrame) -> DataFrame:
    """Return one row with the mean of every numeric column, as ``avg_<column>``."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return df.agg(*[F.avg(name).alias(f"avg_{name}") for name in numeric_cols])


def named_counts(df: DataFrame, **counts: Column) -> DataFrame:
    """Return one row of ``name`` and ``count`` per aggregate in ``counts``, replacing null with 0."""
    structs = [
        F.struct(F.lit(name).alias("name"), F.zeroifnull(count).alias("count"))
        for name, count in counts.items()
    ]
    return df.agg(F.array(*structs).alias("counts")).select(F.inline("counts"))


def histogram(
    df: DataFrame,
    value_col: str,
    *,
    name: str,
    count: str,
    width: int | None = None,
    weight: Column | None = None,
) -> DataFrame:
    """Count rows, or sum ``weight``, per distinct ``value_col`` or per bin of ``width``. Nulls get their own bin."""
    bin_start = F.col(value_col) if width is None else band(F.col(value_col), width)
    return df.groupBy(bin_start.alias(name)).agg(
        (F.count("*") if weight is None else F.sum(weight)).alias(count)
    )


def scalar(df: DataFrame):
    """Return the only value of a one-row, one-column DataFrame as a Python object."""
    rows = df.take(2)
    if len(rows) != 1 or len(rows[0]) != 1:
        raise ValueError("A scalar needs a result with exactly one row and one column.")
    return rows[0][0]
