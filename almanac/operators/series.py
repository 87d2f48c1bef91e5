"""Window operations over each entity's ordered rows: differences, rolling means and sessionization.

A regular entity is processed as one window partition. A hot entity would cause a straggler task, so each
operator has a separate, equally exact code path for hot keys. A null key is treated as its own entity.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from almanac.functions.numeric import band
from almanac.operators.joins import null_safe_join, skew_join
from almanac.operators.ordering import Order, with_position
from almanac.operators.skew import get_rows_per_slice, split_by_hot_keys
from almanac.sources.scratch import materialize


def with_bounded_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    *,
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Add window columns that read at most ``before`` preceding rows and ``after`` following rows.

    Rows of hot entities are numbered and split into overlapping blocks. Each block includes the boundary rows
    it needs from adjacent blocks, and drops them once the columns from ``build_columns`` are computed.
    """
    regular_df, hot_df, partitions = split_by_hot_keys(df, keys)
    result = regular_df.withColumns(
        build_columns(Window.partitionBy(*keys).orderBy(*order))
    )
    if hot_df is None:
        return result

    block_size = max(get_rows_per_slice(df.sparkSession), before + after)
    position = F.col("_position")
    block_ids = F.sequence(
        band(position - after, block_size),
        band(position + before, block_size),
        F.lit(block_size),
    )
    hot_result = (
        with_position(hot_df, [*keys, *order], "_position", partitions=partitions)
        .withColumn("_block", F.explode(block_ids))
        .repartition(partitions, "_block")
        .withColumns(
            build_columns(Window.partitionBy(*keys, "_block").orderBy(position))
        )
        .filter(F.col("_block") == band(position, block_size))
    )
    return result.unionByName(hot_result.drop("_position", "_block"))


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Order, name: str
) -> DataFrame:
    """Add a 1-based row number within each entity."""
    regular_df, hot_df, partitions = split_by_hot_keys(df, keys)
    result = regular_df.withColumn(
        name,
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long"),
    )
    if hot_df is None:
        return result

    indexed_df = with_position(hot_df, [*keys, *order], name, partitions=partitions)
    start_positions = indexed_df.groupBy(*keys).agg(F.min(name).alias("_start"))
    offset_df = _join_group_columns(
        indexed_df, start_positions, keys, {"_before": F.col("_start") - 1}
    )
    return result.unionByName(
        offset_df.withColumn(name, F.col(name) - F.col("_before")).drop("_before")
    )


def with_lag_difference(
    df: DataFrame, keys: Sequence[str], order: Order, value_col: str, name: str
) -> DataFrame:
    """Add the difference in ``value_col`` from the entity's previous row, or null for its first row."""
    return with_bounded_window(
        df,
        keys,
        order,
        lambda window: {name: F.col(value_col) - F.lag(value_col).over(window)},
        before=1,
    )


def with_prior_period(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    *,
    step: int,
    name: str,
) -> DataFrame:
    """Add the entity's ``value_col`` from exactly ``step`` periods earlier. Unlike lag, a missing period gives null.

    This is a left join: each row appears once per matching earlier row, or once if there is no match.
    """
    period = F.col(time_col).cast("long")
    prior_df = df.select(
        *keys, (period + step).alias("_period"), F.col(value_col).alias(name)
    )
    joined_df = skew_join(
        df.withColumn("_period", period),
        prior_df,
        [*keys, "_period"],
        "left",
        hot="both",
    )
    return joined_df.select(*df.columns, name)


def with_rolling_row_means(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    value_col: str,
    lookbacks: Mapping[str, int],
) -> DataFrame:
    """Add row-based rolling means of ``value_col``. ``lookbacks`` maps output names to preceding row counts."""

    def build_means(window: WindowSpec) -> dict[str, Column]:
        return {
            name: F.avg(value_col).over(
                window.rowsBetween(-lookback, Window.currentRow)
            )
            for name, lookback in lookbacks.items()
        }

    return with_bounded_window(
        df, keys, order, build_means, before=max(lookbacks.values())
    )


def with_rolling_time_means(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    lookbacks: Mapping[str, int],
) -> DataFrame:
    """Add time-based rolling means of ``value_col``. ``lookbacks`` maps output names to preceding period counts.

    Both bounds are inclusive. Rows with a null time are averaged only with each other. ``time_col`` is an integer
    period, such as a year, so hot entities are pre-aggregated to one row per period before the window is applied.
    """
    window = Window.partitionBy(*keys).orderBy(F.col(time_col).cast("long"))
    frames = {
        name: window.rangeBetween(-lookback, Window.currentRow)
        for name, lookback in lookbacks.items()
    }
    regular_df, hot_df, _ = split_by_hot_keys(df, keys)
    result = regular_df.withColumns(
        {name: F.avg(value_col).over(frame) for name, frame in frames.items()}
    )
    if hot_df is None:
        return result

    subtotals = hot_df.groupBy(*keys, time_col).agg(
        F.sum(F.col(value_col).cast("double")).alias("_sum"),
        F.count(value_col).alias("_count"),
    )
    means = {
        name: F.try_divide(F.sum("_sum").over(frame), F.sum("_count").over(frame))
        for name, frame in frames.items()
    }
    return result.unionByName(
        _join_group_columns(hot_df, subtotals, [*keys, time_col], means)
    )


def with_interpolation(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str, name: str
) -> DataFrame:
    """Add a copy of ``value_col`` with nulls linearly interpolated between the nearest non-null values.

    Does not extrapolate. ``df`` has one row per entity and period, so the number of periods bounds partition size.
    """
    time = F.col(time_col).cast("double")
    value = F.col(value_col)
    last_known = F.last(
        F.when(value.isNotNull(), F.struct(time.alias("time"), value.alias("value"))),
        ignorenulls=True,
    )
    # Spark recomputes a forward-looking frame for every row, so use a descending window to find the next value.
    window = Window.partitionBy(*keys)
    before = last_known.over(window.orderBy(time))
    after = last_known.over(window.orderBy(time.desc()))
    fraction = F.try_divide(time - before["time"], after["time"] - before["time"])
    return df.withColumn(
        name,
        F.coalesce(
            value, before["value"] + fraction * (after["value"] - before["value"])
        ),
    )


def with_session_start(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    *,
    max_pause: timedelta,
    name: str,
) -> DataFrame:
    """Add each row's session start time. Only a gap longer than ``max_pause`` starts a new session.

    ``time_col`` must not be null. Rows in the same time bucket of length ``max_pause`` always share a session, so
    hot entities are pre-aggregated to one row per bucket before the window is applied.
    """
    max_gap_micros = max_pause // timedelta(microseconds=1)

    def get_session_start(start_col: str, end_col: str) -> Column:
        window = Window.partitionBy(*keys).orderBy(start_col)
        is_same_session = (
            F.unix_micros(start_col) - F.unix_micros(F.lag(end_col).over(window))
            <= max_gap_micros
        )
        return F.max(F.when(is_same_session, None).otherwise(F.col(start_col))).over(
            window
        )

    regular_df, hot_df, _ = split_by_hot_keys(df, keys)
    result = regular_df.withColumn(name, get_session_start(time_col, time_col))
    if hot_df is None:
        return result

    hot_df = hot_df.withColumn(
        "_slot", band(F.unix_micros(time_col), max(max_gap_micros, 1))
    )
    buckets = hot_df.groupBy(*keys, "_slot").agg(
        F.min(time_col).alias("_first"), F.max(time_col).alias("_last")
    )
    hot_result = _join_group_columns(
        hot_df, buckets, [*keys, "_slot"], {name: get_session_start("_first", "_last")}
    )
    return result.unionByName(hot_result.drop("_slot"))


def _join_group_columns(
    df: DataFrame, groups: DataFrame, keys: Sequence[str], columns: dict[str, Column]
) -> DataFrame:
    """Compute ``columns`` on ``groups``, which has one row per group, and join them back to ``df``."""
    computed_df = materialize(
        groups.select(*keys, *[column.alias(name) for name, column in columns.items()])
    )
    return null_safe_join(df, computed_df, keys)
