"""Global row numbers, ranks and running totals, and top-k queries.

An unpartitioned window sends every row through one task. These operators range-partition the table into sorted
slices, process them in parallel, and offset each slice by the totals of the preceding ones. Only one summary row
per slice is collected, so the driver's load is bounded by the shuffle partition count rather than the data size.
"""

import math
from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from almanac.functions.arrays import count_below
from almanac.operators.joins import fits_broadcast
from almanac.settings import get_rows_per_task, get_shuffle_partitions
from almanac.sources.scratch import materialize

Order = Sequence[Column | str]

_ROW_ID_COL = "_row_id"
_SLICE_COL = "_slice"
_INDEX_COL = "_index"
_ZONE_COL = "_zone"

# monotonically_increasing_id() stores the row index in its lower 33 bits and the partition ID in the upper bits.
_ROW_BITS = 33


def skew_sort(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort like ``orderBy``, but allow rows with the same sort key to span multiple tasks."""
    df_with_id, source_partition = _with_source_partition(df)
    return df_with_id.orderBy(*order_by, source_partition).drop(_ROW_ID_COL)


def first_rows(df: DataFrame, k: int, order_by: Order | None = None) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, which defaults to all columns for a deterministic result."""
    return df.orderBy(*(order_by or df.columns)).limit(k)


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    k: int,
    output_col: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in ``output_col``.

    Each input partition computes a local top ``k``, so a group's task receives few rows regardless of group size.
    Spark does this automatically up to a threshold for ``k``; above it, an extra shuffle is used.
    """

    def take_top_k(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        numbered = input_df.withColumn(
            output_col,
            F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by)),
        )
        return numbered.filter(F.col(output_col) <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_k(
            df.withColumn("_origin", F.spark_partition_id()), *keys, "_origin"
        ).drop("_origin")
    return take_top_k(df, *keys)


def with_position(
    df: DataFrame, order_by: Order, output_col: str, *, partitions: int | None = None
) -> DataFrame:
    """Add a consecutive, 1-based row number ordered by ``order_by``. Ties are broken arbitrarily."""
    sliced = _materialize_sorted_slices(df, order_by, partitions)
    return sliced.withColumn(
        output_col, _position(_collect_slice_summaries(sliced))
    ).drop(_SLICE_COL, _INDEX_COL)


def with_running_total(
    df: DataFrame,
    order_by: Order,
    amount_col: str,
    *,
    position: str,
    total: str,
    share: str,
) -> DataFrame:
    """Add each row's ``position``, running ``total`` of the integer ``amount_col``, and cumulative ``share``."""
    sliced = _materialize_sorted_slices(df, order_by)
    amount_sum = F.sum(F.zeroifnull(amount_col))
    summaries = _collect_slice_summaries(sliced, amount_sum.alias("amount"))
    running_total = _preceding_slices_total(summaries, "amount") + amount_sum.over(
        Window.partitionBy(_SLICE_COL).orderBy(_INDEX_COL)
    )
    return (
        _repartition_by_slice(sliced, summaries)
        .withColumns({position: _position(summaries), total: running_total})
        .withColumn(
            share,
            F.try_divide(total, F.lit(sum(summary.amount for summary in summaries))),
        )
        .drop(_SLICE_COL, _INDEX_COL)
    )


def sort_and_rank(
    df: DataFrame, sort_col: str, *, descending: bool = True, output_col: str = "place"
) -> DataFrame:
    """Sort by the numeric ``sort_col`` and add each row's rank: 1 plus the number of rows strictly before it.

    Ties share a rank. Nulls sort last and get a null rank. NaN is larger than every number.
    """
    value = F.col(sort_col)
    materialized = materialize(df)
    sort_order = value.desc_nulls_last() if descending else value.asc_nulls_last()
    if fits_broadcast(materialized) and materialized.coalesce(
        1
    ).count() <= get_rows_per_task(df.sparkSession):
        sliced = materialized.coalesce(1).withColumn(_SLICE_COL, F.spark_partition_id())
        offsets = [0]
    else:
        sliced, offsets = _partition_by_value(materialized, sort_col, descending)
    rank = _numbers(offsets)[F.col(_SLICE_COL)] + F.rank().over(
        Window.partitionBy(_SLICE_COL).orderBy(sort_order)
    )
    # The slices are already in order, so one sort satisfies both the window and the output ordering.
    ranked = sliced.withColumn(output_col, F.when(value.isNotNull(), rank))
    return ranked.sortWithinPartitions(_SLICE_COL, sort_order).drop(_SLICE_COL)


def _partition_by_value(
    df: DataFrame, sort_col: str, descending: bool
) -> tuple[DataFrame, list[int]]:
    """Range-partition a materialized ``df``, one slice per partition, and return it with each slice's rank offset.

    Quantiles split the values into zones. Each boundary value, which includes every heavily repeated value, gets
    its own zone, as does null. All rows in such a zone share a rank, so they can be spread across several slices.
    """
    value = F.col(sort_col)
    n_partitions = get_shuffle_partitions(df.sparkSession)
    non_nan = F.when(~F.isnan(value), value)
    quantiles = df.agg(
        F.percentile_approx(
            non_nan, [i / n_partitions for i in range(n_partitions)], 100 * n_partitions
        )
    ).first()[0]
    bounds = sorted(set(quantiles or []))
    bounds_array = F.split(F.lit(" ".join(map(str, bounds))), " ").try_cast(
        ArrayType(df.schema[sort_col].dataType)
    )
    bound_index = count_below(bounds_array, len(bounds), value)
    value_zone = 2 * bound_index + F.get(bounds_array, bound_index).eqNullSafe(
        value
    ).cast("int")
    nan_zone = 2 * len(bounds) + 1
    null_zone = 2 * len(bounds) + 3
    zoned = df.withColumn(
        _ZONE_COL,
        F.when(value.isNull(), null_zone)
        .when(F.isnan(value), nan_zone)
        .otherwise(value_zone),
    )

    sizes = dict(zoned.groupBy(_ZONE_COL).count().collect())
    first_slice = [0] * (null_zone + 1)
    n_slices = [1] * (null_zone + 1)
    offsets = []
    offset = 0
    n_rows = sum(sizes.values())
    for zone in sorted(
        sizes, key=lambda zone: (zone == null_zone, -zone if descending else zone)
    ):
        first_slice[zone], n_slices[zone] = len(offsets), (
            math.ceil(sizes[zone] * n_partitions / n_rows) if zone % 2 else 1
        )
        offsets += [offset] * n_slices[zone]
        offset += sizes[zone]
    df_with_id, _ = _with_source_partition(zoned)
    slice_id = _numbers(first_slice)[F.col(_ZONE_COL)] + F.pmod(
        F.xxhash64(_ROW_ID_COL), _numbers(n_slices)[F.col(_ZONE_COL)]
    )
    sliced = df_with_id.withColumn(_SLICE_COL, slice_id.cast("int")).drop(
        _ZONE_COL, _ROW_ID_COL
    )
    return sliced.repartitionById(max(1, len(offsets)), _SLICE_COL), offsets or [0]


def _with_source_partition(df: DataFrame) -> tuple[DataFrame, Column]:
    """Return ``df`` with a row ID, and its source partition as a tie-breaker that is stable across task retries.

    The full ID is shuffled with each row. Otherwise duplicate rows compress so well that adaptive execution,
    which uses byte sizes, would coalesce their partitions again.
    """
    return df.withColumn(_ROW_ID_COL, F.monotonically_increasing_id()), F.shiftright(
        _ROW_ID_COL, _ROW_BITS
    )


def _materialize_sorted_slices(
    df: DataFrame, order_by: Order, partitions: int | None = None
) -> DataFrame:
    """Add each row's slice ID and index within the slice. Materialized because range bounds vary between runs."""
    df_with_id, source_partition = _with_source_partition(df)
    partition_args = [partitions] if partitions else []
    sorted_df = (
        df_with_id.repartitionByRange(*partition_args, *order_by, source_partition)
        .drop(_ROW_ID_COL)
        .sortWithinPartitions(*order_by)
    )
    index = F.monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)
    return materialize(
        sorted_df.withColumns({_SLICE_COL: F.spark_partition_id(), _INDEX_COL: index})
    )


def _repartition_by_slice(sliced: DataFrame, summaries: list[Row]) -> DataFrame:
    """Range-partition by slice ID. Requesting extra partitions keeps adjacent slices from sharing one."""
    return sliced.repartitionByRange(2 * max(1, len(summaries)), _SLICE_COL)


def _collect_slice_summaries(sliced: DataFrame, *measures: Column) -> list[Row]:
    summaries = (
        sliced.groupBy(_SLICE_COL)
        .agg(F.count("*").alias("n_rows"), *measures)
        .collect()
    )
    return sorted(summaries, key=lambda summary: summary[_SLICE_COL])


def _numbers(values: Iterable[int]) -> Column:
    return F.expr(f"array({', '.join(f'{value:d}L' for value in values)})")


def _preceding_slices_total(summaries: list[Row], measure: str) -> Column:
    """Return a column with the total of ``measure`` over all slices preceding the row's slice."""
    totals_by_slice = {summary[_SLICE_COL]: summary[measure] for summary in summaries}
    totals = (
        totals_by_slice.get(slice_id, 0)
        for slice_id in range(max(totals_by_slice, default=0))
    )
    return _numbers(accumulate(totals, initial=0))[F.col(_SLICE_COL)]


def _position(summaries: list[Row]) -> Column:
    return _preceding_slices_total(summaries, "n_rows") + F.col(_INDEX_COL) + 1
