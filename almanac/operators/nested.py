"""Operators for exploding and collecting arrays of structs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.functions.arrays import (
    select_array_fields,
    select_struct_fields,
    collect_sorted_structs,
)
from almanac.functions.numeric import band
from almanac.operators.ordering import with_position
from almanac.operators.series import with_row_number
from almanac.operators.skew import get_rows_per_slice, split_by_hot_keys
from almanac.sources.scratch import materialize


def with_row_id(df: DataFrame, output_col: str) -> DataFrame:
    """Add a unique ID to every row, including duplicates. The result is materialized to keep the IDs stable."""
    return materialize(
        df.select(F.monotonically_increasing_id().alias(output_col), "*")
    )


def prune_fields(df: DataFrame, array_col: str, fields: Sequence[str]) -> DataFrame:
    """Keep only ``fields`` in the structs of ``array_col``, without a shuffle."""
    return df.withColumn(array_col, select_array_fields(F.col(array_col), fields))


def flatten(df: DataFrame, array_col: str, *, position: str, element: str) -> DataFrame:
    """Explode ``array_col`` into one row per element with its 0-based position. Null and empty arrays yield no rows."""
    return df.select("*", F.posexplode(array_col).alias(position, element)).drop(
        array_col
    )


def gather_pages(
    df: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    output_col: str,
    page_size: int,
) -> DataFrame:
    """Collect each group's ``fields`` into ascending arrays of up to ``page_size`` structs, with a 1-based ``page``."""
    numbered = with_row_number(df.select(*keys, *fields), keys, fields, "_number")
    page = F.ceil(F.col("_number") / page_size).alias("page")
    return numbered.groupBy(*keys, page).agg(
        collect_sorted_structs(*fields).alias(output_col)
    )


def gather(
    df: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    output_col: str,
    *,
    like: DataFrame | None = None
) -> DataFrame:
    """Collect each group's ``fields`` into one array of structs in ascending order.

    Hot groups are sorted and collected into pages in parallel, and the pages are then concatenated.
    The array is still a single value, which Spark limits to 2 GB; ``gather_pages`` has no such limit. ``like`` is
    a cheaper table to sample for hot keys instead of ``df``.
    """
    cold_df, hot_df, n_partitions = split_by_hot_keys(df, keys, like=like)
    result = cold_df.groupBy(*keys).agg(
        collect_sorted_structs(*fields).alias(output_col)
    )
    if hot_df is None:
        return result

    pages = (
        with_position(hot_df, [*keys, *fields], "_position", partitions=n_partitions)
        .withColumn(
            "_page", band(F.col("_position"), get_rows_per_slice(df.sparkSession))
        )
        .repartition(n_partitions, "_page")
        .groupBy(*keys, "_page")
        .agg(collect_sorted_structs(*fields).alias(output_col))
    )
    return result.unionByName(
        pages.groupBy(*keys).agg(
            F.flatten(collect_sorted_structs("_page", output_col)[output_col]).alias(
                output_col
            )
        )
    )


def regroup(
    df: DataFrame, keys: Sequence[str], array_col: str, fields: Sequence[str]
) -> DataFrame:
    """Merge the arrays of rows that share ``keys``, pruning the structs to ``fields`` before the shuffle.

    Elements are ordered by their position in the source array, then by ``fields``. Groups with no elements
    are dropped; use ``prune_fields`` to prune structs without merging or dropping rows.
    """
    elements = flatten(df, array_col, position="_rank", element="_element")
    pruned = elements.select(
        *keys, "_rank", select_struct_fields(F.col("_element"), fields).alias("_kept")
    )
    return gather(pruned, keys, ["_rank", "_kept"], array_col).withColumn(
        array_col, F.col(array_col)["_kept"]
    )
