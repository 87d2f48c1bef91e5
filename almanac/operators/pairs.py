"""Self-joins that generate pairs of rows within a group.

A group's Cartesian product is split into tiles of bounded size, and the tile is the join key. This makes it a
regular equi-join: nothing is broadcast, and a large group is spread across as many tasks as it has tiles.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.operators.nested import with_row_id
from almanac.settings import estimate_partitions, get_rows_per_task

_MAX_TILE_SIZE = 128


def get_tile_size(spark: SparkSession) -> int:
    """Return the number of rows along one side of a tile."""
    return min(_MAX_TILE_SIZE, math.isqrt(get_rows_per_task(spark)))


def tiled_self_join(
    rows: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    *,
    member: str,
    size: Column,
    n_pairs: float,
) -> DataFrame:
    """Join each row to every row in its group, including itself, returning ``value_cols`` as ``a_*`` and ``b_*``.

    ``member`` identifies a row within its group. ``size`` is the group size and ``n_pairs`` the output row count.
    Both only affect partitioning and may be estimates, but ``size`` must be constant within a group.
    """
    spark = rows.sparkSession
    n_blocks = F.greatest(F.ceil(size / get_tile_size(spark)), F.lit(1))
    block_id = F.pmod(F.xxhash64(member), n_blocks)
    all_blocks = F.explode(F.sequence(F.lit(0), n_blocks - 1))
    join_keys = [*keys, "_tile_row", "_tile_column"]

    def assign_tiles(prefix: str, tile_row: Column, tile_column: Column) -> DataFrame:
        prefixed_cols = [F.col(name).alias(prefix + name) for name in value_cols]
        tiled = rows.select(
            *keys,
            *prefixed_cols,
            tile_row.alias("_tile_row"),
            tile_column.alias("_tile_column"),
        )
        return tiled.repartition(estimate_partitions(spark, n_pairs), *join_keys)

    pairs = assign_tiles("a_", block_id, all_blocks).join(
        assign_tiles("b_", all_blocks, block_id).hint("merge"), join_keys
    )
    return pairs.drop("_tile_row", "_tile_column")


def pair_within_small_groups(
    rows: DataFrame, keys: Sequence[str], value_cols: Sequence[str], *, n_pairs: float
) -> DataFrame:
    """Like ``tiled_self_join`` for single-tile groups, but shuffle once and emit each pair once, with ``a <= b``."""
    pairs = (
        rows.repartition(estimate_partitions(rows.sparkSession, n_pairs), *keys)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct(*value_cols))).alias("_members"))
        .select("*", F.posexplode("_members").alias("_position", "a"))
        .withColumn(
            "b",
            F.explode(F.slice("_members", F.col("_position") + 2, F.size("_members"))),
        )
    )
    return pairs.select(
        *keys,
        *[
            F.col(side)[name].alias(f"{side}_{name}")
            for side in "ab"
            for name in value_cols
        ],
    )


def ordered_pairs(rows: DataFrame) -> DataFrame:
    """Cross join ``rows`` with itself, returning all n squared pairs as columns ``a_*`` and ``b_*``."""
    rows_with_id = with_row_id(rows, "_row")
    n_rows = rows_with_id.count()
    return tiled_self_join(
        rows_with_id,
        [],
        rows.columns,
        member="_row",
        size=F.lit(n_rows),
        n_pairs=n_rows**2,
    )


def pairwise_differences(rows: DataFrame, entity_col: str, value_col: str) -> DataFrame:
    """Compute ``a_<value_col> - b_<value_col>`` for all ordered pairs of rows with different, non-null entities."""
    pairs = ordered_pairs(
        rows.filter(F.col(entity_col).isNotNull()).select(entity_col, value_col)
    )
    cross_entity_pairs = pairs.filter(
        F.col(f"a_{entity_col}") != F.col(f"b_{entity_col}")
    )
    return cross_entity_pairs.withColumn(
        f"{value_col}_diff", F.col(f"a_{value_col}") - F.col(f"b_{value_col}")
    )


def explode_pairs(
    rows: DataFrame, array_col: str, low_col: str, high_col: str
) -> DataFrame:
    """Emit one row per pair ``low_col < high_col`` from ``array_col``, which must have no duplicates or nulls.

    Arrays that fit in one tile are exploded without a shuffle; longer ones use a tiled self-join.
    """
    other_cols = [name for name in rows.columns if name != array_col]
    length = F.array_size(array_col)
    tile_size = get_tile_size(rows.sparkSession)
    local_pairs = (
        rows.filter(length.between(2, tile_size))
        .withColumn(low_col, F.explode(array_col))
        .select(*other_cols, low_col, F.explode(array_col).alias(high_col))
    )

    long_arrays = with_row_id(rows.filter(length > tile_size), "_set")
    n_pairs = long_arrays.agg(F.sum(F.pow(length, 2))).first()[0]
    if n_pairs is None:
        return local_pairs.filter(F.col(low_col) < F.col(high_col))
    elements = long_arrays.select(
        "_set", *other_cols, length.alias("_size"), F.explode(array_col).alias("value")
    )
    joined_pairs = tiled_self_join(
        elements,
        ["_set"],
        [*other_cols, "value"],
        member="value",
        size=F.col("_size"),
        n_pairs=n_pairs,
    ).select(*[f"a_{name}" for name in other_cols], "a_value", "b_value")
    return local_pairs.union(joined_pairs).filter(F.col(low_col) < F.col(high_col))
