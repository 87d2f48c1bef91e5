"""Skew-resistant equi-joins that spread each hot key across tasks.

Adaptive execution splits a skewed join only when both sides come directly from a shuffle and nothing downstream
reuses the partitioning. That excludes joins that read from or feed an aggregate, so these operators salt keys.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.functions.nulls import all_not_null
from almanac.operators.skew import HotKeys, find_hot_keys, find_hot_keys_per_column
from almanac.settings import get_rows_per_task, get_shuffle_partitions
from almanac.sources.scratch import materialize

JoinType = Literal["inner", "left", "left_semi", "left_anti"]

# Duplicate keys on the right multiply the matching left rows, so that side is split more finely by this factor.
_FAN_OUT_SPLIT_FACTOR = 100


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark sizes ``rows`` within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def materialize_unless_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` unless its size estimate is already within the broadcast threshold.

    Spark assumes that a filter keeps every row, and would shuffle a whole table to join it to a few rows.
    """
    return df if fits_broadcast(df) else materialize(df)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: JoinType = "inner",
    *,
    hot: Literal["left", "right", "both"] = "left",
    like: DataFrame | None = None,
    by_hash: bool = False,
) -> DataFrame:
    """Return ``left.join(right, on, how)``, salting hot keys to spread them across tasks.

    A hot key's rows are distributed over salt buckets, and the other side's matching rows are replicated to each
    bucket. A lookup table within Spark's broadcast threshold is broadcast instead.

    ``hot`` names the sides that may have skewed keys. ``like`` is a cheaper table with similar key frequencies
    to sample instead of ``left``. A retried task must see the same rows as its first attempt, so materialize a
    skewed side that contains nondeterministic values, such as random numbers or floating-point sums.
    ``by_hash`` requests a shuffle hash join that builds on the right side instead of a sort-merge join.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if hot != "left" and how in ("left_semi", "left_anti"):
        raise ValueError(
            f"A {how} join cannot split its right side; make that side distinct instead."
        )
    find_hot_left = partial(find_hot_keys, left if like is None else like, keys)
    return _salted_join(left, right, keys, how, hot, find_hot_left, by_hash=by_hash)


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: JoinType,
    hot: str,
    find_hot_left: Callable[[], HotKeys | None],
    *,
    by_hash: bool = False,
) -> DataFrame:
    spark = left.sparkSession
    right = right.filter(all_not_null(*keys))
    can_broadcast = fits_broadcast(right)

    fan_out_threshold = max(1, get_rows_per_task(spark) // _FAN_OUT_SPLIT_FACTOR)
    may_fan_out = hot == "both" or (hot == "right" and not can_broadcast)
    hot_right = (
        find_hot_keys(right, keys, above=fan_out_threshold) if may_fan_out else None
    )
    if can_broadcast and not hot_right:
        # Broadcast explicitly, or adaptive execution may fall back to an unsalted shuffle join.
        return left.join(F.broadcast(right), keys, how)

    if hot != "right" and (hot_left := find_hot_left()):
        left = hot_left.scatter(left, "_left_salt")
        right = hot_left.replicate(right, "_left_salt")
        keys = [*keys, "_left_salt"]
    if by_hash:
        right = right.hint("shuffle_hash")
    joined = (
        _fan_out_join(left, right, keys, how, hot_right)
        if hot_right
        else left.join(right, keys, how)
    )
    return joined.drop("_left_salt")


def _fan_out_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, hot_right: HotKeys
) -> DataFrame:
    """Join with the right side salted. The partition count is fixed because a small input may produce many rows."""
    salted_keys = [*keys, "_right_salt"]
    n_partitions = get_shuffle_partitions(left.sparkSession)
    left = hot_right.replicate(left, "_right_salt", flag="_copied")
    right = hot_right.scatter(right, "_right_salt").withColumn("_matched", F.lit(True))
    joined = left.repartition(n_partitions, *salted_keys).join(
        right.hint("merge"), salted_keys, how
    )
    # A replicated row matches in some salt bucket, so a replica in an empty bucket must not count as unmatched.
    return joined.filter(F.col("_matched").isNotNull() | ~F.col("_copied")).drop(
        "_right_salt", "_copied", "_matched"
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: JoinType = "inner"
) -> DataFrame:
    """Run a ``skew_join`` that treats null join keys as equal."""
    # Nulls compare equal inside a struct. Structs are slow to sort, so their hash is the leading join key.
    packed = {"_key_hash": F.xxhash64(*keys), "_key": F.struct(*keys)}
    joined = skew_join(
        *[side.withColumns(packed).drop(*keys) for side in (left, right)],
        list(packed),
        how,
    )
    unpacked = joined.select("*", "_key.*").drop(*packed)
    return unpacked.select(
        *left.columns, *[name for name in unpacked.columns if name not in left.columns]
    )


@dataclass(frozen=True)
class Dimension:
    """A dimension table and its join key. Set ``unique`` only if ``key`` has no duplicate values."""

    rows: DataFrame
    key: str
    unique: bool = False


def enrich(facts: DataFrame, *dimensions: Dimension) -> DataFrame:
    """Left join each dimension to the fact table.

    Every fact is preserved: unmatched facts get nulls, and facts with several matches appear once per match.
    Join key columns are not duplicated. Spark cannot prune an unused left join, so pass only the dimensions needed.
    """
    shuffled_keys = [
        dimension.key for dimension in dimensions if not fits_broadcast(dimension.rows)
    ]
    enriched = facts
    hot_keys_by_column = find_hot_keys_per_column(facts, shuffled_keys)
    for dimension in dimensions:
        columns = enriched.columns + [
            name for name in dimension.rows.columns if name != dimension.key
        ]
        hot = "left" if dimension.unique else "both"
        find_hot_left = partial(hot_keys_by_column.get, dimension.key)
        enriched = _salted_join(
            enriched, dimension.rows, [dimension.key], "left", hot, find_hot_left
        ).select(*columns)
    return enriched


def enrich_keeping_key(
    facts: DataFrame, dimension: Dimension, matched_key: str
) -> DataFrame:
    """Like ``enrich``, but keep the dimension's key as ``matched_key``, which is null only for unmatched facts."""
    dimension_df = dimension.rows.select(F.col(dimension.key).alias(matched_key), "*")
    return enrich(facts, Dimension(dimension_df, dimension.key, dimension.unique))
