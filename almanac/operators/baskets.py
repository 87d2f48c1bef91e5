"""Exact co-occurrence counts and frequent itemsets for baskets of items, such as books on readers' shelves.

The input is a materialized table with one row per basket and item, without nulls or duplicates.

Pair counts grow quadratically with basket size, so large baskets are handled separately, without truncation or
sampling. An itemset in ``min_support`` baskets must also occur outside any ``min_support - 1`` of them. That many
oversized baskets can therefore skip candidate generation and only be probed for candidates from other baskets.
Pair generation for any remaining large basket is distributed across tasks.
"""

import sys
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.operators.joins import skew_join
from almanac.operators.ordering import with_position
from almanac.operators.pairs import (
    pair_within_small_groups,
    get_tile_size,
    tiled_self_join,
)
from almanac.settings import estimate_in_memory_partitions, get_rows_per_task
from almanac.sources.scratch import materialize

# Lets executors run the helpers below without having this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WEIGHT_COL = "weight"
_LARGE_BASKET_WEIGHT_PREFIX = "weight_in_giant_"
# Up to this length, scanning a basket suffix is no slower than binary searching it.
_SHORT_SUFFIX_LENGTH = 256
_ITEMSETS_PER_BATCH = 10_000


def count_co_occurrences(
    df: DataFrame, basket_col: str, item_col: str, *, weight: str, min_support: int
) -> DataFrame:
    """Return pairs ``a_item < b_item`` that share at least ``min_support`` baskets, with the count in ``n_common``.

    ``dot`` is the dot product of the two items' weights over those baskets.
    """
    n_rows = df.count()
    basket_items = df.select(basket_col, item_col, weight).toDF(
        "basket", *_item_columns(1), _WEIGHT_COL
    )
    pairs = _extend_itemsets(
        _separate_large_baskets(basket_items, min_support - 1, n_rows), 2, n_rows
    )
    return _filter_by_support(pairs, 2, min_support).toDF(
        "a_item", "b_item", "n_common", "dot"
    )


def symmetrize_pairs(pairs: DataFrame, item_col: str, other_col: str) -> DataFrame:
    """Emit each pair from ``count_co_occurrences`` in both directions, as ``item_col`` and ``other_col``."""

    def make_pair(source_col: str, target_col: str) -> Column:
        return F.struct(
            F.col(source_col).alias(item_col), F.col(target_col).alias(other_col)
        )

    directions = F.array(make_pair("a_item", "b_item"), make_pair("b_item", "a_item"))
    return pairs.select(F.inline(directions), "*").drop("a_item", "b_item")


def find_frequent_itemsets(
    df: DataFrame, basket_col: str, item_col: str, *, min_support: int, max_size: int
) -> DataFrame:
    """Return itemsets of size 2 to ``max_size`` with ``n_baskets >= min_support``, as sorted ``items`` arrays.

    Only frequent itemsets are extended, one item at a time (Agrawal and Srikant, 1994). Items are added in
    ascending order of frequency, so an item that is in nearly every basket is only ever added last.

    Items are partitioned, and each task mines all itemsets that start with an item in its partition. It receives each
    basket once, as the suffix from the first such item (Li et al., 2008), so no candidate is shuffled or materialized.
    """
    if max_size < 2:
        raise ValueError("A set has at least two items.")
    counts = df.groupBy(item_col).count().filter(F.col("count") >= min_support)
    counts = with_position(counts, ["count", item_col], "number")
    spark = df.sparkSession
    item_ids = counts.select(item_col, F.col("number").cast("int").alias("number"))
    n_rows, n_cold_items = counts.agg(
        F.sum("count"), F.count_if(F.col("count") <= get_rows_per_task(spark))
    ).first()
    n_partitions = estimate_in_memory_partitions(spark, n_rows or 0)

    partition_ids = F.transform(
        F.slice("numbers", 1, F.array_size("numbers") - 1), lambda x: x % n_partitions
    )
    suffix = F.slice(
        "numbers",
        F.array_position("parts", F.col("part")).cast("int"),
        F.array_size("numbers"),
    )
    suffixes = (
        skew_join(df, item_ids, item_col)
        .repartition(n_partitions, basket_col)
        .groupBy(basket_col)
        .agg(F.sort_array(F.collect_list("number")).alias("numbers"))
        .select("numbers", partition_ids.alias("parts"))
        .withColumn("part", F.explode(F.array_distinct("parts")))
        .select("part", suffix.alias("tail"))
    )
    # Only hotter items follow a hot item, so most of its suffixes are duplicates. Pre-aggregate to shrink the shuffle.
    is_hot = F.col("tail")[0] > n_cold_items
    hot_suffixes = suffixes.filter(is_hot).groupBy("part", "tail").count()
    suffixes = (
        suffixes.filter(~is_hot).withColumn("count", F.lit(1)).unionByName(hot_suffixes)
    )

    def mine_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if input_batches := list(batches):
            results = _mine_itemsets(
                pa.Table.from_batches(input_batches),
                n_partitions,
                min_support,
                max_size,
            )
            for chunk in batched(results, _ITEMSETS_PER_BATCH):
                itemsets, supports = zip(*chunk)
                yield pa.record_batch(
                    {
                        "numbers": pa.array(itemsets, pa.list_(pa.int32())),
                        "n_baskets": supports,
                    }
                )

    frequent = suffixes.repartitionById(n_partitions, "part").mapInArrow(
        mine_partition, "numbers array<int>, n_baskets bigint"
    )
    exploded = materialize(frequent).withColumn("number", F.explode("numbers"))
    grouped = skew_join(exploded, item_ids, "number").groupBy("numbers", "n_baskets")
    return grouped.agg(F.sort_array(F.collect_list(item_col)).alias("items")).select(
        "items", "n_baskets"
    )


def _mine_itemsets(
    suffixes: pa.Table, n_partitions: int, min_support: int, max_size: int
) -> Iterator[tuple[list[int], int]]:
    """Yield ``(itemset, support)`` for frequent itemsets whose first item is in the suffixes' partition, ``part``."""
    items = pc.list_flatten(suffixes["tail"]).to_numpy()
    lengths = pc.list_value_length(suffixes["tail"]).to_numpy()
    ends = lengths.cumsum().repeat(lengths)
    counts = suffixes["count"].to_numpy().repeat(lengths)

    def find_extensions(indices: np.ndarray) -> np.ndarray:
        """Return the indices of items that could extend an itemset whose last item occurs at ``indices``."""
        indices = indices[np.argsort(indices - ends[indices])]
        n_remaining = ends[indices] - indices - 1
        is_skippable = counts[indices].cumsum() < min_support
        n_to_scan = n_remaining[~is_skippable].sum()
        if not n_to_scan:
            return indices[:0]
        is_oversized = is_skippable & (
            n_remaining > max(_SHORT_SUFFIX_LENGTH, n_to_scan)
        )
        n_remaining[is_oversized] = 0
        extensions = [
            (ends[indices] - n_remaining.cumsum()).repeat(n_remaining)
            + np.arange(n_remaining.sum())
        ]
        if is_oversized.any():
            candidates = np.unique(items[extensions[0]])
            for index in indices[is_oversized]:
                probe_indices = (
                    index
                    + 1
                    + np.searchsorted(items[index + 1 : ends[index] - 1], candidates)
                )
                extensions.append(probe_indices[items[probe_indices] == candidates])
        return np.concatenate(extensions)

    def extend_prefix(
        prefix: list[int], indices: np.ndarray
    ) -> Iterator[tuple[list[int], int]]:
        indices = indices[np.argsort(items[indices])]
        boundaries = np.flatnonzero(np.diff(items[indices], prepend=0, append=0))
        supports = np.add.reduceat(counts[indices], boundaries[:-1])
        for i in np.flatnonzero(supports >= min_support):
            item_indices = indices[boundaries[i] : boundaries[i + 1]]
            itemset = [*prefix, int(items[item_indices[0]])]
            if prefix:
                yield itemset, int(supports[i])
            if len(itemset) < max_size and len(
                next_indices := find_extensions(item_indices)
            ):
                yield from extend_prefix(itemset, next_indices)

    return extend_prefix(
        [],
        np.flatnonzero(
            items % n_partitions == suffixes["part"].to_numpy().repeat(lengths)
        ),
    )


def _item_columns(size: int) -> list[str]:
    """Return the names of the columns that hold an itemset's items in ascending order."""
    return [f"item_{index}" for index in range(size)]


def _separate_large_baskets(
    basket_items: DataFrame, max_baskets: int, n_rows: int
) -> DataFrame:
    """Remove up to ``max_baskets`` oversized baskets that each produce more pairs than the table has rows.

    Each removed basket becomes a column on the remaining rows, holding the item's weight in that basket or null.
    """
    size = F.col("count")
    is_oversized = (size > get_tile_size(basket_items.sparkSession)) & (
        F.pow(size, 2) > n_rows
    )
    largest = (
        basket_items.groupBy("basket")
        .count()
        .filter(is_oversized)
        .orderBy(size.desc())
        .take(max_baskets)
    )
    if not (oversized_ids := [row.basket for row in largest]):
        return basket_items

    in_oversized = F.col("basket").isin(oversized_ids)
    weights = [
        F.max(F.when(F.col("basket") == basket_id, F.col(_WEIGHT_COL))).alias(
            f"{_LARGE_BASKET_WEIGHT_PREFIX}{index}"
        )
        for index, basket_id in enumerate(oversized_ids)
    ]
    item_weights = (
        basket_items.filter(in_oversized).groupBy(*_item_columns(1)).agg(*weights)
    )
    return materialize(
        skew_join(
            basket_items.filter(~in_oversized), item_weights, _item_columns(1), "left"
        )
    )


def _extend_itemsets(itemsets: DataFrame, size: int, n_rows: int) -> DataFrame:
    """Build each basket's itemsets of ``size`` items by pairing smaller ones that differ only in their last item."""
    *prefix_cols, last_col, new_col = _item_columns(size)
    keys = ["basket", *prefix_cols]
    tile_size = get_tile_size(itemsets.sparkSession)
    weight_cols = [name for name in itemsets.columns if name.startswith(_WEIGHT_COL)]

    large_groups = materialize(
        itemsets.groupBy(*keys).count().filter(F.col("count") > tile_size)
    )
    value_cols = [last_col, *weight_cols]
    has_large_groups = not large_groups.isEmpty()
    small_df = (
        skew_join(itemsets, large_groups, keys, "left_anti")
        if has_large_groups
        else itemsets
    )
    pairs = pair_within_small_groups(
        small_df, keys, value_cols, n_pairs=n_rows * tile_size
    )
    if has_large_groups:
        large_df = skew_join(itemsets, large_groups, keys)
        tiled = tiled_self_join(
            large_df,
            keys,
            value_cols,
            member=last_col,
            size=F.col("count"),
            n_pairs=n_rows * tile_size,
        )
        pairs = pairs.unionByName(tiled)
    a_item = F.col(f"a_{last_col}")
    b_item = F.col(f"b_{last_col}")
    products = [
        (F.col(f"a_{name}") * F.col(f"b_{name}")).alias(name) for name in weight_cols
    ]
    return pairs.filter(a_item < b_item).select(
        *keys, a_item.alias(last_col), b_item.alias(new_col), *products
    )


def _filter_by_support(itemsets: DataFrame, size: int, min_support: int) -> DataFrame:
    """Return itemsets with ``n_baskets >= min_support`` and their total weight ``dot``, including oversized baskets."""
    n_baskets, dot = F.count("*"), F.sum(_WEIGHT_COL)
    for basket_weight in [
        F.max(name)
        for name in itemsets.columns
        if name.startswith(_LARGE_BASKET_WEIGHT_PREFIX)
    ]:
        n_baskets = n_baskets + basket_weight.isNotNull().cast("int")
        dot = dot + F.zeroifnull(basket_weight)
    supports = itemsets.groupBy(*_item_columns(size)).agg(
        n_baskets.alias("n_baskets"), dot.alias("dot")
    )
    return supports.filter(F.col("n_baskets") >= min_support)
