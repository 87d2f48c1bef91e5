"""Candidate verification and connected components, computed in bounded-size tiles.

A tile holds a few hundred texts from one candidate group. Each task compares only texts not yet connected and
emits a spanning forest, so near-duplicates cost one comparison each and no task materializes all their pairs.

A group too large for one tile is first hash-partitioned into slices twice, with different seeds. The slices overlap
like a random graph, which connects any dense cluster with linear work. Members still outside the group's largest
component are then compared with all other members, tile by tile, so no edge between components is missed.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.llm.batches import split_batches, rebatch_by_key
from almanac.llm.candidates import Matcher, Similarity, find_candidate_groups
from almanac.llm.ragged import concat_ranges, run_offsets
from almanac.operators.components import connected_components
from almanac.operators.joins import skew_join
from almanac.settings import get_rows_per_task, get_shuffle_partitions
from almanac.sources.scratch import materialize

_SLICE_BYTES = 1 << 20
_PAIR_BATCH_SIZE = 1 << 16

PairBatches = Iterator[tuple[np.ndarray, np.ndarray]]


def find_similarity_components(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the ``component`` of each ``node`` that is similar to at least one other node.

    ``texts`` must have a unique ``node`` and ``digest`` per ``text``. If bucketed by digest, it is never shuffled.
    """
    members = _members(texts, similarity)
    seeds = F.when(F.col("slices") > 1, F.array(F.lit(0), F.lit(1))).otherwise(
        F.array(F.lit(0))
    )
    replicated = members.withColumn("deal", F.explode(seeds))
    tiles = replicated.withColumn(
        "tile", F.xxhash64("group", "deal", _hash_slice_id("slices", "deal"))
    )
    edges = materialize(
        _match_within_tiles(
            tiles.withColumn("label", F.col("node")), similarity, _find_spanning_edges
        )
    )
    components = materialize(
        connected_components(edges, "one", "other").select("node", "component")
    )

    labelled = members.filter(F.col("slices") > 1).join(components, "node", "left")
    labelled = labelled.withColumn("label", F.coalesce("component", "node"))
    unresolved = materialize(_find_unresolved_groups(labelled))
    if unresolved.isEmpty():
        return components
    missed_edges = materialize(
        _match_within_tiles(
            _build_unresolved_tiles(labelled, unresolved),
            similarity,
            _find_spanning_edges,
        )
    )
    if missed_edges.isEmpty():
        return components
    return materialize(
        connected_components(edges.union(missed_edges), "one", "other").select(
            "node", "component"
        )
    )


def find_similar_node_pairs(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the distinct pairs of similar nodes, with ``one`` < ``other``."""
    all_slices = F.sequence(F.lit(0), F.col("slices") - 1)
    tiles = _replicate_to_tiles(
        _members(texts, similarity), _hash_slice_id("slices"), all_slices
    )
    return _match_within_tiles(
        tiles.withColumn("label", F.col("node")), similarity, _find_all_edges
    ).distinct()


def _members(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return a row per ``group`` and ``node`` with ``text``, ``load`` (fraction of a slice) and number of ``slices``."""
    # Size slices so that two of them yield about as many pairs as the target rows per task.
    texts_per_slice = math.isqrt(get_rows_per_task(texts.sparkSession))
    load = F.greatest(F.lit(1 / texts_per_slice), F.octet_length("text") / _SLICE_BYTES)
    texts_with_load = texts.select(
        "digest", "text", F.least(load, F.lit(0.5)).alias("load")
    )
    node_groups = find_candidate_groups(texts, similarity).join(
        texts.select("node", "digest"), "node"
    )
    candidates = materialize(texts_with_load.join(node_groups, "digest"))
    members = candidates.select(
        "node", "text", "load", F.explode("groups").alias("group")
    )
    large_groups = materialize(
        members.groupBy("group")
        .agg(F.ceil(F.sum("load")).alias("slices"))
        .filter("slices > 1")
    )
    return skew_join(members, large_groups, "group", "left").fillna({"slices": 1})


def _hash_slice_id(slice_count_col: str, *seed_cols: str) -> Column:
    return F.pmod(F.xxhash64("node", "group", *seed_cols), F.col(slice_count_col))


def _replicate_to_tiles(
    members: DataFrame, slice_id: Column, paired_slices: Column
) -> DataFrame:
    """Replicate each member to one ``tile`` per combination of its ``slice_id`` and ``paired_slices``."""
    replicas = members.withColumn("own", slice_id).withColumn(
        "partner", F.explode(paired_slices)
    )
    return replicas.withColumn(
        "tile",
        F.xxhash64("group", F.least("own", "partner"), F.greatest("own", "partner")),
    )


def _find_unresolved_groups(labelled: DataFrame) -> DataFrame:
    """Return groups with multiple labels, their largest (``main``) label, and slice counts for it and the rest."""
    loads = labelled.groupBy("group", "label").agg(F.sum("load").alias("load"))
    groups = loads.groupBy("group").agg(
        F.count("*").alias("labels"),
        F.max_by("label", "load").alias("main"),
        F.ceil(F.max("load")).alias("main_slices"),
        F.ceil(F.sum("load") - F.max("load")).alias("stray_slices"),
    )
    return groups.filter("labels > 1")


def _build_unresolved_tiles(labelled: DataFrame, unresolved: DataFrame) -> DataFrame:
    """Build tiles pairing each non-main member with the rest of its group. Non-main slices are numbered first."""
    is_main = F.col("label") == F.col("main")
    n_non_main_slices = F.col("stray_slices")
    slice_id = F.when(
        is_main, n_non_main_slices + _hash_slice_id("main_slices")
    ).otherwise(_hash_slice_id("stray_slices"))
    paired_slices = F.sequence(
        F.lit(0),
        n_non_main_slices + F.when(is_main, 0).otherwise(F.col("main_slices")) - 1,
    )
    # Skip self-pairs: members of a non-main slice are already compared in its tile with any main slice.
    return _replicate_to_tiles(
        skew_join(labelled, unresolved, "group"), slice_id, paired_slices
    ).filter("own != partner")


def _match_within_tiles(
    tiles: DataFrame,
    similarity: Similarity,
    find_edges: Callable[[PairBatches, Matcher, np.ndarray], PairBatches],
) -> DataFrame:
    """Apply ``find_edges`` to the pairs within each tile and return the edges as labels ``one`` and ``other``."""

    def match_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(split_batches(batches), "tile"):
            _, first_idx, node_idx = np.unique(
                batch["node"].to_numpy(), return_index=True, return_inverse=True
            )
            pairs = (
                (node_idx[left], node_idx[right])
                for left, right in _iter_pairs_by_distance(batch["tile"].to_numpy())
            )
            nodes = batch.take(first_idx)
            for left, right in find_edges(
                pairs, similarity.matcher(nodes["text"]), nodes["label"].to_numpy()
            ):
                yield pa.record_batch(
                    {"one": np.minimum(left, right), "other": np.maximum(left, right)}
                )

    # Repartition explicitly: near-duplicates compress so well that AQE's size-based coalescing would merge their tiles.
    return (
        tiles.select("tile", "node", "label", "text")
        .repartition(get_shuffle_partitions(tiles.sparkSession), "tile")
        .sortWithinPartitions("tile")
        .mapInArrow(match_tiles, "one bigint, other bigint")
    )


def _iter_pairs_by_distance(tile_ids: np.ndarray) -> PairBatches:
    """Yield batches of row index pairs within each run of equal ``tile_ids``, by increasing row distance."""
    offsets = run_offsets(tile_ids)
    n_following = (
        np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(tile_ids)) - 1
    )
    distance = 1
    while len(rows := np.flatnonzero(n_following >= distance)):
        step = min(distance, max(1, _PAIR_BATCH_SIZE // len(rows)))
        counts = np.minimum(n_following[rows] - distance + 1, step)
        yield np.repeat(rows, counts), concat_ranges(rows + distance, counts)
        distance += step


def _find_spanning_edges(
    pairs: PairBatches, similar: Matcher, labels: np.ndarray
) -> PairBatches:
    """Yield a spanning forest using union-find over the labels, comparing only pairs with different roots."""
    unique_labels, label_idx = np.unique(labels, return_inverse=True)
    root = np.arange(len(unique_labels))
    for left, right in pairs:
        edges = np.stack([left, right])[
            :, root[label_idx[left]] != root[label_idx[right]]
        ]
        edges = label_idx[edges[:, similar(*edges)]]
        while (root[edges[0]] != root[edges[1]]).any():
            np.minimum.at(root, root[edges].max(axis=0), root[edges].min(axis=0))
            while (root != root[root]).any():
                root = root[root]
    is_non_root = unique_labels != unique_labels[root]
    yield unique_labels[is_non_root], unique_labels[root[is_non_root]]


def _find_all_edges(
    pairs: PairBatches, similar: Matcher, labels: np.ndarray
) -> PairBatches:
    for left, right in pairs:
        is_match = similar(left, right)
        yield labels[left[is_match]], labels[right[is_match]]
