"""Iterative message passing between the two sides of a bipartite graph.

Joining values to edges and aggregating shuffles nearly one row per edge in each direction. Instead, the
intermediate nodes are hash-partitioned into a few blocks, which are materialized once with all their edges. In a
round trip, a block receives each value it needs once and returns one sum for it. Neither the edges nor the values
of intermediate nodes are shuffled. Edges of hot intermediate nodes bypass the blocks and use a join and aggregation.
"""

import math
import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almanac.functions.arrays import collect_sorted_structs
from almanac.operators.joins import skew_join
from almanac.operators.nested import with_row_id
from almanac.operators.skew import split_by_hot_keys
from almanac.settings import estimate_in_memory_partitions, get_rows_per_task
from almanac.sources.scratch import materialize

# Lets executors run the helpers below without having this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Values are replicated to every block that needs them, so use a few large blocks. Each edge takes four bytes.
_MIN_BLOCKS = 3
_PAGES_PER_BLOCK = 750
_MESSAGE_SCHEMA = "target bigint, origin bigint, nodes binary, vectors binary"


class MessagePassingGraph:
    """A materialized table of distinct edges, partitioned to pass values from ``side`` nodes to ``via`` nodes.

    ``nodes`` holds each ``side`` node with its ID ``node``, its ``degree`` and the ``blocks`` containing its
    edges. A values DataFrame has one row per node, with ``node``, ``blocks`` and non-null double columns.
    """

    def __init__(self, edges: DataFrame, side: str, via: str):
        spark, n_edges = edges.sparkSession, edges.count()
        n_pages = max(1, math.ceil(n_edges / get_rows_per_task(spark)))
        n_blocks = max(_MIN_BLOCKS, math.ceil(n_pages / _PAGES_PER_BLOCK))
        page_id = F.pmod(
            F.xxhash64(via), F.lit(n_blocks * math.ceil(n_pages / n_blocks))
        )
        regular_df, hot_df, _ = split_by_hot_keys(edges.select(side, via), [via])

        regular_df = regular_df.withColumn("block", page_id % n_blocks)
        all_edges = (
            regular_df
            if hot_df is None
            else regular_df.unionByName(hot_df, allowMissingColumns=True)
        )
        by_node = all_edges.groupBy(side, "block").count().groupBy(side)
        blocks = F.sort_array(F.collect_list("block")).alias("blocks")
        self.nodes = with_row_id(
            by_node.agg(F.sum("count").alias("degree"), blocks), "node"
        )

        # Within a block, an edge references its node by index into the block's sorted node IDs.
        local_index = (
            F.row_number().over(Window.partitionBy("block").orderBy("node")) - 1
        )
        index_df = self.nodes.select(
            side, "node", F.explode("blocks").alias("block")
        ).withColumn("place", local_index)
        pages = (
            skew_join(regular_df, index_df.drop("node"), [side, "block"])
            .repartition(estimate_in_memory_partitions(spark, n_edges), page_id)
            .groupBy(page_id.alias("page"), via)
            .agg(F.sort_array(F.collect_list("place")).alias("places"))
            .groupBy("page")
            .agg(collect_sorted_structs(via, "places").alias("members"))
            .select(
                (F.col("page") % n_blocks).alias("block"),
                F.col("members")[via].alias("keys"),
                F.transform("members.places", F.array_size).alias("degrees"),
                F.arrow_udf(_lists_to_binary, "binary")(
                    F.flatten("members.places")
                ).alias("places"),
            )
        )
        self._pages = materialize(pages, bucket_by="block")
        self._hot_links = (
            None
            if hot_df is None
            else materialize(hot_df.join(self.nodes, side).select(via, "node"))
        )
        self._side, self._via = side, via
        self._n_shards = max(
            _MIN_BLOCKS, math.ceil(self.nodes.count() / get_rows_per_task(spark))
        )

    def count_relaying(self) -> int:
        """Return the number of intermediate (``via``) nodes."""
        n_hot = (
            0
            if self._hot_links is None
            else self._hot_links.select(self._via).distinct().count()
        )
        return n_hot + (self._pages.agg(F.sum(F.array_size("degrees"))).first()[0] or 0)

    def named(self, values: DataFrame) -> DataFrame:
        """Return ``values`` with ``node`` and ``blocks`` replaced by each node's original key."""
        return (
            self.nodes.select(self._side, "node")
            .join(values.drop(self._side, "blocks"), "node")
            .drop("node")
        )

    def send(self, values: DataFrame, cols: Sequence[str]) -> DataFrame:
        """Return each ``via`` node with its ``degree`` and the sums of ``cols`` over its neighbours."""
        via = self._via

        def aggregate_block(pages: pa.Table, messages: pa.Table) -> pa.Table:
            _, vectors, _ = _unpack_messages(messages)
            sums = np.hstack([sums for _, _, sums in _sums_by_page(pages, vectors)])
            keys = pc.list_flatten(pages["keys"])
            degrees = pc.list_flatten(pages["degrees"]).cast(pa.int64())
            return pa.table([keys, degrees, *sums], [via, "degree", *cols])

        key_type = self._pages.schema["keys"].dataType.elementType.simpleString()
        result = _apply_per_block(
            self._pages,
            values,
            cols,
            aggregate_block,
            f"`{via}` {key_type}, {_sums_schema(cols)}",
        )
        return (
            result
            if self._hot_links is None
            else result.unionByName(self._send_to_hot(values, cols))
        )

    def round_trip(
        self,
        values: DataFrame,
        cols: Sequence[str],
        *,
        padding: float = 0,
        bias: float = 0,
    ) -> DataFrame:
        """Propagate values to the ``via`` nodes and back, returning the new values and each node's ``degree``.

        For each column in ``cols``, an intermediate node sums its neighbours' values and replies to all of them
        with ``(bias + sum) / (padding + degree)``. A node's new value is the sum of the replies it receives.
        """
        n_shards = self._n_shards

        def compute_replies(pages: pa.Table, messages: pa.Table) -> pa.Table:
            nodes, vectors, _ = _unpack_messages(messages)
            totals = np.zeros((1 + len(vectors), len(nodes)))
            for indices, degrees, sums in _sums_by_page(pages, vectors):
                np.add.at(totals[0], indices, 1.0)
                for total, replies in zip(
                    totals[1:], (bias + sums) / (padding + degrees)
                ):
                    np.add.at(total, indices, replies.repeat(degrees))
            return _pack_messages(
                nodes % n_shards, pages["block"][0].as_py(), nodes, totals
            )

        def sum_replies(messages: pa.Table) -> pa.Table:
            nodes, vectors, origins = _unpack_messages(messages.sort_by("origin"))
            node_ids, offsets = np.unique(nodes, return_index=True)
            degrees, *sums = np.add.reduceat(vectors, offsets, axis=1)
            blocks = pa.ListArray.from_arrays(np.append(offsets, len(nodes)), origins)
            return pa.table(
                [node_ids, blocks, degrees.astype(np.int64), *sums],
                ["node", "blocks", "degree", *cols],
            )

        replies = _apply_per_block(
            self._pages.drop("keys"), values, cols, compute_replies, _MESSAGE_SCHEMA
        ).groupBy("target")
        result = replies.applyInArrow(
            sum_replies, f"node bigint, blocks array<bigint>, {_sums_schema(cols)}"
        )
        if self._hot_links is None:
            return result

        hot_sums = [
            F.sum((bias + F.col(name)) / (padding + F.col("degree"))).alias(
                f"_hot_{name}"
            )
            for name in cols
        ]
        hot_result = (
            self._hot_links.join(
                F.broadcast(self._send_to_hot(values, cols)), self._via
            )
            .groupBy("node")
            .agg(F.count("*").alias("_hot_degree"), *hot_sums)
        )
        total_cols = [
            (F.zeroifnull(name) + F.zeroifnull(f"_hot_{name}")).alias(name)
            for name in ["degree", *cols]
        ]
        blocks = F.coalesce("blocks", F.array()).alias("blocks")
        return result.join(hot_result, "node", "full").select(
            "node", blocks, *total_cols
        )

    def _send_to_hot(self, values: DataFrame, cols: Sequence[str]) -> DataFrame:
        by_hot_node = self._hot_links.join(
            values.select("node", *cols), "node"
        ).groupBy(self._via)
        return by_hot_node.agg(
            F.count("*").alias("degree"), *[F.sum(name).alias(name) for name in cols]
        )


def _sums_schema(cols: Sequence[str]) -> str:
    return ", ".join(["degree bigint", *[f"`{name}` double" for name in cols]])


def _apply_per_block(
    pages: DataFrame,
    values: DataFrame,
    cols: Sequence[str],
    func: Callable,
    schema: str,
) -> DataFrame:
    """Cogroup each block's pages with the messages holding the values it needs, and apply ``func``."""

    def build_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, blocks = (
                pc.list_parent_indices(batch["blocks"]).to_numpy(),
                batch["blocks"].flatten().to_numpy(),
            )
            vectors = np.array([batch[name].to_numpy()[row_indices] for name in cols])
            yield from _pack_messages(
                blocks, 0, batch["node"].to_numpy()[row_indices], vectors
            ).to_batches()

    messages = values.select("node", "blocks", *cols).mapInArrow(
        build_messages, _MESSAGE_SCHEMA
    )
    return (
        pages.groupBy("block")
        .cogroup(messages.groupBy("target"))
        .applyInArrow(func, schema)
    )


def _lists_to_binary(lists: pa.Array) -> pa.Array:
    """Serialize each numeric list as one binary value, which is much faster to read than individual elements."""
    return pa.array(
        [numbers.values.to_numpy().tobytes() for numbers in lists], pa.binary()
    )


def _sums_by_page(
    pages: pa.Table, vectors: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield, per page, the edges' block-local node indices and the intermediate nodes' degrees and neighbour sums."""
    for packed, degree_list in zip(pages["places"], pages["degrees"]):
        indices, degrees = (
            np.frombuffer(packed.as_buffer(), np.int32).astype(np.intp),
            degree_list.values.to_numpy(),
        )
        offsets = degrees.cumsum() - degrees
        yield indices, degrees, np.array(
            [np.add.reduceat(vector[indices], offsets) for vector in vectors]
        )


def _pack_messages(
    targets: np.ndarray, origin: int, nodes: np.ndarray, vectors: np.ndarray
) -> pa.Table:
    """Build one message per target. Node IDs are delta-encoded for better compression."""
    order = np.argsort(targets, kind="stable")
    unique_targets, offsets = np.unique(targets[order], return_index=True)
    groups = np.split(order, offsets)[1:]
    return pa.table(
        {
            "target": unique_targets,
            "origin": np.full(len(unique_targets), origin, np.int64),
            "nodes": pa.array(
                [np.diff(nodes[group], prepend=0).tobytes() for group in groups],
                pa.binary(),
            ),
            "vectors": pa.array(
                [vectors[:, group].tobytes() for group in groups], pa.binary()
            ),
        }
    )


def _unpack_messages(messages: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode messages into sorted node IDs, their values (one array row per value column) and their origins."""
    nodes = [
        np.frombuffer(packed.as_buffer(), np.int64).cumsum()
        for packed in messages["nodes"]
    ]
    sizes = list(map(len, nodes))
    vectors = [
        np.frombuffer(packed.as_buffer()).reshape(-1, size)
        for packed, size in zip(messages["vectors"], sizes)
    ]
    nodes = np.concatenate(nodes)
    order = np.argsort(nodes, kind="stable")
    return (
        nodes[order],
        np.hstack(vectors).take(order, axis=1),
        messages["origin"].to_numpy().repeat(sizes)[order],
    )
