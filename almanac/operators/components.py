"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration merges every node into the node with the lowest hash that it is known to be connected to. That covers
at least its neighbours, so the graph shrinks by a constant factor on average and even a long path takes a logarithmic
number of iterations. Each task also runs union-find on its local edges, which eliminates most of those iterations.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.operators.joins import skew_join
from almanac.settings import get_rows_per_task
from almanac.sources.scratch import IterationCheckpointer, materialize

# Limits the edges a task holds in memory: one million at Spark's default Arrow batch size.
_BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each ``node`` with its ``component`` (the smallest node ID in it) and ``component_size``.

    Node IDs are integers and edges are undirected. An isolated node needs a self-loop to be included.
    """
    edge_checkpointer = IterationCheckpointer()
    edges = edge_checkpointer.advance(
        edges.select(F.col(src_col).cast("long"), F.col(dst_col).cast("long")).toDF(
            "a", "b"
        )
    )
    mappings = []
    while edges.count() > get_rows_per_task(edges.sparkSession):
        candidates = _propose_labels(edges, len(mappings), _BATCHES_PER_CHUNK)
        mappings.append(
            materialize(
                candidates.groupBy("node").agg(F.min_by("label", "draw").alias("label"))
            )
        )
        edges = edge_checkpointer.advance(_contract_edges(edges, mappings[-1]))

    # The remaining edges fit in a single task, which resolves their components completely.
    label_checkpointer = IterationCheckpointer()
    labels = label_checkpointer.advance(
        _propose_labels(
            edges.coalesce(1), len(mappings), get_rows_per_task(edges.sparkSession)
        ).drop("draw")
    )
    # Applying the mappings in reverse keeps each join as small as the graph was at that iteration.
    for mapping in reversed(mappings):
        joined = skew_join(
            mapping, labels.toDF("label", "later_label"), "label", "left"
        )
        labels = label_checkpointer.advance(
            joined.select("node", F.coalesce("later_label", "label").alias("label"))
        )

    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return skew_join(labels, components, "label").drop("label")


def _propose_labels(edges: DataFrame, seed: int, batches_per_chunk: int) -> DataFrame:
    """Within each chunk of edges, ``label`` every ``node`` with the reachable node of lowest hash (``draw``)."""

    def label_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, batches_per_chunk):
            a, b, hash_a, hash_b = (
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            )
            hashes, first_seen, endpoints = np.unique(
                np.append(hash_a, hash_b), return_index=True, return_inverse=True
            )
            nodes = np.append(a, b)[first_seen]
            endpoints = endpoints.reshape(2, -1)
            root = np.arange(len(hashes))
            while (root[endpoints[0]] != root[endpoints[1]]).any():
                np.minimum.at(
                    root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
                )
                while (root != root[root]).any():
                    root = root[root]
            yield pa.record_batch(
                {"node": nodes, "label": nodes[root], "draw": hashes[root]}
            )

    # Hashing a single 64-bit integer is one-to-one, so node hashes cannot collide.
    hashed = edges.select(
        "a",
        "b",
        *[F.xxhash64(F.lit(seed), name).alias(f"draw_{name}") for name in ("a", "b")],
    )
    return hashed.mapInArrow(label_chunks, "node bigint, label bigint, draw bigint")


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each node with its label, then drop self-loops and duplicate edges."""
    relabelled = edges
    for endpoint in ("a", "b"):
        relabelled = skew_join(
            relabelled, labels.toDF(endpoint, f"label_{endpoint}"), endpoint, like=edges
        )
    cross_edges = relabelled.filter(F.col("label_a") != F.col("label_b"))
    return (
        cross_edges.select(
            F.least("label_a", "label_b"), F.greatest("label_a", "label_b")
        )
        .toDF("a", "b")
        .distinct()
    )
