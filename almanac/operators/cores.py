"""K-core of a bipartite graph, given as a materialized edge list without nulls or duplicates.

Removing low-degree nodes lowers their neighbours' degrees in turn. Steps that remove many nodes rewrite the remaining
edges. A cascade of small steps can be arbitrarily long, so those steps read only the edges of the removed nodes.
"""

from collections import Counter
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.operators.bipartite import degrees
from almanac.operators.joins import skew_join
from almanac.settings import get_rows_per_task
from almanac.sources.scratch import IterationCheckpointer, materialize, temporary_tables

# A step is small if it removes at most this many nodes. Sorting the edges for small steps costs about as much as
# the regular steps that are tried first.
_SMALL_STEP_THRESHOLD = 1_000
_SMALL_STEPS_BEFORE_SORT = 6


def find_k_core(links: DataFrame, min_links: dict[str, int]) -> DataFrame:
    """Return the largest subset of edges in which every node's degree is at least ``min_links`` for its side."""
    edge_checkpointer = IterationCheckpointer()
    node_checkpointer = IterationCheckpointer()
    sides = cycle(min_links)
    pending_sides = set(min_links)
    n_small_steps = 0
    while pending_sides:
        side = next(sides)
        low_degree = node_checkpointer.advance(
            degrees(links, side).filter(F.col("degree") < min_links[side]).select(side)
        )
        if not (n_low_degree := low_degree.count()):
            pending_sides.discard(side)
            continue
        n_small_steps = (
            n_small_steps + 1 if n_low_degree <= _SMALL_STEP_THRESHOLD else 0
        )
        if n_small_steps <= _SMALL_STEPS_BEFORE_SORT:
            remaining = skew_join(links, low_degree, side, "left_anti")
            pending_sides = set(min_links) - {side}
        else:
            remaining = links
            pending_sides = set(min_links)
            n_small_steps = 0
            for node_col, nodes in _propagate_removals(
                links, min_links, low_degree
            ).items():
                removed = links.sparkSession.createDataFrame(
                    zip(nodes), links.select(node_col).schema
                )
                remaining = remaining.join(F.broadcast(removed), node_col, "left_anti")
        links = edge_checkpointer.advance(remaining.select(*links.columns))
    return links


@temporary_tables()
def _propagate_removals(
    links: DataFrame, min_links: dict[str, int], weak: DataFrame
) -> dict[str, set]:
    """Return the nodes to remove per side, cascading from the low-degree nodes in ``weak`` while steps stay small.

    At most one task's worth of edges is collected in total, which also bounds the result. Any further removals
    are left to later steps.
    """
    [side], opposite = weak.columns, dict(zip(min_links, reversed(min_links)))
    edges_by_side = {
        src: _materialize_sorted_edges(links, src, dst) for src, dst in opposite.items()
    }
    frontier = {node for (node,) in weak.collect()}
    row_budget = get_rows_per_task(links.sparkSession)
    decrements = {node_col: Counter() for node_col in opposite}
    removed = {side: set(frontier), opposite[side]: set()}
    while 0 < len(frontier) <= _SMALL_STEP_THRESHOLD and row_budget:
        neighbours = (
            edges_by_side[side]
            .filter(F.col(side).isin(list(frontier)))
            .drop(side)
            .take(row_budget)
        )
        side, row_budget = opposite[side], row_budget - len(neighbours)
        decrements[side].update(node for node, _ in neighbours)
        frontier = {
            node
            for node, degree in neighbours
            if degree - decrements[side][node] < min_links[side]
        } - removed[side]
        removed[side] |= frontier
    return removed


def _materialize_sorted_edges(
    links: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Materialize the edges with the ``dst_col`` node's degree, sorted for Parquet data skipping on ``src_col``."""
    edges_with_degree = skew_join(links, degrees(links, dst_col), dst_col).select(
        src_col, dst_col, "degree"
    )
    return materialize(edges_with_degree.orderBy(src_col, dst_col))
