"""Iterative algorithms on bipartite graphs, such as readers and books.

The input is a materialized edge list with one column per side and one row per edge, without nulls or duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.operators.relay import MessagePassingGraph
from almanac.sources.scratch import IterationCheckpointer


def degrees(edges: DataFrame, side: str) -> DataFrame:
    """Return the degree of each node on one side of the graph."""
    return edges.groupBy(side).agg(F.count("*").alias("degree"))


def page_rank(
    edges: DataFrame, side: str, other_side: str, *, iterations: int, damping: float
) -> DataFrame:
    """Return the nodes of ``side`` with their ``degree`` and ``rank`` after exactly ``iterations`` PageRank updates.

    Initial ranks are uniform across both sides and sum to 1. A side's ranks depend only on the other side's
    previous ranks, so only one side is computed per iteration, which halves the work.
    """
    graph = MessagePassingGraph(edges, side, other_side)
    rank = F.col("rank")
    checkpointer = IterationCheckpointer()
    initial_rank = 1 / max(1, graph.nodes.count() + graph.count_relaying())
    teleport = (1 - damping) * initial_rank

    def update_ranks(messages: DataFrame, other_side_bias: float) -> DataFrame:
        aggregated = graph.round_trip(messages, ["rank"], bias=other_side_bias)
        return checkpointer.advance(
            aggregated.withColumn("rank", teleport + damping * rank)
        )

    ranks = graph.nodes.withColumn("rank", F.lit(initial_rank))
    if iterations % 2:
        # A single iteration is a round trip in which the other side keeps its initial rank.
        ranks = update_ranks(ranks.withColumn("rank", F.lit(0.0)), initial_rank)
    for _ in range(iterations // 2):
        ranks = update_ranks(
            ranks.withColumn("rank", damping * rank / F.col("degree")), teleport
        )
    return graph.named(ranks)
