"""Node embeddings for a bipartite graph, in which nodes with similar neighbours lie close together.

Implements regularised spectral embedding (Qin and Rohe, 2013) by subspace iteration: pseudo-random vectors are
repeatedly propagated across the edges and converge to the dominant eigenspace. The edges stay in their
partitions, and only the vectors of one side are transferred.
"""

import logging
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.operators.relay import MessagePassingGraph
from almanac.sources.scratch import IterationCheckpointer, materialize

_log = logging.getLogger(__name__)

# Added to every degree so that the many nodes with one or two edges do not obscure the global structure.
_DEGREE_REGULARIZATION = 10
# Re-orthonormalise after this many iterations, or all axes would converge to the dominant eigenvector.
_ITERATIONS_PER_CYCLE = 3
# Eigenvalues below this fraction of the largest are numerical noise.
_NOISE_FLOOR = 1e-12
_MAX_CYCLES = 100


def spectral_embedding(
    edges: DataFrame,
    node_col: str,
    neighbor_col: str,
    *,
    dimensions: int,
    tolerance: float = 0.03,
) -> DataFrame:
    """Return a materialised table of the nodes in ``node_col``, each with its ``degree`` and a unit vector in ``axis_<n>``.

    The sum of the estimated eigenvalues increases towards that of the dominant ones. Iteration stops when its
    relative increase over a cycle is at most ``tolerance``.
    """
    axes = [f"axis_{index}" for index in range(dimensions)]
    regularized_degree = F.col("degree") + _DEGREE_REGULARIZATION

    def divide_axes(nodes: DataFrame, divisor: Column) -> DataFrame:
        return nodes.withColumns({axis: F.col(axis) / divisor for axis in axes})

    def scale_by_degree(nodes: DataFrame) -> DataFrame:
        return divide_axes(nodes, F.sqrt(regularized_degree))

    random_init = {
        axis: F.xxhash64(neighbor_col, F.lit(axis)) / 2.0**63 for axis in axes
    }
    graph = MessagePassingGraph(edges, neighbor_col, node_col)
    checkpointer = IterationCheckpointer()
    eigenvalue_sum = 0.0
    vectors, _ = _orthonormalize(
        checkpointer.advance(graph.nodes.withColumns(random_init)), axes
    )
    for cycle in range(_MAX_CYCLES):
        for _ in range(_ITERATIONS_PER_CYCLE):
            vectors = scale_by_degree(
                graph.round_trip(
                    scale_by_degree(vectors), axes, padding=_DEGREE_REGULARIZATION
                )
            )
        vectors, singular_values = _orthonormalize(checkpointer.advance(vectors), axes)
        previous_sum = eigenvalue_sum
        eigenvalue_sum = (singular_values ** (1 / _ITERATIONS_PER_CYCLE)).sum()
        _log.info(
            "After %d cycles the eigenvalues add up to %.4f", cycle + 1, eigenvalue_sum
        )
        if eigenvalue_sum <= previous_sum * (1 + tolerance):
            break
    else:
        raise RuntimeError(f"The embedding has not settled after {_MAX_CYCLES} cycles.")

    norm = F.sqrt(sum(F.pow(axis, 2) for axis in axes))
    nodes = graph.send(scale_by_degree(vectors), axes).withColumn(
        "length", F.coalesce(F.nullifzero(norm), F.lit(1.0))
    )
    return materialize(
        divide_axes(nodes, F.col("length")).select(node_col, "degree", *axes)
    )


def _orthonormalize(nodes: DataFrame, axes: list[str]) -> tuple[DataFrame, np.ndarray]:
    """Orthonormalise the ``axes`` columns and return the result with the singular values of the input."""
    dot_products = [
        f"coalesce(sum({left} * {right}), 0)"
        for left, right in combinations_with_replacement(axes, 2)
    ]
    gram_matrix = np.zeros((len(axes), len(axes)))
    gram_matrix[np.triu_indices(len(axes))] = nodes.selectExpr(*dot_products).first()

    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix, UPLO="U")
    transform = eigenvectors / np.sqrt(
        np.where(eigenvalues > _NOISE_FLOOR * eigenvalues.max(), eigenvalues, np.inf)
    )
    axis_exprs = [
        " + ".join(f"{axis} * {weight}D" for axis, weight in zip(axes, weights))
        for weights in transform.T
    ]
    return nodes.withColumns(dict(zip(axes, map(F.expr, axis_exprs)))), np.sqrt(
        eigenvalues.clip(0)
    )
