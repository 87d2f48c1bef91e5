"""A baseline model of scores as a global mean plus a per-rater and a per-item bias.

The biases minimise the squared error with an L2 penalty. Given the item biases, the optimal rater biases have a
closed form, which leaves a linear system over the items alone. It is solved by the conjugate gradient method,
with one round of message passing from items to raters and back per iteration.
"""

import logging
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.operators.joins import skew_join
from almanac.operators.relay import MessagePassingGraph
from almanac.sources.scratch import IterationCheckpointer, materialize

_log = logging.getLogger(__name__)

_MAX_ITERATIONS = 1_000


@dataclass(frozen=True)
class BiasModel:
    """A fitted bias model. Both tables have their key, ``n_scores`` and ``offset``; ``mean`` is None without scores."""

    mean: float | None
    raters: DataFrame
    items: DataFrame


def fit_bias_model(
    scores: DataFrame,
    rater_col: str,
    item_col: str,
    score_col: str,
    *,
    penalty: float,
    tolerance: float,
) -> BiasModel:
    """Fit each bias to within ``tolerance`` of its optimum, from a materialised table with one row per rater and item."""
    if penalty <= 0:
        raise ValueError(
            "The penalty must be positive for the best offsets to be unique."
        )
    mean = scores.agg(F.avg(score_col)).first()[0]
    centred = scores.select(rater_col, item_col, F.col(score_col) - F.lit(mean)).toDF(
        "rater", "item", "surplus"
    )
    graph = MessagePassingGraph(centred, "item", "rater")
    rater_totals = materialize(_aggregate_residuals(centred, "rater"))
    item_biases = _solve_item_biases(
        graph,
        _build_item_system(graph, centred, rater_totals, penalty),
        penalty,
        tolerance,
    )

    items = graph.named(item_biases).select("item", "degree", "offset")
    raters = rater_totals.drop("degree").join(
        graph.send(item_biases, ["offset"]), "rater"
    )
    raters = raters.select(
        "rater",
        "degree",
        (F.col("surplus") - F.col("offset")) / _regularized_degree(penalty),
    )
    return BiasModel(
        mean,
        raters.toDF(rater_col, "n_scores", "offset"),
        items.toDF(item_col, "n_scores", "offset"),
    )


def _regularized_degree(penalty: float) -> Column:
    """Return the degree plus the penalty, the divisor that converts a node's residual sum to its bias."""
    return F.col("degree") + penalty


def _aggregate_residuals(centred: DataFrame, key_col: str) -> DataFrame:
    return centred.groupBy(key_col).agg(
        F.count("*").alias("degree"), F.sum("surplus").alias("surplus")
    )


def _build_item_system(
    graph: MessagePassingGraph,
    centred: DataFrame,
    rater_totals: DataFrame,
    penalty: float,
) -> DataFrame:
    """Compute each item's initial ``residual`` (with all item biases at 0) and the diagonal dominance ``margin``
    of its equation."""
    rater_terms = rater_totals.select(
        "rater",
        (F.col("surplus") / _regularized_degree(penalty)).alias("explained"),
        (penalty / _regularized_degree(penalty)).alias("slack"),
    )
    margin = penalty + F.sum("slack")
    residual = F.sum("surplus") - F.sum("explained")
    by_item = skew_join(centred, rater_terms, "rater").groupBy("item")
    return graph.nodes.join(
        by_item.agg(margin.alias("margin"), residual.alias("residual")), "item"
    ).drop("item")


def _solve_item_biases(
    graph: MessagePassingGraph, system: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    """Solve for the item biases and return the graph's node values with each item's ``degree`` and ``offset``.

    The system is diagonally dominant, so the largest residual-to-margin ratio bounds the error of every bias.
    That bound is the stopping criterion, rather than a fixed iteration count.
    """
    preconditioner = _regularized_degree(penalty)
    residual = F.col("residual")
    direction = F.col("direction")
    convergence_metrics = F.sum(residual * residual / preconditioner), F.max(
        F.abs(residual) / F.col("margin")
    )
    matvec = preconditioner * direction - F.col("echo")

    checkpointer = IterationCheckpointer()
    previous_norm = math.inf
    items = checkpointer.advance(
        system.withColumns({"offset": F.lit(0.0), "direction": F.lit(0.0)})
    )
    for iteration in range(_MAX_ITERATIONS):
        norm, error_bound = items.agg(*convergence_metrics).first()
        _log.info(
            "After %d iterations no offset is more than %s off", iteration, error_bound
        )
        if error_bound is None or error_bound <= tolerance:
            return items.select("node", "blocks", "degree", "offset")

        items = items.withColumn(
            "direction", residual / preconditioner + norm / previous_norm * direction
        )
        messages = graph.round_trip(
            items.withColumn("echo", direction), ["echo"], padding=penalty
        )
        items = checkpointer.advance(
            items.drop("blocks", "degree").join(messages.hint("merge"), "node"),
            bucket_by="node",
        )

        step_size = norm / items.agg(F.sum(direction * matvec)).first()[0]
        updates = {
            "offset": F.col("offset") + step_size * direction,
            "residual": residual - step_size * matvec,
        }
        items = items.withColumns(updates).drop("echo")
        previous_norm = norm
    raise RuntimeError(
        f"The offsets may still be {error_bound} off after {_MAX_ITERATIONS} iterations."
    )
