"""Temperature sampling: sample sources in proportion to a power of their token shares.

An exponent of 1 preserves the original shares, and 0 weights all sources equally. In between, large sources are
downsampled and small ones upsampled. Texts are never shuffled: each source gets a single cutoff, and each
document's hash determines which side of the cutoff it falls on.
"""

import logging
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almanac.llm.columns import select_with_passthrough, restore_columns
from almanac.operators.joins import skew_join
from almanac.sources.scratch import materialize

_log = logging.getLogger(__name__)

_BISECTION_STEPS = 50
_ROUNDING_TOLERANCE = 1e-12


def mix_sources(
    docs: DataFrame,
    *,
    budget_share: float = 1.0,
    target_entropy: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Sample ``budget_share`` times the total ``n_tokens``, returning one row each time a document is sampled.

    Uses the largest exponent whose weights reach ``target_entropy``, a fraction of the uniform entropy. If that
    would repeat a ``source`` more than ``max_epochs`` times, uses the smallest exponent within that limit.

    Each source's documents are hashed into blocks, which are read in a new permutation each epoch until the source's
    quota is met, overshooting by less than one document. Adds the source's ``weight``, the zero-based ``epoch``,
    and the block's ``position``, from 0 to about 1. Sorting by position interleaves the sources evenly.

    A null source is treated as its own source. Null or negative ``n_tokens`` count as 0, and sources without tokens
    are skipped. Rows of a source with the same ``doc_id``, including null, are sampled together as one document.
    Empty input produces empty output. The result depends on ``seed``, but not on the input partitioning.
    """
    if not 0 < budget_share <= max_epochs:
        raise ValueError(
            f"The budget share must be positive and at most {max_epochs} epochs, not {budget_share}."
        )
    keys = {
        "source": F.coalesce(
            F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
        ),
        "draw": F.xxhash64(F.lit(seed), "doc_id"),
    }
    tokens = F.greatest("n_tokens", F.lit(0)).cast("long")
    token_counts = materialize(
        docs.select(*keys.values(), tokens).toDF(*keys, "tokens")
    )
    # With sqrt(n) blocks for a source of n documents, both cutoff windows cover only about sqrt(n) rows.
    totals = token_counts.groupBy("source").agg(
        F.sum("tokens").alias("total"), F.ceil(F.sqrt(F.count("*"))).alias("blocks")
    )
    quotas = _compute_token_quotas(
        materialize(totals.filter("total > 0")),
        budget_share,
        target_entropy,
        max_epochs,
    )
    plan = materialize(
        quotas.join(_find_epoch_cutoffs(token_counts, quotas, seed), "source", "left")
    )

    joined = skew_join(
        select_with_passthrough(docs, **keys), plan, "source", like=token_counts
    )
    is_within_cutoff = F.struct(
        _block_order(seed, "epochs").alias("order"), "draw"
    ) <= F.col("cut")
    n_copies = F.col("epochs") + is_within_cutoff.eqNullSafe(True).cast("long")
    sampled = joined.withColumn(
        "epoch", F.explode(F.when(n_copies > 0, F.sequence(F.lit(0), n_copies - 1)))
    )
    progress = F.col("epoch") + _block_order(seed, "epoch") / 2.0**64 + 0.5
    return restore_columns(
        sampled,
        docs,
        weight="weight",
        epoch="epoch",
        position=progress * F.col("total") / F.col("quota"),
    )


def solve_exponent(
    sizes: np.ndarray,
    counts: np.ndarray,
    budget_share: float,
    target_entropy: float,
    max_epochs: float,
) -> float:
    """Solve for the ``mix_sources`` exponent, given ``counts[i]`` sources of ``sizes[i]`` tokens each."""
    shares = sizes / (sizes @ counts)

    def compute_weights(exponent: float) -> np.ndarray:
        return shares**exponent / (shares**exponent @ counts)

    def is_below_target_entropy(exponent: float) -> bool:
        entropy = (
            -(compute_weights(exponent) * np.log(compute_weights(exponent))) @ counts
        )
        return entropy < target_entropy * np.log(counts.sum()) - _ROUNDING_TOLERANCE

    def is_within_max_epochs(exponent: float) -> bool:
        return budget_share * (compute_weights(exponent) / shares).max() <= max_epochs

    return max(
        _find_min_exponent(is_below_target_entropy),
        _find_min_exponent(is_within_max_epochs),
    )


def _find_min_exponent(predicate: Callable[[float], bool]) -> float:
    """Bisect for the smallest exponent in [0, 1] that satisfies a monotonic ``predicate``; return 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def _compute_token_quotas(
    totals: DataFrame, budget_share: float, target_entropy: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``weight`` and token ``quota``, split into full ``epochs`` and a remainder (``rest``)."""
    # Safe to collect: there are at most sqrt(2 * total tokens) distinct sizes, regardless of the number of sources.
    sizes, counts = (
        column.to_numpy()
        for column in totals.groupBy("total").count().toArrow().sort_by("total").columns
    )
    exponent = (
        solve_exponent(sizes, counts, budget_share, target_entropy, max_epochs)
        if len(sizes)
        else 1.0
    )
    _log.info("Mixing %d sources with the exponent %.4f", counts.sum(), exponent)
    weight = F.pow("total", exponent) / float(sizes**exponent @ counts)
    quota = F.least(
        F.round(weight * budget_share * float(sizes @ counts)),
        F.floor(F.col("total") * max_epochs),
    )
    quotas = totals.withColumns({"weight": weight, "quota": quota.cast("long")})
    return quotas.withColumns(
        {"epochs": F.expr("quota div total"), "rest": F.col("quota") % F.col("total")}
    )


def _block_order(seed: int, epoch_col: str) -> Column:
    """Return a sort key that permutes a source's blocks for the given epoch."""
    return F.xxhash64(F.lit(seed), "source", epoch_col, F.pmod("draw", "blocks"))


def _find_epoch_cutoffs(
    token_counts: DataFrame, quotas: DataFrame, seed: int
) -> DataFrame:
    """Find the cutoff (``cut``) for each source with a partial epoch: its last block's ``order`` and last ``draw``."""
    ordered = skew_join(token_counts, quotas.filter("rest > 0"), "source").withColumn(
        "order", _block_order(seed, "epochs")
    )
    last_blocks = materialize(_find_remainder_cutoff(ordered, "order"))
    last_block_docs = skew_join(ordered.drop("rest"), last_blocks, ["source", "order"])
    return _find_remainder_cutoff(last_block_docs, "order", "draw").select(
        "source", F.struct("order", "draw").alias("cut")
    )


def _find_remainder_cutoff(df: DataFrame, *order_cols: str) -> DataFrame:
    """Find the ``order_cols`` values where each source's cumulative tokens reach ``rest``, and the remainder there."""
    sums = df.groupBy("source", "rest", *order_cols).agg(
        F.sum("tokens").alias("tokens")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("source").orderBy(*order_cols)
    ) - F.col("tokens")
    return (
        sums.withColumn("rest", F.col("rest") - preceding_tokens)
        .filter("rest BETWEEN 1 AND tokens")
        .drop("tokens")
    )
