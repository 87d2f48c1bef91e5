"""k-means clustering that gives the same groups however the rows are partitioned.

The method is sensitive to its starting centres, and restarting it on all rows multiplies its cost. So all rows
are first summarised by a few hundred weighted candidates, drawn the more readily the further they lie from those
before (k-means||; Bahmani and others, 2012). Many starts are compared on these, and the best one is refined.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from almanac.sources.scratch import materialize

Centroids = list[list[float]]

# Points closer than this differ only by floating-point noise, and count as one.
_RESOLUTION = 2.0**-30
_SAMPLING_PASSES = 4
_SAMPLES_PER_CLUSTER = 12
_N_INITIALIZATIONS = 100
_MAX_ITERATIONS = 300
# Refining stops once no more than this share of the rows is nearer to another group's mean than to its own.
_REASSIGNMENT_TOLERANCE = 0.005


def fit_clusters(points: DataFrame, features: Sequence[str], k: int) -> Column:
    """Fit ``k`` groups, or as many as there are distinct points, and return a row's group as an expression.

    ``points`` is a stored table with finite ``features``. Groups are numbered from 0 by ascending mean of
    the first feature, and none is empty.
    """
    centres = _initialize_centroids(points, features, k)
    return refine_clusters(points, features, centres) if len(centres) > 1 else F.lit(0)


def refine_clusters(
    points: DataFrame, features: Sequence[str], centres: Centroids
) -> Column:
    """``fit_clusters`` from given centres: two or more, but no more than there are distinct points."""
    earlier_group = None
    for _ in range(_MAX_ITERATIONS):
        nearest = _nearest_centroid(features, centres)
        groups = _summarize_clusters(points, features, nearest["group"], earlier_group)
        if unused := set(range(len(centres))) - {group.number for group in groups}:
            farthest = (
                points.orderBy(nearest["distance"].desc(), *features)
                .select(*features)
                .first()
            )
            centres = [
                list(farthest) if number == min(unused) else centre
                for number, centre in enumerate(centres)
            ]
            earlier_group = None
        elif sum(group.n_moved for group in groups) > _REASSIGNMENT_TOLERANCE * sum(
            group.n_rows for group in groups
        ):
            centres, earlier_group = [group.mean for group in groups], nearest["group"]
        else:
            # The centres are the means of the earlier groups, so those are the groups shown to be settled.
            ascending = sorted(centres)
            return F.lit([ascending.index(centre) for centre in centres])[earlier_group]
    raise RuntimeError(
        f"The groups have not settled after {_MAX_ITERATIONS} iterations."
    )


def _nearest_centroid(features: Sequence[str], centres: Centroids) -> Column:
    """A struct of the squared ``distance`` to the nearest centre and that centre's ``group``."""

    def option(number: int, centre: list[float]) -> Column:
        distance = F.expr(
            " + ".join(
                f"pow(`{name}` - {value}D, 2)" for name, value in zip(features, centre)
            )
        )
        return F.struct(distance.alias("distance"), F.lit(number).alias("group"))

    return F.least(*[option(number, centre) for number, centre in enumerate(centres)])


def _summarize_clusters(
    points: DataFrame, features: Sequence[str], group: Column, earlier: Column | None
) -> list[Row]:
    """One row per group: its size, how many of its rows were in another group before, and its mean."""
    moved = F.lit(True) if earlier is None else F.col("number") != earlier
    groups = (
        points.select(*features, group.alias("number"))
        .withColumn("moved", moved)
        .groupBy("number")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if("moved").alias("n_moved"),
            F.array(*map(F.avg, features)).alias("mean"),
        )
    )
    return sorted(groups.collect())


def _initialize_centroids(
    points: DataFrame, features: Sequence[str], k: int
) -> Centroids:
    """The best of many k-means++ draws (Arthur and Vassilvitskii, 2007) from the weighted candidates."""
    sample, copies = _sample_candidates(points, features, k * _SAMPLES_PER_CLUSTER)
    if len(sample) <= k:
        return sample.tolist()

    random, starts = np.random.default_rng(0), []
    for _ in range(_N_INITIALIZATIONS):
        chosen, distances, chances = [], np.inf, copies
        for _ in range(k):
            chosen.append(
                sample[random.choice(len(sample), p=chances / chances.sum())].tolist()
            )
            distances = np.minimum(
                distances, np.square(sample - chosen[-1]).sum(axis=1)
            )
            chances = copies * distances
        starts.append((chances.sum(), chosen))
    return min(starts)[1]


def _sample_candidates(
    points: DataFrame, features: Sequence[str], per_pass: int
) -> tuple[np.ndarray, np.ndarray]:
    """Distinct points drawn from all rows, and how many rows are nearest to each."""
    on_grid = F.array(
        *[F.rint(F.col(name) / _RESOLUTION) * _RESOLUTION for name in features]
    )
    distinct = materialize(points.groupBy(on_grid.alias("point")).count())
    drawn = []
    for draw in range(_SAMPLING_PASSES):
        weight = F.col("count") * (
            _nearest_candidate(drawn)["distance"] if drawn else 1
        )
        # The first to arrive in a race of exponential times are a draw in proportion to the weights.
        arrival = -F.log(
            (F.shiftrightunsigned(F.xxhash64(F.lit(draw), "point"), 11) + 1) / 2.0**53
        ) / F.col("weight")
        racing = distinct.withColumn("weight", weight).withColumn(
            "arrival", F.when(F.col("weight") > 0, arrival)
        )
        first = racing.orderBy(F.asc_nulls_last("arrival"), "point").take(per_pass)
        drawn += [row.point for row in first if row.arrival is not None]
    counts = distinct.groupBy(_nearest_candidate(drawn)["number"]).agg(F.sum("count"))
    return np.array(drawn), np.array([count for _, count in sorted(counts.collect())])


def _nearest_candidate(candidates: Centroids) -> Column:
    """Like ``_nearest`` for the column ``point`` and more centres than generated code can hold."""
    centres = np.array(candidates)

    @F.arrow_udf("distance double, number bigint")
    def nearest(points: pa.Array) -> pa.Array:
        rows = points.flatten().to_numpy().reshape(len(points), -1)
        distances = np.full(len(rows), np.inf)
        numbers = np.zeros(len(rows), np.int64)
        for number, centre in enumerate(centres):
            offsets = rows - centre
            own = np.einsum("ij,ij->i", offsets, offsets)
            numbers[own < distances] = number
            np.minimum(distances, own, out=distances)
        return pa.StructArray.from_arrays([distances, numbers], ["distance", "number"])

    return nearest("point")
