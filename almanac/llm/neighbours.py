"""Approximate nearest neighbour search by inner product, using multi-index hashing of learned binary codes.

The index is partitioned into shards and the queries into blocks, both of bounded size. Each block probes each
shard in a separate task, which emits only the top-k rows per query.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.llm.binary_codes import Shard, encode, learn_rotation
from almanac.operators.ordering import top_k_per_group
from almanac.sources.scratch import materialize

# Maximum vectors and total vector components (16 MB) per shard or block.
_MAX_VECTORS = 1 << 15
_MAX_COMPONENTS = 1 << 21
_MIN_BLOCK_QUERIES = 64
# Cells, or (shard, block) pairs, are hash-partitioned across tasks. Extra partitions reduce collisions.
_TASKS_PER_CELL = 4


@dataclass(frozen=True)
class VectorIndex:
    """A materialized table of ``vec_id``, ``embedding`` and ``code``, plus the ``rotation`` used for encoding."""

    rows: DataFrame
    rotation: np.ndarray


def build_index(
    vectors: DataFrame, *, bits: int = 128, sample_rows: int = 4_096, seed: int = 0
) -> VectorIndex:
    """Encode each ``embedding`` as a binary code, using a rotation learned from at most ``sample_rows`` rows.

    Drops rows with a null ``vec_id``, and vectors that are null, all zero, contain a null or non-finite
    component, or differ from the most common dimension. For duplicate ids, the smallest vector is kept.
    """
    if bits <= 0 or bits % 64:
        raise ValueError(f"A code has a positive multiple of 64 bits, not {bits}.")
    valid_vectors = materialize(_clean_vectors(vectors))
    most_common = (
        valid_vectors.groupBy(F.size("embedding").alias("size"))
        .count()
        .orderBy(F.desc("count"), "size")
        .first()
    )
    dimension, count = most_common or (1, 1)
    valid_vectors = valid_vectors.filter(F.size("embedding") == dimension)
    sample_key = F.xxhash64(F.lit(seed), "vec_id") / 2.0**64 + 0.5
    sample = (
        valid_vectors.filter(sample_key <= 2 * sample_rows / count)
        .orderBy(sample_key)
        .limit(sample_rows)
        .toArrow()
    )
    rotation = learn_rotation(
        _to_matrix(sample["embedding"].combine_chunks(), dimension), bits, seed
    )

    @F.arrow_udf("array<bigint>")
    def encode_embeddings(embeddings: pa.Array) -> pa.Array:
        codes = encode(_to_matrix(embeddings, dimension), rotation)
        return pa.FixedSizeListArray.from_arrays(codes.ravel(), codes.shape[1]).cast(
            pa.list_(pa.int64())
        )

    return VectorIndex(
        materialize(valid_vectors.withColumn("code", encode_embeddings("embedding"))),
        rotation,
    )


def find_nearest_neighbours(
    index: VectorIndex, queries: DataFrame, *, neighbours: int, recall: float = 0.95
) -> DataFrame:
    """Return each query's top matches by inner product: ``query_id``, one-based ``rank``, ``vec_id`` and ``score``.

    ``queries`` has the same schema and validation rules as the index input. A query never matches its own id,
    and gets all other vectors if there are fewer than ``neighbours``. Scores are exact, in double precision,
    and ties go to the smaller id. ``recall`` is the target probability of finding the farthest true neighbour;
    closer ones are more likely to be found. Probing saves work only when neighbours are much closer than other
    vectors. The result is empty if there are no queries or no indexed vectors.
    """
    spark = queries.sparkSession
    rotation = index.rotation
    dimension = rotation.shape[0]
    words_per_code = rotation.shape[1] // 64
    queries = materialize(
        _clean_vectors(queries).filter(F.size("embedding") == dimension)
    )
    capacity = max(1, min(_MAX_VECTORS, _MAX_COMPONENTS // dimension))
    n_queries = queries.count()
    n_shards = max(1, math.ceil(index.rows.count() / capacity))
    blocks_for_parallelism = min(
        math.ceil(2 * spark.sparkContext.defaultParallelism / n_shards),
        n_queries // _MIN_BLOCK_QUERIES,
    )
    n_blocks = max(1, math.ceil(n_queries / capacity), blocks_for_parallelism)

    def search_shard(index_rows: pa.Table, query_rows: pa.Table) -> pa.Table:
        matches = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        if len(index_rows) and len(query_rows):
            index_vectors, query_vectors = (
                _to_matrix(table["embedding"].combine_chunks(), dimension)
                for table in (index_rows, query_rows)
            )
            codes = (
                index_rows["code"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(-1, words_per_code)
            )
            shard = Shard(
                index_rows["vec_id"].to_numpy(),
                index_vectors,
                codes,
                neighbours,
                recall,
            )
            matches = shard.search(
                query_rows["vec_id"].to_numpy(),
                query_vectors,
                encode(query_vectors, rotation),
            )
        return pa.table(list(matches), ["query_id", "vec_id", "score"])

    index_shards = index.rows.withColumn(
        "shard", _hash_partition_id(n_shards)
    ).withColumn("block", _explode_partition_ids(n_blocks))
    query_blocks = queries.withColumn("block", _hash_partition_id(n_blocks)).withColumn(
        "shard", _explode_partition_ids(n_shards)
    )
    # Task cost scales with the number of pairs rather than bytes, so AQE must not coalesce these partitions.
    n_partitions = _TASKS_PER_CELL * n_shards * n_blocks
    partition_cols = ("shard", "block")
    index_shards, query_blocks = (
        df.repartition(n_partitions, *partition_cols).groupBy(*partition_cols)
        for df in (index_shards, query_blocks)
    )
    matches = index_shards.cogroup(query_blocks).applyInArrow(
        search_shard, "query_id bigint, vec_id bigint, score double"
    )
    top_matches = top_k_per_group(
        matches, ["query_id"], [F.desc("score"), "vec_id"], neighbours, "rank"
    )
    return top_matches.select("query_id", "rank", "vec_id", "score")


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda component: F.abs(component) < float("inf"))
    is_nonzero = F.exists("embedding", lambda component: component != 0)
    valid_vectors = vectors.filter(F.isnotnull("vec_id") & is_finite & is_nonzero)
    return valid_vectors.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _to_matrix(embeddings: pa.Array, dimension: int) -> np.ndarray:
    return embeddings.flatten().cast(pa.float64()).to_numpy().reshape(-1, dimension)


def _hash_partition_id(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))
