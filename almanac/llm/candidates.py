"""Generate candidate groups from join keys without enumerating pairs.

Texts that share a key form a bucket. Near-duplicates share dozens of keys, so each bucket takes a member's node
as its id, and buckets with the same id merge into one group. Each text then belongs to only a few groups
regardless of its key count, and any two texts that share a key also share a group.
"""

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.llm.batches import (
    configure_arrow_batch_size,
    split_batches,
    rebatch_by_key,
)
from almanac.llm.ragged import RaggedArray, run_offsets

# Caps the broadcast list of common keys at 5 MB. An unlisted key accounts for at most 1 / MAX_COMMON_KEYS of all
# occurrences and is shuffled by key as usual. The list only affects performance, never which texts are linked.
MAX_COMMON_KEYS = 200_000
_SAMPLE_FRACTION = 1 / 16
_MIN_SAMPLE_COUNT = 3

Matcher = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Similarity(Protocol):
    """A strategy for generating and verifying candidate text matches. Runs on the executors."""

    def keys(
        self, texts: pa.Array, get_counts: Callable[[np.ndarray], np.ndarray] | None
    ) -> RaggedArray:
        """Return each text's 64-bit join keys. Frequencies from ``get_counts`` may be used to prune redundant keys."""

    def matcher(self, texts: pa.Array) -> Matcher:
        """Return an exact similarity predicate that takes two arrays of indices into ``texts``."""


def find_candidate_groups(texts_df: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the candidate ``groups`` per ``node`` of a materialized text table, omitting nodes that share no key."""
    configure_arrow_batch_size(texts_df.sparkSession)
    common_keys_bc = texts_df.sparkSession.sparkContext.broadcast(
        _find_common_keys(texts_df, similarity)
    )

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_keys, counts, groups = common_keys_bc.value

        def find_indices(keys: np.ndarray) -> np.ndarray:
            positions = common_keys[:-1].searchsorted(keys)
            return np.where(common_keys[positions] == keys, positions, -1)

        for batch in split_batches(batches):
            keys = similarity.keys(
                batch["text"], lambda keys: counts[find_indices(keys)]
            )
            nodes = np.repeat(batch["node"].to_numpy(), keys.sizes)
            indices = find_indices(keys.values)
            # A common key's group is already known, so partition its rows by node instead of by key to avoid skew.
            is_rare = counts[indices] == 0
            bucket = np.where(is_rare, keys.values.view(np.int64), nodes)
            yield pa.record_batch(
                {
                    "bucket": bucket,
                    "node": nodes,
                    "group": pa.array(groups[indices], mask=is_rare),
                }
            )

    return (
        texts_df.select("node", "text")
        .mapInArrow(assign_buckets, "bucket bigint, node bigint, group bigint")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_assign_bucket_ids, "node bigint, group bigint")
        .groupBy("node")
        .agg(F.collect_set("group").alias("groups"))
    )


def _find_common_keys(
    texts_df: DataFrame, similarity: Similarity
) -> tuple[np.ndarray, ...]:
    """Return the most frequent keys, their sample counts and group ids, sorted by key with a trailing sentinel."""

    def explode_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            keys = similarity.keys(batch["text"], None)
            nodes = np.repeat(batch["node"].to_numpy(), keys.sizes)
            yield pa.record_batch({"key": keys.values.view(np.int64), "node": nodes})

    stats = (
        texts_df.select("node", "text")
        .sample(fraction=_SAMPLE_FRACTION, seed=0)
        .mapInArrow(explode_keys, "key bigint, node bigint")
        .groupBy("key")
        .agg(F.count("*").alias("uses"), F.min("node").alias("group"))
        .filter(F.col("uses") >= _MIN_SAMPLE_COUNT)
        .orderBy(F.desc("uses"), "key")
        .limit(MAX_COMMON_KEYS)
        .toArrow()
    )
    keys = stats["key"].to_numpy().view(np.uint64)
    counts = stats["uses"].to_numpy()
    groups = stats["group"].to_numpy()
    return tuple(
        np.pad(column[keys.argsort()], (0, 1)) for column in (keys, counts, groups)
    )


def _assign_bucket_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Use the smallest node of each multi-row bucket as its group id. Rows that already have a group keep it."""
    for batch in rebatch_by_key(batches, "bucket"):
        yield batch.select(["node", "group"]).drop_null()
        unassigned = batch.filter(batch["group"].is_null())
        buckets = RaggedArray(
            unassigned["node"].to_numpy(), run_offsets(unassigned["bucket"].to_numpy())
        )
        shared_buckets = buckets.take(np.flatnonzero(buckets.sizes > 1))
        group_ids = np.minimum.reduceat(
            shared_buckets.values, shared_buckets.offsets[:-1]
        )
        yield pa.record_batch(
            {
                "node": shared_buckets.values,
                "group": np.repeat(group_ids, shared_buckets.sizes),
            }
        )
