"""Exact Jaccard similarity join over document word shingles, using parity sketches.

Text is tokenized on ASCII whitespace, and A-Z are lowercased. A text shorter than one shingle is treated as a
single shingle. Null text or text with no words has no shingles and never matches. Shingles are compared by
64-bit hash. Texts are never truncated, and exact duplicates are removed before comparison.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.llm.batches import iter_text_chunks
from almanac.llm.columns import (
    select_with_passthrough,
    document_key,
    document_sort_key,
    restore_columns,
    text_digest,
)
from almanac.llm.linking import find_similarity_components, find_similar_node_pairs
from almanac.llm.parity import Jaccard, JaccardVerifier, xor_blocks
from almanac.llm.ragged import RaggedArray, concat_ranges, mix64
from almanac.llm.shingles import WORD_CHARACTER, word_shingle_sets
from almanac.operators.joins import skew_join
from almanac.sources.scratch import materialize, stored_result

_MIN_BLOCKS = 16


@dataclass(frozen=True)
class ParityJoin:
    """Generates pigeonhole join keys: sketches within Hamming distance ``k`` differ in at most ``k`` blocks.

    The sketch has one bit per hash value, so a block is represented by the XOR of its set positions. There are
    twice as many blocks as required, and each set joins on its first ``k + 1`` keys in a global ordering (prefix
    filtering): rare before common, dense before sparse. Only differing blocks can precede the first block shared
    by two similar sets, so both join on that block, and most boilerplate is skipped.
    """

    shingle_words: int
    threshold: Jaccard

    def keys(
        self, texts: pa.Array, get_counts: Callable[[np.ndarray], np.ndarray] | None
    ) -> RaggedArray:
        shingle_sets = word_shingle_sets(texts, self.shingle_words)
        bands = self.threshold.bands(shingle_sets.sizes)
        band_sets = shingle_sets.take(bands.owners())
        max_sizes = (1 << bands.values) - 1
        n_blocks = np.maximum(
            _MIN_BLOCKS, 2 * (self.threshold.max_difference(max_sizes) + 1)
        )
        blocks, token_counts = xor_blocks(band_sets, n_blocks, band_sets.values)
        keys = blocks.values ^ mix64(concat_ranges(bands.values << 40, n_blocks))
        if get_counts is None:
            return RaggedArray(keys, blocks.offsets).joined(bands.offsets)
        priority = np.minimum(get_counts(keys), 0xFFFF) << 8 | 0xFF - np.minimum(
            token_counts, 0xFF
        )
        sorted_keys = RaggedArray(
            keys[np.argsort(blocks.owners() << 24 | priority, kind="stable")],
            blocks.offsets,
        )
        prefix_lengths = (
            self.threshold.max_difference(np.minimum(band_sets.sizes, max_sizes)) + 1
        )
        return sorted_keys.heads(prefix_lengths).joined(bands.offsets)

    def matcher(self, texts: pa.Array) -> JaccardVerifier:
        return JaccardVerifier(
            word_shingle_sets(texts, self.shingle_words), self.threshold
        )


def with_components(
    docs: DataFrame, *, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in each document's connected component.

    Documents are linked if their similarity is at least ``threshold``. All rows are preserved, including
    duplicates, and rows that share a ``doc_id`` are linked only if their texts are. Rows with null ids still
    connect other rows, but ``component_id`` is null only if all ids are null. Empty input yields empty output.
    """
    texts_df = _deduplicate_texts(docs)
    leaders_df = _leaders(
        texts_df, ParityJoin(shingle_words, Jaccard.at_least(threshold))
    )
    counts_df = texts_df.select(
        "node", "digest", "doc_id", _shingle_count(shingle_words).alias("n_shingles")
    )
    labels_df = counts_df.join(leaders_df, "node", "left").withColumn(
        "smallest", F.coalesce("leader.doc_id", "doc_id")
    )
    df = select_with_passthrough(docs, doc_id=F.col("doc_id"), digest=text_digest())
    df = skew_join(
        df, materialize(labels_df.select("digest", "n_shingles", "smallest")), "digest"
    )
    component_id = F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(
        F.col("doc_id")
    )
    return restore_columns(df, docs, n_shingles="n_shingles", component_id=component_id)


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` (nulls last) in each connected component.

    Ties are broken by text digest, then arbitrarily among rows with the same id and text. Rows with no words
    belong to no component and are always kept.
    """
    keys_df = _get_component_representatives(
        docs, ParityJoin(shingle_words, Jaccard.at_least(threshold))
    )
    has_words = F.col("text").rlike(WORD_CHARACTER).eqNullSafe(True)
    df = (
        select_with_passthrough(docs.filter(has_words), key=document_key())
        .dropDuplicates(["key"])
        .join(keys_df, "key")
    )
    return restore_columns(df, docs).union(docs.filter(~has_words))


def find_similar_pairs(
    docs: DataFrame, *, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each pair of distinct, similar texts once, with ``doc_id`` <= ``other_doc_id`` (nulls last).

    Exact duplicates are represented by their smallest id. The output can be quadratic in the size of a
    near-duplicate cluster, which ``with_components`` avoids.
    """
    texts_df = _deduplicate_texts(docs)
    edges_df = materialize(
        find_similar_node_pairs(
            texts_df, ParityJoin(shingle_words, Jaccard.at_least(threshold))
        )
    )
    df = edges_df
    for side in ("one", "other"):
        df = skew_join(
            df,
            texts_df.select("node", document_sort_key("key")).toDF(side, f"{side}_doc"),
            side,
            like=edges_df,
        )
    first = F.least("one_doc", "other_doc")
    second = F.greatest("one_doc", "other_doc")
    return df.select(
        first["doc_id"].alias("doc_id"), second["doc_id"].alias("other_doc_id")
    )


def with_link_counts(
    docs: DataFrame, *, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Add ``n_links``, the number of other rows similar to each row. As expensive as ``find_similar_pairs``."""
    texts_df = _deduplicate_texts(docs)
    edges_df = materialize(
        find_similar_node_pairs(
            texts_df, ParityJoin(shingle_words, Jaccard.at_least(threshold))
        )
    )
    non_blank_df = texts_df.filter(F.col("text").rlike(WORD_CHARACTER))
    adjacency_df = edges_df.union(edges_df.select("other", "one")).union(
        non_blank_df.select("node", "node")
    )
    neighbours_df = skew_join(
        adjacency_df, texts_df.select("node", "copies").toDF("other", "copies"), "other"
    )
    counts_df = neighbours_df.groupBy(F.col("one").alias("node")).agg(
        (F.sum("copies") - 1).alias("n_links")
    )
    digest_counts_df = materialize(
        counts_df.join(texts_df, "node").select("digest", "n_links")
    )
    df = skew_join(
        select_with_passthrough(docs, digest=text_digest()),
        digest_counts_df,
        "digest",
        "left",
    )
    return restore_columns(df, docs, n_links=F.zeroifnull("n_links"))


@stored_result
def _get_component_representatives(docs: DataFrame, join: ParityJoin) -> DataFrame:
    """Return the ``key`` of the first document in each connected component."""
    texts_df = _deduplicate_texts(docs)
    duplicates_df = _leaders(texts_df, join).filter(
        F.col("node") != F.col("leader.node")
    )
    return texts_df.join(duplicates_df, "node", "left_anti").select("key")


def _deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Materialize distinct texts with a unique ``node``, ``digest``, ``copies``, minimum ``doc_id`` and ``key``."""
    texts_df = docs.select("doc_id", "text", text_digest().alias("digest"))
    distinct_df = texts_df.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        F.first("text").alias("text"),
        F.count("*").alias("copies"),
    )
    nodes_df = distinct_df.withColumns(
        {"key": document_key(), "node": F.monotonically_increasing_id()}
    )
    return materialize(nodes_df, bucket_by="digest")


def _leaders(texts_df: DataFrame, join: ParityJoin) -> DataFrame:
    """Map each linked ``node`` to its component's ``leader``, a struct with the minimum ``doc_id`` and its ``node``."""
    sort_keys_df = texts_df.select(
        "node", document_sort_key("digest", "node").alias("order")
    )
    components_df = find_similarity_components(texts_df, join)
    leaders_df = (
        components_df.join(sort_keys_df, "node")
        .groupBy("component")
        .agg(F.min("order").alias("leader"))
    )
    return skew_join(components_df, leaders_df, "component")


def _shingle_count(shingle_words: int) -> Column:
    @F.arrow_udf("bigint")
    def count_shingles(texts: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts), np.int64)
        for chunk in iter_text_chunks(texts):
            counts[chunk] = word_shingle_sets(texts[chunk], shingle_words).sizes
        return pa.array(counts)

    return count_shingles("text")
