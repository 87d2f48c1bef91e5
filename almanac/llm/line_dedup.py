"""Corpus-wide removal of exact and near-duplicate lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.llm.columns import (
    select_with_passthrough,
    document_key,
    document_sort_key,
    restore_columns,
    text_digest,
)
from almanac.llm.linking import find_similarity_components
from almanac.llm.minhash import MinHashBands
from almanac.llm.parity import Jaccard
from almanac.llm.shingles import WORD_CHARACTER
from almanac.operators.joins import skew_join
from almanac.sources.scratch import materialize, stored_result


def drop_repeated_lines(
    docs: DataFrame,
    *,
    shingle_characters: int = 8,
    threshold: float = 0.8,
    bands: int = 16,
    band_rows: int = 5
) -> DataFrame:
    """Keep one line per connected component of similar lines, rewrite ``text``, and add ``n_lines_removed``.

    Texts are split on line feeds. MinHash LSH generates candidate pairs, which are linked if the exact Jaccard
    similarity of their character shingles is at least ``threshold``. A pair with similarity ``s`` is a candidate
    with probability ``1 - (1 - s ** band_rows) ** bands``: by default 99.8% at the threshold, and 100% if identical.
    A distributed union-find builds the components, each of which keeps its first line ordered by ``doc_id``
    (nulls last) and position. A hash of the text breaks ties between documents with the same id.

    All rows are preserved, regardless of length and even if every line is removed. Blank lines are kept, so null
    and empty texts are unchanged. Rows with the same id and text count as one document and get the same result.
    Empty input produces empty output.
    """
    retained = _find_retained_line_positions(
        docs,
        MinHashBands(shingle_characters, Jaccard.at_least(threshold), bands, band_rows),
    )
    joined = skew_join(
        select_with_passthrough(docs, key=document_key(), text=F.col("text")),
        retained,
        "key",
        "left",
    )
    # Bind the lines to a lambda argument so the text is split once rather than on every position lookup.
    rewritten = F.transform(
        F.array(F.split("text", "\n")),
        lambda lines: _rebuild_text(lines, F.col("kept")),
    )[0]
    joined = joined.withColumn("rewritten", rewritten)
    return restore_columns(
        joined, docs, text="rewritten.text", n_lines_removed="rewritten.n_lines_removed"
    )


@stored_result
def _find_retained_line_positions(
    docs: DataFrame, similarity: MinHashBands
) -> DataFrame:
    """Find the first line of each component and collect the positions into ``kept`` for each document ``key``."""
    lines = _deduplicate_lines(docs)
    first_lines = (
        lines.join(find_similarity_components(lines, similarity), "node", "left")
        .groupBy(F.coalesce("component", "node"))
        .agg(F.min("first").alias("first"))
    )
    return first_lines.groupBy(F.col("first.key").alias("key")).agg(
        F.collect_list("first.position").alias("kept")
    )


def _deduplicate_lines(docs: DataFrame) -> DataFrame:
    """Materialize each distinct non-blank line as ``text``, with a unique ``node`` id and its ``first`` occurrence."""
    occurrences = (
        docs.select("doc_id", "text", document_key().alias("key"))
        .select(
            "doc_id",
            "key",
            F.posexplode(F.split("text", "\n")).alias("position", "text"),
        )
        .filter(F.col("text").rlike(WORD_CHARACTER))
    )
    distinct_lines = occurrences.groupBy(text_digest().alias("digest")).agg(
        F.first("text").alias("text"),
        F.min(document_sort_key("key", "position")).alias("first"),
    )
    return materialize(
        distinct_lines.withColumn("node", F.monotonically_increasing_id()),
        bucket_by="digest",
    )


def _rebuild_text(lines: Column, retained_positions: Column) -> Column:
    """Rebuild ``text`` from the blank and retained lines, and return it in a struct with ``n_lines_removed``."""
    blank_positions = F.array_compact(
        F.transform(
            lines, lambda line, position: F.when(~line.rlike(WORD_CHARACTER), position)
        )
    )

    def build_result(positions: Column) -> Column:
        text = F.array_join(
            F.transform(positions, lambda position: lines[position]), "\n"
        )
        n_removed = F.coalesce(F.array_size(lines) - F.array_size(positions), F.lit(0))
        return F.struct(
            text.alias("text"), n_removed.cast("long").alias("n_lines_removed")
        )

    return F.transform(
        F.array(
            F.sort_array(
                F.concat(F.coalesce(retained_positions, F.array()), blank_positions)
            )
        ),
        build_result,
    )[0]
