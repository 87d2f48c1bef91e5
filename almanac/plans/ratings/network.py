"""Analysis of the bipartite reader-book graph, with ratings as edges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.operators.baskets import (
    symmetrize_pairs,
    count_co_occurrences,
    find_frequent_itemsets,
)
from almanac.operators.bipartite import page_rank
from almanac.operators.cores import find_k_core
from almanac.operators.joins import skew_join, materialize_unless_small
from almanac.operators.ordering import top_k_per_group
from almanac.plans.ratings.views import (
    RATING_KEY,
    POPULARITY_THRESHOLD,
    aggregate_clustered_by_book,
    get_reader_scores,
    reading_links,
)
from almanac.sources.scratch import materialize
from almanac.sources.tables import read_ratings

# Round cosine similarities for ranking so that floating-point summation order does not break ties.
_COSINE_DECIMALS = 9


def _materialize_edges(spark: SparkSession, source: str) -> DataFrame:
    return materialize(
        aggregate_clustered_by_book(read_ratings(spark, source), reading_links)
    )


def book_influence(
    spark: SparkSession, source: str, *, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score books by their PageRank in the reader-book graph."""
    ranks = page_rank(
        _materialize_edges(spark, source),
        "isbn",
        "user_id",
        iterations=iterations,
        damping=damping,
    )
    return ranks.select(
        "isbn", F.col("degree").alias("n_readers"), F.col("rank").alias("influence")
    )


def ratings_dense_core(
    spark: SparkSession, source: str, *, min_books: int = 5, min_readers: int = 5
) -> DataFrame:
    """Return the k-core: the maximal subgraph in which every reader and book meets its minimum degree."""
    return find_k_core(
        _materialize_edges(spark, source), {"user_id": min_books, "isbn": min_readers}
    )


def books_read_together(
    spark: SparkSession,
    source: str,
    *,
    max_size: int = 4,
    readers_above: int = POPULARITY_THRESHOLD
) -> DataFrame:
    """Find frequent itemsets of books, such as series, co-rated by more than ``readers_above`` readers."""
    edges = _materialize_edges(spark, source)
    itemsets = find_frequent_itemsets(
        edges, "user_id", "isbn", min_support=readers_above + 1, max_size=max_size
    )
    return itemsets.select("items", F.array_size("items"), "n_baskets").toDF(
        "isbns", "set_size", "n_readers"
    )


def similar_books(
    spark: SparkSession,
    source: str,
    *,
    k: int = 10,
    min_common: int = 3,
    readers_above: int = POPULARITY_THRESHOLD
) -> DataFrame:
    """Return each book's ``k`` nearest neighbours, among books scored by more than ``readers_above`` readers.

    Uses the exact cosine similarity of the books' score vectors over all readers. Only pairs with
    at least ``min_common`` readers in common are considered.
    """
    scores = materialize(get_reader_scores(read_ratings(spark, source)))
    norms = materialize_unless_small(
        scores.groupBy("isbn")
        .agg(
            F.count("*").alias("n_readers"),
            F.sqrt(F.sum(F.col("score") * F.col("score"))).alias("length"),
        )
        .filter(F.col("n_readers") > readers_above)
    )
    normalized_scores = skew_join(scores, norms, "isbn").select(
        *RATING_KEY, (F.col("score") / F.col("length")).alias("unit")
    )
    pairs = count_co_occurrences(
        materialize(normalized_scores),
        "user_id",
        "isbn",
        min_support=min_common,
        weight="unit",
    )
    similarities = symmetrize_pairs(pairs, "isbn", "other_isbn").withColumnRenamed(
        "dot", "cosine"
    )
    nearest = top_k_per_group(
        similarities,
        ["isbn"],
        [F.round("cosine", _COSINE_DECIMALS).desc(), "other_isbn"],
        k,
    )
    return nearest.select("isbn", "place", "other_isbn", "n_common", "cosine")
