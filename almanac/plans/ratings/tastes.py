"""Reader clustering by book preference. Every reader of a popular book is assigned to exactly one cluster."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.arrays import collect_sorted_structs
from almanac.models.tastes import PreferenceModel, fit_preference_model
from almanac.operators.bipartite import degrees
from almanac.operators.joins import skew_join, materialize_unless_small
from almanac.plans.ratings.views import (
    POPULARITY_THRESHOLD,
    aggregate_clustered_by_book,
    plausible_age,
    reading_links,
    with_title,
)
from almanac.sources.scratch import materialize
from almanac.sources.tables import read_books, read_ratings, read_readers

_DEFAULT_NUM_GROUPS = 9


def _fit_reader_clusters(
    spark: SparkSession, source: str, n_groups: int, readers_above: int
) -> PreferenceModel:
    interactions = materialize(
        aggregate_clustered_by_book(read_ratings(spark, source), reading_links)
    )
    popular_books = materialize_unless_small(
        degrees(interactions, "isbn")
        .filter(F.col("degree") > readers_above)
        .select("isbn")
    )
    return fit_preference_model(
        materialize(skew_join(interactions, popular_books, "isbn", "left_semi")),
        "user_id",
        "isbn",
        n_groups,
    )


def reader_taste_groups(
    spark: SparkSession,
    source: str,
    *,
    n_groups: int = _DEFAULT_NUM_GROUPS,
    k: int = 5,
    readers_above: int = POPULARITY_THRESHOLD
) -> DataFrame:
    """Cluster readers by preference and return each cluster's age statistics and ``k`` typical books.

    A book is typical if it has many more readers in the cluster than expected from the cluster's share of all
    interactions; ``lift`` is the observed-to-expected ratio. Age statistics exclude missing and implausible ages.
    """
    model = _fit_reader_clusters(spark, source, n_groups, readers_above)
    age = plausible_age()
    age_stats = (
        model.members.join(read_readers(spark, source), "user_id", "left")
        .groupBy("group_id")
        .agg(
            F.count("*").alias("n_readers"),
            F.count(age).alias("n_with_age"),
            F.avg(age).alias("mean_age"),
            F.percentile(age, [0.25, 0.5, 0.75]).alias("age_quartiles"),
        )
    )
    typical_books = (
        with_title(
            model.typical_items(k).withColumnRenamed("n_users", "n_readers"),
            read_books(spark, source),
        )
        .groupBy("group_id")
        .agg(
            collect_sorted_structs(
                "place", "isbn", "book_title", "n_readers", "lift"
            ).alias("typical_books")
        )
    )
    return age_stats.join(typical_books, "group_id")


def book_recommendations(
    spark: SparkSession,
    source: str,
    *,
    n_groups: int = _DEFAULT_NUM_GROUPS,
    k: int = 10,
    readers_above: int = POPULARITY_THRESHOLD
) -> DataFrame:
    """Recommend ``k`` unread popular books to each reader, ranked by reader count within their cluster."""
    return _fit_reader_clusters(spark, source, n_groups, readers_above).recommend(k)
