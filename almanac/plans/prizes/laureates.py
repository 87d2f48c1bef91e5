"""Laureate analysis across prizes. Laureates are keyed by id only; entries with a null id are excluded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.nulls import all_not_null
from almanac.operators.components import connected_components
from almanac.operators.nested import gather
from almanac.operators.pairs import explode_pairs
from almanac.sources.tables import read_prizes


def _read_prize_laureate_ids(spark: SparkSession, source: str) -> DataFrame:
    """Read each prize with its distinct, non-null laureate ``ids``."""
    ids = F.array_distinct(F.array_compact("laureates.id"))
    return read_prizes(spark, source).select("category", "year", ids.alias("ids"))


def repeat_laureates(spark: SparkSession, source: str) -> DataFrame:
    """List the awards of laureates who won more than once. An award is a distinct (year, category) pair."""
    valid_prizes = _read_prize_laureate_ids(spark, source).filter(
        all_not_null("category", "year")
    )
    exploded = valid_prizes.select(
        F.explode("ids").alias("laureate_id"), "year", "category"
    )
    awards_by_laureate = gather(
        exploded.distinct(),
        ["laureate_id"],
        ["year", "category"],
        "awards",
        like=exploded,
    )
    return awards_by_laureate.filter(F.array_size("awards") >= 2).select(
        "laureate_id",
        F.array_size("awards").cast("long").alias("n_awards"),
        F.array_size(F.array_distinct("awards.category"))
        .cast("long")
        .alias("n_categories"),
        "awards",
    )


def co_laureate_pairs(spark: SparkSession, source: str) -> DataFrame:
    """List pairs of laureates who shared a prize, with their shared award count and first and last year."""
    return (
        explode_pairs(_read_prize_laureate_ids(spark, source), "ids", "id_a", "id_b")
        .groupBy("id_a", "id_b")
        .agg(
            F.count_distinct(F.struct("category", "year")).alias("n_shared"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )


def laureate_circles(spark: SparkSession, source: str) -> DataFrame:
    """Find the connected components of the co-laureate graph; ``circle_id`` is the smallest id in each."""
    # Linking each laureate to one anchor per prize yields the same components as linking all pairs.
    edges = _read_prize_laureate_ids(spark, source).select(
        F.get("ids", 0).alias("anchor"), F.explode("ids").alias("id")
    )
    return connected_components(edges, "anchor", "id").toDF(
        "laureate_id", "circle_id", "circle_size"
    )
