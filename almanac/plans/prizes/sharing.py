"""Prize counts and laureates-per-prize statistics.

A null laureate array has a null size and is excluded from means; an empty array has size 0.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.numeric import band
from almanac.operators.ordering import sort_and_rank
from almanac.sources.tables import read_prizes


def prizes_per_category(spark: SparkSession, source: str) -> DataFrame:
    """Count prizes (not laureates) per category."""
    return (
        read_prizes(spark, source)
        .groupBy("category")
        .agg(F.count("*").alias("n_prizes"))
    )


def prize_sharing_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Rank categories by the mean number of laureates per prize, in descending order."""
    by_category = read_prizes(spark, source).groupBy("category")
    return sort_and_rank(
        by_category.agg(F.avg(F.array_size("laureates")).alias("nlaureates_avg")),
        "nlaureates_avg",
    )


def prize_sharing_by_decade(spark: SparkSession, source: str) -> DataFrame:
    """Cross-tabulate prizes by category, decade and number of laureates."""
    n_laureates = F.array_size("laureates")
    return (
        read_prizes(spark, source)
        .groupBy("category", band(F.col("year"), 10).alias("decade"))
        .agg(
            F.count_if(n_laureates.isNull() | (n_laureates == 0)).alias("n_none"),
            F.count_if(n_laureates == 1).alias("n_one"),
            F.count_if(n_laureates == 2).alias("n_two"),
            F.count_if(n_laureates == 3).alias("n_three"),
            F.count_if(n_laureates > 3).alias("n_more"),
            F.avg(n_laureates).alias("nlaureates_avg"),
        )
    )
