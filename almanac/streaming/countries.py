"""Maintain the latest state of each country from out-of-order observations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.operators.ordering import top_k_per_group
from almanac.plans.countries.panel import deduplicate_life_expectancies
from almanac.sources.scratch import resolve_work_folder
from almanac.streaming.inputs import stream_table
from almanac.streaming.job import UpsertJob


class LatestLifeExpectancy(UpsertJob):
    """Stores each country's two latest years. Older years cannot affect the result, so no other state is needed."""

    schema = (
        "country string, year int, life_exp double, prev_year int, prev_life_exp double"
    )
    key = ("country",)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("country", "year", "life_exp")

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        affected_df = self.table.read_for(batch_df).join(
            batch_df.select("country").distinct(), "country", "left_semi"
        )
        unpivoted_df = affected_df.select(
            "country",
            F.stack(F.lit(2), "year", "life_exp", "prev_year", "prev_life_exp"),
        )
        latest_two_df = top_k_per_group(
            deduplicate_life_expectancies(batch_df.union(unpivoted_df)),
            ["country"],
            [F.desc("year")],
            2,
        )
        return latest_two_df.groupBy("country").agg(
            *[
                F.max(F.when(F.col("place") == rank, F.col(name))).alias(prefix + name)
                for rank, prefix in ((1, ""), (2, "prev_"))
                for name in ("year", "life_exp")
            ]
        )

    def result(self) -> DataFrame:
        life_exp_diff = F.col("life_exp") - F.col("prev_life_exp")
        return (
            self.table.read()
            .withColumn("life_exp_diff", life_exp_diff)
            .drop("prev_life_exp")
        )


def stream_latest_life_expectancy(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Incrementally update each country's latest life expectancy and its change from the previous observed year."""
    output = resolve_work_folder(spark, output, "latest-life-expectancy")
    return LatestLifeExpectancy(spark, output).catch_up(
        stream_table(spark, source, "country_stats", output)
    )
