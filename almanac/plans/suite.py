"""Jobs that span all five core tables."""

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.util import inheritable_thread_target

from almanac.jobs import Job
from almanac.plans.countries import changes, derived, peers, profile, trends
from almanac.plans.prizes import reshaping, sharing
from almanac.plans.ratings import breakdowns, enrichment, rankings
from almanac.sinks.folders import write_if_absent
from almanac.sources import files
from almanac.sources.catalog import open_database
from almanac.sources.schemas import CORE_TABLES
from almanac.sources.scratch import temporary_tables, resolve_work_folder
from almanac.sources.sharing import sharing_results

CORE_ANALYSES: Mapping[str, Job] = {
    "country_summary": profile.country_summary,
    "asia_population_extremes": profile.population_extremes,
    "log_of_year": derived.log_of_year,
    "life_expectancy_flags": derived.life_expectancy_flags,
    "population_year_correlation": profile.population_year_correlation,
    "life_expectancy_gains": changes.life_expectancy_gains,
    "country_trend_by_rows": trends.country_trend_by_rows,
    "country_trend_by_years": trends.country_trend_by_years,
    "mean_life_expectancy": profile.mean_life_expectancy,
    "population_pair_gaps": peers.population_pair_gaps,
    "country_name_user_function": derived.country_name_user_function,
    "country_name_pattern_replace": derived.country_name_pattern_replace,
    "prizes_per_category": sharing.prizes_per_category,
    "prize_sharing_ranking": sharing.prize_sharing_ranking,
    "laureates_first_names_only": reshaping.laureates_first_names_only,
    "laureates_regrouped": reshaping.laureates_regrouped,
    "ratings_enriched": enrichment.ratings_enriched,
    "best_rated_books": rankings.best_rated_books,
    "worst_rated_books": rankings.worst_rated_books,
    "rating_histogram": breakdowns.rating_histogram,
    "reader_age_histogram": breakdowns.reader_age_histogram,
}


def catalog_row_counts(spark: SparkSession, source: str) -> DataFrame:
    """Register the five core tables in one catalog database and return their row counts and column names."""
    database = open_database(spark, source, CORE_TABLES)

    def describe_table(name: str) -> DataFrame:
        table = spark.table(f"{database}.{name}")
        return table.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("n_rows"),
            F.lit(table.columns).alias("column_names"),
        )

    return reduce(DataFrame.union, map(describe_table, CORE_TABLES))


def all_analyses_run(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    analyses: Mapping[str, Job] = CORE_ANALYSES,
    max_workers: int = 6,
) -> DataFrame:
    """Write the full result of each core analysis to ``<output>/<name>`` and return the row counts.

    Results are written atomically, and a rerun with the same ``output`` computes only the missing ones.
    Up to ``max_workers`` analyses run concurrently, so small ones use capacity left idle by large ones. If one
    fails, the others finish before the error is raised. Each ``shared_result`` is computed once and reused.
    """
    output = resolve_work_folder(spark, output, "analyses")
    database = open_database(spark, source, CORE_TABLES)

    def run_analysis(name: str) -> DataFrame:
        path = f"{output}/{name}"
        if not files.exists(spark, path):
            with temporary_tables():
                write_if_absent(analyses[name](spark, database), path)
        result_df = spark.read.schema(StructType()).parquet(path)
        return result_df.agg(
            F.lit(name).alias("analysis"), F.count("*").alias("n_rows")
        )

    with sharing_results(), ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(run_analysis), name
            )
            for name in analyses
        ]
    return reduce(DataFrame.union, [future.result() for future in futures])
