import pyarrow.parquet as pq
import pytest

from almanac.plans.prizes.sharing import prizes_per_category
from almanac.plans.ratings.rankings import best_rated_books
from almanac.plans.suite import catalog_row_counts
from almanac.sources.catalog import MissingTableError, open_database, read_table
from almanac.sources.schemas import CORE_TABLES, SCHEMAS
from almanac.streaming.counters import stream_best_rated_books
from almanac.streaming.countries import stream_latest_life_expectancy
from tests.support import (
    append_file,
    make_arrow_table,
    assert_rows_equal,
    make_df,
    write_tables,
)


def test_open_database_is_idempotent(spark, sample):
    database = open_database(spark, sample, CORE_TABLES)
    tables = spark.catalog.listTables(database)
    assert open_database(spark, f"{sample}/", CORE_TABLES) == database
    assert spark.catalog.listTables(database) == tables
    assert (
        spark.table(f"{database}.prizes").schema
        == spark.read.parquet(f"{sample}/prizes.parquet").schema
    )


def test_accepts_database_name_as_source(spark, sample):
    database = open_database(spark, sample, ["prizes"])
    assert_rows_equal(
        prizes_per_category(spark, database), prizes_per_category(spark, sample)
    )


def test_missing_table_error_lists_table_names(spark, tmp_path):
    source = write_tables(tmp_path, books=[], prizes=[], country_stats=[])
    with pytest.raises(MissingTableError, match="book_ratings, book_users"):
        catalog_row_counts(spark, source)
    with pytest.raises(MissingTableError, match="book_users"):
        read_table(spark, open_database(spark, source, ["books"]), "book_users")


def test_discovers_new_files_in_path_with_special_characters(spark, tmp_path):
    source_dir = tmp_path / "it's 100% é"
    source = append_file(source_dir, "book_ratings", [(1, "a", 5)])
    assert read_table(spark, source, "book_ratings").count() == 1
    append_file(source_dir, "book_ratings", [(2, "a", 5)])
    assert read_table(spark, source, "book_ratings").count() == 2


def test_supports_upstream_column_names_in_batch_and_streaming(spark, tmp_path):
    source_dir = tmp_path / "upstream tables"
    source = write_tables(source_dir, books=[])
    (source_dir / "book_ratings.parquet").mkdir()
    ratings = make_arrow_table(
        [(1, "a", 4)] * 21, "`User-ID` bigint, ISBN string, `Book-Rating` int"
    )
    pq.write_table(ratings, source_dir / "book_ratings.parquet" / "part-0.parquet")
    assert_rows_equal(best_rated_books(spark, source), [("a", None, 21, 4.0, 1)])
    assert_rows_equal(stream_best_rated_books(spark, source), [("a", None, 21, 4.0)])


def test_reads_all_partitions_after_append(spark, tmp_path):
    def append_partition(year):
        df = make_df(
            spark, [("X", "Asia", year, 1, year / 40, 1.0)], SCHEMAS["country_stats"]
        )
        df.write.mode("append").partitionBy("year").parquet(
            str(tmp_path / "country_stats.parquet")
        )

    append_partition(1960)
    assert_rows_equal(
        read_table(spark, str(tmp_path), "country_stats").select("year"), [(1960,)]
    )
    append_partition(2000)
    assert_rows_equal(
        read_table(spark, str(tmp_path), "country_stats").select("year"),
        [(1960,), (2000,)],
    )
    assert_rows_equal(
        stream_latest_life_expectancy(spark, str(tmp_path)),
        [("X", 2000, 50.0, 1960, 1.0)],
    )
