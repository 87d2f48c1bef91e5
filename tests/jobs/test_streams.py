"""Streaming jobs produce the same results after restarts and with late-arriving data."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from itertools import product

import pytest

from almanac.jobs import get_reference_sql
from almanac.sources.catalog import get_or_create_database
from almanac.sources.files import ManagedFolder
from almanac.sources.tables import read_books, read_readers
from almanac.streaming.counters import (
    WellKnownBooks,
    stream_best_rated_books,
    stream_daily_rating_histogram,
    stream_trending_books,
)
from almanac.streaming.countries import stream_latest_life_expectancy
from almanac.streaming.enrichment import EnrichedFeed, stream_feed_enriched
from almanac.streaming.history import RatingHistory, stream_rating_history
from almanac.streaming.inputs import SourceChangedError, stream_table
from almanac.streaming.job import UpsertJob
from almanac.streaming.prize_exports import prizes_json_load
from almanac.streaming.rating_exports import ratings_text_load
from almanac.streaming.sessions import stream_reader_sessions
from tests.awkward import START, make_edge_case_tables
from tests.support import (
    append_file,
    assert_matches_sql,
    assert_rows_equal,
    run_sql,
    stopping,
    write_tables,
)


def event(event_id, minutes, change="rate", isbn="a"):
    event_time = START + timedelta(minutes=minutes)
    return (
        event_id,
        1,
        isbn,
        5 if change == "rate" else None,
        change,
        event_time,
        event_time,
    )


def at(minutes):
    return START + timedelta(minutes=minutes)


@pytest.mark.parametrize(
    ("job", "kind", "table"),
    [
        (stream_best_rated_books, UpsertJob, "book_ratings"),
        (stream_daily_rating_histogram, UpsertJob, "rating_feed"),
        (stream_trending_books, UpsertJob, "rating_feed"),
        (stream_rating_history, UpsertJob, "rating_feed"),
        (stream_reader_sessions, UpsertJob, "rating_feed"),
        (stream_latest_life_expectancy, UpsertJob, "country_stats"),
        (stream_feed_enriched, EnrichedFeed, "rating_feed"),
    ],
)
def test_exactly_once_after_failure_before_or_after_write(
    spark, tmp_path, job, kind, table
):
    tables = make_edge_case_tables()
    output = str(tmp_path / "output")
    source = write_tables(
        tmp_path, books=tables["books"], book_users=tables["book_users"]
    )
    append_file(tmp_path, table, tables[table][::2])
    with stopping(kind, "store", at_call=1, after=True):
        job(spark, source, output=output)
    append_file(tmp_path, table, tables[table][1::2])
    with stopping(ManagedFolder, "move_to", at_call=1):
        job(spark, source, output=output)
    assert_matches_sql(job(spark, source, output=output), job, source)


STREAM_SOURCE_TABLES = {
    stream_best_rated_books: "book_ratings",
    stream_daily_rating_histogram: "rating_feed",
    stream_trending_books: "rating_feed",
    stream_rating_history: "rating_feed",
    stream_reader_sessions: "rating_feed",
    stream_latest_life_expectancy: "country_stats",
    stream_feed_enriched: "rating_feed",
    ratings_text_load: "rating_lines",
    prizes_json_load: "prize_lines",
}


def adds_an_old_file(folder, table, rows):
    yield append_file(folder, table, rows[::2])
    append_file(folder, table, rows[1::2])
    one_month_ago = time.time() - 30 * 86_400
    os.utime(
        folder / f"{table}.parquet" / "part-1.parquet", (one_month_ago, one_month_ago)
    )
    yield str(folder)


def grows_a_single_file(folder, table, rows):
    yield write_tables(folder, **{table: rows[:1]})
    yield write_tables(folder, **{table: rows[:1] + rows})


@pytest.fixture(scope="module")
def resumed_runs(spark, tmp_path_factory):
    """Run all resume cases concurrently, because small streams spend most of their time waiting."""

    def check_resumed_run(job, grow_source, folder):
        tables = make_edge_case_tables()
        table_name = STREAM_SOURCE_TABLES[job]
        write_tables(folder, books=tables["books"], book_users=tables["book_users"])
        for source in grow_source(folder, table_name, tables[table_name]):
            resumed_df = job(spark, source, output=str(folder / "output"))
        assert_rows_equal(
            resumed_df,
            (
                run_sql(source, get_reference_sql(job))
                if get_reference_sql(job)
                else job(spark, source)
            ),
        )

    with ThreadPoolExecutor(6) as pool:
        cases = product(STREAM_SOURCE_TABLES, [adds_an_old_file, grows_a_single_file])
        return {
            case: pool.submit(
                check_resumed_run, *case, tmp_path_factory.mktemp("resumed")
            )
            for case in cases
        }


@pytest.mark.parametrize("growth", [adds_an_old_file, grows_a_single_file])
@pytest.mark.parametrize("job", STREAM_SOURCE_TABLES)
def test_resumed_run_matches_fresh_run(resumed_runs, job, growth):
    resumed_runs[job, growth].result()


def test_raises_when_source_view_loses_rows(spark, tmp_path):
    database = get_or_create_database(spark, str(tmp_path))
    output = str(tmp_path / "output")

    def load_and_count(n_lines):
        view_sql = f"SELECT 1L AS line_id, 'file' AS file_name, '1;a;5' AS raw_line FROM range({n_lines})"
        spark.sql(f"CREATE OR REPLACE VIEW {database}.rating_lines AS {view_sql}")
        return ratings_text_load(spark, database, output=output).count()

    assert [load_and_count(1), load_and_count(3)] == [1, 3]
    with pytest.raises(SourceChangedError):
        load_and_count(2)


def test_state_store_defaults_to_rocksdb(spark, tmp_path):
    source = append_file(tmp_path, "rating_feed", [event(1, 0)])
    stream_daily_rating_histogram(spark, source, output=str(tmp_path / "output"))
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "output" / "checkpoint" / "offsets" / "0").read_text()
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.mark.parametrize(
    ("kind", "table"), [(WellKnownBooks, "book_ratings"), (EnrichedFeed, "rating_feed")]
)
def test_micro_batches_do_not_reread_books_table(spark, tmp_path, kind, table):
    output = str(tmp_path / "output")
    tables = {"book_ratings": [(1, "a", 5)] * 21, "rating_feed": [event(1, 0)]}
    source = write_tables(
        tmp_path, books=[("a", "Title", None, None, None)], book_users=[]
    )
    extra_args = [read_readers(spark, source)] if kind is EnrichedFeed else []
    job = kind(spark, output, read_books(spark, source), *extra_args)
    (tmp_path / "books.parquet").write_bytes(b"unreadable from here on")
    result_df = job.catch_up(
        stream_table(spark, append_file(tmp_path, table, tables[table]), table, output)
    )
    assert_rows_equal(result_df.select("book_title"), [("Title",)])


def test_single_file_is_split_into_multiple_micro_batches(spark, sample, tmp_path):
    stream_daily_rating_histogram(spark, sample, output=str(tmp_path))
    assert len(os.listdir(tmp_path / "result")) == 3


def test_late_event_merges_two_sessions(spark, tmp_path):
    output = str(tmp_path / "output")
    source = append_file(
        tmp_path,
        "rating_feed",
        [event(1, -200), event(2, -20), event(3, 0), event(4, 60, isbn="b")],
    )
    assert stream_reader_sessions(spark, source, output=output).count() == 3
    append_file(tmp_path, "rating_feed", [event(5, 30), event(4, 60, isbn="b")])
    assert_rows_equal(
        stream_reader_sessions(spark, source, output=output),
        [(1, at(-200), at(-200), 1, 1), (1, at(-20), at(60), 4, 2)],
    )


def test_running_job_inserts_late_rating_before_withdrawal(spark, tmp_path):
    output = str(tmp_path / "output")
    source = append_file(
        tmp_path, "rating_feed", [event(1, 0), event(3, 20, "withdraw")]
    )
    history = RatingHistory(spark, output)
    query = history.start(
        stream_table(spark, source, "rating_feed", output), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert_rows_equal(history.result(), [(1, 1, "a", 5, at(0), at(20), "withdraw")])
        append_file(tmp_path, "rating_feed", [event(2, 10)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        history.result(),
        [
            (1, 1, "a", 5, at(0), at(10), "rate"),
            (2, 1, "a", 5, at(10), at(20), "withdraw"),
        ],
    )
