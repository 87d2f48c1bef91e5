"""Tests for batch jobs that persist results: output contents, failure recovery, idempotency and incremental runs."""

import os
from datetime import date, timedelta
from random import Random

import pytest

from almanac.jobs import get_reference_sql
from almanac.plans.countries.upkeep import (
    country_revisions_upsert,
    country_stats_validation,
    rejected_revisions,
)
from almanac.plans.ratings.enrichment import enriched_ratings_publish
from almanac.plans.ratings.merging import CurrentRatings, ratings_feed_merge
from almanac.plans.ratings.snapshots import (
    BookStats,
    book_stats_daily_refresh,
    filter_received_between,
)
from almanac.sinks.folders import VersionedTable
from almanac.sinks.upserts import UpsertTable
from almanac.sources import files
from almanac.sources.catalog import get_or_create_database
from almanac.sources.files import ManagedFolder
from almanac.sources.schemas import SCHEMAS
from almanac.sources.tables import read_feed
from tests.awkward import START, make_edge_case_tables
from tests.support import (
    append_file,
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    get_physical_plan,
    collect_rows,
    run_sql,
    fetch_sql_rows,
    stopping,
    write_tables,
)


def get_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


def test_republish_atomically_replaces_all_partitions(spark, tmp_path):
    output = str(tmp_path / "output")
    users = [(1, "here", 25), (2, "there", 35)]
    old_source = write_tables(
        tmp_path / "old", book_ratings=[(1, "a", 5)], books=[], book_users=users
    )
    new_source = write_tables(
        tmp_path / "new",
        book_ratings=[(2, "a", 6), (3, "a", 7)],
        books=[],
        book_users=users,
    )
    table = VersionedTable(spark, output, "enriched_ratings")

    enriched_ratings_publish(spark, old_source, output=output)
    with stopping(ManagedFolder, "move_to", at_call=1):
        enriched_ratings_publish(spark, new_source, output=output)
    assert_rows_equal(
        spark.table(table.catalog_name), [("a", 1, 5, None, "here", 25, 20)]
    )

    enriched_ratings_publish(spark, new_source, output=output)
    assert_rows_equal(
        spark.table(table.catalog_name),
        [("a", 2, 6, None, "there", 35, 30), ("a", 3, 7, *[None] * 4)],
    )
    assert files.list_children(spark, table.path()) == [
        "age_band=30",
        "age_band=__HIVE_DEFAULT_PARTITION__",
    ]


def test_clean_and_quarantine_tables_contain_each_row_exactly_once(
    spark, awkward, tmp_path
):
    for _ in range(2):
        country_stats_validation(spark, awkward, output=str(tmp_path))
    expected = fetch_sql_rows(awkward, get_reference_sql(country_stats_validation))
    database = get_or_create_database(spark, str(tmp_path))
    assert len({row[-1] for row in expected}) == 7
    assert_rows_equal(
        spark.table(f"{database}.checked_panel_clean"),
        [row for row in expected if row[-1] == "ok"],
    )
    assert_rows_equal(
        spark.table(f"{database}.checked_panel_quarantine"),
        [row for row in expected if row[-1] != "ok"],
    )


def test_upsert_handles_out_of_order_and_replayed_revisions(spark, awkward, tmp_path):
    tables = make_edge_case_tables()
    output = str(tmp_path / "output")
    revisions = tables["country_revisions"]
    for i, batch in enumerate([revisions[50:], revisions[:50], revisions[30:70]]):
        source = write_tables(
            tmp_path / str(i),
            country_stats=tables["country_stats"],
            country_revisions=batch,
        )
        result = country_revisions_upsert(spark, source, output=output)
    assert_matches_sql(result, country_revisions_upsert, awkward)
    assert_rows_equal(
        rejected_revisions(spark, output).read(),
        [row for row in revisions if None in row[1:3]],
    )


def test_merge_resumes_after_mid_batch_failure(spark, awkward, tmp_path):
    with stopping(UpsertTable, "apply", at_call=4):
        ratings_feed_merge(spark, awkward, output=str(tmp_path))
    assert_matches_sql(
        ratings_feed_merge(spark, awkward, output=str(tmp_path)),
        ratings_feed_merge,
        awkward,
    )

    mtimes_before = get_file_mtimes(tmp_path)
    ratings_feed_merge(spark, awkward, output=str(tmp_path))
    assert get_file_mtimes(tmp_path) == mtimes_before
    invalid_events_sql = "SELECT DISTINCT * FROM rating_feed WHERE user_id IS NULL OR isbn IS NULL OR change_type = 'RATE'"
    assert_rows_equal(
        CurrentRatings(spark, str(tmp_path)).quarantine.read(),
        run_sql(awkward, invalid_events_sql),
    )


def test_late_arriving_older_event_does_not_undo_withdrawal(spark, tmp_path):
    later = START + timedelta(hours=1)
    ratings = CurrentRatings(spark, str(tmp_path))
    ratings.seed(
        make_df(spark, [(1, "a", 2), (1, "a", 2), (2, "a", 3)], SCHEMAS["book_ratings"])
    )
    ratings.merge(
        make_df(
            spark, [(1, 1, "a", None, "withdraw", later, later)], SCHEMAS["rating_feed"]
        )
    )
    ratings.merge(
        make_df(spark, [(2, 1, "a", 9, "rate", START, later)], SCHEMAS["rating_feed"])
    )
    assert_rows_equal(ratings.read(), [(2, "a", 3, None)])


@pytest.mark.parametrize("copies", [0, 20])
def test_merge_respects_event_order_across_batches_with_duplicates_and_null_keys(
    as_if_huge, tmp_path, copies
):
    t1, t2, t3 = (START + timedelta(microseconds=offset) for offset in (1, 2, 3))
    unchanged_rows = [(None, None, 1), (None, "a", 2), (3, "a", None)]
    invalid_event = (5, None, "a", 1, "rate", t1, t3)
    events = [
        (1, 1, "a", None, "withdraw", t1, t1),
        (2, 2, "a", 7, "rate", t1, t1),
        (3, 1, "a", 9, "rate", START, t2),
        (4, 2, "a", None, "rate", t1, t2),
        invalid_event,
        (6, 2, "a", None, "withdraw", START, t3),
    ]
    seed_rows = [(1, "a", 4), (2, "a", 4), *unchanged_rows] * copies
    output = str(tmp_path / "output")
    source = write_tables(
        tmp_path / "in", book_ratings=seed_rows, rating_feed=events * 2
    )
    expected = [(2, "a", None, t1)] + [(*row, None) for row in unchanged_rows] * copies
    assert_rows_equal(ratings_feed_merge(as_if_huge, source, output=output), expected)
    assert_rows_equal(
        CurrentRatings(as_if_huge, output).quarantine.read(), [invalid_event]
    )


def test_incremental_refresh_adds_only_missing_days(as_if_huge, awkward, tmp_path):
    initial_df = book_stats_daily_refresh(
        as_if_huge, awkward, output=str(tmp_path), through="2023-12-29"
    )
    assert max(row[0] for row in collect_rows(initial_df)) == date(2023, 12, 29)
    with stopping(ManagedFolder, "move_to", at_call=3):
        book_stats_daily_refresh(as_if_huge, awkward, output=str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)

    result = book_stats_daily_refresh(as_if_huge, awkward, output=str(tmp_path))
    assert_matches_sql(result, book_stats_daily_refresh, awkward)
    assert mtimes_before.items() < get_file_mtimes(tmp_path).items()


def test_daily_snapshot_is_unchanged_by_events_received_later(spark, tmp_path):
    output = str(tmp_path / "output")
    next_day = START + timedelta(days=1)
    first_day_events = [
        (1, 1, "a", 4, "rate", START, START),
        (2, 2, "a", 8, "rate", START, START),
    ]
    source = append_file(tmp_path, "rating_feed", first_day_events)
    book_stats_daily_refresh(spark, source, output=output)
    append_file(
        tmp_path, "rating_feed", [(3, 1, "a", None, "withdraw", START, next_day)]
    )
    assert_rows_equal(
        book_stats_daily_refresh(spark, source, output=output),
        [(START.date(), "a", 2, 6.0), (next_day.date(), "a", 1, 8.0)],
    )


def test_partial_day_snapshot_is_recomputed(spark, tmp_path):
    output, (prev_day, day, next_day) = tmp_path / "output", (
        START + timedelta(days=offset) for offset in (-1, 0, 1)
    )
    initial_events = [
        (1, 1, "b", 2, "rate", prev_day, prev_day),
        (2, 1, "a", 4, "rate", day, day),
    ]
    source = append_file(tmp_path, "rating_feed", initial_events)
    book_stats_daily_refresh(spark, source, output=str(output))
    prev_day_mtimes = get_file_mtimes(output / "book_stats" / str(prev_day.date()))

    remaining_events = [
        (3, 2, "a", 8, "rate", day, day),
        (4, 3, "a", 9, "rate", day, day),
    ]
    withdrawals = [
        (3 + user_id, user_id, "a", None, "withdraw", next_day, next_day)
        for user_id in (2, 3)
    ]
    append_file(
        tmp_path, "rating_feed", [*initial_events, *remaining_events, *withdrawals]
    )
    assert_rows_equal(
        book_stats_daily_refresh(spark, source, output=str(output)),
        [
            (prev_day.date(), "b", 1, 2.0),
            (day.date(), "a", 3, 7.0),
            (next_day.date(), "a", 1, 4.0),
        ],
    )
    assert (
        get_file_mtimes(output / "book_stats" / str(prev_day.date()))
        == prev_day_mtimes
        != {}
    )
    assert len(BookStats(spark, str(output)).snapshots.superseded()) == 1


def test_backfill_recomputes_subsequent_days_even_after_failure(spark, tmp_path):
    output = str(tmp_path / "output")
    next_day = START + timedelta(days=1)
    source = append_file(
        tmp_path, "rating_feed", [(2, 2, "a", 8, "rate", next_day, next_day)]
    )
    book_stats_daily_refresh(spark, source, output=output)
    append_file(tmp_path, "rating_feed", [(1, 1, "a", 4, "rate", START, START)])
    with pytest.raises(ValueError, match="must be redone"):
        book_stats_daily_refresh(spark, source, output=output, through=START.date())
    with stopping(ManagedFolder, "move_to", at_call=4):
        book_stats_daily_refresh(spark, source, output=output)
    assert_matches_sql(
        book_stats_daily_refresh(spark, source, output=output),
        book_stats_daily_refresh,
        source,
    )


def test_incremental_refresh_does_not_require_feed_history(spark, tmp_path):
    output = str(tmp_path / "output")
    next_day = START + timedelta(days=1)
    old_source = write_tables(
        tmp_path / "old", rating_feed=[(1, 1, "a", 4, "rate", START, START)]
    )
    new_source = write_tables(
        tmp_path / "new", rating_feed=[(2, 1, "a", 6, "rate", next_day, next_day)]
    )
    book_stats_daily_refresh(spark, old_source, output=output)
    result = book_stats_daily_refresh(
        spark, new_source, output=output, since=next_day.date()
    )
    assert_rows_equal(
        result, [(START.date(), "a", 1, 4.0), (next_day.date(), "a", 1, 6.0)]
    )
    assert "GreaterThanOrEqual(received_at" in get_physical_plan(
        filter_received_between(read_feed(spark, new_source), next_day.date(), None)
    )


def test_merge_includes_events_received_at_or_before_high_watermark(spark, tmp_path):
    output = str(tmp_path / "output")
    later = START + timedelta(hours=1)
    source = write_tables(tmp_path, book_ratings=[(2, "a", 3)])
    append_file(tmp_path, "rating_feed", [(1, 1, "a", 5, "rate", later, later)])
    ratings_feed_merge(spark, source, output=output)
    invalid_event = (4, None, "a", 1, "rate", START, START)
    late_events = [
        (2, 2, "a", None, "withdraw", later, later),
        (3, 3, "a", 7, "rate", START, START),
        invalid_event,
    ]
    append_file(tmp_path, "rating_feed", late_events)
    assert_rows_equal(
        ratings_feed_merge(spark, source, output=output),
        [(1, "a", 5, later), (3, "a", 7, START)],
    )
    assert_rows_equal(CurrentRatings(spark, output).quarantine.read(), [invalid_event])


def test_incremental_merge_of_random_splits_matches_full_merge(spark, tmp_path):
    tables = make_edge_case_tables()
    output = str(tmp_path / "output")
    events = Random(1).sample(tables["rating_feed"], len(tables["rating_feed"]))
    source = write_tables(tmp_path, book_ratings=tables["book_ratings"])
    append_file(tmp_path, "rating_feed", events[::3])
    with stopping(UpsertTable, "apply", at_call=2, after=True):
        ratings_feed_merge(spark, source, output=output, batches=1)
    for offset in (1, 2):
        append_file(tmp_path, "rating_feed", events[offset::3])
        result = ratings_feed_merge(spark, source, output=output, batches=1)
    assert_matches_sql(result, ratings_feed_merge, source)
