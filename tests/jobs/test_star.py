"""Tests for the star schema of ratings, books and readers, using small tables with hand-computed results."""

import pytest

from almanac.plans.ratings.star import (
    ReferentialIntegrityError,
    ratings_star_build,
    validate_referential_integrity,
)
from almanac.sinks.folders import VersionedTable
from almanac.sources.catalog import get_or_create_database
from tests.support import assert_rows_equal, make_df, stopping, write_tables

BOOKS = [
    ("012345678X", None, "Abe", 1990, "P"),
    ("012345678X", "Tides", "Cy", 1991, "P"),
    ("012345678X", "Tides", "Bo", 1992, "P"),
    ("1-1", "Listed as it is", None, None, None),
    ("0000000011", "Unrated", None, None, None),
    (None, "No number", None, None, None),
]
READERS = [(1, "here", 30), (2, "idle", None)]
VALID_RATINGS = [
    (1, "012345678X", 3),
    (1, "012345678X", 3),
    (1, "12-345678x", 9),
    (1, "1-1", 0),
    (9, " ", 10),
]
INVALID_RATINGS = [
    (None, None, None, "no_reader"),
    (1, "", 5, "no_isbn"),
    (7, "x", None, "no_rating"),
    (1, "012345678X", 11, "rating_out_of_range"),
]
EXPECTED_JOINED_ROWS = [
    (1, "012345678X", 9, 3, "Tides", "Bo", 30, True, True),
    (1, "1-1", 0, 1, "Listed as it is", None, 30, True, True),
    (9, " ", 10, 1, None, None, None, False, False),
]


def tables(directory, users=READERS):
    ratings = VALID_RATINGS + [row[:3] for row in INVALID_RATINGS]
    return write_tables(
        directory / "in", book_ratings=ratings, books=BOOKS, book_users=users
    )


def test_build_recovers_from_failure_without_losing_rows(spark, tmp_path):
    source = tables(tmp_path)
    output = str(tmp_path / "out")
    with stopping(VersionedTable, "publish", at_call=2):
        ratings_star_build(spark, source, output=output)
    assert_rows_equal(
        ratings_star_build(spark, source, output=output), EXPECTED_JOINED_ROWS
    )

    database = get_or_create_database(spark, output)
    assert_rows_equal(
        spark.table(f"{database}.rating_facts"),
        [row[:4] for row in EXPECTED_JOINED_ROWS],
    )
    assert_rows_equal(spark.table(f"{database}.rating_quarantine"), INVALID_RATINGS)
    assert_rows_equal(
        spark.table(f"{database}.reader_dimension"),
        [*[(*row, True) for row in READERS], (9, None, None, False)],
    )
    assert_rows_equal(
        spark.table(f"{database}.book_dimension").select(
            "isbn", "year_of_publication", "known_book"
        ),
        [
            ("012345678X", 1992, True),
            ("1-1", None, True),
            ("0000000011", None, True),
            (" ", None, False),
        ],
    )


@pytest.mark.parametrize("copies", [0, 20])
def test_build_preserves_duplicates_and_null_keys(as_if_huge, tmp_path, copies):
    invalid_rows = [*INVALID_RATINGS, (None, "1-1", 5, "no_reader")] * copies
    users = [*READERS, READERS[1], (None, "lost", 1)]
    ratings = VALID_RATINGS * copies + [row[:3] for row in invalid_rows]
    output = str(tmp_path / "out")
    source = write_tables(
        tmp_path / "in", book_ratings=ratings, books=BOOKS, book_users=users
    )
    expected = [
        (*row[:3], row[3] * copies, *row[4:]) for row in EXPECTED_JOINED_ROWS if copies
    ]
    assert_rows_equal(ratings_star_build(as_if_huge, source, output=output), expected)

    database = get_or_create_database(as_if_huge, output)
    placeholders = [(9, None, None, False)] if copies else []
    assert_rows_equal(as_if_huge.table(f"{database}.rating_quarantine"), invalid_rows)
    assert_rows_equal(
        as_if_huge.table(f"{database}.reader_dimension"),
        [(*row, True) for row in users] + placeholders,
    )


def test_facts_are_not_published_when_dimension_join_fans_out(spark, tmp_path):
    output = str(tmp_path / "out")
    with pytest.raises(ReferentialIntegrityError, match="user_id 1 match 2 rows"):
        ratings_star_build(spark, tables(tmp_path, READERS * 2), output=output)
    assert VersionedTable(spark, output, "rating_facts").path() is None


def test_orphaned_fact_raises_referential_integrity_error(spark):
    with pytest.raises(ReferentialIntegrityError, match="match 0 rows"):
        validate_referential_integrity(
            make_df(spark, [(1,), (2,)], "id int"),
            make_df(spark, [(1,)], "id int"),
            "id",
        )
