import pytest

from almanac.plans.ratings.breakdowns import rating_histogram
from almanac.plans.suite import CORE_ANALYSES
from tests.footprint.measuring import measured, make_random_edges
from tests.support import assert_matches_sql, write_tables

RATINGS = [
    (reader, isbn, reader % 11) for reader, isbn in make_random_edges(1_000, 200, 10)
]
BOOKS = [(f"{7:010}", "Listed twice", None, None, None)] * 2
RANKINGS = {
    name: CORE_ANALYSES[name] for name in ("best_rated_books", "worst_rated_books")
}


def tables(folder):
    return write_tables(
        folder / "in",
        book_ratings=RATINGS,
        books=BOOKS,
        book_users=[],
        country_stats=[],
        prizes=[],
    )


def test_histogram_does_not_shuffle_per_book_counts_with_few_duplicate_books(
    spark, tmp_path
):
    source = tables(tmp_path)
    with measured(spark, tmp_path / "log") as usage:
        assert_matches_sql(rating_histogram(spark, source), rating_histogram, source)
    assert usage.shuffled_rows < 100
