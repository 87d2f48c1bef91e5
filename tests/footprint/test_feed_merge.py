from datetime import timedelta

from almanac.plans.ratings.merging import CurrentRatings, ratings_feed_merge
from almanac.sources.schemas import SCHEMAS
from tests.awkward import START
from tests.footprint.measuring import NO_BROADCASTS, measured, make_random_edges
from tests.support import (
    append_file,
    assert_matches_sql,
    make_df,
    make_session,
    write_tables,
)

RATINGS = [(reader, isbn, 5) for reader, isbn in make_random_edges(1_000, 40, 10)]


def events(ratings):
    timestamps = [START + timedelta(seconds=offset) for offset in range(len(ratings))]
    return [
        (event_id, *rating, "rate", timestamps[event_id], timestamps[event_id])
        for event_id, rating in enumerate(ratings)
    ]


def test_batch_does_not_scan_seeded_ratings(spark, tmp_path):
    session = make_session(spark, NO_BROADCASTS)
    feed = events(RATINGS[::250])
    ratings = CurrentRatings(session, str(tmp_path / "out"))
    ratings.seed(make_df(session, RATINGS, SCHEMAS["book_ratings"]))
    ratings.merge(make_df(session, feed[::2], SCHEMAS["rating_feed"]))
    with measured(spark, tmp_path / "log") as usage:
        ratings.merge(make_df(session, feed[1::2], SCHEMAS["rating_feed"]))
    assert usage.read_rows < len(RATINGS) / 10
    assert ratings.read().filter("rated_at IS NOT NULL").count() == len(feed)


def test_batch_skips_feed_files_of_other_batches(spark, tmp_path):
    session = make_session(spark, {"spark.sql.parquet.outputTimestampType": "INT96"})
    feed = events(RATINGS)
    source = write_tables(tmp_path / "in", book_ratings=[])
    for start in range(0, len(feed), 2_500):
        append_file(tmp_path / "in", "rating_feed", feed[start : start + 2_500])
    with measured(spark, tmp_path / "log") as usage:
        merged_df = ratings_feed_merge(session, source)
    assert usage.read_rows < 7 * len(feed)
    assert_matches_sql(merged_df, ratings_feed_merge, source)
