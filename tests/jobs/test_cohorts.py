"""Test weekly reader retention cohorts against hand-computed results."""

from datetime import UTC, date, datetime

from almanac.plans.ratings.cohorts import reader_retention_cohorts
from tests.support import assert_rows_equal, write_tables


def test_weeks_start_on_monday_and_inactive_weeks_are_omitted(either_route, tmp_path):
    events = [
        (1, 1, 0),
        (2, 7, 23),
        (3, 7, 23),
        (1, 8, 0),
        (1, 9, 5),
        (None, 16, 0),
        (3, 22, 0),
        (4, 28, 23),
    ]
    received_at = datetime(2024, 3, 1, tzinfo=UTC)
    feed = [
        (
            event_id,
            reader,
            None,
            None,
            "withdraw",
            datetime(2024, 1, day, hour, tzinfo=UTC),
            received_at,
        )
        for event_id, (reader, day, hour) in enumerate(events)
    ]
    source = write_tables(
        tmp_path,
        rating_feed=feed * 2,
        book_ratings=[(3, None, None), (3, "a", 1), (None, "a", 1)],
    )
    assert_rows_equal(
        reader_retention_cohorts(either_route, source),
        [
            (date(2024, 1, 1), True, 0, 2, 2, 1.0),
            (date(2024, 1, 1), True, 1, 2, 1, 0.5),
            (date(2024, 1, 1), True, 3, 2, 0, 0.0),
            (date(2024, 1, 1), False, 0, 1, 1, 1.0),
            (date(2024, 1, 1), False, 1, 1, 0, 0.0),
            (date(2024, 1, 1), False, 3, 1, 1, 1.0),
            (date(2024, 1, 22), True, 0, 1, 1, 1.0),
        ],
    )
