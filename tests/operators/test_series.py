from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from almanac.operators.series import (
    with_lag_difference,
    with_bounded_window,
    with_prior_period,
    with_rolling_row_means,
    with_row_number,
    with_session_start,
    with_rolling_time_means,
)
from tests.awkward import START
from tests.support import assert_rows_equal, make_df, largest_task_share

PANEL_SCHEMA = "country string, year int, pop bigint"
ORDER_COLUMNS = ["year", "pop"]
ROWS_WITH_GAPS = [
    ("X", None, 100),
    ("X", None, 300),
    ("X", 1952, 10),
    ("X", 1957, 20),
    ("X", 1962, None),
    ("X", 1977, 40),
    ("X", 1982, 50),
]


def with_columns(rows, *columns):
    return [(*row, *values) for row, *values in zip(rows, *columns, strict=True)]


@pytest.fixture
def skewed(as_if_huge):
    rng = Random(1)
    countries = ["hot"] * 150 + [None] * 50 + list("abcabcabc")
    rows = [
        (
            country,
            rng.choice([None, *range(1950, 1990, 4)]),
            rng.choice([None, 1, 2, 90]),
        )
        for country in countries
    ]
    return make_df(as_if_huge, rng.sample(rows, len(rows)), PANEL_SCHEMA)


def test_rolling_row_means_include_null_years(spark):
    means_df = with_rolling_row_means(
        make_df(spark, ROWS_WITH_GAPS, PANEL_SCHEMA),
        ["country"],
        ORDER_COLUMNS,
        "pop",
        {"four": 4, "five": 5},
    )
    leading_means = [100, 200, 410 / 3, 107.5, 107.5]
    assert_rows_equal(
        means_df,
        with_columns(
            ROWS_WITH_GAPS, [*leading_means, 92.5, 30], [*leading_means, 94, 84]
        ),
    )


def test_rolling_time_means_average_null_years_separately(spark):
    means_df = with_rolling_time_means(
        make_df(spark, ROWS_WITH_GAPS, PANEL_SCHEMA),
        ["country"],
        "year",
        "pop",
        {"short": 20, "long": 25},
    )
    leading_means = [200, 200, 10, 15, 15]
    assert_rows_equal(
        means_df,
        with_columns(
            ROWS_WITH_GAPS, [*leading_means, 30, 45], [*leading_means, 70 / 3, 110 / 3]
        ),
    )


def test_lag_difference_spans_gaps_but_prior_period_does_not(spark):
    panel_df = make_df(spark, ROWS_WITH_GAPS, PANEL_SCHEMA)
    changes_df = with_lag_difference(
        panel_df, ["country"], ORDER_COLUMNS, "pop", "change"
    )
    assert_rows_equal(
        changes_df, with_columns(ROWS_WITH_GAPS, [None, 200, -290, 10, None, None, 10])
    )
    prior_df = with_prior_period(
        panel_df, ["country"], "year", "pop", step=5, name="prior"
    )
    assert_rows_equal(
        prior_df, with_columns(ROWS_WITH_GAPS, [None, None, None, 10, 20, None, 40])
    )


def test_rolling_row_and_time_means_match_without_gaps(either_route):
    panel_df = make_df(
        either_route,
        [(country, 5 * step, step**2) for country in "ab" for step in range(30)],
        PANEL_SCHEMA,
    )
    assert_rows_equal(
        with_rolling_row_means(panel_df, ["country"], ["year"], "pop", {"mean": 4}),
        with_rolling_time_means(panel_df, ["country"], "year", "pop", {"mean": 20}),
    )


@pytest.mark.parametrize(("before", "after"), [(1, 0), (0, 1), (40, 3)])
def test_bounded_window_matches_plain_window(skewed, before, after):
    def build_columns(window):
        return {"total": F.sum("pop").over(window.rowsBetween(-before, after))}

    assert_rows_equal(
        with_bounded_window(
            skewed,
            ["country"],
            ORDER_COLUMNS,
            build_columns,
            before=before,
            after=after,
        ),
        skewed.withColumns(
            build_columns(Window.partitionBy("country").orderBy(*ORDER_COLUMNS))
        ),
    )


def test_row_numbers_restart_for_each_hot_key(skewed):
    expected_row_number = F.row_number().over(
        Window.partitionBy("country").orderBy(*ORDER_COLUMNS)
    )
    assert_rows_equal(
        with_row_number(skewed, ["country"], ORDER_COLUMNS, "number"),
        skewed.withColumn("number", expected_row_number),
    )


def test_hot_key_is_distributed_across_tasks(as_if_huge):
    panel_df = make_df(
        as_if_huge, [("hot", 1950 + i % 40, i) for i in range(2_000)], PANEL_SCHEMA
    )
    assert (
        largest_task_share(
            with_lag_difference(panel_df, ["country"], ORDER_COLUMNS, "pop", "change")
        )
        < 0.5
    )
    assert (
        largest_task_share(
            with_rolling_time_means(panel_df, ["country"], "year", "pop", {"mean": 20})
        )
        < 0.5
    )


def test_new_session_starts_only_when_gap_exceeds_timeout(either_route):
    timeout = timedelta(minutes=30)
    epsilon = timedelta(microseconds=1)
    second_start = START + 3 * timeout + epsilon
    event_times = [
        START,
        START + timeout,
        START + 2 * timeout,
        second_start,
        second_start + timeout,
    ]
    session_starts = [START] * 3 + [second_start] * 2
    expected = [
        (user, *pair)
        for user in [1] * 10 + [2]
        for pair in zip(event_times, session_starts)
    ]
    events_df = make_df(
        either_route, [row[:2] for row in expected], "user int, at timestamp"
    )
    assert_rows_equal(
        with_session_start(events_df, ["user"], "at", max_pause=timeout, name="start"),
        expected,
    )
