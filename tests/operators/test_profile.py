import math

import pytest
from pyspark.sql import functions as F

from almanac.operators.profile import profile_completeness, histogram, scalar, summarize
from tests.support import assert_rows_equal, make_df

NAN, INF = math.nan, math.inf


def test_summary_statistics_depend_on_column_type(spark):
    rows = [
        (1, " b", [1], None),
        (2, "ﬀ", None, None),
        (3, "𝐀", [], None),
        (4, None, None, None),
        (None,) * 4,
    ]
    assert_rows_equal(
        summarize(
            make_df(
                spark,
                rows,
                "`Book-Rating` int, text string, list array<int>, nothing double",
            )
        ),
        [
            ("Book-Rating", 4, 2.5, math.sqrt(5 / 3), 1, 1, 2, 3, 4, None, None),
            ("text", 3, *[None] * 7, " b", "𝐀"),
            ("list", 2, *[None] * 9),
            ("nothing", 0, *[None] * 9),
        ],
    )


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([NAN, 1.0, NAN, 2.0], (NAN, NAN, 1, 1, 2, NAN, NAN)),
        ([NAN, INF, NAN, 2.0], (NAN, NAN, 2, 2, INF, NAN, NAN)),
        ([NAN, *map(float, range(99, 0, -1))], (NAN, NAN, 1, 25, 50, 75, NAN)),
        ([5.0], (5, None, 5, 5, 5, 5, 5)),
    ],
)
def test_summary_sorts_nan_above_every_number(spark, values, expected):
    summary_df = summarize(make_df(spark, zip(values), "x double"))
    assert_rows_equal(summary_df, [("x", len(values), *expected, None, None)])


def test_completeness_counts_empty_strings_as_non_null(spark):
    df = make_df(
        spark,
        [("", None), ("", None), ("a", None), (None, None)],
        "text string, nothing int",
    )
    assert_rows_equal(
        profile_completeness(df), [("text", 3, 1, 2), ("nothing", 0, 4, 0)]
    )


def test_histogram_bins_and_weights(spark):
    ages_df = make_df(spark, [(29, 3), (20, 1), (30, 1), (None, 2)], "age int, n int")
    assert_rows_equal(
        histogram(ages_df, "age", name="band", count="n", width=10),
        [(20, 2), (30, 1), (None, 1)],
    )
    assert_rows_equal(
        histogram(ages_df, "age", name="age", count="n", weight=F.col("n")), ages_df
    )


def test_scalar_requires_one_row_and_one_column(spark):
    assert scalar(spark.range(5).agg(F.sum("id"))) == 10
    for invalid_df in (
        spark.range(0),
        spark.range(2),
        spark.range(1).select("id", "id"),
    ):
        with pytest.raises(ValueError, match="one row and one column"):
            scalar(invalid_df)
