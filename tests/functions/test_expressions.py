import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from almanac.functions.arrays import array_mean, select_array_fields
from almanac.functions.dates import utc_date
from almanac.functions.isbn import clean_isbn, has_valid_check_digit
from almanac.functions.numeric import (
    band,
    clamp,
    flag_above,
    is_finite,
    is_positive,
    pearson,
)
from almanac.functions.routines import (
    make_field_selector,
    make_records_udf,
    make_text_udf,
)
from almanac.functions.text import fold, location_country, replace_literal, unquote
from tests.support import assert_rows_equal, make_df


def assert_expression_results(spark, data_type, expression, cases):
    """Check ``expression``, applied to column ``x``, against each ``(input, expected)`` pair in ``cases``."""
    assert_rows_equal(
        make_df(spark, [(value,) for value, _ in cases], f"x {data_type}").select(
            "x", expression(F.col("x"))
        ),
        cases,
    )


def test_flag_above_missing_option_only_affects_nulls(spark):
    cases = [(50.0, 0), (50.1, 1), (math.nan, 1)]
    assert_expression_results(
        spark, "double", lambda x: flag_above(x, 50), [*cases, (None, 0)]
    )
    assert_expression_results(
        spark,
        "double",
        lambda x: flag_above(x, 50, missing=None),
        [*cases, (None, None)],
    )


def test_is_finite_and_is_positive(spark):
    non_finite_cases = [(math.nan, False), (math.inf, False), (-math.inf, False)]
    assert_expression_results(
        spark, "double", is_finite, [*non_finite_cases, (-1.0, True), (None, None)]
    )
    assert_expression_results(
        spark,
        "double",
        is_positive,
        [*non_finite_cases, (0.0, False), (1e-300, True), (None, False)],
    )


def test_band_rounds_down_to_bucket_start(spark):
    cases = [
        (29, 20),
        (30, 30),
        (0, 0),
        (-1, -10),
        (-(2**31), -2_147_483_650),
        (None, None),
    ]
    assert_expression_results(spark, "int", lambda x: band(x, 10), cases)


def test_clamp_preserves_nulls(spark):
    assert_expression_results(
        spark,
        "double",
        lambda x: clamp(x, 1, 10),
        [(0.5, 1.0), (4.2, 4.2), (11.0, 10.0), (None, None)],
    )


@pytest.mark.parametrize(
    ("points", "as_zero", "skipped"),
    [
        ([(1, 2), (2, 4), (3, 6), (4, None)], -0.2, 1.0),
        ([(x, 49) for x in range(49)], None, None),
        ([(1, 2), (None, None)], 1.0, None),
        ([], None, None),
    ],
)
def test_correlation(spark, points, as_zero, skipped):
    x, y = F.col("x"), F.col("y")
    result_df = make_df(spark, points, "x int, y int").agg(
        pearson(x, y), pearson(x, y, nulls="skip")
    )
    assert_rows_equal(result_df, [(as_zero, skipped)])


def test_correlation_rejects_unknown_null_handling_mode(spark):
    with pytest.raises(ValueError, match="nulls"):
        pearson(F.col("x"), F.col("y"), nulls="guess")


def test_replace_literal_does_not_interpret_regex(spark):
    cases = [("a.*b.*", r"a$1\b$1" + "\\"), ("ab", "ab"), ("", ""), (None, None)]
    assert_expression_results(
        spark, "string", lambda x: replace_literal(x, ".*", "$1\\"), cases
    )


def test_fold_normalizes_case_and_whitespace_but_not_accents(spark):
    cases = [
        (" ÉTÉ \t in\r\nRome ", "été in rome"),
        ("a b", "a b"),
        (" \n", None),
        (None, None),
    ]
    assert_expression_results(spark, "string", fold, cases)


def test_extracts_country_from_location(spark):
    cases = [
        ("a, b,  NORLAND ", "norland"),
        ("Norland", "norland"),
        ("a, b, ", None),
        ("a, N/A", None),
    ]
    assert_expression_results(spark, "string", location_country, cases)


def test_unquote_requires_both_quotes(spark):
    assert_expression_results(
        spark,
        "string",
        unquote,
        [('"a"', "a"), ('""a""', '"a"'), ('""', ""), ('"', '"'), ('"a', '"a')],
    )


def test_isbn_cleaning_and_check_digit(spark):
    # The malformed ISBNs are synthetic test data.
    malformed_cases = [
        ("0-8044-2957-x", "080442957X"),
        ("306406152", "0306406152"),
        ("12345678901", None),
        ("n/a", None),
    ]
    assert_expression_results(spark, "string", clean_isbn, malformed_cases)
    check_digit_cases = [
        ("080442957X", True),
        ("0306406152", True),
        ("0306406153", False),
        ("X00000000X", False),
        (None, False),
    ]
    assert_expression_results(spark, "string", has_valid_check_digit, check_digit_cases)


def test_utc_date_ignores_session_time_zone(as_if_huge):
    cases = [
        (datetime(2024, 1, 1, tzinfo=UTC), date(2024, 1, 1)),
        (datetime(2023, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC), date(2023, 12, 31)),
        (datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC), date(1969, 12, 31)),
    ]
    assert_expression_results(as_if_huge, "timestamp", utc_date, cases)


def test_array_mean_skips_nulls(spark):
    assert_expression_results(
        spark,
        "array<int>",
        array_mean,
        [([1, None, 2], 1.5), ([None], None), ([], None), (None, None)],
    )


def test_text_udf_skips_null_inputs(spark):
    uppercase_udf = make_text_udf(
        lambda text: None if text == "hush" else text.upper() + "!"
    )
    assert_expression_results(
        spark,
        "string",
        uppercase_udf,
        [("é", "É!"), ("é", "É!"), ("", "!"), ("hush", None), (None, None)],
    )


def test_records_udf_can_change_schema_and_array_length(spark):
    double_udf = make_records_udf(
        lambda records: [{"twice": 2 * record["n"]} for record in records if record],
        "array<struct<twice: bigint>>",
    )
    cases = [
        ([{"n": 1}, None, {"n": 2**61 + 1}], [(2,), (2**62 + 2,)]),
        ([], []),
        (None, None),
    ]
    assert_expression_results(spark, "array<struct<n: bigint>>", double_udf, cases)


def test_native_and_udf_field_selection_match(spark):
    cases = [
        ([{"a": 1, "b": 2}, None, {"a": None, "b": 3}], [(1,), None, (None,)]),
        ([], []),
        (None, None),
    ]
    data_type = "array<struct<a: int, b: int>>"
    assert_expression_results(
        spark, data_type, lambda x: select_array_fields(x, ["a"]), cases
    )
    assert_expression_results(
        spark,
        data_type,
        make_records_udf(make_field_selector(["a"]), "array<struct<a: int>>"),
        cases,
    )
