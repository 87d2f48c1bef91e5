"""Tests for missing-year imputation: hand-computed cases and accuracy on held-out rows."""

from almanac.plans.countries.dating import erased_year_recovery
from tests.support import assert_rows_equal, collect_rows, fetch_sql_rows, write_tables

YEARS = range(1952, 2008, 5)


def write_panel(directory, rows):
    return write_tables(
        directory,
        country_stats=[(country, None, *values, None) for country, *values in rows],
    )


def test_imputes_best_fitting_missing_year(either_route, tmp_path):
    dated_rows = [
        *[
            ("doubling", year, 1000 << step, 50.0)
            for step, year in enumerate(YEARS)
            if year not in (1962, 1992)
        ],
        *[("complete", year, 1000 << step, None) for step, year in enumerate(YEARS)],
        ("single", 1977, 1000, 50.0),
    ]
    expected = [
        ("doubling", None, 4000, float("nan"), False, 1962),
        ("doubling", None, 4000, float("nan"), False, 1962),
        ("doubling", None, 1000, float("inf"), False, 1962),
        ("doubling", 1952, 256_007, None, True, 1992),
        ("single", None, 4000, 50.0, False, 1987),
        ("complete", None, 1000, 50.0, False, None),
        ("unseen", 1952, 17, 50.0, True, None),
    ]
    invalid_rows = [
        (None, None, 5, 50.0),
        ("doubling", 1962, 0, 50.0),
        ("doubling", None, None, 50.0),
    ]
    source = write_panel(
        tmp_path, dated_rows + invalid_rows + [row[:4] for row in expected]
    )
    assert_rows_equal(erased_year_recovery(either_route, source), expected)


def test_ties_resolve_to_earliest_missing_year(spark, tmp_path):
    source = write_panel(
        tmp_path, [("flat", year, 10, 50.0) for year in (1952, 1953, 1982, None)]
    )
    assert_rows_equal(
        erased_year_recovery(spark, source).select("recovered_year"), [(1957,)]
    )


def test_imputes_only_missing_years_on_edge_case_tables(as_if_huge, awkward):
    valid_rows_sql = "FROM country_stats WHERE country IS NOT NULL AND pop > 0"
    known_years = dict(
        fetch_sql_rows(
            awkward,
            f"SELECT country, list(year) {valid_rows_sql} AND year NOT NULL AND pop % 10 <> 7 GROUP BY 1",
        )
    )
    result = erased_year_recovery(as_if_huge, awkward).toArrow()
    undated_rows = fetch_sql_rows(
        awkward,
        f"SELECT country, year, pop, life_exp {valid_rows_sql} AND (year IS NULL OR pop % 10 = 7)",
    )
    assert_rows_equal(result.select(range(4)), undated_rows)
    for country, *_, recovered_year in collect_rows(result):
        assert recovered_year in (
            set(YEARS) - set(known_years.get(country, YEARS)) or {None}
        )


def test_most_held_out_years_are_recovered(spark, larger_sample):
    result = collect_rows(
        erased_year_recovery(spark, larger_sample)
        .filter("held_out")
        .select("year", "recovered_year")
    )
    matches = [
        year == recovered_year for year, recovered_year in result if year in YEARS
    ]
    assert len(matches) >= 100 and sum(matches) >= 0.9 * len(matches)
