"""Tests for non-default job options, passed through the Python API and the CLI."""

from collections import defaultdict

import pytest

from almanac.cli import build_parser, run
from almanac.jobs import discover_jobs
from almanac.plans.countries.derived import (
    country_name_pattern_replace,
    country_name_user_function,
)
from almanac.plans.countries.profile import mean_life_expectancy_value
from almanac.plans.prizes.reshaping import laureates_user_function, prize_row_ids
from almanac.plans.ratings.rankings import best_rated_books
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    run_sql,
    write_tables,
)


@pytest.fixture
def panel(spark, tmp_path):
    rows = [
        ("Avalara", "Europe", 1952 + 5 * step, 10 * step, 40.0 + step / 4, 1.0)
        for step in range(3)
    ]
    return write_tables(tmp_path, country_stats=rows)


def test_udf_and_regex_replace_differ_in_case_sensitivity(spark, panel):
    assert (
        country_name_user_function(spark, panel).first().country_replaced == "AvLlLrL"
    )
    assert (
        country_name_pattern_replace(spark, panel).first().country_replaced_regex
        == "LvLlLrL"
    )


def test_country_name_udf_accepts_custom_function(spark, panel):
    result = country_name_user_function(spark, panel, routine=lambda name: name[::-1])
    assert result.first().country_replaced == "aralavA"


def test_mean_life_expectancy_value_returns_scalar(spark, panel, empty):
    assert mean_life_expectancy_value(spark, panel) == 40.2
    assert mean_life_expectancy_value(spark, panel, decimals=2) == 40.25
    assert mean_life_expectancy_value(spark, empty) is None


def test_laureates_udf_accepts_custom_return_type(spark, tmp_path):
    source = write_tables(
        tmp_path, prizes=[("optics", None, 1950, [{"share": 2}, {"share": 4}])]
    )
    result = laureates_user_function(
        spark,
        source,
        routine=lambda laureates: [
            {"part": 1 / laureate["share"]} for laureate in laureates
        ],
        result_type="array<struct<part: double>>",
    )
    assert_rows_equal(result, [("optics", None, 1950, [(0.5,), (0.25,)])])


def test_laureate_arrays_can_be_reconstructed_from_prize_ids(spark, awkward):
    names_by_prize = defaultdict(list)
    rows = sorted(collect_rows(prize_row_ids(spark, awkward)), key=lambda row: row[3])
    for prize_id, category, year, position, length, name in rows:
        assert position == len(names_by_prize[prize_id, category, year, length])
        names_by_prize[prize_id, category, year, length].append(name)
    assert len(names_by_prize) == len({prize_id for prize_id, *_ in names_by_prize})
    expected_sql = "SELECT category, year, len(laureates) AS n, [x.firstname FOR x IN laureates] FROM prizes WHERE n > 0"
    assert_rows_equal(
        run_sql(awkward, expected_sql),
        [(*prize[1:], names) for prize, names in names_by_prize.items()],
    )


def run_cli(spark, *argv):
    run(spark, build_parser().parse_args(argv))


def test_cli_passes_options_and_prints_result(spark, panel, capsys):
    run_cli(spark, "moving_means_by_rows", panel, "--rows-back", "1", "2")
    assert "|Avalara|1962| 20| 15.0| 10.0|" in capsys.readouterr().out
    run_cli(spark, "population_extremes", panel, "--continent", "Europe")
    assert "|     20|      0|" in capsys.readouterr().out


def test_cli_saves_result_and_refuses_to_overwrite(spark, sample, tmp_path):
    argv = ["best_rated_books", sample, "--save", str(tmp_path / "best")]
    run_cli(spark, *argv)
    assert_matches_sql(spark.read.parquet(argv[-1]), best_rated_books, sample)
    with pytest.raises(FileExistsError):
        run_cli(spark, *argv)


def test_cli_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in discover_jobs())
