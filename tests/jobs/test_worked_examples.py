"""Test the core analyses on small synthetic tables against hand-computed results."""

import math

import pytest

from almanac.plans.suite import CORE_ANALYSES
from tests.support import assert_rows_equal, write_tables

PANEL = [
    ("Afghanistan", "Asia", 2002, 30, 42.0, 1.0),
    ("Afghanistan", "Asia", 2007, 50, 44.0, 1.0),
    ("Bulgaria", "Europe", 2002, 10, 50.0, 1.0),
    ("Bulgaria", "asia", 2007, 70, 53.5, 1.0),
    (None, None, None, None, None, None),
]
SERIES = [
    (None, 90),
    (1952, 10),
    (1957, None),
    (1962, 20),
    (1972, 60),
    (1977, 40),
    (2007, 80),
]
BULGARIA = [("Bulgaria", None, year, pop, None, None) for year, pop in SERIES] + [
    ("bulgaria", None, 1952, 5, 1.0, 1.0)
]
LINEAR_PANEL = [
    ("X", None, year, pop, None, None)
    for year, pop in [(1, 1), (2, 2), (3, 3), (4, None)]
]


def make_laureate(name):
    return 1, name, "Surname", "for something", 1


PRIZES = [
    (
        "physics",
        "shared",
        2018,
        [make_laureate("Zoe"), make_laureate("Gil"), make_laureate("Ada")],
    ),
    ("physics", None, 2018, [make_laureate("Bo"), None]),
    ("peace", None, 1939, []),
    ("peace", None, 1940, None),
    (None, None, None, None),
]
TABLES = {
    "country_stats": PANEL,
    "prizes": PRIZES,
    "books": [("a", "Once", None, None, None), *[("b", "Twice", None, None, None)] * 2],
    "book_users": [(1, "here", 29), (2, "there", 30), (3, None, -1), (4, "idle", 50)],
    "book_ratings": [
        *[(1, "a", 9)] * 14,
        *[(2, "a", 0)] * 7,
        *[(3, "b", 8)] * 11,
        *[(9, "unlisted", 6)] * 21,
        *[(None, "too few", 9)] * 20,
        (None, "too few", None),
    ],
}
INPUT_OVERRIDES = {
    "population_year_correlation": {"country_stats": LINEAR_PANEL},
    "country_trend_by_rows": {"country_stats": BULGARIA},
    "country_trend_by_years": {"country_stats": BULGARIA},
    "ratings_enriched": {
        "book_ratings": [(1, "a", 9), (2, "b", 0), (9, "A", 6), (None, None, None)]
    },
}


def extend_panel(*extra_values):
    return [(*row, *values) for row, values in zip(PANEL, extra_values, strict=True)]


def extend_series(*means):
    return [
        ("Bulgaria", *row, mean and float(mean))
        for row, mean in zip(SERIES, means, strict=True)
    ]


EXPECTED = {
    "country_summary": [
        ("country", 4, *[None] * 7, "Afghanistan", "Bulgaria"),
        ("continent", 4, *[None] * 7, "Asia", "asia"),
        (
            "year",
            4,
            2004.5,
            math.sqrt(25 / 3),
            2002.0,
            2002.0,
            2002.0,
            2007.0,
            2007.0,
            None,
            None,
        ),
        ("pop", 4, 40.0, math.sqrt(2000 / 3), 10.0, 10.0, 30.0, 50.0, 70.0, None, None),
        (
            "life_exp",
            4,
            47.375,
            math.sqrt(84.6875 / 3),
            42.0,
            42.0,
            44.0,
            50.0,
            53.5,
            None,
            None,
        ),
        ("gdp_percap", 4, 1.0, 0.0, *[1.0] * 5, None, None),
    ],
    "asia_population_extremes": [(50, 30)],
    "log_of_year": [
        (country, year, year and math.log(year)) for country, _, year, *_ in PANEL
    ],
    "life_expectancy_flags": extend_panel((0, 0), (0, 0), (0, 0), (1, 1), (0, None)),
    "population_year_correlation": [(-0.2, 1.0)],
    "life_expectancy_gains": [
        ("Bulgaria", 2007, 3.5, 1),
        ("Afghanistan", 2007, 2.0, 2),
        ("Afghanistan", 2002, None, None),
        ("Bulgaria", 2002, None, None),
        (None, None, None, None),
    ],
    "country_trend_by_rows": extend_series(90, 50, 50, 40, 45, 32.5, 50),
    "country_trend_by_years": extend_series(90, 10, 10, 15, 30, 40, 80),
    "mean_life_expectancy": [(47.4, 47.38)],
    "population_pair_gaps": [
        ("Afghanistan", 50, "Bulgaria", 70, -20),
        ("Bulgaria", 70, "Afghanistan", 50, 20),
    ],
    "country_name_user_function": [
        *[("Afghanistan", "AfghLnistLn"), ("Bulgaria", "BulgLriL")] * 2,
        (None, None),
    ],
    "country_name_pattern_replace": extend_panel(
        *[("LfghLnistLn",)] * 2, *[("BulgLriL",)] * 2, (None,)
    ),
    "prizes_per_category": [("physics", 2), ("peace", 2), (None, 1)],
    "prize_sharing_ranking": [
        ("physics", 2.5, 1),
        ("peace", 0.0, 2),
        (None, None, None),
    ],
    "laureates_first_names_only": [
        ("physics", "shared", 2018, [("Zoe",), ("Gil",), ("Ada",)]),
        ("physics", None, 2018, [("Bo",), None]),
        *PRIZES[2:],
    ],
    "laureates_regrouped": [
        ("physics", 2018, [("Bo",), ("Zoe",), (None,), ("Gil",), ("Ada",)])
    ],
    "ratings_enriched": [
        ("a", 1, 9, "Once", "here", 29),
        *[("b", 2, 0, "Twice", "there", 30)] * 2,
        ("A", 9, 6, None, None, None),
        (None,) * 6,
    ],
    "best_rated_books": [
        ("b", "Twice", 22, 8.0, 1),
        ("a", "Once", 21, 6.0, 2),
        ("unlisted", None, 21, 6.0, 2),
    ],
    "worst_rated_books": [
        ("a", "Once", 21, 6.0, 1),
        ("unlisted", None, 21, 6.0, 1),
        ("b", "Twice", 22, 8.0, 3),
    ],
    "rating_histogram": [(0, 7), (6, 21), (8, 22), (9, 34), (None, 1)],
    "reader_age_histogram": [(-10, 1), (20, 1), (30, 1), (None, 1)],
}


@pytest.mark.parametrize("name", CORE_ANALYSES)
def test_core_analysis(spark, tmp_path, name):
    source = write_tables(tmp_path, **TABLES | INPUT_OVERRIDES.get(name, {}))
    assert_rows_equal(CORE_ANALYSES[name](spark, source), EXPECTED[name])
