"""Tests for the country panel models, validated against closed-form solutions and held-out years."""

import math
from random import Random

import numpy as np
import pytest

from almanac.models.clusters import fit_clusters, refine_clusters
from almanac.plans.countries.fitted import (
    country_trajectory_clusters,
    life_expectancy_flag_classifier,
    life_expectancy_regression,
)
from almanac.sources.scratch import materialize
from tests.support import (
    assert_rows_equal,
    make_df,
    collect_rows,
    fetch_sql_rows,
    write_tables,
)

VALID_ROW_FILTER = (
    "year NOTNULL AND pop > 0 AND isfinite(gdp_percap) AND gdp_percap > 0"
)


@pytest.fixture(params=["awkward", "larger_sample"])
def source(request):
    return request.getfixturevalue(request.param)


def test_regression_matches_numpy_least_squares(spark, source):
    columns = "life_exp, 1, year - 1952, ln(pop), ln(gdp_percap)"
    rows = np.array(
        fetch_sql_rows(
            source,
            f"SELECT {columns} FROM country_stats WHERE {VALID_ROW_FILTER} AND isfinite(life_exp)",
        )
    )
    coefficients, (ss_residual,), *_ = np.linalg.lstsq(rows[:, 1:], rows[:, 0])
    r_squared = 1 - ss_residual / (len(rows) * rows[:, 0].var())
    assert_rows_equal(
        life_expectancy_regression(spark, source),
        [(len(rows), *coefficients, r_squared)],
    )


@pytest.mark.parametrize(
    "observations",
    [
        pytest.param(
            [(1952 + n, n + 1, 5.0 + n * n) for n in range(3)], id="too few rows"
        ),
        pytest.param([(1952, n + 1, 5.0 + n * n) for n in range(49)], id="one year"),
        pytest.param(
            [(1952 + n, 7, 5.0 + n * n) for n in range(49)], id="one population"
        ),
        pytest.param(
            [(1952 + n, n + 1, 3.0 * (n + 1) ** 2) for n in range(49)],
            id="income follows population",
        ),
    ],
)
def test_rank_deficient_regression_returns_nulls(spark, tmp_path, observations):
    rows = [
        ("X", None, year, pop, 40.0 + pop % 5, gdp_percap)
        for year, pop, gdp_percap in observations
    ]
    source = write_tables(tmp_path, country_stats=rows)
    assert_rows_equal(
        life_expectancy_regression(spark, source), [(len(rows), *[None] * 5)]
    )


def test_constant_target_returns_coefficients_and_null_r_squared(spark, tmp_path):
    rows = [("X", None, 1952 + n, n * n + 1, 60.1, 9.0 + n % 3) for n in range(49)]
    source = write_tables(tmp_path, country_stats=rows)
    assert_rows_equal(
        life_expectancy_regression(spark, source), [(49, 60.1, 0, 0, 0, None)]
    )


def test_classifier_has_high_auc_on_held_out_years(spark, larger_sample):
    predictions = collect_rows(life_expectancy_flag_classifier(spark, larger_sample))
    positives, negatives = (
        np.array([prob for *_, flag, prob in predictions if flag == label])
        for label in (1, 0)
    )
    assert (positives[:, None] > negatives).mean() >= 0.9


def test_classifier_scores_every_valid_held_out_row(spark, awkward):
    predictions = life_expectancy_flag_classifier(spark, awkward).toArrow()
    flag_sql = "if(isfinite(life_exp), (life_exp > 50)::INT, NULL)"
    expected = fetch_sql_rows(
        awkward,
        f"SELECT country, year, {flag_sql} FROM country_stats WHERE {VALID_ROW_FILTER} AND year >= 1997",
    )
    assert_rows_equal(predictions.drop_columns("probability"), expected)
    assert all(0 <= prob <= 1 for prob in predictions["probability"].to_pylist())


def test_classifier_handles_single_class_and_unseen_continent(spark, tmp_path):
    rows = [
        ("X", "Asia", 1952, 5, 70.0, 9.0),
        ("X", "Asia", 1957, 5, 71.0, 9.0),
        ("Y", "Mu", 2002, 5, 20.0, 9.0),
    ]
    source = write_tables(tmp_path, country_stats=rows)
    assert_rows_equal(
        life_expectancy_flag_classifier(spark, source), [("Y", 2002, 0, 0.75)]
    )


def test_country_clusters_are_compact_converged_and_ordered_by_centroid(spark, source):
    rows = np.array(
        [row[1:] for row in collect_rows(country_trajectory_clusters(spark, source))]
    )
    points = rows[:, :3]
    labels = rows[:, 3].astype(int)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])
    assert (
        np.square(points[:, None] - centroids).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.99
    assert (
        np.square(points - centroids[labels]).sum()
        <= 0.15 * np.square(points - points.mean(axis=0)).sum()
    )


@pytest.mark.parametrize("n_distinct", [1, 3, 4])
def test_up_to_k_distinct_trajectories_get_separate_clusters(
    spark, tmp_path, n_distinct
):
    labels = [0] * 30 + list(range(n_distinct))
    years = (1971, 1972, 2011)
    rows = [
        (f"C{n}", None, year, 1, 40.0 + label, 1.0)
        for n, label in enumerate(labels)
        for year in years
    ]
    rows += [
        ("C0", None, 1971, 1, math.nan, 1.0),
        ("Latecomer", None, 2002, 1, 60.0, 1.0),
    ]
    assert_rows_equal(
        country_trajectory_clusters(spark, write_tables(tmp_path, country_stats=rows)),
        [(f"C{n}", *[40.0 + label] * 3, label) for n, label in enumerate(labels)],
    )


def test_clustering_of_uniform_points_is_independent_of_partitioning(spark):
    rng = Random(5)
    points_df = make_df(
        spark, [(rng.random(), rng.random()) for _ in range(150)], "x double, y double"
    )
    label_a, label_b = (
        fit_clusters(materialize(points_df.repartition(n)), ["x", "y"], 3)
        for n in (1, 4)
    )
    assert points_df.filter(label_a != label_b).isEmpty()


def test_empty_cluster_centroid_is_reinitialized(spark):
    points_df = make_df(spark, zip([0.0, 1.0, 10.0, 11.0, 30.0]), "x double")
    label = refine_clusters(points_df, ["x"], [[900.0], [12.0], [0.0]])
    assert_rows_equal(
        points_df.select("x", label),
        [(0.0, 0), (1.0, 0), (10.0, 1), (11.0, 1), (30.0, 2)],
    )


def test_floating_point_noise_does_not_create_clusters(spark):
    points_df = make_df(
        spark, [(60.1 + step * math.ulp(60.1),) for step in range(6)] * 7, "x double"
    )
    assert_rows_equal(
        points_df.select(fit_clusters(points_df, ["x"], 4)).distinct(), [(0,)]
    )


def test_rare_outliers_get_their_own_cluster(spark):
    points = (
        np.random.default_rng(0).normal(0, 0.1, (30_000, 2))
        + np.arange(30_000)[:, None] % 3
    )
    points[:5] += 200
    points_df = materialize(make_df(spark, points.tolist(), "x double, y double"))
    cluster_sizes = dict(
        collect_rows(points_df.groupBy(fit_clusters(points_df, ["x", "y"], 4)).count())
    )
    assert cluster_sizes == {0: 9_998, 1: 9_998, 2: 9_999, 3: 5}


def test_classifier_learns_separate_effects_for_twenty_continents(spark, tmp_path):
    continents = [None, *[f"continent {i}" for i in range(1, 20)]]
    rows = [
        (str(i), continent, year, 1_000, 70.0 if i % 2 else 30.0, 500.0)
        for i, continent in enumerate(continents)
        for year in range(1970, 2000)
    ]
    predictions = collect_rows(
        life_expectancy_flag_classifier(
            spark, write_tables(tmp_path, country_stats=rows)
        )
    )
    assert len(predictions) == 60 and all(
        abs(flag - prob) < 0.05 for *_, flag, prob in predictions
    )
