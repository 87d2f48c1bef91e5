"""Tests for the rating models, validated against reference implementations and held-out data."""

import math
from collections import Counter, defaultdict
from random import Random
from statistics import fmean

import numpy as np
import pytest

from almanac.plans.ratings.network import ratings_dense_core
from almanac.plans.ratings.predictions import reader_age_estimates, score_prediction
from almanac.plans.ratings.scores import bias_adjusted_book_scores
from almanac.plans.ratings.tastes import book_recommendations, reader_taste_groups
from tests.support import assert_rows_equal, collect_rows, fetch_sql_rows, write_tables

EDGES_SQL = "SELECT DISTINCT user_id, isbn FROM book_ratings WHERE user_id NOTNULL AND isbn NOTNULL"
EXPLICIT_RATING_FILTER = (
    "user_id NOTNULL AND isbn NOTNULL AND book_rating BETWEEN 1 AND 10"
)


@pytest.fixture(params=["awkward", "sample"])
def setup(request, spark, as_if_huge):
    """Return (session, source): edge-case tables with large-table code paths forced, or the sample with defaults."""
    return as_if_huge if request.param == "awkward" else spark, request.getfixturevalue(
        request.param
    )


def root_mean_square(errors):
    return math.sqrt(fmean(error**2 for error in errors))


def test_dense_core_matches_reference_k_core(setup):
    spark, source = setup
    previous_edges, edges = None, fetch_sql_rows(source, EDGES_SQL)
    while edges != previous_edges:
        degree = Counter(node for edge in edges for node in edge)
        previous_edges, edges = edges, [
            edge for edge in edges if min(degree[node] for node in edge) >= 5
        ]
    assert edges
    assert_rows_equal(ratings_dense_core(spark, source), edges)


def test_adjusted_scores_match_normal_equations(setup):
    spark, source = setup
    scores = fetch_sql_rows(
        source,
        f"SELECT user_id, isbn, max(book_rating) FROM book_ratings WHERE {EXPLICIT_RATING_FILTER} GROUP BY ALL",
    )
    degree = Counter(node for *nodes, _ in scores for node in nodes)
    mean = fmean(score for *_, score in scores)
    node_index = {node: i for i, node in enumerate(degree)}
    matrix = 5 * np.eye(len(node_index))
    rhs = np.zeros(len(node_index))
    for user_id, isbn, score in scores:
        indices = [node_index[user_id], node_index[isbn]]
        matrix[np.ix_(indices, indices)] += 1
        rhs[indices] += score - mean
    expected = mean + np.linalg.solve(matrix, rhs)

    result = {
        isbn: (n_scores, score)
        for isbn, n_scores, score in collect_rows(
            bias_adjusted_book_scores(spark, source)
        )
    }
    assert result == {
        isbn: (degree[isbn], pytest.approx(expected[node_index[isbn]], abs=5e-4))
        for _, isbn, _ in scores
    }


def test_predicted_scores_beat_mean_baseline_on_feed(spark, larger_sample):
    predictions = collect_rows(score_prediction(spark, larger_sample))
    [(mean,)] = fetch_sql_rows(
        larger_sample,
        f"SELECT avg(book_rating) FROM book_ratings WHERE {EXPLICIT_RATING_FILTER}",
    )
    rmse = root_mean_square(predicted - actual for *_, actual, predicted in predictions)
    assert rmse <= 0.85 * root_mean_square(
        mean - actual for *_, actual, _ in predictions
    )


def test_every_new_rating_gets_one_in_range_prediction(as_if_huge, awkward):
    predictions = score_prediction(as_if_huge, awkward).toArrow()
    new_ratings_sql = f"""
        SELECT DISTINCT event_id, user_id, isbn, book_rating FROM rating_feed
        ANTI JOIN book_ratings USING (user_id, isbn) WHERE change_type = 'rate' AND {EXPLICIT_RATING_FILTER}
    """
    assert_rows_equal(
        predictions.drop_columns("predicted_score"),
        fetch_sql_rows(awkward, new_ratings_sql),
    )
    distinct_predictions = {
        (user_id, isbn, predicted)
        for _, user_id, isbn, _, predicted in collect_rows(predictions)
    }
    assert len(distinct_predictions) == len({row[:2] for row in distinct_predictions})
    assert all(1 <= predicted <= 10 for *_, predicted in distinct_predictions)


def rank_unread_by_popularity(source):
    """Map each reader of a popular book to the popular books they have not read, by descending reader count."""
    edges = fetch_sql_rows(source, EDGES_SQL)
    reader_counts = Counter(isbn for _, isbn in edges)
    popular_books = sorted(
        (isbn for isbn in reader_counts if reader_counts[isbn] > 20),
        key=lambda isbn: (-reader_counts[isbn], isbn),
    )
    books_by_user = defaultdict(set)
    for user_id, isbn in edges:
        if reader_counts[isbn] > 20:
            books_by_user[user_id].add(isbn)
    return {
        user_id: [isbn for isbn in popular_books if isbn not in read_books]
        for user_id, read_books in books_by_user.items()
    }


def test_recommends_up_to_ten_unread_books_per_user(setup):
    spark, source = setup
    recs_by_user = defaultdict(list)
    for user_id, *rec in sorted(collect_rows(book_recommendations(spark, source))):
        recs_by_user[user_id].append(rec)
    unread_by_user = {
        user_id: books
        for user_id, books in rank_unread_by_popularity(source).items()
        if books
    }
    assert recs_by_user.keys() == unread_by_user.keys()
    for user_id, recs in recs_by_user.items():
        ranks, books, affinities = map(list, zip(*recs))
        assert ranks == list(range(1, min(10, len(unread_by_user[user_id])) + 1))
        assert len(set(books)) == len(books) and set(books) <= set(
            unread_by_user[user_id]
        )
        assert affinities == sorted(affinities, reverse=True) and all(
            map(math.isfinite, affinities)
        )


def test_recommendations_beat_popularity_baseline_on_feed(spark, larger_sample):
    recommended = {
        (user_id, isbn)
        for user_id, _, isbn, _ in collect_rows(
            book_recommendations(spark, larger_sample)
        )
    }
    baseline = {
        (user_id, isbn)
        for user_id, books in rank_unread_by_popularity(larger_sample).items()
        for isbn in books[:10]
    }
    held_out = set(
        fetch_sql_rows(
            larger_sample,
            "SELECT user_id, isbn FROM rating_feed WHERE change_type = 'rate'",
        )
    )
    assert len(recommended & held_out) > len(baseline & held_out)
    assert len({isbn for _, isbn in recommended}) >= 2 * len(
        {isbn for _, isbn in baseline}
    )


def test_estimated_ages_beat_mean_baseline_for_held_out_users(spark, larger_sample):
    labeled_rows = [
        row
        for row in reader_age_estimates(spark, larger_sample).collect()
        if row.age and 5 <= row.age <= 100
    ]
    train_mean = fmean(row.age for row in labeled_rows if not row.held_out)
    test_rows = [row for row in labeled_rows if row.held_out and row.n_books >= 5]
    rmse = root_mean_square(row.estimated_age - row.age for row in test_rows)
    assert len(test_rows) >= 100 and rmse <= 0.9 * root_mean_square(
        train_mean - row.age for row in test_rows
    )


def test_every_user_gets_in_range_age_estimate(as_if_huge, awkward):
    estimates = reader_age_estimates(as_if_huge, awkward).toArrow()
    users_sql = """
        SELECT user_id, age, count(DISTINCT isbn), user_id % 5 = 0
        FROM book_users LEFT JOIN book_ratings USING (user_id) GROUP BY ALL
    """
    assert_rows_equal(
        estimates.drop_columns("estimated_age"), fetch_sql_rows(awkward, users_sql)
    )
    assert all(5 <= age <= 100 for age in estimates["estimated_age"].to_pylist())


def test_held_out_ages_do_not_leak_into_estimates(spark, sample, tmp_path):
    modified_source = write_tables(
        tmp_path,
        book_ratings=fetch_sql_rows(sample, "FROM book_ratings"),
        book_users=fetch_sql_rows(
            sample,
            "SELECT user_id, user_location, if(user_id % 5 = 0, 90, age) FROM book_users",
        ),
    )
    assert_rows_equal(
        reader_age_estimates(spark, modified_source).drop("age"),
        reader_age_estimates(spark, sample).drop("age"),
    )


def test_recovers_synthetic_taste_clusters_despite_universally_read_book(
    spark, tmp_path
):
    rng = Random(6)
    age_by_genre = {"fables": 12, "voyages": 40, "memoirs": 70}
    genre_by_user = {user_id: list(age_by_genre)[user_id % 3] for user_id in range(240)}
    ratings = [
        (user_id, f"{genre} {n}", 0)
        for user_id, genre in genre_by_user.items()
        for n in rng.sample(range(10), 6)
    ]
    ratings += [
        (user_id, isbn, 5)
        for user_id in genre_by_user
        for isbn in ("hit", f"{rng.choice(list(age_by_genre))} 0", None)
    ]
    source = write_tables(
        tmp_path,
        book_ratings=ratings * 2,
        books=[
            (f"{genre} {n}", genre, None, None, None)
            for genre in age_by_genre
            for n in range(10)
        ],
        book_users=[
            (user_id, None, 231 if user_id < 30 else age_by_genre[genre])
            for user_id, genre in genre_by_user.items()
        ],
    )
    cluster_summaries = [
        (
            cluster.n_readers,
            cluster.n_with_age,
            cluster.mean_age,
            [book.book_title for book in cluster.typical_books],
        )
        for cluster in reader_taste_groups(spark, source, n_groups=3).collect()
    ]
    assert sorted(cluster_summaries) == [
        (80, 70, age, [genre] * 5) for genre, age in age_by_genre.items()
    ]
