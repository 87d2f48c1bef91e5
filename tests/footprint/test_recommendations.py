from collections import Counter, defaultdict

from almanac.models.tastes import PreferenceModel
from almanac.sources.scratch import materialize
from tests.footprint.measuring import measured, make_random_edges
from tests.support import assert_rows_equal, make_df


def make_single_cluster_model(spark, edges):
    assignments = [
        (reader, degree, 0)
        for reader, degree in Counter(reader for reader, _ in edges).items()
    ]
    counts = [
        (book, count, 0, count)
        for book, count in Counter(book for _, book in edges).items()
    ]
    return PreferenceModel(
        materialize(make_df(spark, edges, "reader int, book string")),
        "reader",
        "book",
        materialize(
            make_df(spark, assignments, "reader int, degree bigint, group_id int")
        ),
        materialize(
            make_df(
                spark,
                counts,
                "book string, all_users bigint, group_id int, n_users bigint",
            )
        ),
    )


def test_recommend_shuffles_fewer_rows_than_it_returns(spark, tmp_path):
    model = make_single_cluster_model(spark, make_random_edges(2_000, 60, 5))
    with measured(spark, tmp_path / "log") as usage:
        n_recommendations = model.recommend(10).toArrow().num_rows
    assert n_recommendations == 20_000
    assert usage.shuffled_rows < n_recommendations


def test_recommend_finds_low_ranked_unread_books(either_route):
    edges = [
        (reader, f"{n:02}")
        for reader in range(13)
        for n in range(reader + 1)
        if (reader, n) != (10, 4)
    ]
    reader_counts = Counter(book for _, book in edges)
    books_by_reader = defaultdict(set)
    for reader, book in edges:
        books_by_reader[reader].add(book)
    ranked_books = sorted(reader_counts, key=lambda book: (-reader_counts[book], book))
    expected = [
        (reader, rank, book, reader_counts[book] / len(books_by_reader))
        for reader, read_books in books_by_reader.items()
        for rank, book in enumerate(
            [book for book in ranked_books if book not in read_books][:3], 1
        )
    ]
    assert_rows_equal(
        make_single_cluster_model(either_route, edges).recommend(3), expected
    )
