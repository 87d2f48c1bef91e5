from collections import Counter

from pyspark.sql import functions as F

from almanac.models.embedding import spectral_embedding
from almanac.operators.relay import MessagePassingGraph
from almanac.sources.scratch import materialize
from tests.footprint.measuring import NO_BROADCASTS, measured, make_random_edges
from tests.support import assert_rows_equal, make_df, make_session


def test_iterations_do_not_shuffle_per_reader_rows(spark, tmp_path):
    edges = make_random_edges(3_000, 50, 4)
    edges_df = materialize(
        make_df(make_session(spark, NO_BROADCASTS), edges, "reader int, book string")
    )
    with measured(spark, tmp_path / "log") as usage:
        assert (
            spectral_embedding(edges_df, "reader", "book", dimensions=2).count()
            == 3_000
        )
    assert usage.shuffled_rows < 2.5 * len(edges)


def test_messages_reach_all_nodes_in_skewed_graph(either_route):
    edges = [
        (reader, book) for reader in range(1, 30) for book in (0, reader % 7 + 1)
    ] + [(0, n) for n in range(40)]
    reader_degrees = Counter(reader for reader, _ in edges)
    book_degrees = Counter(book for _, book in edges)
    reader_sums, book_sums = Counter(), Counter()
    for reader, book in edges:
        reader_sums[reader] += book / 2
    for reader, book in edges:
        book_sums[book] += (3 + reader_sums[reader]) / (2 + reader_degrees[reader])

    graph = MessagePassingGraph(
        materialize(make_df(either_route, edges, "reader int, book int")),
        "book",
        "reader",
    )
    values_df = graph.nodes.withColumn("value", F.col("book") / 2)
    assert graph.count_relaying() == 30
    assert_rows_equal(
        graph.send(values_df, ["value"]),
        [
            (reader, reader_degrees[reader], reader_sums[reader])
            for reader in reader_degrees
        ],
    )
    assert_rows_equal(
        graph.named(graph.round_trip(values_df, ["value"], padding=2, bias=3)),
        [(book, book_degrees[book], book_sums[book]) for book in book_degrees],
    )
