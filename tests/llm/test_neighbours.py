import numpy as np
import pytest

from almanac.llm import neighbours
from almanac.llm.binary_codes import MultiIndex, encode, learn_rotation
from almanac.llm.jobs import embedding_neighbours
from almanac.llm.neighbours import build_index, find_nearest_neighbours
from almanac.sources.catalog import read_table
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_rows_equal, make_df, collect_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def validate_and_compute_recall(results, vectors, query_ids, k):
    """Validate scores and rank order, then return recall@k against the exact nearest neighbours."""
    hits = 0
    for query_id in query_ids:
        scores = {
            vec_id: float(vectors[query_id] @ vector)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        rows = [row[1:] for row in results if row[0] == query_id]
        assert [rank for rank, *_ in rows] == list(range(1, k + 1))
        assert [score for *_, score in rows] == pytest.approx(
            [scores[vec_id] for _, vec_id, _ in rows], rel=1e-12
        )
        assert rows == sorted(rows, key=lambda row: (-row[2], row[1]))
        hits += len(
            {vec_id for _, vec_id, _ in rows} & set(sorted(scores, key=scores.get)[-k:])
        )
    return hits / (k * len(query_ids))


def test_probe_returns_all_codes_within_hamming_radius():
    rng = np.random.default_rng(0)
    bits = rng.random((3000, 128)) < rng.uniform(0, 0.3, (3000, 1))
    codes = np.packbits(bits, axis=1).view(np.int64)
    distances = (bits[:5, None] != bits).sum(axis=2)
    index = MultiIndex(codes)
    retrieved = np.zeros((5, 3000), bool)
    for radius in range(40):
        queries, rows, probe_distances = index.probe(codes[:5], radius)
        retrieved[queries, rows] = True
        assert (probe_distances == distances[queries, rows]).all() and retrieved[
            distances <= radius
        ].all()


def test_small_radius_returns_few_candidates():
    vectors = np.random.default_rng(0).standard_normal((5000, 64))
    codes = encode(vectors, learn_rotation(vectors[:500], 128, seed=0))
    index = MultiIndex(codes)
    assert sum(len(index.probe(codes[:1], radius)[1]) for radius in range(20)) < 250


def test_learned_rotation_reduces_quantization_error():
    rng = np.random.default_rng(0)
    vectors = np.sign(rng.standard_normal((8, 64)))[
        rng.integers(8, size=500)
    ] + rng.normal(0, 0.3, (500, 64))
    learned_rotation = learn_rotation(vectors, 64, seed=0)
    initial_rotation = learn_rotation(vectors[:0], 64, seed=0)
    assert learned_rotation.T @ learned_rotation == pytest.approx(np.eye(64))
    assert (
        np.abs(vectors @ learned_rotation).mean()
        > 1.1 * np.abs(vectors @ initial_rotation).mean()
    )


@pytest.mark.parametrize(
    ("dimension", "spread", "norms"), [(24, 100, 0), (200, 0.5, 0), (24, 1, 1)]
)
def test_recall_across_multiple_shards_and_blocks(
    spark, monkeypatch, dimension, spread, norms
):
    monkeypatch.setattr(neighbours, "_MAX_VECTORS", 700)
    rng = np.random.default_rng(1)
    points = rng.standard_normal((30, dimension))[rng.integers(30, size=2000)]
    points = (points + spread * rng.standard_normal(points.shape)) * rng.lognormal(
        0, norms, (2000, 1)
    )
    vectors_df = make_df(spark, enumerate(points.tolist()), VECTOR_SCHEMA)
    result_df = find_nearest_neighbours(
        build_index(vectors_df, sample_rows=500),
        vectors_df.filter("vec_id < 130"),
        neighbours=10,
    )
    assert (
        validate_and_compute_recall(
            sorted(collect_rows(result_df)), dict(enumerate(points)), range(130), 10
        )
        >= 0.95
    )


def test_recall_on_sample_data(spark, sample):
    vectors = {
        row.vec_id: np.array(row.embedding)
        for row in read_table(spark, sample, "embeddings").collect()
    }
    query_ids = [vec_id for vec_id in vectors if vec_id % 20 == 0]
    assert (
        validate_and_compute_recall(
            collect_rows(embedding_neighbours(spark, sample)), vectors, query_ids, 20
        )
        >= 0.95
    )


def test_ignores_invalid_rows_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (2, [9.0, 9.0]),
        (4, [-1.0, 0.0]),
    ]
    vectors_df = with_clashing_columns(
        make_df(
            spark,
            [*valid_rows, (None, [5.0, 5.0]), *enumerate(invalid_vectors, 10)],
            VECTOR_SCHEMA,
        )
    )
    result_df = find_nearest_neighbours(
        build_index(vectors_df),
        vectors_df.filter("vec_id = 1 OR vec_id >= 10"),
        neighbours=20,
    )
    assert_rows_equal(result_df, [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)])


def test_empty_tables(spark):
    empty_df = make_df(spark, [], VECTOR_SCHEMA)
    single_row_df = make_df(spark, [(1, [1.0])], VECTOR_SCHEMA)
    for vectors_df, queries_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert_rows_equal(
            find_nearest_neighbours(build_index(vectors_df), queries_df, neighbours=3),
            [],
        )
