import numpy as np
import pytest

from almanac.models.offsets import fit_bias_model
from almanac.sources.scratch import materialize
from tests.footprint.measuring import NO_BROADCASTS, measured, make_random_edges
from tests.support import make_df, collect_rows, make_session


def test_iterations_do_not_shuffle_per_reader_rows(spark, tmp_path):
    scores = [
        (reader, book, 1 + reader % 5 + int(book) % 6)
        for reader, book in make_random_edges(3_000, 50, 4)
    ]
    scores_df = materialize(
        make_df(
            make_session(spark, NO_BROADCASTS),
            scores,
            "reader int, book string, score int",
        )
    )
    with measured(spark, tmp_path / "log") as usage:
        model = fit_bias_model(
            scores_df, "reader", "book", "score", penalty=2.0, tolerance=1e-4
        )
        reader_biases = collect_rows(model.raters)
        book_biases = {book: bias for book, _, bias in collect_rows(model.items)}

    residuals = np.array(
        [score - model.mean - book_biases[book] for _, book, score in scores]
    ).reshape(-1, 4)
    assert [bias for *_, bias in sorted(reader_biases)] == pytest.approx(
        residuals.sum(axis=1) / (4 + 2.0)
    )
    assert usage.shuffled_rows < 5.5 * len(scores)
