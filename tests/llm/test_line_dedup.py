import numpy as np
import pyarrow as pa
import pytest

from almanac.llm.line_dedup import drop_repeated_lines
from almanac.llm.minhash import MinHashBands, compute_signatures
from almanac.llm.parity import Jaccard
from almanac.llm.shingles import character_shingles
from tests.llm.corpus import (
    TEXT_SCHEMA,
    assert_conflicting_columns_preserved,
    replace_random_words,
    make_text_df,
    make_random_text,
    meets_jaccard_threshold,
    make_ngrams,
    brute_force_components,
    with_clashing_columns,
    make_random_words,
)
from tests.support import assert_rows_equal, make_df


def reference_line_dedup(texts):
    lines = {
        (doc_id, line_no): line
        for doc_id, text in enumerate(texts)
        for line_no, line in enumerate(text.split("\n"))
    }
    shingle_sets = {
        line_key: make_ngrams(line, 8)
        for line_key, line in lines.items()
        if line.strip()
    }
    components = brute_force_components(
        list(shingle_sets),
        lambda left, right: meets_jaccard_threshold(
            shingle_sets[left], shingle_sets[right], 80
        ),
    )
    for doc_id, text in enumerate(texts):
        retained_lines = [
            line
            for line_key, line in lines.items()
            if line_key[0] == doc_id and components.get(line_key, line_key) == line_key
        ]
        yield doc_id, "\n".join(retained_lines), text.count("\n") + 1 - len(
            retained_lines
        )


def test_keeps_first_line_of_each_component(either_route):
    boilerplate = make_random_text("notice", 40)
    chain_words = make_random_words("chain", 140)
    texts = [
        "\n".join(
            [
                "Menu",
                make_random_text(doc_id, 12),
                "",
                replace_random_words(boilerplate, doc_id, doc_id % 5),
                " ".join(chain_words[2 * doc_id :][:40]),
                "Menu",
            ]
        )
        for doc_id in range(40)
    ]
    expected = list(reference_line_dedup(texts))
    assert {n_removed for *_, n_removed in expected} == {1, 3, 4}
    assert_rows_equal(drop_repeated_lines(make_text_df(either_route, texts)), expected)


def make_pairs_at_threshold(n_shared):
    """Build 1,000 line pairs with a Jaccard similarity of 0.8 over 8-character shingles."""
    lines = [
        make_random_text(seed, n_shared)[: n_shared * 5 // 4 + 7]
        for seed in range(1000)
    ]
    return pa.array(lines), pa.array([line[: n_shared + 7] for line in lines])


@pytest.mark.parametrize("shared", [8, 60, 400])
def test_lsh_candidate_recall_at_threshold(shared):
    sides = make_pairs_at_threshold(shared)
    lsh = MinHashBands(8, Jaccard.at_least(0.8), 16, 5)
    left, right = (
        compute_signatures(character_shingles(side, 8), 80) for side in sides
    )
    assert np.mean(left == right) == pytest.approx(0.8, abs=0.01)
    left, right = (lsh.keys(side, None).values.reshape(1000, -1) for side in sides)
    assert (left == right).any(axis=1).mean() >= 0.99


def test_edge_case_rows(spark):
    long_text = make_random_text("long", 100_000)
    rows = [
        (None, "shared line\nonly here", "only here", 1),
        (4, "shared line\n\n \nshared line\n", "shared line\n\n \n", 1),
        (5, "shared line", "", 1),
        (6, "repeated row", "repeated row", 0),
        (6, "repeated row", "repeated row", 0),
        (6, "same id, other text", "same id, other text", 0),
        (7, None, None, 0),
        (8, "", "", 0),
        (9, long_text, long_text, 0),
        (10, f"😀\n{replace_random_words(long_text, 0, 50)}", "😀", 1),
    ]
    result_df = drop_repeated_lines(
        with_clashing_columns(make_df(spark, [row[:2] for row in rows], TEXT_SCHEMA))
    )
    assert_rows_equal(
        result_df.select("doc_id", "text", "n_lines_removed"),
        [(doc_id, *expected) for doc_id, _, *expected in rows],
    )
    assert_conflicting_columns_preserved(result_df)


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(drop_repeated_lines(make_text_df(spark, [])), [])
