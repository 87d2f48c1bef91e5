from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from almanac.llm.jaccard_join import (
    ParityJoin,
    drop_near_duplicates,
    find_similar_pairs,
    with_components,
    with_link_counts,
)
from almanac.llm.parity import Jaccard
from tests.llm.corpus import (
    TEXT_SCHEMA,
    assert_conflicting_columns_preserved,
    replace_random_words,
    make_text_df,
    make_random_text,
    meets_jaccard_threshold,
    brute_force_components,
    with_clashing_columns,
    word_shingles,
    make_random_words,
)
from tests.support import assert_rows_equal, make_df


def make_adversarial_texts():
    """Build near-duplicates around the threshold, a transitive chain, pairs amid boilerplate, and band boundary cases."""
    base_text = make_random_text("base", 120)
    chain_words = make_random_words("chain", 160)
    boilerplate = make_random_text("passage", 90)
    boilerplate_texts = [
        f"{boilerplate} {make_random_text(seed, 9)}" for seed in range(24)
    ]
    return [
        *[replace_random_words(base_text, seed, seed % 5) for seed in range(30)],
        *[" ".join(chain_words[start : start + 100]) for start in range(0, 60, 4)],
        *boilerplate_texts,
        *[f"{text} more" for text in boilerplate_texts[:8]],
        *[make_random_text("border", count) for count in range(58, 76, 3)],
        *[
            None,
            "",
            " \n",
            "One",
            "one",
            "one two",
            "ONE\ttwo ",
            "É",
            "é",
            "a a a a",
            "a a a",
        ],
    ]


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_components_match_brute_force(either_route, width, percent):
    texts = make_adversarial_texts()
    shingle_sets = [word_shingles(text, width) for text in texts]
    components = brute_force_components(
        range(len(texts)),
        lambda left, right: meets_jaccard_threshold(
            shingle_sets[left], shingle_sets[right], percent
        ),
    )
    result_df = with_components(
        make_text_df(either_route, texts), shingle_words=width, threshold=percent / 100
    )
    assert_rows_equal(
        result_df,
        [
            (doc_id, texts[doc_id], len(shingle_sets[doc_id]), components[doc_id])
            for doc_id in components
        ],
    )


def test_finds_all_similar_pairs_of_distinct_texts(as_if_huge):
    texts = list(dict.fromkeys(make_adversarial_texts()))
    shingle_sets = [word_shingles(text, 3) for text in texts]
    expected = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b], 90)
    ]
    assert_rows_equal(
        find_similar_pairs(
            make_text_df(as_if_huge, texts + texts[:9]), shingle_words=3, threshold=0.9
        ),
        expected,
    )


def test_link_counts_include_exact_duplicates(spark):
    texts = make_adversarial_texts() + make_adversarial_texts()[-12:]
    shingle_sets = [word_shingles(text, 5) for text in texts]
    expected_counts = [
        sum(meets_jaccard_threshold(left, right, 80) for right in shingle_sets)
        - bool(left)
        for left in shingle_sets
    ]
    assert_rows_equal(
        with_link_counts(make_text_df(spark, texts)).drop("text"),
        enumerate(expected_counts),
    )


@settings(deadline=None, max_examples=200)
@given(
    st.integers(0, 140),
    st.integers(0, 12),
    st.integers(0, 12),
    st.sampled_from([30, 80, 90, 100]),
    st.integers(),
)
def test_similar_sets_share_join_key_and_matcher_is_exact(
    n_shared, n_left_only, n_right_only, percent, seed
):
    tokens = [f"{seed}-{i}" for i in range(n_shared + n_left_only + n_right_only)]
    token_lists = [tokens[: n_left_only + n_shared], tokens[n_left_only:]]
    texts = pa.array([" ".join(members) for members in token_lists])
    join = ParityJoin(1, Jaccard.at_least(percent / 100))
    is_similar = meets_jaccard_threshold(*map(set, token_lists), percent)
    keys = join.keys(texts, lambda keys: (keys % 3).astype(np.int64))
    assert not is_similar or set(keys[0]) & set(keys[1])
    assert join.matcher(texts)(np.array([0]), np.array([1])).tolist() == [is_similar]


def test_unrelated_texts_share_no_join_key():
    texts = pa.array([make_random_text(seed, 200) for seed in range(300)])
    keys = ParityJoin(5, Jaccard.at_least(0.8)).keys(
        texts, lambda keys: np.zeros(len(keys), np.int64)
    )
    assert len(set(keys.values)) == len(keys.values)


def make_edge_case_rows():
    """Return (doc_id, text, expected component ID, kept after deduplication) tuples."""
    long_text = make_random_text("long", 150_000)
    short_text = make_random_text("short", 50)
    return [
        (7, long_text, 2, False),
        (2, replace_random_words(long_text, 0, 100), 2, True),
        (None, short_text, 5, False),
        (5, f"{short_text} more", 5, True),
        (5, f"{short_text} more", 5, False),
        (5, "another text", 5, True),
        (None, "no id at all", None, True),
        (8, None, 8, True),
        (9, "", 9, True),
        (9, "", 9, True),
    ]


def test_handles_null_ids_duplicate_ids_and_long_texts(spark):
    result_df = with_components(
        with_clashing_columns(
            make_df(spark, [row[:2] for row in make_edge_case_rows()], TEXT_SCHEMA)
        )
    )
    assert_rows_equal(
        result_df.select("doc_id", "text", "component_id"),
        [row[:3] for row in make_edge_case_rows()],
    )
    assert_conflicting_columns_preserved(result_df)


def test_deduplication_keeps_one_row_per_component(spark):
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(
            make_df(spark, [row[:2] for row in make_edge_case_rows()], TEXT_SCHEMA)
        )
    )
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [row[:2] for row in make_edge_case_rows() if row[3]],
    )
    assert_conflicting_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(with_components(make_text_df(spark, [])), [])


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="above 0"):
        Jaccard.at_least(0)
