from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from almanac.llm.jobs import source_mixture
from almanac.llm.mixing import mix_sources, solve_exponent
from tests.llm.corpus import assert_conflicting_columns_preserved, with_clashing_columns
from tests.support import assert_rows_equal, make_df

TOKEN_COUNT_SCHEMA = "doc_id bigint, source string, n_tokens bigint"
SOURCES = ["large"] * 900 + ["medium"] * 80 + [None] * 20
DOCS = [(doc_id, source, 5 + doc_id % 11) for doc_id, source in enumerate(SOURCES)]
SIZES = np.array([10, 100, 10_000])
COUNTS = np.array([2, 1, 1])


def expected_weights(exponent):
    powers = np.repeat(SIZES, COUNTS) ** exponent
    return powers / powers.sum()


def test_exponent_meets_target_entropy():
    weights = expected_weights(solve_exponent(SIZES, COUNTS, 1.0, 0.7, 1000.0))
    assert -(weights @ np.log(weights)) / np.log(4) == pytest.approx(0.7)


def test_max_epochs_takes_precedence_over_target_entropy():
    weights = expected_weights(solve_exponent(SIZES, COUNTS, 0.5, 1.0, 4.0))
    assert 0.5 * (weights / expected_weights(1.0)).max() == pytest.approx(4.0)


def test_exponent_is_one_when_target_entropy_is_already_met():
    assert solve_exponent(SIZES, COUNTS, 1.0, 0.01, 4.0) == 1.0


def test_source_quota_is_filled_with_full_epochs_plus_remainder(either_route):
    sampled_rows = mix_sources(
        make_df(either_route, DOCS, TOKEN_COUNT_SCHEMA),
        budget_share=1.2,
        max_epochs=3.5,
    ).collect()
    token_totals = {
        name: sum(n_tokens for _, source, n_tokens in DOCS if source == name)
        for name in set(SOURCES)
    }
    exponent = solve_exponent(
        np.array(list(token_totals.values())), np.ones(3), 1.2, 1.0, 3.5
    )
    for source, total in token_totals.items():
        source_rows = [row for row in sampled_rows if row.source == source]
        weight = total**exponent / sum(size**exponent for size in token_totals.values())
        quota = weight * 1.2 * sum(token_totals.values())
        assert source_rows[0].weight == pytest.approx(weight)
        assert -1 <= sum(row.n_tokens for row in source_rows) - quota < 15
        assert set(Counter(row.doc_id for row in source_rows).values()) <= {
            int(quota / total),
            int(quota / total) + 1,
        }
        assert np.mean([row.position for row in source_rows]) == pytest.approx(
            0.5, abs=0.2
        )
    assert len({(row.doc_id, row.epoch) for row in sampled_rows}) == len(sampled_rows)
    assert max(row.epoch for row in sampled_rows) == 3


def test_blocks_are_reshuffled_each_epoch(spark):
    sampled_df = mix_sources(
        make_df(spark, DOCS[:100], TOKEN_COUNT_SCHEMA), budget_share=2.0
    )
    blocks_df = sampled_df.groupBy("epoch", "position").agg(
        F.sort_array(F.collect_list("doc_id")).alias("docs")
    )
    ordered_blocks = [row.docs for row in blocks_df.orderBy("position").collect()]
    assert (
        sorted(ordered_blocks[:10]) == sorted(ordered_blocks[10:])
        and ordered_blocks[:10] != ordered_blocks[10:]
    )


def test_sampling_depends_on_seed_but_not_on_partitioning(spark):
    docs_df = make_df(spark, DOCS, TOKEN_COUNT_SCHEMA)
    sampled_df = mix_sources(docs_df, budget_share=0.5)
    assert_rows_equal(mix_sources(docs_df.repartition(7), budget_share=0.5), sampled_df)
    assert not sampled_df.join(
        mix_sources(docs_df, budget_share=0.5, seed=1), "doc_id", "left_anti"
    ).isEmpty()


def test_edge_case_rows(spark):
    expected = [
        (1, "", 10**12),
        (2, None, 5),
        (2, None, 5),
        (None, "", 7),
        (3, "", None),
        (4, "", -1),
    ]
    docs_df = with_clashing_columns(
        make_df(spark, [*expected, (5, "no tokens", 0)], TOKEN_COUNT_SCHEMA)
    )
    sampled_df = mix_sources(docs_df, max_epochs=1.0)
    assert_rows_equal(sampled_df.select("doc_id", "source", "n_tokens"), expected)
    assert_conflicting_columns_preserved(sampled_df)


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(mix_sources(make_df(spark, [], TOKEN_COUNT_SCHEMA)), [])


def test_rejects_budget_exceeding_max_epochs(spark):
    with pytest.raises(ValueError, match="at most 2"):
        mix_sources(
            make_df(spark, DOCS, TOKEN_COUNT_SCHEMA), budget_share=3, max_epochs=2
        )


def test_balanced_sources_are_sampled_for_one_epoch(spark, larger_sample):
    assert_rows_equal(
        source_mixture(spark, larger_sample).select("doc_id", "epoch"),
        [(doc_id, 0) for doc_id in range(1000)],
    )
