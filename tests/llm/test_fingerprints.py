import numpy as np
import pytest
from pyspark.sql import functions as F

from almanac.llm.fingerprints import (
    BottomKSketch,
    fingerprint_to_hex,
    fingerprint_from_hex,
)
from tests.llm.corpus import make_text_df, make_random_text, make_random_words
from tests.support import assert_rows_equal, make_df, collect_rows

SKETCH = BottomKSketch()


def compare_text_pairs(spark, pairs):
    """Estimate each pair's resemblance, containment of left in right, and left distinct shingle count."""
    fingerprints_df = make_df(spark, pairs, "one string, other string").select(
        SKETCH.of_text("one"), SKETCH.of_text("other")
    )
    left, right = F.col("one"), F.col("other")
    metrics = (
        SKETCH.resemblance(left, right),
        SKETCH.containment(left, right),
        SKETCH.distinct_shingles(left),
    )
    return collect_rows(fingerprints_df.toDF("one", "other").select(*metrics))


def test_metrics_are_exact_for_short_and_edge_case_texts(spark):
    expected_by_pair = {
        ("a b c d e f", "A b c d e f g\nh"): (0.5, 1.0, 2.0),
        ("one", "two"): (0.0, 0.0, 1.0),
        ("a " * 500_000, "a a a a a"): (1.0, 1.0, 1.0),
        (None, " "): (1.0, 1.0, 0.0),
        ("", "word"): (0.0, 1.0, 0.0),
        ("word", None): (0.0, 0.0, 1.0),
    }
    assert compare_text_pairs(spark, expected_by_pair) == list(
        expected_by_pair.values()
    )


def test_estimates_are_unbiased_and_within_error_bounds(spark):
    word_lists = [make_random_words(seed, 2004) for seed in range(150)]
    estimates = np.array(
        compare_text_pairs(
            spark,
            [(" ".join(words[:1004]), " ".join(words[200:])) for words in word_lists],
        )
    )
    assert estimates.mean(axis=0) == pytest.approx([0.4, 0.8, 1000], rel=0.04)
    assert (estimates.std(axis=0) < [0.07, 0.08, 150]).all()


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    words = make_random_words("whole", 3000)
    chunks = [
        (None, " ".join(words[start : start + 14])) for start in range(0, 3000, 10)
    ]
    texts_df = make_df(
        spark,
        [*chunks, *chunks[:9], ("whole", " ".join(words)), ("blank", None)],
        "hash string, text string",
    )
    merged = dict(
        collect_rows(
            SKETCH.merge_parts(
                texts_df.withColumn("fingerprint", SKETCH.of_text("text")), ["hash"]
            )
        )
    )
    assert (
        merged[None] == merged["whole"]
        and len(merged["whole"]) == SKETCH.size
        and merged["blank"] == ()
    )

    halves_df = make_df(
        spark,
        [(" ".join(words[:1504]), " ".join(words[1500:]))],
        "one string, other string",
    )
    assert_rows_equal(
        halves_df.select(SKETCH.merged(SKETCH.of_text("one"), SKETCH.of_text("other"))),
        [(merged["whole"],)],
    )


def test_fingerprints_round_trip_through_hex(spark):
    fingerprints_df = make_text_df(
        spark, [make_random_text(0, 500), "short", None]
    ).select(SKETCH.of_text("text").alias("print"))
    assert_rows_equal(
        fingerprints_df.select(
            fingerprint_from_hex(fingerprint_to_hex(F.col("print")))
        ),
        fingerprints_df,
    )


def test_null_fingerprints_return_null(spark):
    pairs_df = make_df(
        spark, [(None, []), ([], None)], "one array<bigint>, other array<bigint>"
    )
    columns = [
        operation(pairs_df.one, pairs_df.other)
        for operation in (SKETCH.resemblance, SKETCH.containment, SKETCH.merged)
    ]
    assert_rows_equal(pairs_df.select(*columns), [(None, None, None)] * 2)


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(make_text_df(spark, []).select(SKETCH.of_text("text")), [])
