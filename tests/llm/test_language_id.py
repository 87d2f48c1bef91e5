import math
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from almanac.llm.jobs import document_languages, read_documents
from almanac.llm.language_id import fit_language_model, with_language
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_text_df,
    make_random_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, make_df, get_physical_plan

LABELLED_SCHEMA = "lang string, text string"
# Two synthetic languages with overlapping alphabets.
TRAINING = {
    "aa": make_random_text(1, 300, "abcde"),
    "zz": make_random_text(2, 200, "dexyz"),
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        make_df(
            spark,
            [*TRAINING.items(), (None, "qqq"), ("aa", None), ("no", "42")],
            LABELLED_SCHEMA,
        )
    )


def features(word, ngram_size):
    padded = f" {word} " if ngram_size > 1 else word
    return (
        [
            padded[start : start + ngram_size]
            for start in range(max(1, len(padded) - ngram_size + 1))
        ]
        if ngram_size
        else [word]
    )


def word_scores(word):
    for ngram_size in (0, 5, 4, 3, 2, 1):
        counters = [
            Counter(
                feature
                for token in text.split()
                for feature in features(token, ngram_size)
            )
            for text in TRAINING.values()
        ]
        if known_features := [
            feature
            for feature in features(word, ngram_size)
            if any(feature in counter for counter in counters)
        ]:
            return [
                sum(
                    math.log(counter[feature] / counter.total() or 1e-8)
                    for feature in known_features
                )
                / len(known_features)
                for counter in counters
            ]
    return [0, 0]


@pytest.mark.parametrize(
    "text",
    [
        TRAINING["aa"][:30],
        make_random_text(3, 9, "dexyz"),
        "abzq",
        "qqxqq",
        "ed",
        make_random_text(4, 5, "adz"),
    ],
)
def test_scoring_backs_off_to_shorter_ngrams(model, text):
    mean_scores = [
        sum(scores) / len(scores) for scores in zip(*map(word_scores, text.split()))
    ]
    [language], [score] = model.predict(pa.array([text.upper()]))
    assert language == list(TRAINING)[mean_scores.index(max(mean_scores))]
    assert score == pytest.approx(
        math.exp(max(mean_scores)) / sum(map(math.exp, mean_scores)), rel=1e-5
    )


def test_edge_case_texts(spark, model):
    suffix_dominated_text = f"{TRAINING['aa']} " * 300 + f"{TRAINING['zz']} " * 2000
    texts = [None, "", "12 + 3!", "\u0301", "кошка", "кошка", suffix_dominated_text]
    result_df = with_language(
        with_clashing_columns(make_text_df(spark, texts)).withColumn(
            "score", F.lit("old")
        ),
        model,
    )
    expected = [
        *[(doc_id, "und", 0.0) for doc_id in range(4)],
        (4, "aa", 0.5),
        (5, "aa", 0.5),
        (6, "zz", 1.0),
    ]
    assert_rows_equal(
        result_df.select("doc_id", "lang_pred", F.round("score", 2)), expected
    )
    assert_conflicting_columns_preserved(result_df)
    assert "Exchange" not in get_physical_plan(result_df)
    assert (
        get_physical_plan(result_df.filter("score > 0.5")).count("ArrowEvalPython") == 1
    )


def test_empty_tables(spark, model):
    assert_rows_equal(with_language(make_text_df(spark, []), model), [])
    empty_model = fit_language_model(make_df(spark, [], LABELLED_SCHEMA))
    assert_rows_equal(
        with_language(make_text_df(spark, ["abc"]), empty_model),
        [(0, "abc", "und", 0.0)],
    )


def test_size_limited_model_keeps_frequent_features(spark):
    pruned_model = fit_language_model(
        make_df(spark, TRAINING.items(), LABELLED_SCHEMA), max_entries=240
    )
    assert 0 < len(pruned_model.gains) <= 240
    assert pruned_model.predict(pa.array(["cabba", "zyxxy"]))[0].tolist() == [
        "aa",
        "zz",
    ]


def test_accuracy_on_held_out_documents(spark, larger_sample):
    predictions_df = document_languages(spark, larger_sample).join(
        read_documents(spark, larger_sample), "doc_id"
    )
    n_held_out, n_correct = (
        predictions_df.filter("held_out")
        .selectExpr("count(*)", "count_if(lang_pred = lang)")
        .first()
    )
    assert 200 < n_held_out < 300 and n_correct >= 0.98 * n_held_out
