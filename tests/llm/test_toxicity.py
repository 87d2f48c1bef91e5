"""Tests for the toxicity classifier chain. All texts and "offensive" words are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from almanac.llm import toxicity
from almanac.llm.jobs import document_toxicity, read_documents
from almanac.llm.toxicity import fit_chain, with_categories
from almanac.sources.catalog import read_table
from tests.llm.corpus import (
    TEXT_SCHEMA,
    assert_conflicting_columns_preserved,
    make_text_df,
    make_random_text,
    with_clashing_columns,
)
from tests.support import (
    assert_rows_equal,
    make_df,
    get_physical_plan,
    get_sample_source,
)

LABEL_SCHEMA = "doc_id bigint, rude int, toxic int"


def make_text(doc_id, is_rude):
    return make_random_text(doc_id, 40) + f" grumbl{'aeiou'[doc_id % 5]}" * is_rude


@pytest.fixture(scope="module")
def chain(spark):
    """Fit a chain with many ``rude`` labels but too few ``toxic`` labels to select text features for that category."""
    docs = [(doc_id, make_text(doc_id, doc_id % 2)) for doc_id in range(300)]
    labels = [
        (doc_id, doc_id % 2, doc_id % 2 if doc_id < 10 else None)
        for doc_id in range(300)
    ]
    edge_case_labels = [
        (None, 1, 1),
        (999, 1, 1),
        (1, 0, 0),
        (300, None, None),
        *labels[:5],
    ]
    edge_case_docs = [(None, "x"), (300, None), *docs[:5]]
    training_dfs = make_df(spark, docs + edge_case_docs, TEXT_SCHEMA), make_df(
        spark, labels + edge_case_labels, LABEL_SCHEMA
    )
    return fit_chain(*map(with_clashing_columns, training_dfs), ["rude", "toxic"])


def test_later_category_uses_earlier_prediction(spark, chain):
    assert len(chain.links["toxic"].columns) == 0
    predictions_df = with_categories(
        make_text_df(
            spark,
            [make_random_text("new", 40), f"{make_random_text('new', 40)} GRUMBLING!"],
        ),
        chain,
    )
    assert_rows_equal(
        predictions_df.select("doc_id", "rude", "toxic"),
        [(0, False, False), (1, True, True)],
    )
    assert "Exchange" not in get_physical_plan(predictions_df)
    assert (
        get_physical_plan(predictions_df.filter("NOT toxic")).count("ArrowEvalPython")
        == 1
    )


def test_chain_trains_on_out_of_fold_probabilities(spark, monkeypatch):
    """The first model can memorize the random labels, so only label leakage would make its output look predictive."""
    monkeypatch.setattr(toxicity, "_MIN_EVIDENCE", 0.0)
    random_labels = np.random.default_rng(0).integers(2, size=200).tolist()
    labels_df = make_df(
        spark,
        [(doc_id, label, label) for doc_id, label in enumerate(random_labels)],
        LABEL_SCHEMA,
    )
    docs_df = make_text_df(
        spark, [make_random_text(doc_id, 1) for doc_id in range(200)]
    )
    fit_calls = []
    original_fit = toxicity._fit_logistic
    monkeypatch.setattr(
        toxicity,
        "_fit_logistic",
        lambda *args: fit_calls.append(args) or original_fit(*args),
    )
    fitted_chain = fit_chain(docs_df, labels_df, ["rude", "toxic"], max_features=1000)
    features, targets = fit_calls[-1]
    train_predictions_df = (
        with_categories(docs_df, fitted_chain)
        .select("doc_id", F.col("rude").alias("guess"))
        .join(labels_df, "doc_id")
    )
    assert train_predictions_df.filter("guess = (rude = 1)").count() > 180
    assert np.mean((features[:, -2] > 0.5) == targets) < 0.65


def test_orphaned_labels_do_not_count_toward_max_rows(spark):
    docs_df = make_text_df(
        spark, [make_text(doc_id, doc_id % 2) for doc_id in range(60)]
    )
    labels_df = spark.range(100_000).selectExpr("id AS doc_id", "id % 2 AS toxic")
    predictions_df = with_categories(
        docs_df, fit_chain(docs_df, labels_df, ["toxic"], max_rows=60)
    )
    assert_rows_equal(
        predictions_df.select("doc_id", "toxic"),
        [(doc_id, doc_id % 2 == 1) for doc_id in range(60)],
    )


def test_classifies_edge_case_texts(spark, chain):
    text_with_rude_suffix = f"{make_random_text(0, 40)} " * 5000 + "grumbla " * 10_000
    predictions_df = with_categories(
        with_clashing_columns(
            make_text_df(spark, [None, "", "", "123", text_with_rude_suffix])
        ),
        chain,
    )
    assert_rows_equal(
        predictions_df.select("doc_id", "rude"),
        [(doc_id, doc_id == 4) for doc_id in range(5)],
    )
    assert_conflicting_columns_preserved(predictions_df)


def test_handles_empty_scoring_and_training_inputs(spark, chain):
    assert_rows_equal(with_categories(make_text_df(spark, []), chain), [])
    untrained_chain = fit_chain(
        make_text_df(spark, []), make_df(spark, [], LABEL_SCHEMA), ["rude", "toxic"]
    )
    assert_rows_equal(
        with_categories(make_text_df(spark, ["text"]), untrained_chain),
        [(0, "text", False, 0.5, False, 0.5)],
    )


def test_holdout_precision_and_recall_meet_thresholds(spark, tmp_path):
    source = get_sample_source("sf0.1")
    labels_df = read_table(spark, source, "labels")
    read_documents(spark, source).repartition(4).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    labels_df.filter("doc_id % 3 != 0").write.parquet(str(tmp_path / "labels.parquet"))
    holdout_df = labels_df.filter("doc_id % 3 = 0").select(
        "doc_id", (F.col("toxic") == 1).alias("truth")
    )
    predictions_df = document_toxicity(spark, str(tmp_path)).join(holdout_df, "doc_id")
    true_positives, predicted_positives, actual_positives = predictions_df.selectExpr(
        "count_if(toxic AND truth)", "count_if(toxic)", "count_if(truth)"
    ).first()
    assert (
        true_positives >= 0.95 * predicted_positives
        and true_positives >= 0.88 * actual_positives
    )
