from unittest.mock import patch

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_conflicting_columns_preserved,
    replace_random_words,
    make_random_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, make_df, stopping

# Alphabets for two synthetic languages.
LETTERS = {"aa": "abcdefghijklm", "zz": "nopqrstuvwxyz"}


def make_document(doc_id, text, lang="aa", source="web"):
    return doc_id, text, lang, source, len(text or "")


def run_stage(stage, spark, rows):
    """Run ``stage`` on ``rows``, assert the schema and extra columns are preserved, and return the document columns."""
    docs_df = with_clashing_columns(make_df(spark, rows, DOCUMENT_SCHEMA))
    docs_df = docs_df.selectExpr(
        "*",
        *[
            f"'mine' AS {name}"
            for name in ("score", "weight", "n_tokens", "n_lines_removed")
        ],
    )
    result_df = stage(spark, docs_df, "")
    assert result_df.schema.simpleString() == docs_df.schema.simpleString()
    assert_conflicting_columns_preserved(result_df)
    return result_df.select(*result_df.columns[:5])


def test_drops_unknown_languages_and_labels_the_rest(spark):
    labelled_docs = [
        make_document(doc_id, make_random_text(doc_id, 80, LETTERS[lang]), lang)
        for doc_id, lang in enumerate(["aa", "zz"] * 3)
    ]
    unlabelled_text = make_random_text("new", 200_000, LETTERS["zz"])
    unknown_docs = [
        make_document(None, text, None, None) for text in (None, "", "1 2 3", "кошка")
    ]
    rows = [
        *labelled_docs,
        labelled_docs[0],
        *unknown_docs,
        make_document(None, unlabelled_text, None),
    ]
    result_df = run_stage(corpus_pipeline.keep_known_languages, spark, rows)
    assert_rows_equal(
        result_df,
        [*labelled_docs, labelled_docs[0], make_document(None, unlabelled_text, "zz")],
    )


def test_removes_duplicate_lines_and_drops_emptied_documents(spark):
    unchanged = [
        make_document(1, "Welcome\nfirst"),
        make_document(4, ""),
        make_document(4, ""),
        (5, None, None, None, None),
    ]
    rows = [
        *unchanged,
        make_document(2, "Welcome\nsecond"),
        make_document(None, "first\n\nWelcome"),
    ]
    assert_rows_equal(
        run_stage(corpus_pipeline.remove_repeated_lines, spark, rows),
        [*unchanged, make_document(2, "second")],
    )


def test_keeps_one_document_per_near_duplicate_cluster(spark):
    text = make_random_text(0, 200)
    expected = [
        make_document(1, text),
        make_document(3, replace_random_words(text, 3, 20)),
        (4, None, None, None, None),
    ]
    rows = [
        *expected,
        expected[0],
        make_document(2, replace_random_words(text, 2, 2)),
        make_document(None, text),
    ]
    assert_rows_equal(
        run_stage(corpus_pipeline.remove_near_duplicates, spark, rows), expected
    )


def test_downsamples_large_source_without_duplicating_rows(spark):
    rows = [
        make_document(
            doc_id, make_random_text(doc_id, 20), source="web" if doc_id < 180 else None
        )
        for doc_id in range(200)
    ]
    sampled_rows = run_stage(
        corpus_pipeline.balance_sources,
        spark,
        [*rows, (None, None, None, "blank", None)],
    ).collect()
    assert len(set(sampled_rows)) == len(sampled_rows) and set(sampled_rows) <= set(
        rows
    )
    assert (
        sum(row.source is None for row in sampled_rows) == 20
        and 155 <= len(sampled_rows) <= 165
    )


@pytest.mark.parametrize(("copies", "expected"), [(0, []), (3, [(0, 0, 3, 3, 0, 0)])])
def test_interrupted_run_resumes_on_duplicate_or_empty_input(
    spark, tmp_path, copies, expected
):
    rows = [make_document(doc_id, "hello world") for doc_id in range(copies)] * 2
    make_df(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    source = str(tmp_path)
    output = str(tmp_path / "output")
    with stopping(corpus_pipeline, "mix_sources", at_call=1):
        corpus_pipeline.run(spark, source, output=output)
    with patch.object(
        corpus_pipeline,
        "fit_language_model",
        side_effect=AssertionError("done already"),
    ):
        assert_rows_equal(
            corpus_pipeline.run(spark, source, output=output).drop("ids_crc32"),
            expected,
        )
