"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import os

import pytest

from almanac.llm.jobs import document_secrets
from almanac.llm.secret_scan import DEFAULT_RULES, BlobLedger, SecretRule
from almanac.sources.files import ManagedFolder
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_text_df,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, make_df, stopping

FILE_VERSION_SCHEMA = "path string, version int, text string"
FILE_VERSION_KEY = ["path", "version"]
HEX = "0123456789abcdef"
ACCESS = "AKIA" + "X" * 14
FIRST = SecretRule("first", "a+")
SECOND = SecretRule("second", "b+")


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('API_KEY" = "xxxxxxxxxxxx"', [("assign", 0, 24)]),
        ("passwd:xxxxxxxxxxx", []),
        ("token=token = xxxxxxxxxxxx", []),
        ("to\u212aen=xxxxxxxxxxxx", []),
        (f"{ACCESS} {ACCESS[:-1]}", [("access", 0, 18)]),
        (f"😀{HEX} {HEX[1:]} {HEX.upper()}", [("hex", 1, 17)]),
        ("-----BEGIN RSA PRIVATE KEY-----\nXXXX\n-----END", [("private_key", 0, 37)]),
        ("eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx", [("web_token", 0, 32)]),
        ("db://name:xxxxxx@host and https://host:8080/a@b", [("url_password", 2, 17)]),
        (f"Bearer {'x' * 20}, Bearer of news", [("bearer", 0, 27)]),
    ],
)
def test_default_rules_match_expected_spans(text, expected):
    assert [
        (rule.kind, *span) for rule in DEFAULT_RULES for span in rule.spans(text)
    ] == expected


def read_scanned_rules(spark, scan_dir):
    return sorted(
        rule.partition("@")[0]
        for row in spark.read.parquet(str(scan_dir)).collect()
        for rule in row.rules
    )


def test_scans_only_new_blob_rule_pairs(either_route, tmp_path):
    spark = either_route
    ledger = BlobLedger(either_route, str(tmp_path))
    history = [
        ("old", 1, "aa b"),
        ("old", 2, "x"),
        *[(f"copy {i}", 1, "aa b") for i in range(60)],
    ]
    ledger.scan(make_df(spark, history, FILE_VERSION_SCHEMA), FILE_VERSION_KEY, [FIRST])
    assert read_scanned_rules(spark, tmp_path / "scan-1") == ["first"] * 2

    history += [("old", 3, "aa b"), ("new", 1, "ba")]
    for _ in range(2):
        findings_df = ledger.scan(
            make_df(spark, history, FILE_VERSION_SCHEMA),
            FILE_VERSION_KEY,
            [FIRST, SECOND],
        )
    assert sorted(os.listdir(tmp_path)) == ["scan-1", "scan-2"]
    assert read_scanned_rules(spark, tmp_path / "scan-2") == ["first", *["second"] * 3]
    expected_spans = {
        "aa b": [("first", 0, 2), ("second", 3, 4)],
        "x": [],
        "ba": [("second", 0, 1), ("first", 1, 2)],
    }
    assert_rows_equal(findings_df, [(*row, expected_spans[row[2]]) for row in history])


def test_changed_rule_triggers_rescan_and_invalidates_old_findings(spark, tmp_path):
    ledger = BlobLedger(spark, str(tmp_path))
    versions_df = make_df(spark, [("file", 1, "a aa b")], FILE_VERSION_SCHEMA)
    ledger.scan(versions_df, FILE_VERSION_KEY, [FIRST, SECOND])
    stricter_rules = [SecretRule("first", "a+", min_length=2), SECOND]
    with stopping(ManagedFolder, "move_to", at_call=1):
        ledger.scan(versions_df, FILE_VERSION_KEY, stricter_rules)
    assert_rows_equal(
        ledger.scan(versions_df, FILE_VERSION_KEY, stricter_rules).select("findings"),
        [([("first", 2, 4), ("second", 5, 6)],)],
    )
    assert read_scanned_rules(spark, tmp_path / "scan-2") == ["first"]


def test_scan_handles_edge_case_rows(spark, tmp_path):
    rows = [
        (None, None, HEX, [("hex", 0, 16)]),
        (None, None, HEX, [("hex", 0, 16)]),
        ("null", 1, None, []),
        ("empty", 1, "", []),
        ("long", 1, "é " * 1_000_000 + ACCESS, [("access", 2_000_000, 2_000_018)]),
    ]
    versions_df = with_clashing_columns(
        make_df(spark, [row[:3] for row in rows], FILE_VERSION_SCHEMA)
    )
    findings_df = BlobLedger(spark, str(tmp_path)).scan(versions_df, FILE_VERSION_KEY)
    assert_rows_equal(findings_df.select(*FILE_VERSION_KEY, "text", "findings"), rows)
    assert_conflicting_columns_preserved(findings_df)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert_rows_equal(
        BlobLedger(spark, str(tmp_path)).scan(
            make_df(spark, [], FILE_VERSION_SCHEMA), FILE_VERSION_KEY
        ),
        [],
    )


def test_report_counts_and_hashes_base_spans(spark, tmp_path):
    make_text_df(spark, [f"token={HEX} Bearer {'x' * 20}", None]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    base_spans = "assign:0:22,hex:6:22"
    assert_rows_equal(
        document_secrets(spark, str(tmp_path)),
        [
            (
                0,
                1,
                0,
                1,
                hashlib.sha256(base_spans.encode()).hexdigest(),
                f"{base_spans},bearer:23:50",
            ),
            (1, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
        ],
    )
