"""Tests for URL filtering. All URLs in this file are fictitious."""

import pytest
from pyspark.sql import functions as F

from almanac.llm.bloom import BlockedBloomFilter
from almanac.llm.url_filter import SiteRule, canonical_url, classify_urls
from tests.llm.corpus import assert_conflicting_columns_preserved, with_clashing_columns
from tests.support import assert_rows_equal, make_df, get_physical_plan

RULES = [
    SiteRule("allow", "com"),
    SiteRule("block", "example.com", "/en/"),
    SiteRule("allow", "www.example.com", "/en/"),
    SiteRule("allow", "example.com", "/en/"),
]


def make_url_df(spark, urls):
    return make_df(spark, [(url,) for url in urls], "url string")


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    values_df = spark.range(60_000).select(
        "id", F.col("id").cast("string").alias("value")
    )
    probed_df = BlockedBloomFilter.of(
        values_df.filter("id < 10000"), "value", 16
    ).probe(values_df, "value", "possible")
    true_positives, false_positives = (
        probed_df.filter("possible")
        .selectExpr("count_if(id < 10000)", "count_if(id >= 10000)")
        .first()
    )
    assert true_positives == 10_000 and 0 < false_positives < 150


@pytest.mark.parametrize("bits_per_url", [0.1, 16])
def test_exact_join_removes_false_positives(as_if_huge, bits_per_url):
    urls = [f"http://example.org/{i}" for i in [*range(1000), *[0] * 100]]
    classified_df = classify_urls(
        make_url_df(as_if_huge, urls),
        make_url_df(as_if_huge, urls[:500]),
        bits_per_url=bits_per_url,
    )
    assert_rows_equal(
        classified_df.select("url", "verdict"),
        [(url, "block" if url in urls[:500] else "allow") for url in urls],
    )
    assert "ShuffledHashJoin" in get_physical_plan(classified_df)


def test_canonicalizes_url_variants(spark):
    canonical_by_url = {
        "HTTPS://name@WWW.Example.org.:443/Path/?b=2&utm_source=x&a=1#top": "example.org/Path?a=1&b=2",
        "http://example.org:8080?reference=1&ref=2": "example.org:8080?reference=1",
        "http://example.org/#?a=1": "example.org",
        "file:///path": None,
        "example.org/path": None,
        None: None,
    }
    assert_rows_equal(
        make_url_df(spark, canonical_by_url).select("url", canonical_url(F.col("url"))),
        canonical_by_url.items(),
    )


def test_longest_matching_rule_takes_precedence_over_blocklist(spark):
    long_path = "/" + "x" * 1_000_000
    expected = [
        ("http://a.com/listed", "a.com", "/listed", "com/", "allow", True),
        ("http://a.com?/", "a.com", "", None, "allow", False),
        (
            "http://M.Example.com/en/1#x",
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
            False,
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
            False,
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow", False),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow", False),
        *[("https://www.b.org/listed/", "www.b.org", "/listed/", None, "block", True)]
        * 2,
        ("x://É.org/a\nb?to=http://c.com/", "É.org", "/a\nb", None, "allow", False),
        (f"http://b.org{long_path}", "b.org", long_path, None, "allow", False),
        *[
            (invalid_url, "", "", None, "allow", False)
            for invalid_url in (None, "", "b.org/listed")
        ],
    ]
    blocklist_df = make_url_df(
        spark,
        ["http://a.com/listed", *["http://b.org/listed"] * 2, None, "", "b.org/listed"],
    )
    classified_df = classify_urls(
        with_clashing_columns(make_url_df(spark, [row[0] for row in expected])),
        blocklist_df,
        RULES,
    )
    assert_rows_equal(
        classified_df.select("url", "host", "path", "rule", "verdict", "listed"),
        expected,
    )
    assert_conflicting_columns_preserved(classified_df)


def test_handles_empty_input_or_blocklist(spark):
    empty_df = make_url_df(spark, [])
    single_url_df = make_url_df(spark, ["http://a.org/"])
    assert_rows_equal(classify_urls(empty_df, single_url_df), [])
    assert_rows_equal(
        classify_urls(single_url_df, empty_df).select("verdict"), [("allow",)]
    )
