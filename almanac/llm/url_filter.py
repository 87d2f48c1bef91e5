"""URL filtering with a small set of site-level rules and an arbitrarily large blocklist of individual URLs."""

import string
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.llm.bloom import BlockedBloomFilter
from almanac.llm.columns import select_with_passthrough, restore_columns
from almanac.operators.joins import skew_join
from almanac.sources.scratch import materialize

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Tracking parameters identify the traffic source, not the page.
_TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|ref|fbclid|gclid|msclkid)(=|\z)"


class SiteRule(NamedTuple):
    """A ``verdict`` for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """Extract the host between the first ``://`` and ``/``, ``?`` or ``#``, lowercasing A-Z. Empty if absent."""
    return F.translate(_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path between the host and ``?`` or ``#``. Empty if the URL has no ``://``."""
    return _part(url, 2)


def canonical_url(url: Column) -> Column:
    """Normalise a URL to its canonical form, or return null if it has no host.

    Strips the scheme, user info, leading ``www.``, default port, trailing slash, fragment and tracking parameters,
    and sorts the remaining query parameters.
    """
    host = F.regexp_replace(url_host(url), r"^(?s:.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    path = F.rtrim(url_path(url), F.lit("/"))
    parameters = F.filter(
        F.split(_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.concat(F.nullif(host, F.lit("")), F.concat_ws("?", path, query))


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[SiteRule] = (),
    *,
    bits_per_url: float = 16,
) -> DataFrame:
    """Add the ``host``, ``path``, matching ``rule``, ``verdict`` and ``listed`` flag for each ``url``.

    The longest matching rule sets the verdict, with ties broken by rule order. If none matches, a URL is blocked
    if and only if its canonical form matches that of a ``url`` in ``blocklist``. A Bloom filter rules out nearly
    all unlisted pages without a shuffle, so only possible matches reach the exact join.

    A URL that is null or lacks ``://`` has an empty host and path, is never listed, and is allowed. Such entries
    and duplicates in the blocklist are ignored. Every page is returned once, and either table may be empty.
    """
    url = F.col("url")
    blocked_urls = materialize(
        blocklist.select(canonical_url(url).alias("canonical")).distinct().dropna()
    )
    parsed = select_with_passthrough(
        pages, host=url_host(url), path=url_path(url), canonical=canonical_url(url)
    )
    probed = BlockedBloomFilter.of(blocked_urls, "canonical", bits_per_url).probe(
        parsed, "canonical", "possible"
    )
    lookup = blocked_urls.withColumn("listed", F.lit(True))
    joined = skew_join(
        probed.filter("possible"), lookup, "canonical", "left", by_hash=True
    )
    flagged = joined.unionByName(
        probed.filter("NOT possible"), allowMissingColumns=True
    )
    flagged = flagged.withColumns(
        {"listed": F.isnotnull("listed"), "fit": _longest_matching_rule(rules)}
    )
    verdict = F.coalesce(
        "fit.verdict", F.when(F.col("listed"), "block").otherwise("allow")
    )
    return restore_columns(
        flagged,
        pages,
        host="host",
        path="path",
        rule="fit.rule",
        verdict=verdict,
        listed="listed",
    )


def _part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)


def _longest_matching_rule(rules: Sequence[SiteRule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    matches = [
        F.when(
            dotted_host.endswith(f".{rule.host.lower()}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
