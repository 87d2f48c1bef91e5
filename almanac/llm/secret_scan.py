"""Incrementally scan all file versions for secrets, running each rule only once per distinct text.

Each text is a blob addressed by its SHA-256 digest. A ledger records the rule versions that have scanned each blob
and their findings. New history only requires scanning its new blobs, and changing a rule only reruns that rule.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.batches import as_strings, split_batches
from almanac.llm.columns import select_with_passthrough, restore_columns, text_digest
from almanac.operators.joins import skew_join
from almanac.sinks.folders import write_if_absent
from almanac.sources import files
from almanac.sources.scratch import materialize

_LEDGER_SCHEMA = "blob binary, rules array<string>, findings array<struct<rule: string, start: bigint, end: bigint>>"
_SCAN_PREFIX = "scan-"


@dataclass(frozen=True)
class SecretRule:
    """Detects one ``kind`` of secret: matches of ``pattern`` whose ``group`` has at least ``min_length`` characters.

    Matches are leftmost and non-overlapping, and a match that is too short still consumes its text. Character
    classes and case-insensitive matching are ASCII-only.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    @property
    def version(self) -> str:
        """A fingerprint of the rule's fields, so that any change automatically triggers a rescan."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def spans(self, text: str) -> list[tuple[int, int]]:
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            match.span()
            for match in matches
            if len(match[self.group] or "") >= self.min_length
        ]


# Secrets detected by context or by pattern alone: assigned values, cloud access key ids and long hex strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# Secrets in standard formats: PEM private keys, JSON web tokens, and passwords in URLs and HTTP headers.
FORMAT_RULES = (
    SecretRule(
        "private_key", r"-----BEGIN [A-Z ]{0,24}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule(
        "url_password", r"://[^\s/:@]{1,128}:([^\s/@]{1,128})@", min_length=6, group=1
    ),
    SecretRule("bearer", r"Bearer\x20+([\w.~+/-]+=*)", min_length=20, group=1),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


class BlobLedger:
    """A record of scanned blobs and their findings in ``folder``. Stores digests and offsets, never the secrets.

    Each scan atomically writes one subfolder, so an interrupted scan is safe to rerun.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def entries(self) -> DataFrame:
        """Return one row per scan of a ``blob``, with the versions of the ``rules`` that ran and their ``findings``."""
        folders = [
            f"{self._folder}/{_SCAN_PREFIX}{scan_id}" for scan_id in self._scans()
        ]
        return self._spark.read.schema(_LEDGER_SCHEMA).parquet(*folders)

    def scan(
        self,
        file_versions: DataFrame,
        key_columns: Sequence[str],
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ) -> DataFrame:
        """Scan each full ``text`` with any rules not yet run on it, and add all ``findings`` of ``rules`` to each row.

        ``key_columns`` identify a row, for example by file and commit; their values may be null or duplicated.
        Each finding has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Findings are sorted by
        start, then by rule order. Null text is treated as empty, and a text with no findings gets an empty list.
        Each input row is returned exactly once, and empty input returns an empty DataFrame.
        """
        rules_by_version = {rule.version: rule for rule in rules}
        self._record(
            file_versions.select(text_digest(), F.xxhash64(*key_columns), "text").toDF(
                "blob", "path", "text"
            ),
            rules_by_version,
        )
        joined = skew_join(
            select_with_passthrough(file_versions, blob=text_digest()),
            materialize(self._findings(rules_by_version)),
            "blob",
            "left",
        )
        return restore_columns(
            joined, file_versions, findings=F.coalesce("findings", F.array())
        )

    def _scans(self) -> list[int]:
        return files.list_child_numbers(self._spark, self._folder, _SCAN_PREFIX)

    def _record(self, blobs: DataFrame, rules: dict[str, SecretRule]) -> None:
        scanned = (
            self.entries()
            .groupBy("blob")
            .agg(F.flatten(F.collect_list("rules")).alias("seen"))
        )
        # Pick one representative path per blob, so duplicates are neither shuffled into a single task nor scanned.
        representatives = (
            blobs.groupBy("blob")
            .agg(F.min("path").alias("path"))
            .join(scanned, "blob", "left")
        )
        pending_rules = F.array_except(
            _string_array_literal(list(rules)), F.coalesce("seen", F.array())
        )
        pending_blobs = materialize(
            representatives.select("blob", "path", pending_rules.alias("rules")).filter(
                F.size("rules") > 0
            )
        )
        if pending_blobs.isEmpty():
            return

        def scan_blobs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finding_type = pa.struct(
                {"rule": pa.string(), "start": pa.int64(), "end": pa.int64()}
            )
            for batch in split_batches(batches):
                findings = [
                    [
                        (version, *span)
                        for version in rule_versions
                        for span in rules[version].spans(text)
                    ]
                    for text, rule_versions in zip(
                        as_strings(batch["text"]), batch["rules"].to_pylist()
                    )
                ]
                yield batch.select(["blob", "rules"]).append_column(
                    "findings", pa.array(findings, pa.list_(finding_type))
                )

        texts = blobs.join(pending_blobs, ["blob", "path"]).dropDuplicates(
            ["blob", "path"]
        )
        scan_id = max(self._scans(), default=0) + 1
        write_if_absent(
            texts.mapInArrow(scan_blobs, _LEDGER_SCHEMA),
            f"{self._folder}/{_SCAN_PREFIX}{scan_id}",
        )

    def _findings(self, rules: dict[str, SecretRule]) -> DataFrame:
        findings = self.entries().select("blob", F.inline("findings"))
        findings = findings.withColumn(
            "order", F.array_position(_string_array_literal(list(rules)), F.col("rule"))
        ).filter("order > 0")
        kinds = _string_array_literal([rule.kind for rule in rules.values()])

        def format_finding(finding: Column) -> Column:
            kind = F.element_at(kinds, finding["order"].cast("int"))
            return F.struct(
                kind.alias("kind"),
                finding["start"].alias("start"),
                finding["end"].alias("end"),
            )

        sorted_findings = F.sort_array(
            F.collect_list(F.struct("start", "order", "end"))
        )
        return findings.groupBy("blob").agg(
            F.transform(sorted_findings, format_finding).alias("findings")
        )


def _string_array_literal(values: list[str]) -> Column:
    return F.lit(values).cast("array<string>")
