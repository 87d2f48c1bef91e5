"""A date-partitioned table in which each partition is replaced by writing a newer revision."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from almanac.sinks.folders import write_partitions_if_absent
from almanac.sources import files


class Revision(NamedTuple):
    """A daily partition's revision, identified by a write sequence ``number`` and a ``fingerprint`` of its input."""

    number: int
    fingerprint: str

    @property
    def name(self) -> str:
        return f"{self.number}-{self.fingerprint}"


class DailyTable:
    """A table stored as ``<folder>/<day>/<number>-<fingerprint>``. Each day's highest revision is current."""

    def __init__(self, spark: SparkSession, folder: str, schema: str, date_column: str):
        self._spark, self._folder = spark, folder
        self._schema = StructType.fromDDL(schema)
        self._day = date_column

    def current(self) -> dict[date, Revision]:
        """Return the latest revision of each stored day, in ascending date order."""
        return {
            day: revisions[-1]
            for day, revisions in self._revisions().items()
            if revisions
        }

    def read(self, *, before: date = date.max) -> DataFrame:
        paths = [
            self._path(day, revision)
            for day, revision in self.current().items()
            if day < before
        ]
        return self._spark.read.schema(self._schema).parquet(*paths)

    def write(self, df: DataFrame, revisions: dict[date, Revision]) -> None:
        """Write each day's rows under its revision. Each partition is committed atomically, in ascending date order."""
        # The rebalance hint coalesces a small partition into one file and splits a large one across tasks.
        rebalanced_df = (
            df.to(self._schema)
            .withColumn("part", F.col(self._day))
            .hint("rebalance", "part")
        )
        write_partitions_if_absent(
            rebalanced_df,
            self._folder,
            "part",
            lambda day: f"{day}/{revisions[date.fromisoformat(day)].name}",
        )

    def superseded(self) -> list[str]:
        """Return the paths of older revisions, which can be deleted once they have no in-flight reads."""
        return [
            self._path(day, revision)
            for day, revisions in self._revisions().items()
            for revision in revisions[:-1]
        ]

    def _revisions(self) -> dict[date, list[Revision]]:
        revisions_by_day = {}
        for day in files.list_children(self._spark, self._folder):
            name_parts = (
                name.split("-")
                for name in files.list_children(self._spark, f"{self._folder}/{day}")
            )
            revisions_by_day[date.fromisoformat(day)] = sorted(
                Revision(int(number), fingerprint) for number, fingerprint in name_parts
            )
        return revisions_by_day

    def _path(self, day: date, revision: Revision) -> str:
        return f"{self._folder}/{day}/{revision.name}"
