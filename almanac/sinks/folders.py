"""Atomic writes to Parquet folders.

Data is written to a hidden staging folder and renamed on completion, so an existing folder is always complete
and is never overwritten. This makes writes idempotent. It assumes a single writer per folder and a file
system with atomic renames, such as HDFS or a hierarchical object store.
"""

import logging
import posixpath
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from almanac.sources import files
from almanac.sources.catalog import get_or_create_database, register_table

_log = logging.getLogger(__name__)

_VERSION_PREFIX = "v"
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "y-M-d H:m:s.SSSSSSXXX",
    "timestampNTZFormat": "y-M-d H:m:s.SSSSSS",
}


@contextmanager
def _staging(spark: SparkSession, parent: str) -> Iterator[files.ManagedFolder]:
    folder = files.ManagedFolder(spark, parent, "_staging")
    try:
        yield folder
    finally:
        folder.remove()


def write_if_absent(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    *,
    rows_per_file: int | None = None,
) -> None:
    """Atomically write ``df`` to ``path`` unless the path already exists."""
    spark = df.sparkSession
    if files.exists(spark, path):
        return
    with _staging(
        spark, posixpath.dirname(files.qualify_path(spark, path))
    ) as staging_folder:
        options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
        df.write.options(**options).partitionBy(*partition_by).parquet(
            staging_folder.path
        )
        staging_folder.move_to(path)
    _log.info("Stored %s", path)


def write_partitions_if_absent(
    df: DataFrame, folder: str, partition_column: str, path_fn: Callable[[str], str]
) -> None:
    """Write the rows for each ``partition_column`` value to ``<folder>/<path_fn(value)>`` in a single pass.

    Each partition is committed atomically, and existing partitions are left unchanged.
    """
    spark = df.sparkSession
    with _staging(spark, folder) as staging_folder:
        df.write.partitionBy(partition_column).parquet(staging_folder.path)
        for child in files.list_children(spark, staging_folder.path):
            destination = (
                f"{folder}/{path_fn(child.removeprefix(f'{partition_column}='))}"
            )
            if not files.exists(spark, destination):
                staging_folder.move_to(destination, child=child)
                _log.info("Stored %s", destination)


def read_folder(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``path`` with columns in ``schema`` order, returning an empty DataFrame if it has no data yet."""
    paths = [path] if files.list_children(spark, path) else []
    return spark.read.schema(schema).parquet(*paths).select(*schema.names)


class VersionedTable:
    """A full-refresh table stored as ``<folder>/<name>/v1``, ``v2`` and so on. The highest version is current.

    Read it through the catalog view ``name``, which always points at a complete version, or from
    ``path()``. Older versions are retained for in-flight reads.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self._spark = spark
        self._root = f"{folder}/{name}"
        self.catalog_name = f"{get_or_create_database(spark, folder)}.{name}"

    def version(self) -> int:
        """Return the current version number, or 0 if nothing has been published."""
        return max(
            files.list_child_numbers(self._spark, self._root, _VERSION_PREFIX),
            default=0,
        )

    def path(self) -> str | None:
        """Return the path of the current version, or None if nothing has been published."""
        version = self.version()
        return self._path_of(version) if version else None

    def superseded(self) -> list[str]:
        """Return the paths of older versions, which can be deleted once they have no in-flight reads."""
        versions = files.list_child_numbers(self._spark, self._root, _VERSION_PREFIX)
        return [self._path_of(version) for version in versions[:-1]]

    def publish(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Publish ``df`` as the current version, update the view, and return the data read back from storage.

        No new version is created if the data is unchanged, so reruns do not accumulate copies.
        """
        with self.publishing(df, partition_by):
            pass
        return read_folder(self._spark, self.path(), df.schema)

    @contextmanager
    def publishing(
        self, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> Iterator[str]:
        """Write ``df`` to a staging folder, yield its path, and publish it if the block exits without error."""
        with _staging(self._spark, self._root) as staging_folder:
            df.write.partitionBy(*partition_by).parquet(staging_folder.path)
            yield staging_folder.path
            if not self.path() or self._digest(
                staging_folder.path, df.schema
            ) != self._digest(self.path(), df.schema):
                staging_folder.move_to(self._path_of(self.version() + 1))
        version = self.version()
        versioned_name = f"{self.catalog_name}_{_VERSION_PREFIX}{version}"
        register_table(
            self._spark, versioned_name, self._path_of(version), df.schema, partition_by
        )
        self._spark.sql(
            f"CREATE OR REPLACE VIEW {self.catalog_name} AS SELECT * FROM {versioned_name}"
        )
        _log.info("Published version %d of %s", version, self.catalog_name)

    def name_part(self, column: str, value: str) -> None:
        """Create a view ``<name>_<value>`` over a single partition. The view always reflects the current version."""
        self._spark.sql(
            f"CREATE OR REPLACE VIEW {self.catalog_name}_{value} AS "
            f"SELECT * EXCEPT ({column}) FROM {self.catalog_name} WHERE {column} = '{value}'"
        )

    def _digest(self, path: str, schema: StructType) -> tuple:
        """Return a version's column names and types, row count and order-independent checksum."""
        is_empty = not files.list_children(self._spark, path)
        df = (
            read_folder(self._spark, path, schema)
            if is_empty
            else self._spark.read.parquet(path)
        )
        row_hash = F.xxhash64(
            F.to_json(F.struct("*"), _MICROSECOND_TIMESTAMP_OPTIONS)
        ).cast("decimal(20, 0)")
        return df.dtypes, *df.agg(F.count("*"), F.sum(row_hash)).first()

    def _path_of(self, version: int) -> str:
        return f"{self._root}/{_VERSION_PREFIX}{version}"
