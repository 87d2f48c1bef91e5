"""Register and read tables through the Spark catalog.

Every job takes a ``source``: either the name of a catalog database that contains the input tables, or a folder
with one ``<table>.parquet`` file or folder per table. Tables in a folder are registered as external tables on
first use, so no data is copied.
"""

import hashlib
import json
import logging
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from almanac.sources import files
from almanac.sources.schemas import UPSTREAM_COLUMN_NAMES

_log = logging.getLogger(__name__)


class MissingTableError(LookupError):
    """Raised when a required table is missing from a source."""


def get_or_create_database(spark: SparkSession, folder: str) -> str:
    """Return the name of the catalog database for ``folder``, creating it if needed. Each folder has its own."""
    digest = hashlib.sha256(files.qualify_path(spark, folder).encode()).hexdigest()
    database = f"almanac_{digest[:12]}"
    if not spark.catalog.databaseExists(database):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    return database


def register_table(
    spark: SparkSession,
    table: str,
    path: str,
    schema: StructType | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Register the Parquet data at ``path`` as the external ``table``, or refresh the table to pick up new files.

    If ``schema`` is omitted, columns and partitioning are inferred from the files.
    """
    if not spark.catalog.tableExists(table):
        columns_ddl = f"({schema.toNullable().toDDL()})" if schema else ""
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        location = re.sub(r"(['\\])", r"\\\1", files.qualify_path(spark, path))
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} {columns_ddl} USING parquet {partition_clause} LOCATION '{location}'"
        )
        _log.info("Entered %s in the catalog as %s", path, table)
    # A partitioned table reads as empty until its partitions are registered in the catalog.
    if files.is_folder(spark, path) and _describe_table(spark, table).get(
        "partition_columns"
    ):
        spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)


def _describe_table(spark: SparkSession, table: str) -> dict:
    return json.loads(spark.sql(f"DESCRIBE TABLE EXTENDED {table} AS JSON").first()[0])


def open_database(spark: SparkSession, source: str, names: Iterable[str]) -> str:
    """Resolve ``source`` to the name of a database with the given tables, registering them if needed. Idempotent."""
    source, names = str(source), list(names)
    if re.fullmatch(r"\w+", source, re.ASCII) and spark.catalog.databaseExists(source):
        _raise_if_missing(
            source,
            [
                name
                for name in names
                if not spark.catalog.tableExists(f"{source}.{name}")
            ],
        )
        return source
    paths = {name: f"{source}/{name}.parquet" for name in names}
    _raise_if_missing(
        source, [name for name, path in paths.items() if not files.exists(spark, path)]
    )
    database = get_or_create_database(spark, source)
    for name, path in paths.items():
        register_table(spark, f"{database}.{name}", path)
    return database


def _raise_if_missing(source: str, missing: list[str]) -> None:
    if missing:
        raise MissingTableError(
            f"No table {', '.join(missing)} in {source}. A source is a catalog database, "
            "or a folder with one <table>.parquet per table."
        )


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read an input table by its catalog name, normalizing upstream column names such as ``User-ID``."""
    df = spark.table(f"{open_database(spark, source, [name])}.{name}")
    column_mapping = {
        old: new for old, new in UPSTREAM_COLUMN_NAMES.items() if old in df.columns
    }
    return df.withColumnsRenamed(column_mapping) if column_mapping else df


def parquet_folder(spark: SparkSession, table: str) -> str | None:
    """Return the Parquet folder backing a catalog table, or ``None`` for a view, a single file or another format."""
    metadata = _describe_table(spark, table)
    if metadata.get("provider", "").lower() != "parquet":
        return None
    return (
        metadata["location"] if files.is_folder(spark, metadata["location"]) else None
    )
