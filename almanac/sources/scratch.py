"""Materialize intermediate tables in the cluster's shared checkpoint folder.

A materialized table truncates lineage and survives executor loss. Unlike a checkpointed plan, it also has accurate
size statistics, so Spark plans downstream joins from actual sizes rather than estimates compounded over many steps.
"""

import logging
import tempfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from almanac.settings import get_shuffle_partitions, with_defaults
from almanac.sources.catalog import get_or_create_database
from almanac.sources.files import ManagedFolder, qualify_path

_log = logging.getLogger(__name__)

# Disabling dictionary encoding speeds up writes and makes file size a better estimate of broadcast size.
_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}
# Shuffle files are not needed once a result is written, but would otherwise stay on disk until JVM garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Spark's limit on the number of buckets per table.
_MAX_BUCKETS = 100_000

_scoped_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    configured_folder = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="almanac-"))
    return sc.getCheckpointDir()


def resolve_work_folder(spark: SparkSession, output: str | None, label: str) -> str:
    """Return a job's output folder: ``output`` if given, otherwise a new path on shared storage for this run only."""
    folder = str(
        output or ManagedFolder(spark, get_checkpoint_folder(spark), label).path
    )
    _log.info("Outputs are kept in %s", folder)
    return folder


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete intermediate tables written inside the block when it exits, rather than at application exit."""
    created_folders: list[ManagedFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def shuffle_file_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Clean up shuffle files after every write inside the block, as is done for intermediate tables."""
    return with_defaults(spark, _SHUFFLE_CLEANUP_CONF)


def _write_scratch_table(
    rows: DataFrame, bucket_by: str | None = None
) -> tuple[DataFrame, ManagedFolder]:
    spark = rows.sparkSession
    folder = ManagedFolder(spark, get_checkpoint_folder(spark), "intermediate")
    if (created_folders := _scoped_folders.get()) is not None:
        created_folders.append(folder)
    with with_defaults(spark, _SHUFFLE_CLEANUP_CONF):
        materialized_df = (
            _write_bucketed(rows, folder.path, bucket_by)
            if bucket_by
            else _write_and_reload(rows, folder.path)
        )
    if created_folders is None:
        folder.remove_at_exit()
    return materialized_df, folder


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.options(**_WRITE_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _write_bucketed(rows: DataFrame, path: str, bucket_column: str) -> DataFrame:
    spark = rows.sparkSession
    table_name = f"{get_or_create_database(spark, get_checkpoint_folder(spark))}.intermediate_{uuid4().hex}"
    writer = rows.write.format("parquet").options(
        path=qualify_path(spark, path), **_WRITE_OPTIONS
    )
    writer.bucketBy(
        min(get_shuffle_partitions(spark), _MAX_BUCKETS), bucket_column
    ).saveAsTable(table_name)
    # Bucketing requires a catalog table. The DataFrame's plan retains the bucket spec, so the table can be dropped.
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def materialize(rows: DataFrame, *, bucket_by: str | None = None) -> DataFrame:
    """Eagerly write ``rows`` to shared storage and return a DataFrame that reads them back.

    If the rows were grouped by the ``bucket_by`` column, that partitioning is kept and joins on it do not shuffle them.
    """
    return _write_scratch_table(rows, bucket_by)[0]


def stored_result[**P](compute: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Materialize the decorated function's result, then immediately delete the intermediate tables it created."""

    @wraps(compute)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        caller_context = copy_context()
        with temporary_tables():
            return caller_context.run(materialize, compute(*args, **kwargs))

    return wrapper


class IterationCheckpointer:
    """Checkpoints the state of an iterative job, keeping only the latest iteration on disk."""

    def __init__(self) -> None:
        self._folder: ManagedFolder | None = None

    def advance(self, rows: DataFrame, *, bucket_by: str | None = None) -> DataFrame:
        """Materialize ``rows`` and delete the previous checkpoint, invalidating the previously returned DataFrame."""
        previous_folder = self._folder
        materialized_df, self._folder = _write_scratch_table(rows, bucket_by)
        if previous_folder is not None:
            previous_folder.remove()
        return materialized_df
