"""Helpers for building input tables and comparing results."""

import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from almanac.jobs import Job, get_reference_sql
from almanac.settings import ROWS_PER_TASK
from almanac.sources.schemas import SCHEMAS

# Exercise large-scale code paths on small tables: disable automatic broadcast joins, lower the hot key
# threshold to a few rows, and keep AQE from coalescing small shuffle partitions.
LARGE_SCALE_CONF = {
    ROWS_PER_TASK: "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_sample_source(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor such as "sf0.001"."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def make_session(spark: SparkSession, conf: Mapping[str, str]) -> SparkSession:
    """Create a session that shares the SparkContext but has its own configuration."""
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_tables(source_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write each table as a single Parquet file and return the source directory."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[table_name]),
            source_dir / f"{table_name}.parquet",
        )
    return str(source_dir)


def append_file(source_dir: Path, table_name: str, rows: Iterable[tuple]) -> str:
    """Add a Parquet part file to a multi-file table and return the source directory."""
    table_dir = source_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, SCHEMAS[table_name]),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )
    return str(source_dir)


def run_sql(source: str, query: str) -> pa.Table:
    """Run a query in DuckDB with the source tables registered as views."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(source, f"{table_name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        return connection.sql(query).to_arrow_table()


def fetch_sql_rows(source: str, query: str) -> list[tuple]:
    return collect_rows(run_sql(source, query))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows in result order, converting arrays and structs to tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [_normalize_value(row) for row in table.to_pylist()]


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(value):
    if isinstance(value, tuple):
        return 1, tuple(map(_sort_key, value))
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.7g}"))
    if isinstance(value, datetime):
        return 1, value.timestamp()
    return (0,) if value is None else (1, value)


def _values_match(one, other) -> bool:
    if isinstance(one, tuple) and isinstance(other, tuple):
        return len(one) == len(other) and all(map(_values_match, one, other))
    if isinstance(one, float) and isinstance(other, float | int):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-13) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicate counts. Floats are compared with a tolerance."""
    expected_rows = (
        collect_rows(expected)
        if isinstance(expected, DataFrame | pa.Table)
        else map(_normalize_value, expected)
    )
    actual_rows, expected_rows = sorted(collect_rows(actual), key=_sort_key), sorted(
        expected_rows, key=_sort_key
    )
    mismatches = [
        pair for pair in zip(actual_rows, expected_rows) if not _values_match(*pair)
    ]
    assert (len(actual_rows), mismatches[:3]) == (len(expected_rows), [])


def assert_matches_sql(result_df: DataFrame, job: Job, source: str) -> None:
    """Assert that ``result_df`` matches the schema and rows of the job's reference SQL run on ``source``."""
    expected = run_sql(source, get_reference_sql(job))
    assert (
        result_df.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_rows_equal(result_df, expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = (
        df.select(F.spark_partition_id().alias("task"), "*")
        .toArrow()["task"]
        .value_counts()
        .field("counts")
    )
    return max(partition_sizes.to_pylist()) / sum(partition_sizes.to_pylist())


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    job_group_id, sc = uuid4().hex, spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))


class SimulatedCrash(Exception):
    """Raised to simulate a run being killed."""


@contextmanager
def stopping(
    owner: object, method: str, *, at_call: int, after: bool = False
) -> Iterator[None]:
    """Inject a crash at call number ``at_call`` of a method and assert that the block fails with it.

    The crash is raised just before that call runs, or just after it if ``after`` is true.
    """
    original_method = getattr(owner, method)
    call_counter = count(1)

    def inject_crash(*args, **kwargs):
        should_crash = next(call_counter) == at_call
        result = original_method(*args, **kwargs) if after or not should_crash else None
        if should_crash:
            raise SimulatedCrash("stopped on purpose")
        return result

    with patch.object(owner, method, inject_crash), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield
