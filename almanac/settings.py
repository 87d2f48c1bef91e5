"""Task and partition sizing, read from the session config so the same build runs locally and on a cluster."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

ROWS_PER_TASK = "spark.almanac.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 100_000

# In-memory row limit per task, as a multiple of the row count of the largest unsplit key.
_KEYS_PER_TASK = 5


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum rows per key that one task should process; larger keys are split."""
    return int(spark.conf.get(ROWS_PER_TASK, str(DEFAULT_ROWS_PER_TASK)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(spark: SparkSession, n_rows: float) -> int:
    """Estimate a fixed partition count for a stage that processes ``n_rows`` rows.

    Use this when adaptive query execution would size the stage incorrectly because it sees input bytes rather
    than output rows, or when partitioning must stay stable across many steps.
    """
    target_partitions = max(
        math.ceil(n_rows / get_rows_per_task(spark)),
        spark.sparkContext.defaultParallelism,
    )
    return min(target_partitions, get_shuffle_partitions(spark))


def estimate_in_memory_partitions(spark: SparkSession, n_rows: float) -> int:
    """Like ``estimate_partitions``, but bound the rows per task for stages that hold their rows in memory."""
    return max(
        estimate_partitions(spark, n_rows),
        math.ceil(n_rows / (_KEYS_PER_TASK * get_rows_per_task(spark))),
    )


@contextmanager
def with_defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
