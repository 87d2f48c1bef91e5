"""Measure memory usage on a ratings file that is read by a single task."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from almanac.jobs import Job
from almanac.settings import ROWS_PER_TASK
from tests.footprint.measuring import measured
from tests.support import assert_matches_sql, make_session, write_tables


def task_memory(spark: SparkSession, job: Job, folder: Path, n_ratings: int) -> int:
    """Run ``job``, check its result against its reference SQL and return the peak task execution memory."""
    rng = np.random.default_rng(0)
    folder = folder / str(n_ratings)
    books = [
        (str(n), None, f"author {n % 500}", None, f"publisher {n % 50}")
        for n in range(2_000)
    ]
    source = write_tables(
        folder,
        books=books,
        book_users=[(reader, None, None) for reader in range(5_000)],
    )
    ratings = {
        "user_id": rng.integers(5_000, size=n_ratings),
        "isbn": rng.integers(2_000, size=n_ratings).astype(str),
        "book_rating": rng.integers(11, size=n_ratings, dtype=np.int32),
    }
    pq.write_table(pa.table(ratings), folder / "book_ratings.parquet")
    with measured(spark, folder / "log") as usage:
        assert_matches_sql(
            job(make_session(spark, {ROWS_PER_TASK: "5000"}), source), job, source
        )
    return usage.task_memory
