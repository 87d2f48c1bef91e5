"""Collect I/O, shuffle and memory metrics from Spark's event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from random import Random

from pyspark.sql import SparkSession

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@dataclass
class ResourceUsage:
    read_rows: int = 0
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    written_rows: int = 0
    task_memory: int = 0


@contextmanager
def measured(spark: SparkSession, folder: Path) -> Iterator[ResourceUsage]:
    """Yield the resource usage of tasks run inside the block, populated on exit. ``folder`` must not exist."""
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    usage = ResourceUsage()
    folder.mkdir()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield usage
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / "events").read_bytes().splitlines())
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    usage.read_rows = sum(
        task["Input Metrics"]["Records Read"] for task in task_metrics
    )
    usage.shuffled_rows = sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"]
        for task in task_metrics
    )
    usage.shuffled_bytes = sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in task_metrics
    )
    usage.written_rows = sum(
        task["Output Metrics"]["Records Written"] for task in task_metrics
    )
    usage.task_memory = max(task["Peak Execution Memory"] for task in task_metrics)


def make_random_edges(
    n_readers: int, n_books: int, books_per_reader: int
) -> list[tuple[int, str]]:
    rng = Random(1)
    return [
        (reader, f"{n:010}")
        for reader in range(n_readers)
        for n in rng.sample(range(n_books), books_per_reader)
    ]
