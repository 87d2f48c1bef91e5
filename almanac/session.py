"""SparkSession setup with defaults tuned for these jobs. The jobs also run on any other session."""

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.app.name": "almanac",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs and streaming micro-batches repeat the same plans; these settings let them hit the codegen cache.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def get_local_settings(cores: int) -> dict[str, str]:
    """Return local-mode settings, tuned so that even tables of a few megabytes use every core."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "2m",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "512k",
    }


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Config precedence is ``settings``, then ``spark-submit``, then ``DEFAULTS``."""
    override_conf = SparkConf().setAll(list((settings or {}).items()))
    # Settings from spark-submit are only visible once the JVM gateway is initialized.
    SparkContext._ensure_initialized(conf=override_conf)
    submit_conf = SparkConf()
    defaults = {
        key: value for key, value in DEFAULTS.items() if not submit_conf.contains(key)
    }
    return (
        SparkSession.builder.config(map=defaults)
        .config(conf=override_conf)
        .getOrCreate()
    )
