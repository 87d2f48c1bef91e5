"""Streaming sources with explicit schemas."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from almanac.sinks.folders import write_if_absent
from almanac.sources import files
from almanac.sources.catalog import open_database, parquet_folder
from almanac.sources.schemas import SCHEMAS, UPSTREAM_COLUMN_NAMES
from almanac.sources.scratch import materialize, temporary_tables

# Limits the work lost to a failed batch while a stream is catching up on a large backlog.
_MAX_FILES_PER_BATCH = 2_000
# By default Spark ignores files over a week older than the newest, such as backfills with their original timestamps.
_NO_FILE_AGE_LIMIT = {"maxFileAge": "36500d"}
_DELIVERY_PREFIX = "delivery_"


class SourceChangedError(ValueError):
    """Raised when rows that a stream has already ingested were deleted or modified in the source table."""


def stream_table(
    spark: SparkSession, source: str, name: str, output: str, *, batches: int = 3
) -> DataFrame:
    """Read a table as a stream, splitting its existing rows into roughly ``batches`` micro-batches.

    A table backed by a Parquet folder is streamed in place, so new files are picked up too. A single file or a
    view cannot be read incrementally, so each call first copies its new rows unchanged to a landing folder under
    ``output``, and raises ``SourceChangedError`` if previously copied rows are missing from the source.
    """
    declared_schema = StructType.fromDDL(SCHEMAS[name])
    table = f"{open_database(spark, source, [name])}.{name}"
    source_df = spark.table(table)
    path = parquet_folder(spark, table)
    listing_options = {"recursiveFileLookup": path is None}
    if path is None:
        path = f"{output}/landed_{name}"
        _land_new_rows(source_df, path, batches)

    source_column_names = {
        UPSTREAM_COLUMN_NAMES.get(column, column): column
        for column in source_df.columns
    }
    file_schema = StructType(
        [
            StructField(source_column_names[field.name], field.dataType)
            for field in declared_schema
        ]
    )
    n_files = len(
        spark.read.schema(file_schema)
        .options(**listing_options)
        .parquet(path)
        .inputFiles()
    )
    files_per_batch = min(max(1, math.ceil(n_files / batches)), _MAX_FILES_PER_BATCH)
    reader = spark.readStream.schema(file_schema).options(
        maxFilesPerTrigger=files_per_batch, **_NO_FILE_AGE_LIMIT, **listing_options
    )
    return reader.parquet(path).select(*file_schema.names).toDF(*declared_schema.names)


def _land_new_rows(df: DataFrame, folder: str, n_files: int) -> None:
    """Write the rows not yet in ``folder`` to a new delivery subfolder, preserving duplicates (multiset difference)."""
    spark = df.sparkSession
    delivery_ids = files.list_child_numbers(spark, folder, _DELIVERY_PREFIX)
    with temporary_tables():
        if delivery_ids:
            landed_df = spark.read.schema(df.schema).parquet(
                folder, recursiveFileLookup=True
            )
            signed_df = df.withColumn("_surplus", F.lit(1)).union(
                landed_df.withColumn("_surplus", F.lit(-1))
            )
            net_counts_df = signed_df.groupBy(*df.columns).agg(
                F.sum("_surplus").alias("_surplus")
            )
            diff_df = materialize(net_counts_df.filter("_surplus != 0"))
            if not diff_df.filter("_surplus < 0").isEmpty():
                raise SourceChangedError(
                    f"The source has lost rows that are in {folder}; start anew elsewhere."
                )
            df = diff_df.withColumn(
                "_surplus", F.explode(F.sequence(F.lit(1), "_surplus"))
            ).drop("_surplus")
        if (n_rows := df.count()) or not delivery_ids:
            write_if_absent(
                df,
                f"{folder}/{_DELIVERY_PREFIX}{len(delivery_ids)}",
                rows_per_file=math.ceil(n_rows / n_files),
            )


def stream_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the text files in ``folder`` as one row per line, with columns ``file_name`` and ``raw_line``.

    Lines are split on line feeds only; carriage returns are left for the downstream parser to handle.
    """
    reader = spark.readStream.schema("raw_line string").options(
        maxFilesPerTrigger=_MAX_FILES_PER_BATCH, **_NO_FILE_AGE_LIMIT
    )
    # Spark URI-encodes file names but leaves plus signs literal. Escape them so they are not decoded as spaces.
    file_name = F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )
    return reader.text(folder, lineSep="\n").select(
        file_name.alias("file_name"), "raw_line"
    )
