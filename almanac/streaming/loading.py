"""Exactly-once ingestion of text files into catalog tables."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from almanac.sinks.folders import write_partitions_if_absent
from almanac.sources.catalog import get_or_create_database, register_table
from almanac.streaming.inputs import stream_table, stream_text_files
from almanac.streaming.job import StreamJob

# Parse outcomes that are not errors.
OK = "ok"
HEADER = "header"

_LINE_SCHEMA = "file_name string, raw_line string"


def stream_lines(
    spark: SparkSession, source: str, table: str, exports: str | None, output: str
) -> DataFrame:
    """Stream lines from text files in the ``exports`` folder if given, otherwise from ``table`` in ``source``."""
    return (
        stream_text_files(spark, exports)
        if exports
        else stream_table(spark, source, table, output, batches=1)
    )


class LineIngestionJob(StreamJob):
    """Route lines to three catalog tables: ``<name>``, ``<name>_quarantine`` and ``<name>_headers``.

    ``parse`` adds an ``outcome`` and the typed columns to each line. Valid lines are stored as typed rows, all
    others with their file name, raw text and outcome. The checkpoint tracks processed files, and a batch
    replayed after a restart is written only to the tables that do not already contain it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        parse: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, folder)
        self._loaded = name
        self._quarantine = f"{name}_quarantine"
        self._headers = f"{name}_headers"
        self._parse = parse

    def prepare(self, stream: DataFrame) -> DataFrame:
        outcome = F.col("outcome")
        target_table = (
            F.when(outcome == OK, self._loaded)
            .when(outcome == HEADER, self._headers)
            .otherwise(self._quarantine)
        )
        parsed_df = self._parse(stream.to(StructType.fromDDL(_LINE_SCHEMA)))
        return parsed_df.withColumns(
            {
                "table": target_table,
                "raw_line": F.when(outcome != OK, F.col("raw_line")),
            }
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        write_partitions_if_absent(
            batch, self.folder, "table", lambda table: f"{table}/batch={batch_id}"
        )
        self._register_tables()

    def result(self) -> DataFrame:
        table_dfs = [
            self.spark.table(name).drop("batch") for name in self._register_tables()
        ]
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), table_dfs
        )

    def _register_tables(self) -> list[str]:
        """Sync the catalog with the stored batches and return the fully qualified table names."""
        parsed_df = self._parse(
            self.spark.createDataFrame([], f"{_LINE_SCHEMA}, batch bigint")
        )
        raw_schema = parsed_df.select(
            "file_name", "raw_line", "outcome", "batch"
        ).schema
        schemas = {
            self._loaded: parsed_df.drop("raw_line").schema,
            self._quarantine: raw_schema,
            self._headers: raw_schema,
        }
        database = get_or_create_database(self.spark, self.folder)
        for table, schema in schemas.items():
            register_table(
                self.spark,
                f"{database}.{table}",
                f"{self.folder}/{table}",
                schema,
                ["batch"],
            )
        return [f"{database}.{table}" for table in schemas]
