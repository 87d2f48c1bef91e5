"""Enrich rating feed events with book and reader attributes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from almanac.operators.joins import Dimension, enrich
from almanac.plans.ratings.views import deduplicate_titles
from almanac.sinks.folders import read_folder, write_if_absent
from almanac.sources import files
from almanac.sources.scratch import materialize, resolve_work_folder
from almanac.sources.tables import read_books, read_readers
from almanac.streaming.inputs import stream_table
from almanac.streaming.job import StreamJob

_ENRICHED_EVENT_SCHEMA = (
    "event_id bigint, user_id bigint, isbn string, book_rating int, change_type string, rated_at timestamp, "
    "book_title string, age int"
)


class EnrichedFeed(StreamJob):
    """Deduplicates events, adds the book title and reader age, and appends to the plain Parquet folder ``events``."""

    def __init__(
        self, spark: SparkSession, folder: str, books: DataFrame, readers: DataFrame
    ):
        super().__init__(spark, folder)
        self._events = f"{folder}/events"
        self._dimensions = (
            Dimension(materialize(deduplicate_titles(books)), "isbn", unique=True),
            Dimension(readers.select("user_id", "age"), "user_id", unique=True),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.drop("received_at").dropDuplicates(["event_id"])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize first so that sampling for hot keys does not rerun the stateful deduplication.
        write_if_absent(
            enrich(materialize(batch_df), *self._dimensions),
            f"{self._events}/batch={batch_id}",
        )

    def has_stored(self, batch_id: int) -> bool:
        return files.exists(self.spark, f"{self._events}/batch={batch_id}")

    def result(self) -> DataFrame:
        return read_folder(
            self.spark, self._events, StructType.fromDDL(_ENRICHED_EVENT_SCHEMA)
        )


def stream_feed_enriched(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Enrich streaming rating events with book title and reader age, and append each exactly once to a folder."""
    output = resolve_work_folder(spark, output, "enriched-feed")
    job = EnrichedFeed(
        spark, output, read_books(spark, source), read_readers(spark, source)
    )
    return job.catch_up(stream_table(spark, source, "rating_feed", output))
