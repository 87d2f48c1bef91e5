"""Ingest prizes from JSON Lines exports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.sources.schemas import LAUREATE_SCHEMA
from almanac.sources.scratch import resolve_work_folder
from almanac.streaming.loading import OK, LineIngestionJob, stream_lines

# Field names match the spelling used in the export.
EXPORTED_PRIZE_SCHEMA = f"category string, overAllMotivation string, year int, laureates array<{LAUREATE_SCHEMA}>"

_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "fault",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def parse_prize_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``raw_line``, adding ``outcome`` and the prize columns.

    A line is "ok" if it is a single JSON object whose known fields are missing, null or of the declared type.
    Unknown fields are ignored, and string fields accept any value as its JSON text. All other lines are
    "rejected", with nulls in every prize column.
    """
    parsed = F.from_json(
        "raw_line", f"{EXPORTED_PRIZE_SCHEMA}, fault string", _STRICT_JSON_OPTIONS
    )
    prize = F.when(F.col("parsed.fault").isNull(), F.col("parsed"))
    return lines.withColumn(
        "parsed", F.when(_is_single_json_object(F.col("raw_line")), parsed)
    ).select(
        *lines.columns,
        F.when(prize.isNotNull(), OK).otherwise("rejected").alias("outcome"),
        prize["category"].alias("category"),
        prize["overAllMotivation"].alias("overall_motivation"),
        prize["year"].alias("year"),
        prize["laureates"].alias("laureates"),
    )


def _is_single_json_object(line: Column) -> Column:
    """Check that a line is one JSON object with no trailing content, which Spark's parser does not enforce.

    The line is wrapped in a JSON array, followed by its own hash. A line cannot contain its own hash, so it
    cannot close the array early and still have the hash as the second element.
    """
    line_hash = F.sha2(line, 256)
    elements = F.from_json(
        F.concat(F.lit("["), line, F.lit(',"'), line_hash, F.lit('"]')),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return line.rlike(r"\A\s*\{") & (F.get(elements, 1) == line_hash)


def prizes_json_load(
    spark: SparkSession,
    source: str,
    *,
    exports: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load JSON lines into the catalog table ``loaded_prizes``, quarantining malformed records.

    Reads text files from the ``exports`` folder if given, otherwise the ``prize_lines`` table. Rerunning with
    the same ``output`` loads only new files. Returns one row per stored line, with its outcome.
    """
    output = resolve_work_folder(spark, output, "prize-load")
    lines = stream_lines(spark, source, "prize_lines", exports, output)
    ingested_df = LineIngestionJob(
        spark, output, "loaded_prizes", parse_prize_lines
    ).catch_up(lines)
    return ingested_df.drop("file_name", "raw_line")
