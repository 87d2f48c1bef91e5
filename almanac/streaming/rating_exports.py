"""Ingest ratings from delimited text exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.text import matches_fully, unquote
from almanac.sources.scratch import resolve_work_folder
from almanac.streaming.loading import HEADER, OK, LineIngestionJob, stream_lines

# Field delimiter and expected header of the export.
SEPARATOR = ";"
HEADER_FIELDS = ["User-ID", "ISBN", "Book-Rating"]


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``raw_line``, adding ``outcome`` and populating the rating columns for "ok" lines.

    Lines are split on every separator, even inside quotes, so an unclosed quote cannot consume subsequent
    lines. Only a trailing carriage return and each field's enclosing quotes are stripped.
    """
    fields = F.split(F.regexp_replace("raw_line", r"\r\z", ""), SEPARATOR)
    user_id, isbn, rating = (
        unquote(F.get("parts", index)) for index in range(len(HEADER_FIELDS))
    )
    outcome = (
        F.when(~F.array_size("parts").eqNullSafe(len(HEADER_FIELDS)), "bad_shape")
        .when(F.array(user_id, isbn, rating) == F.lit(HEADER_FIELDS), HEADER)
        .when(~matches_fully(user_id, "[0-9]{1,18}"), "bad_user")
        .when(isbn == "", "bad_isbn")
        .when(~matches_fully(rating, "|0?[0-9]|10"), "bad_rating")
        .otherwise(OK)
    )
    is_ok = F.col("outcome") == OK
    return (
        lines.withColumn("parts", fields)
        .withColumn("outcome", outcome)
        .select(
            *lines.columns,
            "outcome",
            F.when(is_ok, user_id.try_cast("long")).alias("user_id"),
            F.when(is_ok, isbn).alias("isbn"),
            F.when(is_ok, rating.try_cast("int")).alias("book_rating"),
        )
    )


def ratings_text_load(
    spark: SparkSession,
    source: str,
    *,
    exports: str | None = None,
    output: str | None = None
) -> DataFrame:
    """Load rating exports into the catalog table ``loaded_ratings``, quarantining invalid lines with a reason.

    Reads text files from the ``exports`` folder if given, otherwise the ``rating_lines`` table. Rerunning with
    the same ``output`` loads only new files. Returns one row per stored line, with its outcome.
    """
    output = resolve_work_folder(spark, output, "rating-load")
    lines = stream_lines(spark, source, "rating_lines", exports, output)
    return (
        LineIngestionJob(spark, output, "loaded_ratings", parse_rating_lines)
        .catch_up(lines)
        .drop("raw_line")
    )
