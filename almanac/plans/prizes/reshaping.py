"""Field pruning, flattening and regrouping of the nested laureate arrays."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.routines import Records, make_field_selector, make_records_udf
from almanac.operators.nested import flatten, prune_fields, regroup, with_row_id
from almanac.sources.tables import read_prizes

_FIRST_NAME_FIELDS = ("firstname",)
_PICK_FIRST_NAMES = make_field_selector(_FIRST_NAME_FIELDS)


def laureates_first_names_only(
    spark: SparkSession, source: str, *, fields: Sequence[str] = _FIRST_NAME_FIELDS
) -> DataFrame:
    """Return the prize table with each laureate struct pruned to ``fields`` (first name by default)."""
    return prune_fields(read_prizes(spark, source), "laureates", fields)


def laureates_user_function(
    spark: SparkSession,
    source: str,
    *,
    routine: Callable[[Records], Records | None] = _PICK_FIRST_NAMES,
    result_type: str = "array<struct<firstname: string>>",
) -> DataFrame:
    """Apply ``routine`` to each laureate array as a Python UDF; the default keeps only first names."""
    transformed = make_records_udf(routine, result_type)(F.col("laureates"))
    return read_prizes(spark, source).withColumn("laureates", transformed)


def laureates_regrouped(
    spark: SparkSession, source: str, *, fields: Sequence[str] = _FIRST_NAME_FIELDS
) -> DataFrame:
    """Collect laureate ``fields`` (first name by default) per category and year, merging prizes that share both."""
    return regroup(
        read_prizes(spark, source), ["category", "year"], "laureates", fields
    )


def laureates_flattened(spark: SparkSession, source: str) -> DataFrame:
    """Flatten the prize table to one row per element of each laureate array."""
    exploded = flatten(
        read_prizes(spark, source),
        "laureates",
        position="list_position",
        element="entry",
    )
    return exploded.select(
        "category",
        "year",
        "list_position",
        F.col("entry.id").alias("laureate_id"),
        "entry.firstname",
        "entry.surname",
        "entry.motivation",
        F.col("entry.share").alias("prize_share"),
    )


def prize_row_ids(spark: SparkSession, source: str) -> DataFrame:
    """Flatten the laureates with a ``prize_id`` surrogate key, since (category, year) is not unique."""
    prizes = read_prizes(spark, source).select(
        "category", "year", F.col("laureates.firstname").alias("names")
    )
    prizes_with_id = with_row_id(prizes, "prize_id").withColumn(
        "n_laureates", F.array_size("names")
    )
    exploded = flatten(
        prizes_with_id, "names", position="list_position", element="firstname"
    )
    return exploded.select(
        "prize_id", "category", "year", "list_position", "n_laureates", "firstname"
    )
