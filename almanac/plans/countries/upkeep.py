"""Validation and revision upserts for the stored country panel."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.nulls import all_not_null
from almanac.functions.numeric import is_positive
from almanac.operators.joins import skew_join, materialize_unless_small
from almanac.plans.countries.panel import FIRST_YEAR, YEAR_STEP
from almanac.sinks.folders import VersionedTable
from almanac.sinks.upserts import UpsertTable
from almanac.sources.schemas import SCHEMAS
from almanac.sources.scratch import materialize, temporary_tables, resolve_work_folder
from almanac.sources.tables import read_panel, read_revisions

_KEY_COLUMNS = ["country", "year"]
_MEASURES = ["pop", "life_exp", "gdp_percap"]


def with_validation_status(panel: DataFrame) -> DataFrame:
    """Add a ``verdict`` column with each row's first failed check, or "ok" if all checks pass."""
    duplicate_keys = (
        panel.groupBy(*_KEY_COLUMNS)
        .agg(F.count("*").alias("n_with_key"))
        .filter(F.col("n_with_key") > 1)
    )
    status = (
        F.when(F.col("country").isNull() | (F.col("country") == ""), "no_country")
        .when(F.col("year").isNull(), "no_year")
        .when(F.pmod("year", F.lit(YEAR_STEP)) != FIRST_YEAR % YEAR_STEP, "off_grid")
        .when(F.col("n_with_key").isNotNull(), "repeated_key")
        .when(~is_positive(F.col("pop")), "bad_pop")
        .when(~is_positive(F.col("life_exp")), "bad_life_exp")
        .otherwise("ok")
    )
    return skew_join(
        panel, materialize_unless_small(duplicate_keys), _KEY_COLUMNS, "left"
    ).select(*panel.columns, status.alias("verdict"))


def country_stats_validation(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Split the panel into clean and quarantine tables, and return every row with its validation status.

    Both are partitions of one published version, so together they always contain each input row exactly once.
    They are registered in the catalog as ``checked_panel_clean`` and ``checked_panel_quarantine``.
    """
    partition_col = F.when(F.col("verdict") == "ok", "clean").otherwise("quarantine")
    table = VersionedTable(
        spark, resolve_work_folder(spark, output, "validation"), "checked_panel"
    )
    published = table.publish(
        with_validation_status(read_panel(spark, source)).withColumn(
            "part", partition_col
        ),
        partition_by=["part"],
    )
    for partition_value in ("clean", "quarantine"):
        table.name_part("part", partition_value)
    return published.drop("part")


def apply_revisions(panel: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert revisions into the panel, setting each measure to its latest non-null revised value.

    ``row_state`` is "kept", "updated" or "inserted". Each ``<measure>_release`` records which revision set
    that measure, which makes applying further revisions idempotent and order-independent.
    """
    release = F.struct("published_at", "revision_id")
    if "row_state" not in panel.columns:
        null_release = F.lit(None).cast(revisions.select(release).schema[0].dataType)
        panel = panel.withColumns(
            {
                "row_state": F.lit("kept"),
                **{f"{name}_release": null_release for name in _MEASURES},
            }
        )

    def get_latest_revision(measure: str) -> Column:
        versioned_value = F.struct(
            release.alias("release"), F.col(measure).alias("value")
        )
        return F.max(F.when(all_not_null(measure), versioned_value)).alias(
            f"new_{measure}"
        )

    latest_revisions = materialize(
        revisions.filter(all_not_null(*_KEY_COLUMNS))
        .groupBy(*_KEY_COLUMNS)
        .agg(*map(get_latest_revision, _MEASURES))
    )
    existing = skew_join(
        panel, latest_revisions.withColumn("revised", F.lit(True)), _KEY_COLUMNS, "left"
    )
    inserts = latest_revisions.join(
        panel.select(*_KEY_COLUMNS).distinct(), _KEY_COLUMNS, "left_anti"
    ).withColumn("row_state", F.lit("inserted"))

    state = F.col("row_state")
    update_exprs = {
        "row_state": F.when(F.col("revised") & (state == "kept"), "updated").otherwise(
            state
        )
    }
    for measure in _MEASURES:
        incoming = F.col(f"new_{measure}")
        current_release = F.col(f"{measure}_release")
        is_newer = incoming.isNotNull() & (
            current_release.isNull() | (incoming["release"] > current_release)
        )
        update_exprs[measure] = F.when(is_newer, incoming["value"]).otherwise(
            F.col(measure)
        )
        update_exprs[f"{measure}_release"] = F.when(
            is_newer, incoming["release"]
        ).otherwise(current_release)
    return (
        existing.unionByName(inserts, allowMissingColumns=True)
        .withColumns(update_exprs)
        .select(*panel.columns)
    )


def rejected_revisions(spark: SparkSession, output: str) -> UpsertTable:
    """Return the quarantine table for revisions with a null country or year."""
    return UpsertTable(
        spark,
        f"{output}/rejected_revisions",
        SCHEMAS["country_revisions"],
        ["revision_id"],
    )


def country_revisions_upsert(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Idempotently upsert published revisions into the ``revised_panel`` table.

    The first run starts from ``country_stats``; later runs start from the table stored in ``output``.
    """
    output = resolve_work_folder(spark, output, "revisions")
    table = VersionedTable(spark, output, "revised_panel")
    panel = (
        spark.read.parquet(table.path())
        if table.version()
        else read_panel(spark, source)
    )
    revisions = read_revisions(spark, source)

    quarantine = rejected_revisions(spark, output)
    quarantine.apply(
        (quarantine.last_batch() or 0) + 1,
        revisions.filter(~all_not_null(*_KEY_COLUMNS)),
    )
    with temporary_tables():
        published = table.publish(apply_revisions(panel, revisions))
    return published.drop(*[f"{measure}_release" for measure in _MEASURES])
