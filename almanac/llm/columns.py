"""Pass input columns through an operator without name collisions with its working columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _passthrough_aliases(table: DataFrame) -> list[str]:
    return [f"_carried_{position}" for position in range(len(table.columns))]


def select_with_passthrough(table: DataFrame, /, **working_cols: Column) -> DataFrame:
    """Select all columns of ``table`` under positional aliases, followed by ``working_cols``."""
    return table.select("*", *working_cols.values()).toDF(
        *_passthrough_aliases(table), *working_cols
    )


def restore_columns(
    aliased_df: DataFrame, table: DataFrame, /, **new_cols: Column | str
) -> DataFrame:
    """Restore the original columns of ``table`` and add ``new_cols``, replacing any columns of the same name."""
    exprs = {
        name: F.col(value) if isinstance(value, str) else value
        for name, value in new_cols.items()
    }
    added = {name.lower(): expr.alias(name) for name, expr in exprs.items()}
    restored = [
        added.pop(name.lower(), F.col(alias)).alias(name)
        for alias, name in zip(_passthrough_aliases(table), table.columns)
    ]
    return aliased_df.select(*restored, *added.values())


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def text_digest() -> Column:
    """Return the 32-byte SHA-256 digest of ``text``, treating null as an empty string."""
    return F.unhex(F.sha2(text_or_empty(), 256))


def document_key() -> Column:
    """Build a compact, non-null key from ``doc_id`` and ``text`` that distinguishes documents with duplicate ids."""
    return F.concat_ws(":", "doc_id", F.xxhash64("text"))


def document_sort_key(key_col: str, *tiebreakers: str) -> Column:
    """Build a sort key that orders by ``doc_id`` (nulls last), then ``key_col``, then ``tiebreakers``."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", key_col, *tiebreakers
    )
