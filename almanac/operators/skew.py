"""Detection and splitting of hot keys: keys with more rows than one task should handle.

Classifying a key as hot only affects how work is distributed, never the result, so sampling is sufficient.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, VariantType

from almanac.settings import (
    ROWS_PER_TASK,
    estimate_partitions,
    get_rows_per_task,
    get_shuffle_partitions,
)

_log = logging.getLogger(__name__)

# Caps the size of the broadcast hot key table. Any key beyond the cap holds under 1/10,000 of the rows and
# is processed as a regular key.
MAX_HOT_KEYS = 10_000

# Slices (salt buckets) are hash-partitioned across tasks, so load only balances if each task gets many of them.
_SLICES_PER_TASK = 16
_SAMPLED_ROWS_PER_HOT_KEY = 100
_SLICES_COL = "_slices"
_N_ROWS_COL = "_n_rows"


class HotKeySplit(NamedTuple):
    """Rows with regular keys, rows with hot keys (if any), and the partition count to use for the latter.

    Rows sharing a key compress so well that adaptive query execution, which sizes partitions in bytes, would
    coalesce them again. Shuffles of ``hot`` should therefore specify ``partitions`` explicitly.
    """

    ordinary: DataFrame
    hot: DataFrame | None = None
    partitions: int = 0


@dataclass(frozen=True)
class HotKeys:
    """A ``table`` of at most ``MAX_HOT_KEYS`` values of ``keys``, covering about ``n_rows`` rows in total."""

    keys: tuple[str, ...]
    table: DataFrame
    n_rows: float

    def split(self, rows: DataFrame) -> HotKeySplit:
        partitions = estimate_partitions(rows.sparkSession, self.n_rows)
        return HotKeySplit(
            self._join(rows, "left_anti"), self._join(rows, "left_semi"), partitions
        )

    def scatter(self, rows: DataFrame, salt_col: str) -> DataFrame:
        """Add ``salt_col`` to distribute each hot key's rows across its salt buckets. Other rows get salt 0."""
        n_slices = F.col(_SLICES_COL)
        salt = F.when(
            n_slices.isNotNull(), F.pmod(_stable_hash(rows), n_slices)
        ).otherwise(0)
        return self._join(rows, "left").select(
            *rows.columns, salt.cast("int").alias(salt_col)
        )

    def replicate(
        self, rows: DataFrame, salt_col: str, flag: str | None = None
    ) -> DataFrame:
        """Replicate each hot key's rows to all its salt buckets. ``flag`` names a column marking replicated rows."""
        n_slices = F.col(_SLICES_COL)
        all_salts = F.explode(F.sequence(F.lit(0), F.coalesce(n_slices, F.lit(1)) - 1))
        flag_cols = [n_slices.isNotNull().alias(flag)] if flag else []
        return self._join(rows, "left").select(
            *rows.columns, *flag_cols, all_salts.alias(salt_col)
        )

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        hot_keys_df = self.table.select(
            *[F.col(key).alias(f"_hot_{key}") for key in self.keys], _SLICES_COL
        )
        join_condition = [
            F.col(key).eqNullSafe(F.col(f"_hot_{key}")) for key in self.keys
        ]
        return rows.join(F.broadcast(hot_keys_df), join_condition, how)


def _stable_hash(rows: DataFrame) -> Column:
    """Return a row hash for salting that, unlike a random number, is reproducible across task retries.

    The hash includes the input partition ID, so that even duplicate rows are distributed.
    """
    hashable_cols = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]
    return F.xxhash64(F.spark_partition_id(), *hashable_cols)


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], *, above: int | None = None
) -> HotKeys | None:
    """Sample the key columns to find values with more than ``above`` rows (default: the rows-per-task setting).

    Null counts as a value. This scans the key columns of all ``rows``, so materialize expensive inputs first.
    """
    above = above or get_rows_per_task(rows.sparkSession)
    counts = (
        _sample_keys(rows, keys, above).groupBy(*keys).agg(_estimated_row_count(above))
    )
    top_keys = _select_top_hot_keys(counts, above, MAX_HOT_KEYS)
    return _build_hot_keys(keys, top_keys.toArrow(), top_keys)


def find_hot_keys_per_column(
    rows: DataFrame, columns: Sequence[str]
) -> dict[str, HotKeys | None]:
    """Find the hot keys of each column independently, as ``find_hot_keys`` does, in a single pass over ``rows``."""
    columns, above = list(dict.fromkeys(columns)), get_rows_per_task(rows.sparkSession)
    if not columns:
        return {}
    col_index = F.coalesce(
        *[F.when(F.grouping(name) == 0, i) for i, name in enumerate(columns)]
    ).alias("_column")
    groups = _sample_keys(rows, columns, above).groupingSets(
        [[name] for name in columns], *columns
    )
    top_keys = _select_top_hot_keys(
        groups.agg(_estimated_row_count(above), col_index),
        above,
        MAX_HOT_KEYS * len(columns),
    )
    collected_keys = top_keys.toArrow()
    return {
        name: _build_hot_keys(
            [name],
            collected_keys.filter(pc.field("_column") == i)[:MAX_HOT_KEYS],
            top_keys,
        )
        for i, name in enumerate(columns)
    }


def _sample_fraction(above: int) -> float:
    return min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / above)


def _sample_keys(rows: DataFrame, keys: Sequence[str], above: int) -> DataFrame:
    return rows.select(*keys).sample(fraction=_sample_fraction(above), seed=0)


def _estimated_row_count(above: int) -> Column:
    return (F.count("*") / _sample_fraction(above)).alias(_N_ROWS_COL)


def _select_top_hot_keys(counts: DataFrame, above: int, max_keys: int) -> DataFrame:
    n_rows = F.col(_N_ROWS_COL)
    n_tasks = F.least(
        n_rows / above, F.lit(get_shuffle_partitions(counts.sparkSession))
    )
    top_keys = counts.filter(n_rows > above).orderBy(n_rows.desc()).limit(max_keys)
    return top_keys.withColumn(
        _SLICES_COL, F.ceil(n_tasks * _SLICES_PER_TASK).cast("int")
    )


def _build_hot_keys(
    keys: Sequence[str], collected_keys: pa.Table, source_df: DataFrame
) -> HotKeys | None:
    """Build ``HotKeys`` from the keys collected from ``source_df``, or return None if there are none."""
    if not collected_keys.num_rows:
        return None
    hot_keys_df = source_df.sparkSession.createDataFrame(
        collected_keys, source_df.schema
    )
    hot_keys = HotKeys(
        tuple(keys), hot_keys_df, sum(collected_keys[_N_ROWS_COL].to_pylist())
    )
    _log.info(
        "Splitting %d hot values of %s with about %d rows",
        collected_keys.num_rows,
        ", ".join(keys),
        hot_keys.n_rows,
    )
    if collected_keys.num_rows == MAX_HOT_KEYS:
        _log.warning(
            "Further hot values of %s stay unsplit; consider raising %s",
            ", ".join(keys),
            ROWS_PER_TASK,
        )
    return hot_keys


def split_by_hot_keys(
    rows: DataFrame, keys: Sequence[str], *, like: DataFrame | None = None
) -> HotKeySplit:
    """Split ``rows`` into regular and hot-key rows. ``like`` is a cheaper DataFrame to sample instead of ``rows``."""
    hot_keys = find_hot_keys(rows if like is None else like, keys)
    return hot_keys.split(rows) if hot_keys else HotKeySplit(rows)


def get_rows_per_slice(spark: SparkSession) -> int:
    """Return the target number of rows per slice of a hot key."""
    return max(1, get_rows_per_task(spark) // _SLICES_PER_TASK)
