"""A Parquet-backed table maintained through batches of upserts and deletes."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from almanac.operators.joins import fits_broadcast, null_safe_join
from almanac.operators.skew import get_rows_per_slice
from almanac.settings import get_shuffle_partitions
from almanac.sinks.folders import write_if_absent
from almanac.sources import files

# Optional boolean column in a batch. A row where it is true is a tombstone that deletes its key.
DELETED = "_deleted"

_INITIAL_FOLDER = "initial"
_CHANGES_PREFIX = "changes_"
_SNAPSHOT_PREFIX = "snapshot_"
# Snapshot partitions are named ``bucket_of_<number of buckets>=<bucket>``. An extra one holds uncompacted changes.
_BUCKET_PREFIX = "bucket_of_"
_CARRYOVER_BUCKET = -1
# A bucket is compacted once its pending changes reach this fraction of its row count, which bounds write
# amplification.
_COMPACTION_THRESHOLD = 0.25


@dataclass(frozen=True)
class _TableManifest:
    """The table's active paths: the latest base per bucket (``bases``) and the ``pending`` changes to merge on read."""

    n_buckets: int
    bases: dict[int, str]
    pending: list[str]


class UpsertTable:
    """A merge-on-read table: each batch writes only its changed rows, and reads merge them with the base buckets.

    Each batch is committed as a single folder, so applying it is atomic and idempotent. Rows are bucketed by the
    first ``key`` column and sorted by key. The bucket count is the number of shuffle partitions at the time the
    first bucket is written. Every ``snapshot_every`` batches, a snapshot compacts small or heavily changed buckets
    and consolidates the remaining changes into one folder. A table that starts empty takes its first snapshot as
    soon as it is too large to broadcast, so batches that follow a backfill avoid a full scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        *,
        snapshot_every: int = 20,
    ):
        self._spark = spark
        self._folder = folder
        self._schema = StructType.fromDDL(schema)
        self._stored_schema = StructType.fromDDL(
            f"{schema}, {DELETED} boolean, _batch bigint"
        )
        self._key = list(key)
        self._snapshot_every = snapshot_every

    def seed(self, df: DataFrame) -> None:
        """Write the initial rows once. Duplicate keys are allowed; a later change replaces all rows with its key."""
        if self.last_batch() is None:
            n_buckets = get_shuffle_partitions(self._spark)
            df = df.withColumn(DELETED, F.lit(False))
            self._write_parts(
                df.to(self._stored_schema),
                self._bucket(n_buckets),
                n_buckets,
                _INITIAL_FOLDER,
            )

    def last_batch(self) -> int | None:
        """Return the highest batch ID applied so far, or ``None`` if there is none."""
        return max(
            self._numbers(_CHANGES_PREFIX) + self._numbers(_SNAPSHOT_PREFIX),
            default=None,
        )

    def has_batch(self, batch_id: int) -> bool:
        last_batch_id = self.last_batch()
        return last_batch_id is not None and batch_id <= last_batch_id

    def apply(self, batch_id: int, changes_df: DataFrame) -> None:
        """Apply ``changes_df``, which must have one row per key. Batch IDs at or below the last one are ignored."""
        if self.has_batch(batch_id):
            return
        is_deleted = F.col(DELETED) if DELETED in changes_df.columns else F.lit(False)
        delta_df = changes_df.withColumns(
            {DELETED: is_deleted, "_batch": F.lit(batch_id)}
        ).to(self._stored_schema)
        write_if_absent(
            delta_df.sortWithinPartitions(*self._key),
            f"{self._folder}/{_CHANGES_PREFIX}{batch_id}",
        )
        if self._is_snapshot_due():
            self._take_snapshot(batch_id)

    def read(self) -> DataFrame:
        """Return the current state of the table. Later batches do not affect the returned DataFrame."""
        manifest = self._contents()
        return self._merged(
            list(manifest.bases.values()), manifest.pending, F.lit(True)
        )

    def read_for(self, keys_df: DataFrame, *, with_seed: bool = True) -> DataFrame:
        """Return a subset of ``read()`` with at least the rows that match ``keys_df`` on the first key column.

        Only matching buckets are scanned, and a key range filter enables Parquet data skipping within them.
        If ``with_seed`` is false, seed buckets are skipped and only rows written by a batch are guaranteed.
        """
        manifest = self._contents()
        bucket_key = F.col(self._key[0])
        if not manifest.bases:
            return self.read()
        typed_keys_df = keys_df.select(
            bucket_key.cast(self._schema[self._key[0]].dataType)
        )
        bucket = self._bucket(manifest.n_buckets)
        bucket_ids, min_key, max_key = typed_keys_df.agg(
            F.collect_set(bucket), F.min(bucket_key), F.max(bucket_key)
        ).first()
        predicate = bucket.isin(bucket_ids) & (
            bucket_key.between(min_key, max_key) | bucket_key.isNull()
        )
        seed_prefix = f"{self._folder}/{_INITIAL_FOLDER}/"
        base_paths = [
            path
            for path in _get_base_paths(manifest, bucket_ids)
            if with_seed or not path.startswith(seed_prefix)
        ]
        return self._merged(base_paths, manifest.pending, predicate)

    def superseded(self) -> list[str]:
        """List the folders superseded by snapshots. They can be expired once no reader is using them."""
        manifest, unused_paths = self._contents(), []
        active_paths = {*manifest.bases.values(), *manifest.pending}
        for folder in self._paths_in(self._folder):
            if folder not in active_paths:
                children = self._paths_in(folder)
                unused_paths += (
                    [folder]
                    if active_paths.isdisjoint(children)
                    else [path for path in children if path not in active_paths]
                )
        return unused_paths

    def _merged(
        self, base_paths: list[str], pending_paths: list[str], predicate: Column
    ) -> DataFrame:
        base_df = (
            self._stored(base_paths)
            .filter(predicate & ~F.col(DELETED))
            .select(*self._schema.names)
        )
        if not pending_paths:
            return base_df
        changes_df = self._stored(pending_paths).filter(predicate)
        upserts_df = (
            self._latest(changes_df).filter(~F.col(DELETED)).select(*self._schema.names)
        )
        if not base_paths:
            return upserts_df
        return upserts_df.unionByName(
            null_safe_join(
                base_df, changes_df.select(*self._key), self._key, "left_anti"
            )
        )

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        value_columns = [
            name for name in self._stored_schema.names if name not in self._key
        ]
        return changes_df.groupBy(*self._key).agg(
            *[F.max_by(name, "_batch").alias(name) for name in value_columns]
        )

    def _is_snapshot_due(self) -> bool:
        pending_paths = self._since_snapshot()
        has_buckets = self._numbers(_SNAPSHOT_PREFIX) or self._paths_in(
            f"{self._folder}/{_INITIAL_FOLDER}"
        )
        return len(pending_paths) >= self._snapshot_every or not (
            has_buckets or fits_broadcast(self._stored(pending_paths))
        )

    def _take_snapshot(self, batch_id: int) -> None:
        manifest = self._contents()
        bucket = self._bucket(manifest.n_buckets)
        # Parse the bucket ID from the file path so that counting base rows reads no data columns.
        bucket_from_path = F.regexp_extract(
            "_metadata.file_path", r"=(\d+)/[^/]+$", 1
        ).cast("long")
        base_counts = dict(
            self._stored(list(manifest.bases.values()))
            .groupBy(bucket_from_path)
            .count()
            .collect()
        )
        change_counts = dict(
            self._stored(manifest.pending).groupBy(bucket).count().collect()
        )
        buckets_to_compact = [
            bucket_id
            for bucket_id in base_counts | change_counts
            if base_counts.get(bucket_id, 0)
            <= max(
                get_rows_per_slice(self._spark),
                change_counts.get(bucket_id, 0) / _COMPACTION_THRESHOLD,
            )
        ]
        compacted_df = self._merged(
            _get_base_paths(manifest, buckets_to_compact),
            manifest.pending,
            bucket.isin(buckets_to_compact),
        )
        carryover_df = self._latest(
            self._stored(manifest.pending).filter(~bucket.isin(buckets_to_compact))
        )
        # Add a null-key tombstone to each compacted bucket so that its partition is written even if it is now empty.
        markers_df = self._spark.range(1).select(
            F.explode(F.lit(buckets_to_compact).cast("array<bigint>")).alias("_part")
        )
        snapshot_df = (
            compacted_df.withColumns({DELETED: F.lit(False), "_part": bucket})
            .unionByName(
                carryover_df.withColumn("_part", F.lit(_CARRYOVER_BUCKET)),
                allowMissingColumns=True,
            )
            .unionByName(
                markers_df.withColumn(DELETED, F.lit(True)), allowMissingColumns=True
            )
        )
        self._write_parts(
            snapshot_df,
            F.col("_part"),
            manifest.n_buckets,
            f"{_SNAPSHOT_PREFIX}{batch_id}",
        )

    def _write_parts(
        self, df: DataFrame, partition_expr: Column, n_buckets: int, folder_name: str
    ) -> None:
        partition_column = f"{_BUCKET_PREFIX}{n_buckets}"
        partitioned_df = df.select(
            *self._stored_schema.names, partition_expr.alias(partition_column)
        ).hint("rebalance", partition_column)
        write_if_absent(
            partitioned_df.sortWithinPartitions(partition_column, *self._key),
            f"{self._folder}/{folder_name}",
            [partition_column],
        )

    def _bucket(self, n_buckets: int) -> Column:
        return F.pmod(F.xxhash64(self._key[0]), F.lit(n_buckets))

    def _stored(self, paths: list[str]) -> DataFrame:
        return self._spark.read.schema(self._stored_schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _contents(self) -> _TableManifest:
        n_buckets = get_shuffle_partitions(self._spark)
        base_paths = {}
        carryover_paths = []
        for folder_name in [
            _INITIAL_FOLDER,
            *[
                f"{_SNAPSHOT_PREFIX}{batch_id}"
                for batch_id in self._numbers(_SNAPSHOT_PREFIX)
            ],
        ]:
            for path in self._paths_in(f"{self._folder}/{folder_name}"):
                n_buckets, bucket_id = map(
                    int, path.rpartition(_BUCKET_PREFIX)[2].split("=")
                )
                base_paths[bucket_id] = path
            carryover_paths = (
                [base_paths.pop(_CARRYOVER_BUCKET)]
                if _CARRYOVER_BUCKET in base_paths
                else []
            )
        return _TableManifest(
            n_buckets, base_paths, carryover_paths + self._since_snapshot()
        )

    def _since_snapshot(self) -> list[str]:
        snapshot_ids = self._numbers(_SNAPSHOT_PREFIX)
        pending_ids = [
            batch_id
            for batch_id in self._numbers(_CHANGES_PREFIX)
            if not snapshot_ids or batch_id > snapshot_ids[-1]
        ]
        return [
            f"{self._folder}/{_CHANGES_PREFIX}{batch_id}" for batch_id in pending_ids
        ]

    def _numbers(self, prefix: str) -> list[int]:
        return files.list_child_numbers(self._spark, self._folder, prefix)

    def _paths_in(self, folder: str) -> list[str]:
        return [f"{folder}/{name}" for name in files.list_children(self._spark, folder)]


def _get_base_paths(manifest: _TableManifest, bucket_ids: Collection[int]) -> list[str]:
    return [
        manifest.bases[bucket_id]
        for bucket_id in bucket_ids
        if bucket_id in manifest.bases
    ]
