import os

import pytest
from pyspark.sql import functions as F

from almanac.sinks.folders import (
    VersionedTable,
    write_if_absent,
    write_partitions_if_absent,
)
from almanac.sinks.upserts import DELETED, UpsertTable
from almanac.sources.files import ManagedFolder
from tests.support import assert_rows_equal, make_df, stopping

ENTRY_SCHEMA = "key string, value int"
CHANGE_SCHEMA = f"{ENTRY_SCHEMA}, {DELETED} boolean"


def get_input_folders(df, root):
    return {os.path.dirname(path.partition(f"{root}/")[2]) for path in df.inputFiles()}


def make_failing_df(spark):
    failing_id = F.when(F.col("id") < 7, F.col("id")).otherwise(F.raise_error("broken"))
    return spark.range(8, numPartitions=4).withColumn("id", failing_id)


def test_write_if_absent_is_atomic_and_does_not_overwrite(spark, tmp_path):
    path = str(tmp_path / "result")
    with pytest.raises(Exception, match="broken"):
        write_if_absent(make_failing_df(spark), path)
    assert not os.path.exists(path)
    write_if_absent(spark.range(2), path)
    write_if_absent(spark.range(9), path)
    assert spark.read.parquet(path).count() == 2


def test_interrupted_partition_write_completes_on_retry(spark, tmp_path):
    df = spark.range(6).withColumn("part", F.col("id") % 3)
    with stopping(ManagedFolder, "move_to", at_call=2):
        write_partitions_if_absent(df, str(tmp_path), "part", "part={}".format)
    assert os.listdir(tmp_path) == ["part=0"]
    write_partitions_if_absent(df, str(tmp_path), "part", "part={}".format)
    assert_rows_equal(spark.read.parquet(str(tmp_path)), df)


def test_readers_see_latest_complete_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "numbers")
    assert table.path() is None
    table.publish(spark.range(3))
    with pytest.raises(Exception, match="broken"):
        table.publish(make_failing_df(spark))
    assert spark.table(table.catalog_name).count() == 3
    table.publish(spark.range(5, 6))
    assert_rows_equal(spark.table(table.catalog_name), [(5,)])
    assert_rows_equal(spark.read.parquet(table.path()), [(5,)])
    assert table.superseded() == [f"{tmp_path}/numbers/v1"]


def test_staged_rows_are_not_published_when_validation_fails(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "numbers")
    table.publish(spark.range(3))
    with pytest.raises(ValueError, match="refused"), table.publishing(
        spark.range(5)
    ) as staging_path:
        assert (
            spark.read.parquet(staging_path).count(),
            spark.table(table.catalog_name).count(),
        ) == (5, 3)
        raise ValueError("refused")
    assert os.listdir(tmp_path / "numbers") == ["v1"]


@pytest.mark.parametrize("snapshot_every", [2, 20])
def test_applies_upserts_and_deletes_and_ignores_replays(
    as_if_huge, tmp_path, snapshot_every
):
    def open_table():
        return UpsertTable(
            as_if_huge,
            str(tmp_path),
            ENTRY_SCHEMA,
            ["key"],
            snapshot_every=snapshot_every,
        )

    assert_rows_equal(open_table().read(), [])
    open_table().seed(
        make_df(
            as_if_huge,
            [("a", 0), ("a", 0), (None, 0), ("gone", 0), *[("kept", 0)] * 40],
            ENTRY_SCHEMA,
        )
    )
    open_table().apply(
        0, make_df(as_if_huge, [("a", 1), ("b", 1), (None, 1)], ENTRY_SCHEMA)
    )
    open_table().apply(
        5,
        make_df(
            as_if_huge,
            [("b", None, True), ("gone", None, True), ("c", 2, False)],
            CHANGE_SCHEMA,
        ),
    )
    open_table().apply(6, make_df(as_if_huge, [("b", 3), ("c", None)], ENTRY_SCHEMA))
    open_table().apply(5, make_df(as_if_huge, [("replayed", 9)], ENTRY_SCHEMA))
    assert open_table().last_batch() == 6
    assert_rows_equal(
        open_table().read(),
        [("a", 1), ("b", 3), ("c", None), (None, 1), *[("kept", 0)] * 40],
    )


def test_snapshot_supersedes_seed_and_earlier_changes(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ENTRY_SCHEMA, ["key"], snapshot_every=2)
    table.seed(make_df(spark, [("seed", 0)], ENTRY_SCHEMA))
    assert table.superseded() == []
    for batch_id in range(3):
        table.apply(
            batch_id, make_df(spark, [(f"key {batch_id}", batch_id)], ENTRY_SCHEMA)
        )
    assert [os.path.basename(path) for path in table.superseded()] == [
        "changes_0",
        "changes_1",
        "initial",
    ]
    assert {
        folder.split("/")[0] for folder in get_input_folders(table.read(), tmp_path)
    } == {"snapshot_1", "changes_2"}


def make_large_table(spark, folder):
    table = UpsertTable(spark, str(folder), ENTRY_SCHEMA, ["key"], snapshot_every=2)
    table.seed(make_df(spark, [(str(i), 0) for i in range(400)], ENTRY_SCHEMA))
    return table


def test_single_key_lookup_reads_only_matching_bucket(as_if_huge, tmp_path):
    table = make_large_table(as_if_huge, tmp_path)
    table.apply(0, make_df(as_if_huge, [("7", 1), ("8", 1), (None, 1)], ENTRY_SCHEMA))
    for row in [("7", 1), ("9", 0), (None, 1)]:
        matched_df = table.read_for(make_df(as_if_huge, [row], ENTRY_SCHEMA))
        assert len(get_input_folders(matched_df, tmp_path) - {"changes_0"}) == 1
        assert row in matched_df.collect() and matched_df.count() <= 2
    assert len(get_input_folders(table.read(), tmp_path) - {"changes_0"}) == 4


def test_large_first_batch_is_bucketed_immediately(as_if_huge, tmp_path):
    table = UpsertTable(as_if_huge, str(tmp_path), ENTRY_SCHEMA, ["key"])
    rows = [(str(i), 0) for i in range(400)]
    table.apply(0, make_df(as_if_huge, rows, ENTRY_SCHEMA))
    matched_df = table.read_for(make_df(as_if_huge, [("7", 1)], ENTRY_SCHEMA))
    assert_rows_equal(matched_df, [("7", 0)])
    assert len(get_input_folders(matched_df, tmp_path)) == 1
    table.apply(1, make_df(as_if_huge, [("new", 1)], ENTRY_SCHEMA))
    assert sorted(os.listdir(tmp_path)) == ["changes_0", "changes_1", "snapshot_0"]
    assert_rows_equal(table.read(), [*rows, ("new", 1)])


def test_only_heavily_changed_buckets_are_rewritten(as_if_huge, tmp_path):
    table = make_large_table(as_if_huge, tmp_path)
    values_by_key = dict(table.read().collect())
    bucket_0_keys = [
        row.key for row in table.read().filter("pmod(xxhash64(key), 4) = 0").collect()
    ]
    updated_key, deleted_key, *_ = sorted(values_by_key.keys() - bucket_0_keys)
    batches = [
        [(updated_key, 1, False)],
        [(deleted_key, None, True)],
        [(key, None, True) for key in bucket_0_keys],
        [],
    ]
    for batch_id, changes in enumerate(batches):
        table.apply(batch_id, make_df(as_if_huge, changes, CHANGE_SCHEMA))
    assert_rows_equal(
        table.read(),
        [
            (key, int(key == updated_key))
            for key in values_by_key.keys() - {deleted_key, *bucket_0_keys}
        ],
    )
    reused_folders = {f"initial/bucket_of_4={bucket}" for bucket in (1, 2, 3)}
    assert get_input_folders(table.read(), tmp_path) == {
        *reused_folders,
        "snapshot_3/bucket_of_4=0",
        "snapshot_3/bucket_of_4=-1",
    }
    assert {f"{tmp_path}/initial/bucket_of_4=0", f"{tmp_path}/snapshot_1"} < set(
        table.superseded()
    )


def test_republishing_identical_rows_does_not_create_new_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "entries")
    rows = [("a", 1), ("a", 1), (None, 2), ("b", None)]
    for expected_version, input_rows in [
        (1, rows),
        (1, rows[::-1]),
        (2, rows[1:]),
        (3, []),
        (3, []),
    ]:
        assert_rows_equal(
            table.publish(make_df(spark, input_rows, ENTRY_SCHEMA), ["value"]),
            input_rows,
        )
        assert table.version() == expected_version
    assert sorted(os.listdir(tmp_path / "entries")) == ["v1", "v2", "v3"]
