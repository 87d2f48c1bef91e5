from unittest.mock import Mock

import pytest

from almanac.sources import files
from almanac.sources.catalog import get_or_create_database
from almanac.sources.scratch import (
    IterationCheckpointer,
    materialize,
    get_checkpoint_folder,
    stored_result,
    temporary_tables,
)
from tests.support import assert_rows_equal, get_physical_plan, make_session


def make_session_without_checkpoint_dir(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def is_materialized(df):
    return files.exists(df.sparkSession, df.inputFiles()[0])


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    session = make_session(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    )
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert str(tmp_path) in materialize(session.range(3)).inputFiles()[0]


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(make_session_without_checkpoint_dir("yarn"))


def test_local_session_gets_default_checkpoint_dir():
    session = make_session_without_checkpoint_dir("local[2]")
    get_checkpoint_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once()


def test_temporary_tables_cleans_up_only_its_own_scope(spark):
    with temporary_tables():
        outer_df = materialize(spark.range(1))
        with temporary_tables():
            inner_df = materialize(spark.range(1))
        assert is_materialized(outer_df) and not is_materialized(inner_df)
    assert not is_materialized(outer_df)


def test_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.advance(spark.range(2))
    second_df = checkpointer.advance(first_df.union(first_df))
    assert second_df.count() == 4 and not is_materialized(first_df)


def test_bucketed_table_is_not_shuffled_in_join(as_if_huge):
    bucketed_df = materialize(
        as_if_huge.range(100).groupBy("id").count(), bucket_by="id"
    )
    joined_df = bucketed_df.join(as_if_huge.range(90, 110), "id")
    assert get_physical_plan(joined_df).count("Exchange") == 1
    assert_rows_equal(joined_df, [(i, 1) for i in range(90, 100)])
    assert (
        as_if_huge.catalog.listTables(
            get_or_create_database(as_if_huge, get_checkpoint_folder(as_if_huge))
        )
        == []
    )


def test_stored_result_outlives_intermediate_tables(spark):
    intermediate_dfs = []

    @stored_result
    def double_ids():
        intermediate_dfs.append(materialize(spark.range(2)))
        return intermediate_dfs[0].selectExpr("2 * id AS id")

    with temporary_tables():
        result_df = double_ids()
        assert not files.exists(spark, intermediate_dfs[0].inputFiles()[0])
        assert_rows_equal(result_df, [(0,), (2,)])
    assert not files.exists(spark, result_df.inputFiles()[0])
