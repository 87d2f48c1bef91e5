"""Tests that results stay correct when shuffle outputs are lost after some tasks have already read them."""

import pytest
from pyspark.sql import functions as F

from almanac.operators.joins import skew_join
from almanac.operators.ordering import skew_sort, sort_and_rank
from almanac.operators.pairs import ordered_pairs
from almanac.operators.series import with_lag_difference


def lose_shuffle_outputs(spark):
    """Simulate executor loss by unregistering all shuffle map outputs."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize(
    "operator",
    [
        pytest.param(
            lambda df: skew_join(df, df.toDF("key", "other"), "key", hot="both"),
            id="salted join",
        ),
        pytest.param(
            lambda df: with_lag_difference(df, ["key"], ["value"], "value", "change"),
            id="blocked window",
        ),
        pytest.param(lambda df: sort_and_rank(df, "value"), id="ranking"),
        pytest.param(lambda df: skew_sort(df, ["key"]), id="sorting"),
        pytest.param(ordered_pairs, id="tiled pairs"),
    ],
)
def test_recomputed_tasks_do_not_drop_or_duplicate_rows(as_if_huge, operator):
    id_col = F.col("id")
    df = (
        as_if_huge.range(120)
        .repartition(5, id_col)
        .select(F.least(id_col % 9, F.lit(2)), id_col % 7)
    )
    result_df = operator(df.toDF("key", "value"))

    # toLocalIterator computes partitions sequentially, so later partitions hit the missing shuffle outputs.
    recovered_rows = []
    for row in result_df.toLocalIterator():
        if len(recovered_rows) % 10 == 0:
            lose_shuffle_outputs(as_if_huge)
        recovered_rows.append(row)
    assert sorted(recovered_rows, key=str) == sorted(result_df.collect(), key=str)
