from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from almanac.operators.joins import (
    Dimension,
    enrich,
    enrich_keeping_key,
    null_safe_join,
    skew_join,
)
from almanac.operators.skew import find_hot_keys, find_hot_keys_per_column
from tests.support import (
    assert_rows_equal,
    make_df,
    largest_task_share,
    get_physical_plan,
    collect_rows,
    make_session,
)

LEFT_KEYS = (
    ["left-hot"] * 90
    + ["both-hot"] * 40
    + ["right-hot", "rare", "alone"]
    + ["hot-alone"] * 30
    + [None] * 40
)
RIGHT_KEYS = (
    ["left-hot", "rare", "unused"]
    + ["both-hot"] * 20
    + ["right-hot"] * 50
    + [None] * 20
)


@pytest.mark.parametrize(
    ("how", "hot"),
    [
        ("inner", "both"),
        ("left", "both"),
        ("left", "left"),
        ("left", "right"),
        ("left_semi", "left"),
        ("left_anti", "left"),
    ],
)
def test_salted_join_matches_plain_join(as_if_huge, how, hot):
    left_df = make_df(
        as_if_huge,
        [(key, i % 7) for i, key in enumerate(LEFT_KEYS)],
        "key string, a int",
    )
    right_df = make_df(
        as_if_huge,
        [(key, i % 2) for i, key in enumerate(RIGHT_KEYS)],
        "key string, b int",
    )
    joined_df = skew_join(left_df, right_df, "key", how, hot=hot)
    assert "_salt" in get_physical_plan(joined_df)
    assert_rows_equal(joined_df, left_df.join(right_df, "key", how))


def test_duplicate_hot_key_rows_are_distributed_across_tasks(as_if_huge):
    facts_df = as_if_huge.range(4_000, numPartitions=40).select(
        (F.col("id") / 10_000).cast("long").alias("id")
    )
    dimension_df = as_if_huge.range(10).withColumn("detail", F.col("id") * 2)
    assert largest_task_share(facts_df.join(dimension_df, "id")) == 1
    assert largest_task_share(skew_join(facts_df, dimension_df, "id")) < 0.6


def test_small_right_side_is_broadcast_without_salting(spark):
    plan = get_physical_plan(skew_join(spark.range(10**9), spark.range(10), "id"))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_underestimated_lookup_does_not_fall_back_to_unsalted_shuffle(spark):
    session = make_session(
        spark,
        {
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    )
    facts_df = session.range(4_000, numPartitions=40).selectExpr(
        "id div 10000 AS key", "id % 1000 AS value"
    )
    underestimated_df = (
        session.range(100).groupBy((F.col("id") % 10).alias("key")).count()
    )
    # AQE may prefer a shuffle join because the distinct could reuse its partitioning on the join key.
    assert (
        largest_task_share(
            skew_join(facts_df, underestimated_df, "key", "left").distinct()
        )
        < 0.6
    )


def test_null_safe_join_matches_null_keys(either_route):
    left_df = make_df(
        either_route,
        [(1, None, "a")] * 40 + [(2, "a", None), (3, "b", "b")],
        "n int, x string, y string",
    )
    right_df = make_df(
        either_route, [(None, "a", 7), ("b", "b", 8)], "x string, y string, found int"
    )
    assert_rows_equal(
        null_safe_join(left_df, right_df, ["x", "y"]),
        [(1, None, "a", 7)] * 40 + [(3, "b", "b", 8)],
    )
    assert_rows_equal(
        null_safe_join(left_df, right_df, ["x", "y"], "left_anti"), [(2, "a", None)]
    )


def test_anti_join_rejects_salting_right_side(spark):
    with pytest.raises(ValueError, match="distinct"):
        skew_join(spark.range(1), spark.range(1), "id", "left_anti", hot="both")


def test_detects_hot_keys_from_sample(spark):
    key_col = (
        F.when(F.col("id") % 3 == 0, -1)
        .when(F.col("id") % 3 == 1, F.col("id"))
        .alias("key")
    )
    df = spark.range(1_500_000).select(key_col)
    assert {key for key, *_ in collect_rows(find_hot_keys(df, ["key"]).table)} == {
        -1,
        None,
    }
    assert find_hot_keys(spark.range(1_500_000), ["id"]) is None


def test_detects_hot_keys_per_column(spark):
    df = spark.range(900_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id) AS a", "if(id % 3 = 1, null, id) AS b"
    )
    hot_keys = find_hot_keys_per_column(df, ["id", "a", "b"])
    assert hot_keys["id"] is None
    assert_rows_equal(hot_keys["a"].table.select("a"), [(-1,)])
    assert_rows_equal(hot_keys["b"].table.select("b"), [(None,)])


def test_enrich_samples_facts_once_for_all_dimensions(as_if_huge):
    facts_df = as_if_huge.range(200).selectExpr("id % 2 AS a", "id % 3 AS b")
    negated_df = as_if_huge.range(3).selectExpr("id", "-id")
    dimensions = [
        Dimension(negated_df.toDF(key, f"minus_{key}"), key, unique=True)
        for key in "ab"
    ]
    with patch.object(
        type(facts_df), "sample", autospec=True, side_effect=type(facts_df).sample
    ) as mock_sample:
        enriched_df = enrich(facts_df, *dimensions)
    assert mock_sample.call_count == 1 and "_salt" in get_physical_plan(enriched_df)
    assert_rows_equal(enriched_df, facts_df.selectExpr("a", "b", "-a", "-b"))


def test_salting_is_deterministic_regardless_of_row_order(as_if_huge):
    df = as_if_huge.range(200, numPartitions=2).withColumn("key", F.lit("hot"))
    hot_keys = find_hot_keys(df, ["key"])
    assert_rows_equal(
        hot_keys.scatter(df.sortWithinPartitions(F.desc("id")), "salt"),
        hot_keys.scatter(df, "salt"),
    )


def test_enrich_keeps_unmatched_facts_and_fans_out_duplicate_keys(either_route):
    ratings_df = make_df(
        either_route, [(1, "a"), (2, "b"), (None, None)], "`User-ID` int, ISBN string"
    )
    books_df = make_df(
        either_route,
        [("a", "One"), ("a", "Two"), (None, "Lost")],
        "ISBN string, `Book-Title` string",
    )
    users_df = make_df(either_route, [(1, 30), (3, 40)], "`User-ID` int, Age int")
    enriched_df = enrich(
        ratings_df,
        Dimension(books_df, "ISBN"),
        Dimension(users_df, "User-ID", unique=True),
    )
    assert enriched_df.columns == ["User-ID", "ISBN", "Book-Title", "Age"]
    assert_rows_equal(
        enriched_df,
        [(1, "a", "One", 30), (1, "a", "Two", 30), (2, "b", None, None), (None,) * 4],
    )


def test_matched_key_distinguishes_unmatched_users_from_null_ages(either_route):
    ratings_df = make_df(either_route, [(1,)] * 40 + [(2,), (None,)], "`User-ID` int")
    users_dim = Dimension(
        make_df(either_route, [(1, None)], "`User-ID` int, Age int"),
        "User-ID",
        unique=True,
    )
    enriched_df = enrich_keeping_key(ratings_df, users_dim, "Matched-User-ID")
    assert enriched_df.columns == ["User-ID", "Matched-User-ID", "Age"]
    assert_rows_equal(
        enriched_df, [(1, 1, None)] * 40 + [(2, None, None), (None, None, None)]
    )
