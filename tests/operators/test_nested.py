from almanac.operators.nested import (
    gather,
    gather_pages,
    prune_fields,
    regroup,
    with_row_id,
)
from tests.support import assert_rows_equal, make_df, collect_rows

PRIZE_SCHEMA = (
    "category string, year int, laureates array<struct<id: int, firstname: string>>"
)


def test_prune_fields_preserves_rows_and_regroup_merges_them(spark):
    rows = [
        ("optics", 1950, [(1, "Zoe"), (2, "Ana"), None]),
        ("optics", 1950, [(3, "Mia")]),
        ("botany", 1914, []),
        ("botany", 1915, None),
    ]
    prizes_df = make_df(spark, rows, PRIZE_SCHEMA)
    assert_rows_equal(
        prune_fields(prizes_df, "laureates", ["firstname"]),
        [
            ("optics", 1950, [("Zoe",), ("Ana",), None]),
            ("optics", 1950, [("Mia",)]),
            *rows[2:],
        ],
    )
    assert_rows_equal(
        regroup(prizes_df, ["category", "year"], "laureates", ["firstname"]),
        [("optics", 1950, [("Mia",), ("Zoe",), ("Ana",), (None,)])],
    )


def test_duplicate_rows_get_unique_stable_ids(spark):
    indexed_df = with_row_id(
        make_df(spark, [(i % 2,) for i in range(40)], "x int").repartition(3), "id"
    )
    assert len({row_id for row_id, _ in collect_rows(indexed_df)}) == 40
    assert_rows_equal(
        indexed_df.filter("x = 0").union(indexed_df.filter("x = 1")), indexed_df
    )


def test_gather_collects_all_hot_key_values_in_order(either_route):
    values = [None, None, *sorted(i % 30 for i in range(98))]
    df = make_df(
        either_route,
        [(None, value) for value in reversed(values)] + [("small", 1)],
        "key string, value int",
    )
    assert_rows_equal(
        gather(df, ["key"], ["value"], "values"),
        [(None, list(zip(values))), ("small", [(1,)])],
    )

    expected_pages = [
        (None, i + 1, list(zip(values[40 * i : 40 * i + 40]))) for i in range(3)
    ]
    assert_rows_equal(
        gather_pages(df, ["key"], ["value"], "values", 40),
        [*expected_pages, ("small", 1, [(1,)])],
    )
