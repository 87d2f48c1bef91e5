from collections import Counter
from itertools import combinations, product
from random import Random

import pytest

from almanac.operators.baskets import count_co_occurrences, find_frequent_itemsets
from almanac.operators.pairs import ordered_pairs, explode_pairs, pairwise_differences
from almanac.sources.scratch import materialize
from tests.support import assert_rows_equal, make_df, largest_task_share

BASKET_ITEM_SCHEMA = "basket int, item string, weight double"


@pytest.fixture(scope="module")
def baskets():
    """Return baskets as item-to-weight dicts: 40 small, three with the same items, three with all or nearly all items."""
    rng = Random(2)
    items = [f"item {i:02}" for i in range(26)]
    itemsets = [rng.sample(items[:12], rng.randrange(1, 8)) for _ in range(40)]
    itemsets += [items[3:9]] * 3 + [items, items[1:], items[:-1]]
    return [
        {item: float(rng.randrange(1, 10)) for item in sorted(itemset)}
        for itemset in itemsets
    ]


def materialize_baskets(spark, baskets):
    rows = [
        (basket_id, item, weight)
        for basket_id, basket in enumerate(baskets)
        for item, weight in basket.items()
    ]
    return materialize(make_df(spark, rows, BASKET_ITEM_SCHEMA))


def test_pairwise_differences_cover_both_directions_and_exclude_same_entity(
    either_route,
):
    rows = [("X", 10), ("Y", 4), ("Y", 4), ("Z", None), (None, 1)]
    expected = [
        (a, a_pop, b, b_pop, None if None in (a_pop, b_pop) else a_pop - b_pop)
        for (a, a_pop), (b, b_pop) in product(rows[:-1], repeat=2)
        if a != b
    ]
    assert_rows_equal(
        pairwise_differences(
            make_df(either_route, rows, "country string, pop int"), "country", "pop"
        ),
        expected,
    )


def test_duplicate_row_pairs_are_distributed_across_tasks(as_if_huge):
    pairs_df = ordered_pairs(make_df(as_if_huge, [(1,)] * 60, "x int"))
    assert pairs_df.count() == 3_600
    assert largest_task_share(pairs_df) < 0.5


def test_explode_pairs_emits_each_pair_once_for_short_and_long_arrays(either_route):
    rows = [
        ("long", list(range(140, 0, -1))),
        (None, [9, 3, 5, 1, 7]),
        ("short", [2, 1]),
        ("one", [1]),
        ("none", None),
    ]
    expected = [
        (name, *pair)
        for name, values in rows
        for pair in combinations(sorted(values or []), 2)
    ]
    assert_rows_equal(
        explode_pairs(
            make_df(either_route, rows, "name string, ids array<int>"),
            "ids",
            "low",
            "high",
        ),
        expected,
    )


@pytest.mark.parametrize("min_support", [1, 3, 6])
def test_co_occurrences_are_exact_with_large_baskets(as_if_huge, baskets, min_support):
    counts, dot_products = Counter(), Counter()
    for basket in baskets:
        for a, b in combinations(basket, 2):
            counts[a, b] += 1
            dot_products[a, b] += basket[a] * basket[b]
    assert_rows_equal(
        count_co_occurrences(
            materialize_baskets(as_if_huge, baskets),
            "basket",
            "item",
            min_support=min_support,
            weight="weight",
        ),
        [
            (*pair, count, dot_products[pair])
            for pair, count in counts.items()
            if count >= min_support
        ],
    )


def test_co_occurrences_avoid_pair_explosion_for_large_basket(spark):
    # Enumerating every pair in this basket would produce 20 billion rows.
    large_basket = {f"item {i:06}": 1.0 for i in range(200_000)}
    basket_items_df = materialize_baskets(
        spark, [large_basket, {"item 000001": 2.0, "item 000002": 3.0}]
    )
    pairs_df = count_co_occurrences(
        basket_items_df, "basket", "item", min_support=2, weight="weight"
    )
    assert_rows_equal(pairs_df, [("item 000001", "item 000002", 2, 7.0)])


def test_frequent_itemsets_match_brute_force_counts(spark, baskets):
    counts = Counter(
        itemset
        for basket in baskets
        for size in range(2, 6)
        for itemset in combinations(basket, size)
    )
    expected = [(itemset, count) for itemset, count in counts.items() if count >= 5]
    assert {len(itemset) for itemset, _ in expected} == {2, 3, 4, 5}
    assert_rows_equal(
        find_frequent_itemsets(
            materialize_baskets(spark, baskets),
            "basket",
            "item",
            min_support=5,
            max_size=5,
        ),
        expected,
    )
