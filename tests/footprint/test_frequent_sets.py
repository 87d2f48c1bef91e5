from collections import Counter
from itertools import combinations
from random import Random

from almanac.operators.baskets import find_frequent_itemsets
from almanac.sources.scratch import materialize
from tests.footprint.measuring import NO_BROADCASTS, measured, make_random_edges
from tests.support import assert_rows_equal, make_df, make_session


def mine_frequent_itemsets(spark, basket_items, min_support):
    basket_items_df = materialize(
        make_df(spark, basket_items, "basket int, item string")
    )
    return find_frequent_itemsets(
        basket_items_df, "basket", "item", min_support=min_support, max_size=4
    )


def test_infrequent_candidates_are_not_shuffled_or_written(spark, tmp_path):
    basket_items = make_random_edges(600, 800, 40) + [
        (basket, item) for basket in range(600, 630) for item in "ab"
    ]
    with measured(spark, tmp_path / "log") as usage:
        assert_rows_equal(
            mine_frequent_itemsets(
                make_session(spark, NO_BROADCASTS), basket_items, 21
            ),
            [(("a", "b"), 30)],
        )
    assert usage.shuffled_rows + usage.written_rows < 5 * len(basket_items)


def test_large_baskets_add_support_without_enumerating_subsets(spark):
    rng = Random(4)
    items = [f"{number:06}" for number in range(30_000)]
    common_items = rng.sample(items, 12)
    small_baskets = [sorted(rng.sample(common_items, 4)) for _ in range(15)]
    large_baskets = [
        set(items),
        set(items) - set(common_items[:3]),
        set(items) - set(common_items[2:6]),
    ]
    # Single-item baskets make some other items as frequent as the common ones, lengthening the large baskets' suffixes.
    singletons = [[item] for item in rng.sample(items, 600) for _ in range(12)]
    counts = Counter(
        itemset
        for basket in small_baskets
        for size in (2, 3, 4)
        for itemset in combinations(basket, size)
    )
    supports = {
        itemset: count + sum(basket.issuperset(itemset) for basket in large_baskets)
        for itemset, count in counts.items()
    }
    basket_items = [
        (basket_id, item)
        for basket_id, basket in enumerate(small_baskets + large_baskets + singletons)
        for item in basket
    ]
    assert_rows_equal(
        mine_frequent_itemsets(spark, basket_items, 4),
        [(itemset, support) for itemset, support in supports.items() if support >= 4],
    )
