import random
from collections import Counter
from itertools import combinations

import pytest

from ledgerlift.operators.cooccurrence import frequent_pairs
from tests.comparison import assert_same_rows

COLUMNS = ("market", "a", "b", "together", "baskets_a", "baskets_b")


@pytest.mark.parametrize(
    ("at_least", "tile_items"), [(1, 4), (2, 3), (3, 1), (3, 5), (3, 100), (4, 6)]
)
def test_pair_counts_match_brute_force(table, at_least, tile_items):
    rng = random.Random(at_least * tile_items)
    baskets = [
        (
            market,
            basket_id,
            sorted(rng.sample(range(20), rng.choice([1, 2, 3, 4, 5, 9, 11, 19]))),
        )
        for market in range(40)
        for basket_id in range(rng.randint(1, 16))
    ]
    baskets += [
        (market, -1 - basket_id, items) for market, basket_id, items in baskets[::5]
    ]
    basket_items = [
        (market, basket_id, item)
        for market, basket_id, items in baskets
        for item in items
    ]
    support = Counter((market, item) for market, _, item in basket_items)
    pair_counts = Counter(
        (market, *pair)
        for market, _, items in baskets
        for pair in combinations(items, 2)
    )
    expected = [
        (market, a, b, pair_count, support[market, a], support[market, b])
        for (market, a, b), pair_count in pair_counts.items()
        if pair_count >= at_least
    ]
    result_df = frequent_pairs(
        table("market int, basket int, item int", *basket_items), at_least, tile_items
    )
    assert expected
    assert_same_rows(result_df.select(*COLUMNS), expected)


def test_large_basket_is_counted_without_enumerating_all_pairs(spark):
    """Enumerating the 100,000-item basket would produce five billion pairs."""
    items_df = spark.range(100_000).selectExpr("1 AS market", "id AS item")
    basket_items_df = items_df.selectExpr(
        "*", "explode(array(-1, item DIV 2 * 2, item DIV 2 * 2 + 1)) AS basket"
    )
    pairs_df = frequent_pairs(basket_items_df, at_least=3).selectExpr(
        "b - a", "together"
    )
    assert_same_rows(pairs_df.groupBy(pairs_df.columns).count(), [(1, 3, 50_000)])
