"""Exact co-occurrence counts for item pairs that meet a minimum support (number of baskets).

Generating all pairs in a basket is quadratic in its size. Four optimizations limit that cost
without changing the result:

* Items in fewer than ``at_least`` baskets cannot be in a frequent pair and are pruned first.
* A frequent pair cannot occur only in an item's ``at_least - 1`` largest baskets. If those are
  oversized, the item is not paired in them; they are probed later for candidates found elsewhere.
  A basket containing the entire catalogue therefore generates no candidate pairs.
* The rest of each basket is split into tiles, so no task explodes more than two tiles at once.
* Identical tiles, such as those of duplicate baskets, are exploded once and weighted by their count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    pmod,
    row_number,
    sort_array,
    when,
    xxhash64,
)

from ledgerlift.operators.joins import join_summary
from ledgerlift.session import materialize

TILE_ITEMS = 128

_BASKET_KEY = ["basket", "market"]
_ITEM_KEY = ["market", "item"]
_PAIR_KEY = ["market", "a", "b"]


def frequent_pairs(
    basket_items: DataFrame, at_least: int, tile_size: int = TILE_ITEMS
) -> DataFrame:
    """Return the frequent pairs a < b per market, given distinct, non-null (market, basket, item) rows.

    ``together`` counts baskets with both items; ``baskets_a`` and ``baskets_b`` count those with each.
    """
    support = basket_items.groupBy(_ITEM_KEY).agg(count("*").alias("baskets"))
    support = support.where(col("baskets") >= at_least)
    frequent_items = join_summary(basket_items, support, _ITEM_KEY, "left_semi")
    basket_sizes = (
        frequent_items.groupBy(_BASKET_KEY)
        .agg(count("*").alias("size"))
        .where("size > 1")
    )
    items_with_size = materialize(
        join_summary(frequent_items, basket_sizes, _BASKET_KEY)
    )

    pairs = _count_pairs(items_with_size, at_least, tile_size).where(
        col("together") >= at_least
    )
    for side in ("a", "b"):
        side_support = support.toDF("market", side, f"baskets_{side}")
        pairs = join_summary(pairs, side_support, ["market", side])
    return pairs


def _count_pairs(basket_items: DataFrame, at_least: int, tile_size: int) -> DataFrame:
    """Return the total co-occurrence count of every candidate pair."""
    is_large = col("size") > tile_size
    large_basket_items = basket_items.where(is_large)
    deferred = _find_oversized_baskets(large_basket_items, at_least)
    if deferred.isEmpty():
        return _count_in_tiles(basket_items, tile_size)

    remaining = (
        join_summary(large_basket_items, deferred, _ITEM_KEY, "left")
        .where("array_contains(deferred, basket) IS NOT TRUE")
        .drop("deferred")
    )
    candidates = _count_in_tiles(
        basket_items.where(~is_large).unionByName(remaining), tile_size
    )
    pair_counts = candidates.join(
        _count_in_deferred(candidates, deferred, large_basket_items), _PAIR_KEY, "left"
    )
    return pair_counts.selectExpr(
        *_PAIR_KEY, "together + coalesce(probed, 0) AS together"
    )


def _find_oversized_baskets(basket_items: DataFrame, at_least: int) -> DataFrame:
    """Return each item's baskets that exceed twice the size of its ``at_least``-th largest (0 if none)."""
    item_window = Window.partitionBy(_ITEM_KEY)
    reference_size = F.max(
        when(col("place") == at_least, col("size")).otherwise(0)
    ).over(item_window)
    return (
        basket_items.withColumn(
            "place", row_number().over(item_window.orderBy(desc("size"), "basket"))
        )
        .where(col("place") <= at_least)
        .withColumn("yardstick", reference_size)
        .where("size > 2 * yardstick")
        .groupBy(_ITEM_KEY)
        .agg(collect_list("basket").alias("deferred"))
    )


def _count_in_tiles(basket_items: DataFrame, tile_size: int) -> DataFrame:
    """Count each pair's co-occurrences in ``basket_items`` using a tiled self-join."""
    tile_count = ceil(col("size") / tile_size)
    tiles = basket_items.groupBy(
        *_BASKET_KEY,
        tile_count.alias("tiles"),
        pmod(xxhash64("item"), tile_count).alias("tile"),
    ).agg(sort_array(collect_list("item")).alias("items"))
    target_tiles_expr = "explode(sequence(tile, tiles - 1)) AS tile"
    replicated_tiles = tiles.selectExpr(
        *_BASKET_KEY, "items AS visitors", "tile AS home", target_tiles_expr
    )
    return (
        tiles.join(replicated_tiles, [*_BASKET_KEY, "tile"])
        .groupBy("market", "items", "visitors", expr("tile <> home AS distinct_tiles"))
        .agg(count("*").alias("copies"))
        .withColumn("one", explode("items"))
        .withColumn("other", explode("visitors"))
        .where("distinct_tiles OR one < other")
        .selectExpr(
            "market", "least(one, other) AS a", "greatest(one, other) AS b", "copies"
        )
        .groupBy(_PAIR_KEY)
        .agg(F.sum("copies").alias("together"))
    )


def _count_in_deferred(
    pairs: DataFrame, deferred: DataFrame, basket_items: DataFrame
) -> DataFrame:
    """Count each pair's co-occurrences in the baskets deferred for either item."""
    probes = pairs
    for side in ("a", "b"):
        side_deferred = deferred.toDF("market", side, f"of_{side}")
        probes = join_summary(probes, side_deferred, ["market", side], "left")
    baskets_to_probe = coalesce(array_union("of_a", "of_b"), "of_a", "of_b")
    probes = probes.withColumn("basket", explode(baskets_to_probe))
    for side in ("a", "b"):
        probes = probes.join(
            basket_items.withColumnRenamed("item", side),
            [*_BASKET_KEY, side],
            "left_semi",
        )
    return probes.groupBy(_PAIR_KEY).agg(count("*").alias("probed"))
