"""Moving weighted average cost, recomputed from the history of receipts and issues.

The recurrence is sequential, but an item's history does not have to be processed in a single task.
The stock before each movement is a running total. Given that total, each movement is an affine
transform of the previous average cost::

    average after = kept * average before + added
    issued cost   = issued * average before + cost

These transforms are closed under composition, so chunks of the history are reduced in parallel and
then combined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    expr,
    greatest,
    lit,
    sort_array,
    struct,
    when,
)

from ledgerlift.functions.amounts import safe_divide, total
from ledgerlift.operators.ordered import OrderedGroups
from ledgerlift.reports.inventory import stock_movements
from ledgerlift.sources.tables import Source

MOVEMENTS_PER_CHUNK = 65_536

_ITEM_KEY = ("db_id", "kod")


def average_costs(
    movements: DataFrame, movements_per_chunk: int = MOVEMENTS_PER_CHUNK
) -> DataFrame:
    """Compute closing stock, average cost and cost of issues per item.

    ``movements`` must have db_id, kod, datum, is_issue, id, a positive quantity and, for receipts,
    the unit price kcjedn. Receipts are applied before issues with the same date.
    """
    is_issue = col("is_issue")
    quantity = col("quantity")
    sort_keys = ["datum", "is_issue", "id"]
    history = OrderedGroups.by_range(
        movements.select(*_ITEM_KEY, *sort_keys, "quantity", "kcjedn"),
        _ITEM_KEY,
        sort_keys,
    )
    stock_change = when(is_issue, -quantity).otherwise(quantity)
    steps = history.running_totals({"position": lit(1), "stock": stock_change}).select(
        *_ITEM_KEY,
        "position",
        lit(1).alias("movements"),
        stock_change.alias("change"),
        _movement_transform().alias("effect"),
    )
    chunks = _reduce_steps(
        steps, expr(f"position DIV {movements_per_chunk:d}").alias("stretch")
    )
    return _reduce_steps(chunks).selectExpr(
        *_ITEM_KEY,
        "movements",
        "change AS closing_stock",
        "effect.added AS average_cost",
        "effect.cost AS issued_cost",
    )


def _cost_transform(
    kept: Column, added: Column, issued: Column, cost: Column
) -> Column:
    return struct(
        kept.alias("kept"),
        added.alias("added"),
        issued.alias("issued"),
        cost.alias("cost"),
    )


def _movement_transform() -> Column:
    """Build the cost transform for a single movement.

    A receipt into zero or negative stock resets the average cost to the receipt's unit price.
    """
    zero = lit(0.0)
    one = lit(1.0)
    quantity = col("quantity")
    stock_before = greatest(col("stock") - quantity, lit(0))
    stock_after = stock_before + quantity
    receipt = _cost_transform(
        safe_divide(stock_before, stock_after),
        safe_divide(quantity, stock_after) * col("kcjedn"),
        zero,
        zero,
    )
    issue = _cost_transform(one, zero, quantity.cast("double"), zero)
    return when(col("is_issue"), issue).otherwise(receipt)


def _compose_transforms(first: Column, second: Column) -> Column:
    return _cost_transform(
        kept=second.kept * first.kept,
        added=second.kept * first.added + second.added,
        issued=first.issued + second.issued * first.kept,
        cost=first.cost + second.issued * first.added + second.cost,
    )


def _reduce_steps(steps: DataFrame, *extra_keys: Column) -> DataFrame:
    """Reduce an item's consecutive steps to a single step with the same columns."""
    sorted_transforms = sort_array(collect_list(struct("position", "effect"))).effect
    identity = _cost_transform(lit(1.0), lit(0.0), lit(0.0), lit(0.0))
    return steps.groupBy(*_ITEM_KEY, *extra_keys).agg(
        F.min("position").alias("position"),
        F.sum("movements").alias("movements"),
        total("change").alias("change"),
        aggregate(sorted_transforms, identity, _compose_transforms).alias("effect"),
    )


def moving_average_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each item's weighted average purchase cost and cost of issues across all warehouses."""
    movements = stock_movements(Source(spark, source_dir))
    return average_costs(movements.where("quantity > 0 AND (is_issue OR kcjedn >= 0)"))
