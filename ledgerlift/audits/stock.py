"""Data quality checks for stock snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from ledgerlift.functions.amounts import TOTAL_TYPE, total
from ledgerlift.operators.compare import diff_by_key
from ledgerlift.operators.enrich import CARD_KEY, with_card_details
from ledgerlift.sources.registry import (
    CURRENT_SLOT,
    PREVIOUS_SLOT,
    read_databases,
    join_database_metadata,
)
from ledgerlift.sources.tables import Source

_COMPARED_COLUMNS = ("ids", "ean", "nazev", "stavz", "minlim", "vnakup", "refsklad")


def lot_balance_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find stock cards with lots whose quantities do not sum to the stock on hand."""
    source = Source(spark, source_dir)
    lot_totals = source.lots.groupBy(*CARD_KEY).agg(
        count("*").alias("lot_rows"), total("stavvc").alias("lot_total")
    )
    difference = (coalesce("stavz", lit(0)) - col("lot_total")).cast(TOTAL_TYPE)
    return (
        with_card_details(source.cards, lot_totals)
        .withColumns({"card_id": col("refag"), "difference": difference})
        .where("difference <> 0")
        .select(
            "db_id", "card_id", "ids", "stavz", "lot_rows", "lot_total", "difference"
        )
    )


def stock_card_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find stock cards added, removed or updated since the previous database.

    A full refresh of the target hides these changes.
    """
    source = Source(spark, source_dir)
    db_by_tenant_slot = {(db.tenant, db.slot): db for db in read_databases(source)}
    current_tenants = [
        tenant for tenant, slot in db_by_tenant_slot if slot == CURRENT_SLOT
    ]
    tenants = [
        tenant
        for tenant in current_tenants
        if (tenant, PREVIOUS_SLOT) in db_by_tenant_slot
    ]

    def read_snapshot(slot: int) -> DataFrame:
        cards = join_database_metadata(
            source.cards, [db_by_tenant_slot[tenant, slot] for tenant in tenants]
        )
        return cards.selectExpr("tenant", "id AS card_id", *_COMPARED_COLUMNS)

    key_columns = ("tenant", "card_id")
    return diff_by_key(
        read_snapshot(PREVIOUS_SLOT),
        read_snapshot(CURRENT_SLOT),
        key_columns,
        _COMPARED_COLUMNS,
    ).selectExpr(
        *key_columns,
        "change_kind",
        "changed_columns",
        "old.stavz AS old_stock",
        "new.stavz AS new_stock",
    )
