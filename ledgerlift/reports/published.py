"""Report that reads the warehouse by catalog table name only, as a downstream consumer would."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnull, lit

from ledgerlift.functions.accounting import (
    INVOICE_TYPES,
    ISSUED_CORRECTION,
    ISSUED_INVOICE,
)
from ledgerlift.functions.amounts import total
from ledgerlift.operators.joins import union_all
from ledgerlift.session import empty_table

_FACT_SCHEMA = """
    tenant string, kod string, is_sale boolean, amount double, sold_on date, stock decimal(28,4)"""
_SALE_COLUMNS = (
    "tenant",
    "Kod AS kod",
    "true AS is_sale",
    "Kc AS amount",
    "to_date(Datum) AS sold_on",
)
_CARD_COLUMNS = (
    "tenant",
    "IDS AS kod",
    "false AS is_sale",
    "CAST(StavZ AS decimal(28,4)) AS stock",
)


def sales_and_stock(spark: SparkSession, prefix: str) -> DataFrame:
    """Return sales and stock per item from the FA, PH and SKz tables in the ``<prefix>_*`` namespaces.

    Sales are uncancelled POS receipts, issued invoices and their corrections. Missing tables are
    treated as empty. Sales and stock are unioned and aggregated together to avoid join skew on
    high-volume items.
    """
    uncancelled = isnull("RelStorn") | (col("RelStorn") == "0")
    issued = col("TypDokladu").isin(
        INVOICE_TYPES[ISSUED_INVOICE], INVOICE_TYPES[ISSUED_CORRECTION]
    )
    table_specs = {
        "FA": (uncancelled & issued, _SALE_COLUMNS),
        "PH": (uncancelled, _SALE_COLUMNS),
        "SKz": ("true", _CARD_COLUMNS),
    }
    facts = [
        spark.table(f"{namespace.name}.{table}").where(predicate).selectExpr(*columns)
        for namespace in spark.catalog.listDatabases(f"{prefix}_*")
        for table, (predicate, columns) in table_specs.items()
        if spark.catalog.tableExists(f"{namespace.name}.{table}")
    ]
    return (
        union_all([empty_table(spark, _FACT_SCHEMA), *facts])
        .where("kod IS NOT NULL")
        .groupBy("tenant", "kod")
        .agg(
            count_if("is_sale").alias("sale_lines"),
            coalesce(F.sum("amount"), lit(0.0)).alias("revenue"),
            F.max("sold_on").alias("last_sale"),
            count_if(~col("is_sale")).alias("card_count"),
            total("stock").alias("stock"),
        )
    )
