"""Propagate renamed code list entries and partners to document lines already in the warehouse.

A sync only picks up modified headers, so it never refreshes labels on other documents' lines.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from ledgerlift.functions.accounting import AGENDAS
from ledgerlift.operators.enrich import look_up, with_partner
from ledgerlift.session import map_concurrently, settings_table
from ledgerlift.settings import KEY_COLUMN
from ledgerlift.sinks.staging import FileLayout
from ledgerlift.sinks.updates import update_rows
from ledgerlift.sinks.warehouse import Warehouse
from ledgerlift.sources.registry import (
    Database,
    read_current_databases,
    build_database_lookup,
)
from ledgerlift.sources.tables import Source

_SOURCE_TABLES = ("AD", "sCin", "sStr", "sSklad", "sZeme")
_REFERENCE_COLUMNS = ("RefCin", "RefStr", "RefSklad", "RefAD")

# Maps each denormalized target column to the lookup column that populates it.
_LABEL_COLUMNS = {
    "KodCinnost": "activity_code",
    "Cinnost": "activity",
    "KodStredisko": "centre_code",
    "Stredisko": "centre",
    "KodSklad": "store_code",
    "Sklad": "store",
    "Firma": "company",
    "RefZeme": "refzeme",
    "KodZeme": "country",
}
_USED_COLUMNS = ("db_id", *_REFERENCE_COLUMNS, *_LABEL_COLUMNS)


def relabel_targets(
    source: Source, warehouse: Warehouse, tenant: str | None = None
) -> DataFrame:
    """Refresh the lookup columns of the four document tables from the current databases.

    Reads only code lists and partners from the source. Unmatched foreign keys get null labels. Rows
    tagged with a historical database are unchanged. Returns tenant, table_name and rows_changed.
    """
    spark: SparkSession = source.spark
    databases = [
        db for db in read_current_databases(source) if tenant in (None, db.tenant)
    ]
    refresh_labels = partial(
        _with_new_labels, source.limited_to(databases, _SOURCE_TABLES), databases
    )

    def relabel_table(table: str) -> list[tuple]:
        targets = [
            target
            for db in databases
            if (target := warehouse.target(db.tenant, table)).version
        ]
        counts = update_rows(
            warehouse,
            targets,
            refresh_labels,
            FileLayout(order=[KEY_COLUMN]),
            _USED_COLUMNS,
        )
        return [(tenant_name, table, count) for tenant_name, count in counts.items()]

    report_rows = [
        row
        for table_rows in map_concurrently(spark, relabel_table, AGENDAS)
        for row in table_rows
    ]
    return settings_table(
        spark, report_rows, "tenant string, table_name string, rows_changed bigint"
    )


def _with_new_labels(
    source: Source, databases: Sequence[Database], stored: DataFrame
) -> DataFrame:
    columns = stored.schema["old"].dataType.names
    foreign_keys = {
        name.lower(): (col("old")[name] if name in columns else lit(None)).try_cast(
            "bigint"
        )
        for name in _REFERENCE_COLUMNS
    }
    df = stored.join(
        build_database_lookup(source.spark, databases), "tenant"
    ).withColumns(foreign_keys)
    df = with_partner(df, source.partners, source.code_lists)
    df = look_up(
        df, source.code_lists, "refcin", code="activity_code", label="activity"
    )
    df = look_up(df, source.code_lists, "refstr", code="centre_code", label="centre")
    df = look_up(df, source.code_lists, "refsklad", code="store_code", label="store")

    updated_struct = col("old")
    for name in filter(_LABEL_COLUMNS.__contains__, columns):
        updated_struct = updated_struct.withField(
            name, col(_LABEL_COLUMNS[name]).cast("string")
        )
    if "db_id" in columns:
        updated_struct = when(expr("old.db_id = db_id"), updated_struct).otherwise(
            col("old")
        )
    return df.withColumn("new", updated_struct)
