"""The registry of source databases and their load order."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from ledgerlift.operators.filters import in_databases
from ledgerlift.operators.joins import broadcast_if_small
from ledgerlift.session import settings_table
from ledgerlift.sources.tables import Source

CURRENT_SLOT = 0
PREVIOUS_SLOT = 1


@dataclass(frozen=True)
class Database:
    """A tenant's database for one accounting period. ``load_rank`` is its 1-based backfill order."""

    db_id: int
    tenant: str
    slot: int
    linked_server: str
    db_name: str
    load_rank: int

    @property
    def is_current(self) -> bool:
        return self.slot == CURRENT_SLOT


def read_databases(source: Source) -> list[Database]:
    """Return databases sorted by tenant and load order: historical ones as listed, then the current one.

    The registry is collected to the driver because it is configuration, with one row per tenant and
    period, and determines which scans are planned.
    """
    entries = sorted(
        source.databases.collect(),
        key=lambda row: (row.tenant, row.slot == CURRENT_SLOT, row.slot),
    )
    return [
        Database(**entry.asDict(), load_rank=rank)
        for _, tenant_entries in groupby(entries, key=lambda row: row.tenant)
        for rank, entry in enumerate(tenant_entries, start=1)
    ]


def read_current_databases(source: Source) -> list[Database]:
    """Return the current database of every tenant that has one."""
    return [database for database in read_databases(source) if database.is_current]


def build_database_lookup(
    spark: SparkSession, databases: Sequence[Database]
) -> DataFrame:
    """Build a lookup table of the given databases, with db_id as the join key."""
    lookup_df = settings_table(
        spark,
        [(db.db_id, db.tenant, db.slot, db.db_name, db.load_rank) for db in databases],
        "db_id bigint, tenant string, slot int, db_name string, load_rank int",
    )
    return broadcast_if_small(lookup_df)


def join_database_metadata(df: DataFrame, databases: Sequence[Database]) -> DataFrame:
    """Filter rows to the given databases and add tenant, slot, db_name and load_rank."""
    filtered_df = df.where(in_databases(db.db_id for db in databases))
    return filtered_df.join(build_database_lookup(df.sparkSession, databases), "db_id")


def get_default_source_database(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the default source database, which is the registry entry with the lowest db_id."""
    registry_df = Source(spark, source_dir).databases
    return (
        registry_df.orderBy("db_id")
        .limit(1)
        .select("db_id", "linked_server", "db_name")
    )
