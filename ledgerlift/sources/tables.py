"""Read the source tables of all tenants from a Parquet directory or the Spark catalog."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from copy import copy
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from ledgerlift.filesystem import FileSystem
from ledgerlift.functions.names import quoted
from ledgerlift.operators.joins import broadcast_if_small
from ledgerlift.schemas import SCHEMAS, STACKED_TABLES, DatabaseTable
from ledgerlift.session import map_concurrently, empty_table
from ledgerlift.sources.config_file import CONFIGURED_TABLES

CATALOG_PREFIX = "catalog:"


class Source:
    """Lazily read tables at ``<location>/<table>.parquet``, each a file or a directory of files.

    A location of the form ``catalog:<name>`` reads from that catalog namespace instead. If
    ``config_file`` is set, databases and tasks are read from it. If ``state`` is set, accounting
    tables are read from ``<state>_<table>``. Subclasses override ``scan`` and ``scan_whole``.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None,
        config_file: str | None = None,
        state: str | None = None,
    ):
        self.spark = spark
        self.location = str(location or "").rstrip("/")
        self.config_file = config_file
        self._state = state
        self._scans: dict[str, DataFrame] = {}
        self._whole_scans: dict[str, DataFrame] = {}

    def scan(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        if self.config_file and name in CONFIGURED_TABLES:
            return CONFIGURED_TABLES[name](self.spark, self.config_file)
        if not self.location:
            raise LookupError(f"there is no source to read {name} from")
        if self._in_catalog:
            return self.spark.table(self._place_of(name)).to(
                StructType.fromDDL(SCHEMAS[name])
            )
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._place_of(name))

    def scan_whole(self, name: str) -> DataFrame:
        """Read an accounting table with all its columns, including undeclared ones."""
        read = self.spark.table if self._in_catalog else self.spark.read.parquet
        try:
            return apply_declared_schema(read(self._place_of(name)), name)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return self.scan(name)

    def whole_table(
        self, name: str, database_table: DatabaseTable | None = None
    ) -> DataFrame:
        """Return a stacked table with all its columns, or only those of ``database_table`` if given."""
        if name not in self._whole_scans:
            self._whole_scans.setdefault(name, self.scan_whole(name))
        return self._whole_scans[name].drop(
            *(database_table.lacks if database_table else ())
        )

    def limited_to(
        self, databases: Iterable, tables: Collection[str] | None = None
    ) -> Source:
        """Return a source with at least these databases and tables. A no-op here, as file reads are lazy."""
        return self

    def keeps_apart(self, name: str) -> bool:
        """Return whether a table's files are partitioned by db_id, allowing partition pruning."""
        if self._in_catalog:
            return False
        path = self._place_of(name)
        return any(
            entry.startswith("db_id=")
            for entry in FileSystem(self.spark, path).names(path)
        )

    def with_copies_by_database(
        self, tables: Mapping[str, DataFrame], output_dir: str
    ) -> Source:
        """Write ``tables`` partitioned by db_id and return a source whose ``whole_table`` reads the copies."""

        def write_partitioned_copy(name: str) -> DataFrame:
            tables[name].write.partitionBy("db_id").parquet(f"{output_dir}/{name}")
            return self.spark.read.schema(tables[name].schema).parquet(
                f"{output_dir}/{name}"
            )

        source = copy(self)
        copies = map_concurrently(self.spark, write_partitioned_copy, list(tables))
        source._whole_scans = self._whole_scans | dict(zip(tables, copies, strict=True))
        return source

    def has(self, name: str) -> bool:
        if self._in_catalog:
            return self.spark.catalog.tableExists(self._place_of(name))
        path = self._place_of(name)
        return bool(self.location) and FileSystem(self.spark, path).exists(path)

    def table(self, name: str) -> DataFrame:
        """Return a memoized table scan, so files are listed once and a run sees a consistent snapshot."""
        if name not in self._scans:
            self._scans.setdefault(name, self.scan(name))
        return self._scans[name]

    @property
    def databases(self) -> DataFrame:
        """The registry of accounting databases. Slot 0 is a tenant's current database."""
        return self.table("source_databases")

    @property
    def tasks(self) -> DataFrame:
        """The sync tasks configured for each tenant."""
        return self.table("sync_tasks")

    @property
    def ledger(self) -> DataFrame:
        """The sync ledger from earlier installations, or an empty DataFrame if there is none."""
        if self.has("sync_metadata"):
            return self.table("sync_metadata")
        return empty_table(self.spark, SCHEMAS["sync_metadata"])

    @property
    def code_lists(self) -> DataFrame:
        """The lookup tables, broadcast if small. They grow only with the number of databases."""
        return broadcast_if_small(self.table("code_lists"))

    @property
    def partners(self) -> DataFrame:
        return self.table("partners")

    @property
    def headers(self) -> DataFrame:
        return self.table("doc_headers")

    @property
    def lines(self) -> DataFrame:
        return self.table("doc_lines")

    def lines_since(self, cutoff: datetime | None) -> DataFrame:
        """Return at least the lines of documents changed since ``cutoff``. File sources return all lines."""
        return self.lines

    @property
    def cards(self) -> DataFrame:
        return self.table("stock_cards")

    @property
    def prices(self) -> DataFrame:
        return self.table("card_prices")

    @property
    def lots(self) -> DataFrame:
        return self.table("card_lots")

    @property
    def fetched_rows(self) -> DataFrame:
        """Raw order lines fetched by nightly runs, before conversion or merging."""
        return self.table("fetched_rows")

    @property
    def _in_catalog(self) -> bool:
        return self.location.startswith(CATALOG_PREFIX)

    def _place_of(self, name: str) -> str:
        if self._state and name in STACKED_TABLES:
            name = f"{self._state}_{name}"
        if self._in_catalog:
            return f"{self.location.removeprefix(CATALOG_PREFIX)}.{name}"
        return f"{self.location}/{name}.parquet"


def apply_declared_schema(df: DataFrame, table: str) -> DataFrame:
    """Rename and cast declared columns to match the table's schema, leaving other columns unchanged."""
    declared_types = {
        field.name: field.dataType for field in StructType.fromDDL(SCHEMAS[table])
    }

    def cast_column(name: str) -> Column:
        column = col(quoted(name))
        normalized_name = name.lower()
        return (
            column.cast(declared_types[normalized_name]).alias(normalized_name)
            if normalized_name in declared_types
            else column
        )

    return df.select(*map(cast_column, df.columns))
