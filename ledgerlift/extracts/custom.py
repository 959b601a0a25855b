"""User-defined extracts: one Spark SQL query per file, written as if for a single database.

The query can reference any of the twenty source tables (FA, FApol, AD, SKz, ...) and all of their
columns. Table names are case-insensitive. The following parameters are available:

``:cutoff``, ``:days_back``
    The start and length of the lookback window. The window is extended when a run resumes from the
    previous run.
``:mark``
    The first document date to load when resuming from the watermark; otherwise the minimum date.
``:as_of``
    The run timestamp.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from ledgerlift.extracts.base import HELPER_COLUMNS, ChangeWindow, Extract, Scope
from ledgerlift.functions.dates import timestamp_ntz_literal
from ledgerlift.functions.names import deduplicate_names
from ledgerlift.operators.conform import conform
from ledgerlift.operators.filters import in_databases
from ledgerlift.operators.joins import union_all
from ledgerlift.schemas import DATABASE_TABLES, DatabaseTable
from ledgerlift.settings import DAYS_BACK
from ledgerlift.sources.registry import Database
from ledgerlift.sources.tables import Source

# Map the lookback expressions used in SQL Server queries to their named parameters.
_PLACEHOLDERS = {
    r"GETDATE\(\)\s*-\s*<DAYS_BACK>": ":cutoff",
    r"GETDATE\(\)": ":as_of",
    r"<DAYS_BACK>": ":days_back",
}
_FINAL_SEMICOLON = re.compile(r";(?:\s*--[^\n]*$)*\s*\Z", re.MULTILINE)

# The output schema doesn't depend on the database, so any scope can be used to resolve it.
_PLACEHOLDER_SCOPE = Scope(
    Database(0, "", 0, "", "", 1), ChangeWindow(days_back=DAYS_BACK)
)


@dataclass(frozen=True)
class SqlExtract(Extract):
    """A SQL query run separately for each database, so aggregations and limits apply per database."""

    table: str
    statement: str

    @classmethod
    def from_file(cls, path: str | Path) -> SqlExtract:
        """Load a SQL file, using its stem as the target table name."""
        statement = _FINAL_SEMICOLON.sub("", Path(path).read_text(encoding="utf-8-sig"))
        for placeholder, parameter in _PLACEHOLDERS.items():
            statement = re.sub(placeholder, parameter, statement, flags=re.IGNORECASE)
        return cls(Path(path).stem, statement)

    @property
    def source_tables(self) -> Sequence[str]:
        return [table.name for table in self._tables]

    def open(
        self,
        source: Source,
        databases: Sequence[Database],
        make_temp_path: Callable[[], str] | None = None,
    ) -> Source:
        """Stage the query's inputs partitioned by database, unless the source already separates them.

        Each database has its own query plan, which would otherwise scan the rows of all databases.
        """
        scoped_source = super().open(source, databases)
        db_ids = {db.db_id for db in databases}
        if make_temp_path is None or len(db_ids) < 2:
            return scoped_source
        unpartitioned_tables = {
            t.stacked_in
            for t in self._tables
            if not scoped_source.keeps_apart(t.stacked_in)
        }
        dfs_to_stage = {
            name: self._needed_part(scoped_source, name).where(in_databases(db_ids))
            for name in unpartitioned_tables
        }
        return scoped_source.with_copies_by_database(dfs_to_stage, make_temp_path())

    def columns(self, source: Source) -> list[str]:
        return (
            self.rows(source, [_PLACEHOLDER_SCOPE])
            .drop("tenant", *HELPER_COLUMNS)
            .columns
        )

    def rows(self, source: Source, scopes: Sequence[Scope]) -> DataFrame:
        if not scopes:
            return self.rows(source, [_PLACEHOLDER_SCOPE]).limit(0)
        with _temp_table_views(source, self._tables) as views:
            scope_dfs = [self._evaluate(source.spark, scope, views) for scope in scopes]
        return conform(union_all(scope_dfs), keep=HELPER_COLUMNS)

    @property
    def _tables(self) -> list[DatabaseTable]:
        tokens = set(re.findall(r"\w+", self.statement.lower()))
        return [table for table in DATABASE_TABLES if table.name.lower() in tokens]

    def _needed_part(self, source: Source, combined_table: str) -> DataFrame:
        tables = [table for table in self._tables if table.stacked_in == combined_table]
        df = source.whole_table(combined_table)
        if discriminators := [table.tag for table in tables if table.tag]:
            df = df.where(
                col(discriminators[0][0]).isin([value for _, value in discriminators])
            )
        return df

    def _evaluate(
        self, spark: SparkSession, scope: Scope, views: Mapping[str, str]
    ) -> DataFrame:
        """Run the query for one scope, binding tables as CTEs so Spark handles name resolution."""
        database, window = scope.database, scope.window
        ctes = ", ".join(
            f"{name} AS (SELECT * EXCEPT (db_id) FROM {view} WHERE db_id = {database.db_id:d})"
            for name, view in views.items()
        )
        result_df = spark.sql(
            f"{'WITH ' + ctes if views else ''} SELECT * FROM (\n{self.statement}\n)",
            args={
                "cutoff": timestamp_ntz_literal(window.changed_from or datetime.min),
                "days_back": window.days_covered,
                "mark": expr(f"DATE '{window.dated_from or date.min}'"),
                "as_of": timestamp_ntz_literal(window.as_of),
            },
        )
        output_columns = deduplicate_names(
            ["tenant", *HELPER_COLUMNS, *result_df.columns]
        )[1 + len(HELPER_COLUMNS) :]
        helper_exprs = map(lit, (database.db_id, scope.step_no, 0, False))
        scoped_df = result_df.toDF(*output_columns).select(
            lit(database.tenant), "*", *helper_exprs
        )
        return scoped_df.toDF("tenant", *output_columns, *HELPER_COLUMNS)


@contextmanager
def _temp_table_views(
    source: Source, tables: Sequence[DatabaseTable]
) -> Iterator[dict[str, str]]:
    """Create a temp view per table across all databases. Views are only needed for query analysis."""
    views = {table.name: f"{table.name}_{uuid.uuid4().hex}" for table in tables}
    try:
        for table in tables:
            df = source.whole_table(table.stacked_in, table)
            if table.tag:
                column, value = table.tag
                df = df.where(col(column) == value).drop(column)
            df.createTempView(views[table.name])
        yield views
    finally:
        for view in views.values():
            source.spark.catalog.dropTempView(view)
