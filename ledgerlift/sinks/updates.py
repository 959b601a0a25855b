"""Update stored rows with values derived from the rows themselves."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame

from ledgerlift.functions.names import quoted
from ledgerlift.sinks.marks import (
    POSITION_COLUMNS,
    ALL_COLUMNS_WITH_POSITION,
    RowMarks,
    mark_rows,
    drop_position_columns,
)
from ledgerlift.sinks.matches import OUTDATED
from ledgerlift.sinks.staging import FileLayout
from ledgerlift.sinks.warehouse import TableChange, Target, Warehouse, group_by_schema


def update_rows(
    warehouse: Warehouse,
    targets: Sequence[Target],
    transform: Callable[[DataFrame], DataFrame],
    layout: FileLayout = FileLayout(),
    columns: Collection[str] | None = None,
) -> dict[str, int]:
    """Rewrite only the files that contain changed rows and return the updated row count per tenant.

    ``transform`` receives rows with their tenant and an ``old`` struct of their current values. It must
    add a ``new`` struct of the same type without adding or dropping rows. Pass the ``columns`` it reads
    and writes to prune the rest from the change detection scan. Unchanged rows are copied as is.
    """
    updated_counts, changes = {}, []
    with warehouse.staging() as staging:
        for schema, group in group_by_schema(targets).items():
            column_list = ", ".join(
                quoted(name)
                for name in schema.names
                if columns is None or name in columns
            )
            comparison_df = transform(
                warehouse.scan(
                    group,
                    ["tenant", f"struct({column_list}) AS old", *POSITION_COLUMNS],
                )
            )
            marks = RowMarks(
                mark_rows(comparison_df.where("NOT new <=> old"), OUTDATED), staging
            )
            changed = marks.hits(OUTDATED)
            touched_df = warehouse.scan(
                (t.only(changed[t.tenant].files) for t in group),
                ALL_COLUMNS_WITH_POSITION,
            )
            outdated_df = drop_position_columns(marks.keep(touched_df, OUTDATED))
            updated_df = transform(
                outdated_df.selectExpr("tenant", "struct(*) AS old")
            ).select("new.*")
            staged = staging.write(
                updated_df, schema, layout, copied=[marks.remove(touched_df, OUTDATED)]
            )
            for target in group:
                retained_paths = warehouse.paths_without(
                    target, changed[target.tenant].files
                )
                changes.append(
                    TableChange(
                        target, schema, retained_paths, staged.folders_of(target.tenant)
                    )
                )
                updated_counts[target.tenant] = changed[target.tenant].count
        for change in changes:
            warehouse.commit(change, staging)
    return updated_counts
