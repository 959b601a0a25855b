"""Find the target files that a load actually changes. Only file names and counts reach the driver."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    explode,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from ledgerlift.functions.names import quoted
from ledgerlift.operators.joins import estimated_bytes
from ledgerlift.operators.merge import MergeRule
from ledgerlift.sinks.marks import ROW_INDEX, ALL_COLUMNS_WITH_POSITION, MatchStats
from ledgerlift.sinks.staging import StagedFiles
from ledgerlift.sinks.warehouse import FILE, FILE_EXPR, Target, Warehouse

# Up to this size, shuffling full rows is cheaper than running extra jobs to mark their positions.
MAX_BYTES_COMPARED_AT_ONCE = 4 * 1024 * 1024

# Upsert marks: staged rows with an existing key, those that update a target row, and the target rows they update.
MATCHED = "known"
CHANGED = "changing"
OUTDATED = "outdated"
# Marks target rows that the upsert deletes.
DELETED = "gone"


def exceeds_shuffle_limit(*scans: DataFrame) -> bool:
    """Return whether the scans' combined estimated size is too large to shuffle full rows."""
    return sum(map(estimated_bytes, scans)) > MAX_BYTES_COMPARED_AT_ONCE


def collect_match_stats(rows: DataFrame) -> defaultdict[str, MatchStats]:
    """Collect the row count and files per tenant. ``rows`` must include the FILE column."""
    stats = defaultdict(MatchStats)
    for tenant, file, count in rows.groupBy("tenant", FILE).count().collect():
        stats[tenant].add(file, count)
    return stats


def find_matches(
    warehouse: Warehouse,
    targets: Sequence[Target],
    staged: StagedFiles,
    rule: MergeRule,
) -> tuple[defaultdict[str, MatchStats], defaultdict[str, MatchStats]]:
    """Return per-tenant stats for staged keys found in the target, and for the subset with changed values."""
    matched = defaultdict(MatchStats)
    changed = defaultdict(MatchStats)
    targets_to_scan = [
        target for target in targets if target.paths and target.tenant in staged.folders
    ]
    if not targets_to_scan:
        return matched, changed
    incoming_df = staged.ready_for(target.tenant for target in targets_to_scan)
    target_df = warehouse.scan(targets_to_scan, ["*", FILE_EXPR])

    # A key duplicated in the target is counted once, and counts as changed if any of its rows changes.
    file_match = struct(
        rule.changes_row(incoming_df).alias("is_changed"), col(FILE).alias("file")
    )
    grouped_by_key = rule.paired(target_df, incoming_df).groupBy(*map(quoted, rule.key))
    matches_df = grouped_by_key.agg(
        sort_array(collect_set(file_match), asc=False).alias("__places")
    )
    file_counts_df = (
        matches_df.select("tenant", posexplode("__places"))
        .groupBy("tenant", "col.file", "col.is_changed")
        .agg(count_if(col("pos") == 0))
    )
    for tenant, file, is_changed, count in file_counts_df.collect():
        matched[tenant].add(file, count)
        if is_changed:
            changed[tenant].add(file, count)
    return matched, changed


def match_positions(
    warehouse: Warehouse,
    targets: Sequence[Target],
    staged: StagedFiles,
    rule: MergeRule,
) -> DataFrame:
    """Return MATCHED, CHANGED and OUTDATED marks. Only keys, versions, positions and digests are shuffled."""
    tenants = [target.tenant for target in targets]
    column_names = dict.fromkeys(
        filter(None, (*rule.key, rule.version, FILE, ROW_INDEX))
    )
    columns = [*map(quoted, column_names), *rule.digests(staged.ready_for(tenants))]
    target_df = warehouse.scan(targets, ALL_COLUMNS_WITH_POSITION).select(columns)
    incoming_df = staged.ready_for(tenants, ALL_COLUMNS_WITH_POSITION).select(columns)

    is_changed = replace(
        rule, insert_only=(*rule.insert_only, FILE, ROW_INDEX)
    ).changes_row(incoming_df)
    kinds = when(is_changed, lit([MATCHED, CHANGED, OUTDATED])).otherwise(
        lit([MATCHED])
    )
    position_exprs = (
        f"IF(kind = '{OUTDATED}', {name}, __new.{name}) AS {name}"
        for name in (FILE, ROW_INDEX)
    )
    joined_df = rule.paired(target_df, incoming_df).select(
        "tenant", explode(kinds).alias("kind"), FILE, ROW_INDEX, "__new"
    )
    return joined_df.selectExpr("tenant", "kind", *position_exprs)
