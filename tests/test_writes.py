"""Tests for replace, append and upsert writes, verified against the stored tables."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from ledgerlift.filesystem import FileSystem
from ledgerlift.plans.operations import compact, build_table_inventory
from ledgerlift.sinks import matches
from ledgerlift.sinks.views import namespace_name
from ledgerlift.sinks.warehouse import Warehouse
from ledgerlift.sinks.writes import (
    Append,
    Load,
    Replace,
    SchemaMismatch,
    Upsert,
    publish,
)
from tests.comparison import assert_same_rows

KEYED_SCHEMA = "tenant string, k string, v int"
UPSERT_ON_K = Upsert(("k",))


@pytest.fixture
def load(table, warehouse):
    """Provide a function that publishes (k, v) rows to table T for tenant 'a'."""

    def publish_rows(write, *rows):
        df = table(KEYED_SCHEMA, *(("a", *row) for row in rows))
        return publish(warehouse, Load("T", df, ["a"]), write)

    return publish_rows


def read_target_table(warehouse):
    return warehouse.read("T").drop("tenant")


def is_staging_removed(warehouse):
    return not any(Path(warehouse.root).glob("_staging*"))


def test_upsert_updates_all_matches_and_never_matches_null_keys(load, warehouse):
    load(Append(), ("a", 1), ("b", 2), ("b", 3), (None, 4))
    [change] = load(UPSERT_ON_K, ("b", None), ("c", 5), ("c", 5), (None, 6))
    expected = [("a", 1), ("b", None), ("b", None), ("c", 5), (None, 4), (None, 6)]
    assert_same_rows(read_target_table(warehouse), expected)
    assert change.matched_keys == 1
    assert is_staging_removed(warehouse)


@pytest.mark.parametrize(
    ("write", "left"), [(Replace(), 0), (Append(), 1), (UPSERT_ON_K, 1)]
)
def test_empty_load_creates_target_and_only_replace_truncates_it(
    load, warehouse, write, left
):
    load(write)
    assert read_target_table(warehouse).columns == ["k", "v"]
    load(write, ("a", 1))
    load(write)
    assert read_target_table(warehouse).count() == left


def test_replace_overwrites_schema(load, table, warehouse):
    load(Replace(), ("a", 1))
    publish(
        warehouse,
        Load("T", table("tenant string, other double", ("a", 0.5))),
        Replace(),
    )
    assert read_target_table(warehouse).dtypes == [("other", "double")]
    assert_same_rows(read_target_table(warehouse), [(0.5,)])


def test_append_and_upsert_resolve_by_name_and_preserve_target_only_columns(
    table, warehouse
):
    publish(
        warehouse,
        Load("T", table(f"{KEYED_SCHEMA}, own string", ("a", "x", 1, "kept"))),
        Replace(),
    )
    subset_schema = "v int, k string, tenant string"
    publish(
        warehouse,
        Load("T", table(subset_schema, (2, "x", "a"), (3, "y", "a"))),
        UPSERT_ON_K,
    )
    publish(warehouse, Load("T", table(subset_schema, (4, "x", "a"))), Append())
    assert_same_rows(
        read_target_table(warehouse), [("x", 2, "kept"), ("y", 3, None), ("x", 4, None)]
    )
    assert {
        len(pq.read_schema(file)) for file in Path(warehouse.root).rglob("*.parquet")
    } == {4}


@pytest.mark.parametrize("write", [Append(), UPSERT_ON_K])
@pytest.mark.parametrize("extra", ["unknown int", "v bigint"])
def test_rejects_unknown_column_or_type_mismatch(load, table, warehouse, write, extra):
    load(Replace(), ("a", 1))
    with pytest.raises(SchemaMismatch):
        publish(
            warehouse,
            Load("T", table(f"tenant string, k string, {extra}", ("a", "a", 2))),
            write,
        )
    assert_same_rows(read_target_table(warehouse), [("a", 1)])
    assert is_staging_removed(warehouse)


def test_rejects_missing_key_column_before_creating_target(load, warehouse):
    with pytest.raises(SchemaMismatch, match="'K'"):
        load(Upsert(("K",)), ("a", 1))
    assert warehouse.tenants() == []


def test_upsert_supports_key_only_table(table, warehouse):
    for keys in ("ab", "bc"):
        publish(
            warehouse,
            Load("T", table("tenant string, k string", *(("a", k) for k in keys))),
            UPSERT_ON_K,
        )
    assert_same_rows(read_target_table(warehouse), [("a",), ("b",), ("c",)])


def test_versioned_upsert_ignores_older_rows(load, warehouse):
    versioned_upsert = Upsert(("k",), order=("v",), version="v")
    load(versioned_upsert, ("a", 5), ("a", 4), ("b", 5))
    load(versioned_upsert, ("a", 3), ("b", 6))
    assert_same_rows(read_target_table(warehouse), [("a", 5), ("b", 6)])


def test_deduplication_tie_break_is_independent_of_input_order(load, warehouse):
    rows = [("a", value) for value in range(20)]
    load(UPSERT_ON_K, *rows)
    first_result = read_target_table(warehouse).collect()
    load(UPSERT_ON_K, *reversed(rows))
    assert read_target_table(warehouse).collect() == first_result


@pytest.mark.parametrize("write", [Replace(), Append(), UPSERT_ON_K])
def test_staging_failure_leaves_target_unchanged(spark, load, warehouse, write):
    load(Replace(), ("a", 1))
    failing_df = spark.range(9).selectExpr(
        "'a' AS tenant", "'a' AS k", "int(raise_error('lost')) AS v"
    )
    with pytest.raises(PySparkException, match="lost"):
        publish(warehouse, Load("T", failing_df), write)
    assert_same_rows(read_target_table(warehouse), [("a", 1)])
    assert is_staging_removed(warehouse)


def test_publish_failure_leaves_previous_version_readable(load, warehouse, monkeypatch):
    def failing_write_text(*args):
        raise OSError("disk full")

    load(Replace(), ("a", 1))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(FileSystem, "write_text", failing_write_text)
        load(UPSERT_ON_K, ("a", 2))
    assert_same_rows(read_target_table(warehouse), [("a", 1)])
    load(UPSERT_ON_K, ("a", 2))
    assert_same_rows(read_target_table(warehouse), [("a", 2)])


def test_stale_commit_does_not_overwrite_concurrent_write(load, table, warehouse):
    with warehouse.staging() as staging:
        stale_write = Append().prepare(
            Load("T", table(KEYED_SCHEMA, ("a", "slow", 1))), warehouse, staging
        )
        load(Append(), ("fast", 2))
        with pytest.raises(FileExistsError):
            warehouse.commit(stale_write.changes[0], staging)
    assert_same_rows(read_target_table(warehouse), [("fast", 2)])


def test_reads_have_snapshot_isolation(load, warehouse):
    load(Replace(), ("old", 1))
    snapshot_df = read_target_table(warehouse)
    load(Replace(), ("new", 2))
    assert_same_rows(snapshot_df, [("old", 1)])


def test_upsert_rewrites_only_files_with_matching_keys(table, warehouse, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    schema = "tenant string, k string, Datum timestamp_ntz"
    monthly_rows = [
        ("a", str(month), datetime(2024, month, 1)) for month in range(1, 13)
    ]
    publish(warehouse, Load("T", table(schema, *monthly_rows)), Replace())
    files_before = set(warehouse.read("T").inputFiles())

    updated_row = ("a", "12", datetime(2025, 1, 1))
    publish(warehouse, Load("T", table(schema, updated_row)), UPSERT_ON_K)
    [rewritten_file] = files_before - set(warehouse.read("T").inputFiles())
    assert len(files_before) > 3
    data_file, version_file = warehouse.superseded_files("a", "T")
    assert f"file://{data_file}" == rewritten_file and version_file.endswith("01.json")
    assert_same_rows(warehouse.read("T"), [*monthly_rows[:-1], updated_row])


@pytest.mark.parametrize("compared_at_once", [2**30, 0])
def test_upsert_rewrites_only_files_with_changed_rows(
    load, warehouse, monkeypatch, compared_at_once
):
    monkeypatch.setattr(matches, "MAX_BYTES_COMPARED_AT_ONCE", compared_at_once)
    file_rows = [[("a", 1), ("b", None)], [("c", 3), ("d", 4)], [("d", 5)], [("z", 9)]]
    for rows in file_rows:
        load(Append(), *rows)
    target_before = warehouse.target("a", "T")
    [noop_change] = load(UPSERT_ON_K, ("a", 1), ("b", None), ("c", 3))
    assert (
        noop_change.matched_keys,
        noop_change.changed_keys,
        warehouse.target("a", "T"),
    ) == (3, 0, target_before)

    [change] = load(UPSERT_ON_K, ("a", 1), ("c", 3), ("d", 5), ("e", 6))
    assert (change.matched_keys, change.changed_keys) == (3, 1)
    assert set(target_before.paths) - set(warehouse.target("a", "T").paths) == {
        target_before.paths[1]
    }
    assert_same_rows(
        read_target_table(warehouse),
        [*file_rows[0], ("c", 3), ("d", 5), ("d", 5), ("e", 6), ("z", 9)],
    )


def test_upserted_files_are_sorted_by_key(load, warehouse):
    load(UPSERT_ON_K, *((key, 0) for key in "qwertyuiop"))
    [file] = Path(warehouse.root).rglob("*.parquet")
    assert pq.ParquetFile(file).read()["k"].to_pylist() == sorted("qwertyuiop")


def test_publish_refreshes_catalog_views(spark, table, warehouse):
    tenants = ["a", "A", "../ž *"]
    Warehouse(spark, warehouse.root).expose("named")
    for write, keys in ((UPSERT_ON_K, "xy"), (UPSERT_ON_K, "x"), (Replace(), "")):
        df = table(
            KEYED_SCHEMA,
            *((tenant, key, len(keys)) for tenant in tenants for key in keys),
        )
        publish(warehouse, Load("T", df, tenants), write)
        for tenant in tenants:
            view_df = spark.table(f"{namespace_name('named', tenant)}.T")
            assert view_df.dtypes == df.dtypes
            assert_same_rows(
                view_df, map(tuple, warehouse.read("T", [tenant]).collect())
            )


def test_compaction_merges_files_and_preserves_rows(load, warehouse):
    for value in range(3):
        load(Append(), ("a", value))
    assert compact(warehouse, "T", max_loads=3) == []
    assert compact(warehouse, "T", max_loads=2) == ["a"]
    assert len(warehouse.read("T").inputFiles()) == 1
    assert_same_rows(read_target_table(warehouse), [("a", value) for value in range(3)])


def test_tenants_are_isolated_regardless_of_name(table, warehouse):
    tenants = ["", "..", "A", "_staging", "a", "a/b", "ž *%2F"]
    for value in (1, 2):
        publish(
            warehouse,
            Load(
                "T", table(KEYED_SCHEMA, *((tenant, "k", value) for tenant in tenants))
            ),
            UPSERT_ON_K,
        )
    assert sorted(warehouse.tenants("T")) == tenants
    assert len(list(Path(warehouse.root).glob("tenant=*/T"))) == len(tenants)
    for tenant in tenants:
        assert_same_rows(warehouse.read("T", [tenant]), [(tenant, "k", 2)])


def test_null_tenant_raises_instead_of_dropping_row(spark, warehouse):
    null_tenant_df = spark.range(1).withColumn("tenant", lit(None).cast("string"))
    with pytest.raises(PySparkException, match="needs a tenant"):
        publish(warehouse, Load("T", null_tenant_df), Append())


def test_reading_nonexistent_table_raises(warehouse):
    with pytest.raises(LookupError):
        warehouse.read("T")


_KEYS = st.lists(st.sampled_from(["a", "A", "a ", None]), max_size=5)


@settings(max_examples=10, deadline=None, derandomize=True)
@given(existing=_KEYS, batches=st.lists(_KEYS, min_size=1, max_size=3))
def test_multi_batch_upsert_matches_sequential_upserts(spark, table, existing, batches):
    expected, input_rows = [(key, -1) for key in existing], []
    for batch_id, keys in enumerate(batches):
        batch_rows = [(key, 10 * batch_id + index) for index, key in enumerate(keys)]
        input_rows += [("a", *row, batch_id) for row in batch_rows]
        latest_by_key, target_keys = dict(batch_rows), {key for key, _ in expected} - {
            None
        }
        expected = [
            (key, latest_by_key.get(key, value) if key in target_keys else value)
            for key, value in expected
        ]
        expected += [row for row in latest_by_key.items() if row[0] not in target_keys]

    warehouse = Warehouse(spark)
    publish(
        warehouse,
        Load("T", table(KEYED_SCHEMA, *(("a", key, -1) for key in existing)), ["a"]),
        Append(),
    )
    multi_batch_load = Load(
        "T", table(f"{KEYED_SCHEMA}, batch int", *input_rows), helpers=["batch"]
    )
    publish(warehouse, multi_batch_load, Upsert(("k",), order=("v",), batch="batch"))
    assert_same_rows(read_target_table(warehouse), expected)
