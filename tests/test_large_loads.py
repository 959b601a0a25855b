"""Large loads produce the same rows as small loads and avoid unnecessary shuffles."""

from datetime import datetime
from functools import partial
from random import Random

import pytest

from ledgerlift.extracts import documents
from ledgerlift.extracts.base import Scope
from ledgerlift.operators import id_sets
from ledgerlift.plans.backfill import backfill_all_tenants, backfill_extracts
from ledgerlift.plans.relabel import relabel_targets
from ledgerlift.plans.sync import sync_invoice_lines
from ledgerlift.sinks import matches, writes
from ledgerlift.sinks.staging import StagingArea
from ledgerlift.sinks.warehouse import Warehouse
from ledgerlift.sinks.writes import Append, Load, Upsert, publish
from ledgerlift.sources.registry import read_databases
from ledgerlift.sources.tables import Source
from ledgerlift.streaming.documents import sync_documents
from tests.comparison import assert_same_rows, rows_of
from tests.sources import database, make_header, make_line, write_source
from tests.test_streaming import StreamHarness

ROWS, WIDTH = 400, 4000
TEXT_BYTES = ROWS * WIDTH
NOON = datetime(2025, 7, 1, 12)


def generate_incompressible_text(seed):
    """Return deterministic random text that shuffle compression cannot shrink."""
    return Random(seed).randbytes(WIDTH // 2).hex()


@pytest.fixture(autouse=True)
def everything_is_large(configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(matches, "MAX_BYTES_COMPARED_AT_ONCE", 0)
    monkeypatch.setattr(writes, "MAX_BYTES_RANKED_AT_ONCE", 0)
    monkeypatch.setattr(documents, "MAX_LINE_BYTES_JOINED_AT_ONCE", 0)


@pytest.fixture
def shuffles_of(spark):
    """Return a function that measures an action's shuffle write size as a multiple of TEXT_BYTES."""
    context = spark._jsc.sc()

    def get_shuffle_write_bytes():
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    def measure(action):
        bytes_before = get_shuffle_write_bytes()
        action()
        return (get_shuffle_write_bytes() - bytes_before) / TEXT_BYTES

    return measure


@pytest.fixture
def wide(table):
    rows = (("a", key, 0, generate_incompressible_text(key)) for key in range(ROWS))
    return table("tenant string, k int, v int, text string", *rows)


@pytest.mark.parametrize("blocks", [1, id_sets.MAX_BROADCAST_BLOCKS + 1])
def test_id_set_membership_is_exact_with_and_without_broadcast(table, blocks):
    members = [("a", value) for value in (-(2**63), -1, 0, 63, 64, 4096, 2**63 - 1)]
    non_members = [
        ("a", -64),
        ("a", 1),
        ("a", 4095),
        ("a", 2**32),
        ("a", None),
        ("b", 0),
        (None, 0),
    ]
    packed_df = id_sets.pack_ids(
        table("g string, n bigint", *members, *members, ("a", None)), ["g"], "n"
    )
    id_set = id_sets.IdSet(packed_df, ["g"], blocks)
    df = table("g string, n bigint", *members, *non_members)
    assert_same_rows(id_set.keep(df, "n"), members)
    assert_same_rows(id_set.remove(df, "n"), non_members)


def test_upsert_with_change_feed_does_not_shuffle_unchanged_rows_after_staging(
    wide, warehouse, shuffles_of
):
    publish(warehouse, Load("T", wide.where("k > 0")), Append())
    load = Load("T", wide.selectExpr("tenant", "k", "int(k = 7) AS v", "text"))
    assert (
        shuffles_of(
            lambda: publish(
                warehouse, load, Upsert(("k",), unique=True, feed_time=NOON)
            )
        )
        < 1.3
    )
    assert_same_rows(warehouse.read("T"), rows_of(load.rows))
    change_feed_df = warehouse.read("T_changes").select(
        "k", "change_kind", "changed_columns"
    )
    assert_same_rows(change_feed_df, [(0, "inserted", None), (7, "updated", "v")])


def test_hash_change_detection_matches_full_row_comparison(spark, table, monkeypatch):
    schema = "tenant string, k int, version int, x string, y string, n double, list array<int>"
    base = ("x", None, 0.0, [1, None])
    existing_rows = [("a", key, 1, *base, "own") for key in (1, 2, 3, 4, 5, 6, 6, None)]
    existing_rows += [("a", 6, 1, "other", *base[1:], "own"), ("b", 2, 1, *base, "own")]
    incoming_rows = [
        ("a", 1, 1, "x", None, -0.0, [1, None]),
        ("a", 2, 1, None, "x", 0.0, [1, None]),
        ("a", 3, 1, "x", "", 0.0, [1, None]),
        ("a", 4, 1, "x", None, 0.0, [None, 1]),
        ("a", 5, 0, "older", *base[1:]),
        *(
            (tenant, key, 1, *base)
            for tenant, key in (("a", 6), ("a", 7), ("a", None), ("b", 2), ("c", 2))
        ),
    ]
    results = []
    for max_bytes in (2**30, 0):
        monkeypatch.setattr(matches, "MAX_BYTES_COMPARED_AT_ONCE", max_bytes)
        warehouse = Warehouse(spark)
        upsert = Upsert(("k",), unique=True, version="version", feed_time=NOON)
        publish(
            warehouse,
            Load("T", table(f"{schema}, own string", *existing_rows)),
            Append(),
        )
        changes = publish(warehouse, Load("T", table(schema, *incoming_rows)), upsert)
        assert [(change.matched_keys, change.changed_keys) for change in changes] == [
            (6, 4),
            (1, 0),
            (0, 0),
        ]
        target_df = warehouse.read("T").selectExpr("* EXCEPT (n)", "abs(n)")
        results.append(
            sorted(
                map(repr, target_df.collect() + warehouse.read("T_changes").collect())
            )
        )
    assert results[0] == results[1]


def test_delete_does_not_shuffle_retained_rows(wide, warehouse, shuffles_of):
    publish(warehouse, Load("T", wide), Append())
    load = Load("T", wide.where("k = 1").selectExpr("tenant", "k", "1 AS v", "text"))
    upsert = Upsert(("k",), unique=True, surviving=wide.where("k % 10 > 0"))
    changes = []
    assert shuffles_of(lambda: changes.extend(publish(warehouse, load, upsert))) < 0.3
    assert [(change.changed_keys, change.deleted_rows) for change in changes] == [
        (1, ROWS // 10)
    ]
    expected = [(key, int(key == 1)) for key in range(ROWS) if key % 10]
    assert_same_rows(warehouse.read("T").select("k", "v"), expected)


def test_batched_upsert_shuffles_once_and_replay_publishes_nothing(
    wide, warehouse, shuffles_of
):
    df = wide.selectExpr(
        "tenant",
        "nullif(k % 100, 0) AS k",
        "k AS v",
        "text",
        "k DIV 100 * 5 - 1 AS batch",
    )
    backlog = Load("T", df, helpers=["batch"])
    upsert = Upsert(("k",), unique=True, batch="batch")
    assert shuffles_of(lambda: publish(warehouse, backlog, upsert)) < 1.3
    expected = [(key, 300 + key) for key in range(1, 100)] + [
        (None, value) for value in range(0, ROWS, 100)
    ]
    assert_same_rows(warehouse.read("T").select("k", "v"), expected)

    target_before = warehouse.target("a", "T")
    replay = Load("T", df.dropna(), helpers=["batch"])
    assert shuffles_of(lambda: publish(warehouse, replay, upsert)) < 1.3
    assert warehouse.target("a", "T") == target_before


def test_sync_does_not_shuffle_lines_of_unchanged_documents(
    spark, warehouse, tmp_path, shuffles_of
):
    old_header = make_header(1, "FA", 2, datsave=datetime(2020, 1, 1))
    source_dir = write_source(
        tmp_path / "source",
        source_databases=[database(1, "a")],
        doc_headers=[make_header(1, "FA", 1), old_header, make_header(1, "FA", 3)],
        doc_lines=[
            make_line(1, "FA", n, 2 if n else 1, stext=generate_incompressible_text(n))
            for n in range(ROWS)
        ],
    )
    assert (
        shuffles_of(
            lambda: sync_invoice_lines(spark, source_dir, warehouse_dir=warehouse.root)
        )
        < 0.3
    )
    assert_same_rows(
        warehouse.read("FA").select("ID", "SText"),
        [("FA-0", generate_incompressible_text(0)), ("FA-", None)],
    )


@pytest.fixture
def two_years(tmp_path):
    """Write a source with lines split evenly across two databases and ten overlapping line IDs."""
    ids = [(1, n) if n < ROWS // 2 else (2, n - 10) for n in range(ROWS)]
    return write_source(
        tmp_path / "source",
        source_databases=[database(1, "a") | dict(slot=1), database(2, "a")],
        sync_tasks=[dict(tenant="a", task_no=1, sql_file="PH.sql")],
        doc_headers=[make_header(db_id, "PH", 1) for db_id in (1, 2)],
        doc_lines=[
            make_line(db_id, "PH", line_id, 1, stext=generate_incompressible_text(n))
            for n, (db_id, line_id) in enumerate(ids)
        ],
    )


def test_backfill_shuffles_lines_only_for_join_and_clustering(
    spark, two_years, warehouse, shuffles_of
):
    backfill = partial(
        backfill_extracts, spark, two_years, ["PH.sql"], warehouse_dir=warehouse.root
    )
    assert shuffles_of(backfill) < 2.3
    expected = [
        (f"PH-{n}", generate_incompressible_text(n if n < ROWS // 2 - 10 else n + 10))
        for n in range(ROWS - 10)
    ]
    assert_same_rows(warehouse.read("PH").select("ID", "SText"), expected)


def test_backfill_joins_and_clusters_lines_in_one_shuffle(
    spark, two_years, shuffles_of
):
    assert shuffles_of(partial(backfill_extracts, spark, two_years, ["PH.sql"])) < 1.3


def test_output_files_scale_with_line_count_and_cluster_by_month(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("ledgerlift.operators.routes.ROWS_PER_TASK", 30)
    source_dir = write_source(
        tmp_path / "source",
        source_databases=[database(1, "a")],
        doc_headers=[
            make_header(1, "PH", n * 1000, datum=datetime(2025, n % 6 + 1, 9))
            for n in range(30)
        ],
        doc_lines=[make_line(1, "PH", n, n // 2 * 1000) for n in range(60)],
    )
    target_df = backfill_extracts(spark, source_dir, ["PH.sql"])
    rows_per_file = [
        spark.read.parquet(file).collect() for file in target_df.inputFiles()
    ]
    months_per_file = sorted(
        sorted(row.Datum.month for row in rows) for rows in rows_per_file
    )
    assert months_per_file == [[month] * 10 + [month + 1] * 10 for month in (1, 3, 5)]


@pytest.mark.parametrize("exceeded", [None, "MAX_CELL_ROWS", "MAX_DIRECTORY_BYTES"])
def test_rows_to_load_matches_plain_join_for_edge_case_documents(
    spark, warehouse, tmp_path, monkeypatch, exceeded
):
    if exceeded:
        monkeypatch.setattr(f"ledgerlift.operators.routes.{exceeded}", 1)
    header_dates = [
        (-1, NOON),
        (1, None),
        (2, NOON),
        (2, NOON),
        (2, datetime(2024, 1, 1)),
        (3, NOON),
        (None, NOON),
    ]
    header_ids = (-1, 1, 2, 2, 4, 2**62, None)
    source_dir = write_source(
        tmp_path / "source",
        source_databases=[database(1, "a"), database(2, "b")],
        doc_headers=[
            *(
                make_header(1, "FA", 0, datum=day) | dict(id=n)
                for n, day in header_dates
            ),
            make_header(2, "FA", 2**62),
        ],
        doc_lines=[
            make_line(db_id, "FA", n, header_id)
            for db_id in (1, 2)
            for n, header_id in enumerate(header_ids)
        ],
    )
    source = Source(spark, source_dir)
    extract = documents.INVOICE_LINES
    scopes = [
        Scope(db, step_no=step_no)
        for db in read_databases(source)
        for step_no in (1, 2)
    ]
    with warehouse.staging() as staging:
        df, is_clustered = extract.rows_to_load(source, scopes, staging.store)
        assert is_clustered == (exceeded is None)
        assert_same_rows(df, rows_of(extract.rows(source, scopes)))


def test_micro_batch_does_not_shuffle_unmatched_lines_in_header_id_range(
    warehouse, tmp_path, shuffles_of
):
    lines = [
        make_line(1, "PH", n, n, stext=generate_incompressible_text(n))
        for n in range(ROWS)
    ]
    source_dir = write_source(
        tmp_path / "source", source_databases=[database(1, "a")], doc_lines=lines
    )
    stream = StreamHarness(
        warehouse,
        tmp_path,
        "doc_headers",
        partial(sync_documents, source_dir=source_dir),
    )
    boundary_ids = (0, ROWS - 1)
    assert (
        shuffles_of(
            lambda: stream.deliver([make_header(1, "PH", n) for n in boundary_ids])
        )
        < 0.3
    )
    assert_same_rows(
        warehouse.read("PH").select("ID", "SText"),
        [(f"PH-{n}", generate_incompressible_text(n)) for n in boundary_ids],
    )


def test_backfill_counts_superseded_rows_without_extra_shuffle(
    spark, two_years, shuffles_of
):
    reports = []
    assert (
        shuffles_of(lambda: reports.append(backfill_all_tenants(spark, two_years)))
        < 2.3
    )
    expected = [(db_id, "loaded", ROWS // 2) for db_id in (1, 2)]
    assert_same_rows(reports[0].select("db_id", "status", "rows_extracted"), expected)


def test_backfill_rewrites_only_databases_with_superseded_rows(
    spark, two_years, warehouse, monkeypatch
):
    original_write, row_counts = StagingArea.write, []

    def write_and_count(*args, **kwargs):
        staged = original_write(*args, **kwargs)
        row_counts.append(staged.files.count())
        return staged

    monkeypatch.setattr(StagingArea, "write", write_and_count)
    backfill_all_tenants(spark, two_years, warehouse_dir=warehouse.root)
    assert row_counts == [ROWS, ROWS // 2 - 10]
    assert_same_rows(
        warehouse.read("PH").select("ID"), [(f"PH-{n}",) for n in range(ROWS - 10)]
    )


def test_upsert_merges_batches_with_all_some_or_no_rows_superseded(
    table, warehouse, monkeypatch
):
    monkeypatch.setattr(writes, "STAGED_BYTES_RANKED_PER_TASK", 2000)
    schema = "tenant string, k int, batch int"
    publish(
        warehouse,
        Load("T", table(schema, ("a", 1, 0), ("a", 2, 0), ("a", 9, 0))),
        Append(),
    )
    latest_rows = [
        ("a", 1, 3),
        ("a", 2, 2),
        ("a", None, 2),
        ("a", 4, None),
        ("b", 1, 2),
        ("c", 1, 1),
    ]
    backlog = Load(
        "T", table(schema, ("a", 1, 1), ("a", 1, 2), ("b", 1, 1), *latest_rows)
    )
    publish(warehouse, backlog, Upsert(("k",), unique=True, batch="batch"))
    assert_same_rows(warehouse.read("T"), [*latest_rows, ("a", 9, 0)])


def test_relabelling_shuffles_only_changed_rows(
    spark, warehouse, tmp_path, shuffles_of
):
    partners = [dict(db_id=1, id=n, dic="CZ1", firma="Old") for n in (1, 2)]
    tables = dict(
        source_databases=[database(1, "a")],
        doc_headers=[make_header(1, "FA", n, refad=n) for n in (1, 2)],
        doc_lines=[
            make_line(1, "FA", n, 2 if n else 1, stext=generate_incompressible_text(n))
            for n in range(ROWS)
        ],
    )
    initial_dir = write_source(tmp_path / "first", partners=partners, **tables)
    updated_dir = write_source(
        tmp_path / "later",
        partners=[partners[0] | dict(firma="New"), partners[1]],
        **tables,
    )
    sync_invoice_lines(spark, initial_dir, warehouse_dir=warehouse.root)
    assert (
        shuffles_of(lambda: relabel_targets(Source(spark, updated_dir), warehouse))
        < 0.3
    )
    expected = [
        (generate_incompressible_text(n), "Old" if n else "New") for n in range(ROWS)
    ]
    assert_same_rows(warehouse.read("FA").select("SText", "Firma"), expected)
