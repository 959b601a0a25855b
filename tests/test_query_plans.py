"""Tests for query plan properties that affect scalability but are not visible in the results."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from ledgerlift.catalog import REPORTS
from ledgerlift.definitions import load_sql_definition
from ledgerlift.extracts import previews
from ledgerlift.operators import joins
from ledgerlift.operators.joins import left_join_children, join_summary
from ledgerlift.operators.merge import MergeRule
from ledgerlift.plans.landing import land_tables
from ledgerlift.plans.ledger import sync_since_mark
from ledgerlift.plans.sync import sync_custom_extract
from ledgerlift.reports.revenue import revenue_by_cost_centre
from ledgerlift.runlog.loads import log_table_loads
from ledgerlift.runlog.status import log_last_run, log_recent_errors
from ledgerlift.session import materialize, get_shared_dir
from ledgerlift.sources.tables import Source
from tests.comparison import assert_matches_sql

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.maxMetadataStringLength": "5000",
}


@pytest.fixture(autouse=True)
def nothing_is_small(configure, monkeypatch):
    configure(LARGE_TABLE_CONF)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)


def get_physical_plan(df, *, run=False):
    if run:
        df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def find_table_scans(plan, table_name):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{table_name}.parquet" in line
    ]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_and_unaggregated_single_partition_shuffles(
    spark, awkward_dir, executed_plans, name
):
    plans = get_physical_plan(REPORTS[name](spark, awkward_dir)) + executed_plans()
    assert not re.search("Cartesian|Broadcast|EvalPython", plans)
    assert all(
        "partial_" in child for child in re.findall(r"SinglePartition.*\n(.*)", plans)
    )
    assert re.search(rf"FileScan.*{re.escape(awkward_dir)}", plans)


def test_lookback_database_and_agenda_filters_are_pushed_down(spark, sample_dir):
    plan = get_physical_plan(previews.pos_sale_lines(spark, sample_dir))
    [headers_scan], [lines_scan] = find_table_scans(
        plan, "doc_headers"
    ), find_table_scans(plan, "doc_lines")
    assert "GreaterThanOrEqual(datsave,2025-06-24T02:00)" in headers_scan
    for scan in (headers_scan, lines_scan):
        assert "In(db_id" in scan and "EqualTo(agenda,PH)" in scan
    assert "prenes" not in lines_scan


def test_small_code_list_lookups_do_not_shuffle_lines(spark, sample_dir, monkeypatch):
    monkeypatch.undo()
    plan = get_physical_plan(previews.pos_sale_lines(spark, sample_dir))
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)", re.sub(r"#\w+", "", plan)
    )
    assert sorted(shuffle_keys) == ["db_id, refad"] * 2 + ["refag, db_id, agenda"] * 2


def test_sales_report_pushes_down_filters_and_prunes_columns(spark, sample_dir):
    [lines_scan] = find_table_scans(
        get_physical_plan(revenue_by_cost_centre(spark, sample_dir)), "doc_lines"
    )
    assert "In(agenda, [FA,PH])" in lines_scan
    assert "stext" not in lines_scan


def test_bucketed_source_joins_lines_without_shuffle(spark, awkward_dir):
    land_tables(Source(spark, awkward_dir), "catalog:bucketed", buckets=4)
    assert "hashpartitioning(refag" in get_physical_plan(
        revenue_by_cost_centre(spark, awkward_dir)
    )
    revenue_df = revenue_by_cost_centre(spark, "catalog:bucketed")
    assert "hashpartitioning(refag" not in get_physical_plan(revenue_df)
    assert_matches_sql(
        revenue_df, load_sql_definition("revenue_by_cost_centre"), awkward_dir
    )
    documents_df = sync_since_mark(spark, "catalog:bucketed").where("table_name = 'PH'")
    assert documents_df.count() == previews.pos_sale_lines(spark, awkward_dir).count()


def test_shared_inputs_are_scanned_once(spark, sample_dir):
    invoice_plan = get_physical_plan(
        previews.invoice_lines(spark, sample_dir), run=True
    )
    assert len(find_table_scans(invoice_plan, "doc_headers")) == 1
    assert (
        len(
            find_table_scans(
                get_physical_plan(log_table_loads(spark, sample_dir), run=True),
                "run_log",
            )
        )
        == 1
    )


def test_status_report_does_not_shuffle_log_text(spark, sample_dir):
    plan = get_physical_plan(log_last_run(spark, sample_dir))
    shuffle_inputs = re.findall(r"Exchange hashpartitioning.*\n(.*)", plan)
    assert not any(
        re.search(r"[\[ ]log_line#\d+(\]|, \w+#)", child) for child in shuffle_inputs
    )
    assert any(
        "Contains(log_line" in scan for scan in find_table_scans(plan, "run_log")
    )


def test_custom_extract_scans_each_source_table_once_for_all_tenants(
    spark, sample_dir, executed_plans
):
    sync_custom_extract(spark, sample_dir)
    for table_name in ("doc_headers", "doc_lines", "partners"):
        assert len(find_table_scans(executed_plans(), table_name)) == 1


def test_recent_errors_applies_window_group_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_physical_plan(log_recent_errors(spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "join",
    [
        lambda skewed_df, unique_df: left_join_children(unique_df, skewed_df, ["k"]),
        lambda skewed_df, unique_df: join_summary(
            skewed_df, skewed_df.groupBy("k").count(), ["k"]
        )
        .groupBy("k")
        .max(),
        lambda skewed_df, unique_df: MergeRule(["k"]).merge(
            skewed_df, unique_df.withColumn("v", lit(0))
        ),
    ],
    ids=["children", "summary", "merge"],
)
def test_skewed_join_key_is_split_across_tasks(spark, join):
    skewed_df = spark.range(0, 40_000, 1, 8).selectExpr(
        "if(id % 4 = 0, id, 0) AS k", "xxhash64(id) AS v"
    )
    assert "skew=true" in get_physical_plan(
        join(skewed_df, spark.range(1000).toDF("k")), run=True
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
