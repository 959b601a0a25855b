import json

import pytest

from ledgerlift.cli import main
from ledgerlift.plans.journal import logger, logging_to
from ledgerlift.plans.ledger import Ledger
from ledgerlift.runlog.runs import log_runs
from tests.comparison import assert_same_rows
from tests.sources import (
    database,
    make_header,
    make_line,
    task,
    write_source,
    write_table,
)


@pytest.fixture
def source(tmp_path):
    return write_source(
        tmp_path / "source",
        source_databases=[database(1, "good"), database(2, "bad")],
        sync_tasks=[
            task("good", 1, "PH.sql"),
            task("bad", 1, "PH.sql", load_mode="weekly"),
        ],
        doc_headers=[make_header(1, "PH", 1)],
        doc_lines=[make_line(1, "PH", line_id, 1, kc=5) for line_id in (1, 2)],
    )


def test_sync_writes_tables_ledger_and_log_readable_by_status(
    spark, source, warehouse, tmp_path, capsys
):
    log_dir = tmp_path / "logs"
    warehouse_args = ["--warehouse", warehouse.root]
    sync_args = ["sync", "--source", source, *warehouse_args, "--as-of", "2025-07-01"]
    sync_args += ["--log-file", str(log_dir / "sync.log")]
    assert main([*sync_args, "--tenant", "good"], spark) == 0
    assert main(sync_args, spark) == 1
    runs_df = log_runs(spark, None, log_dir=log_dir)
    assert_same_rows(
        runs_df.select("run_no", "tenant", "status", "tables_started", "rows_loaded"),
        [
            (1, "good", "success", 1, 2),
            (2, "good", "success", 1, 2),
            (3, "bad", "failed", 1, None),
        ],
    )

    capsys.readouterr()
    assert main(["status", "--logs", str(log_dir)], spark) == 0
    assert "unknown load mode 'weekly'" in capsys.readouterr().out
    assert (
        main(["tables", *warehouse_args, "--compact", "PH", "--max-loads", "0"], spark)
        == 0
    )
    assert "sync_metadata" in capsys.readouterr().out
    assert main(["files", "PH", "--tenant", "good", *warehouse_args], spark) == 0
    assert spark.read.parquet(*capsys.readouterr().out.splitlines()).count() == 2
    assert (
        main(
            ["files", "PH", "--tenant", "good", "--superseded", *warehouse_args], spark
        )
        == 0
    )
    assert (
        capsys.readouterr().out.splitlines()
        == warehouse.superseded_files("good", "PH")
        != []
    )

    assert Ledger(warehouse).read().count() == 1
    assert main(["ledger", *warehouse_args, "--reset", "PH"], spark) == 0
    assert Ledger(warehouse).read().isEmpty()
    assert warehouse.read("PH").count() == 2


def test_status_does_not_truncate_installation_list(spark, tmp_path, capsys):
    log_dir = tmp_path / "logs"
    output_dir = tmp_path / "output"
    for install_id in range(250):
        outcome = "✗ Selhalo po 1s" if install_id == 249 else "✓ Hotovo za 1s"
        (log_dir / str(install_id)).mkdir(parents=True)
        (log_dir / f"{install_id}/sync.log").write_text(
            f"[a] START (backfill=\n[a] {outcome}", "utf-8"
        )
    assert main(["status", "--logs", str(log_dir)], spark) == 0
    assert "\n249\tfailed\t" in capsys.readouterr().out
    assert (
        main(
            ["status", "--logs", str(log_dir / "249"), "--output", str(output_dir)],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(str(output_dir / "tenants")).first().status == "failed"


def test_log_rotation_preserves_all_lines(tmp_path):
    with logging_to(tmp_path / "sync.log", file_bytes=50):
        for line_no in range(20):
            logger.info("line %d", line_no)
    assert sum(len(file.read_text().splitlines()) for file in tmp_path.iterdir()) == 20


def test_report_writes_parquet_output(spark, source, tmp_path):
    output_dir = str(tmp_path / "takings")
    assert (
        main(
            [
                "report",
                "till_daily_takings",
                "--source",
                source,
                "--output",
                output_dir,
            ],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(output_dir).first().amount == 10


def test_report_error_names_missing_argument(spark):
    with pytest.raises(SystemExit, match="--source"):
        main(["report", "top_partners"], spark)


def test_land_sync_and_verify_from_config_file(spark, source, warehouse, tmp_path):
    config_path, landing_dir, findings_dir = (
        str(tmp_path / name) for name in ("config.json", "landed", "found")
    )
    current_db = {"db_id": 1, "linked_server": "host.invalid", "database": "erp"}
    tenant_config = {
        "databases": {"current": current_db},
        "sync": {"queries": [{"file": "PH.sql"}]},
    }
    with open(config_path, "w", encoding="utf-8") as file:
        json.dump(tenant_config, file)

    assert (
        main(
            [
                "land",
                "--source",
                source,
                "--config",
                config_path,
                "--output",
                landing_dir,
            ],
            spark,
        )
        == 0
    )
    common_args = ["--source", landing_dir, "--warehouse", warehouse.root]
    assert main(["sync", *common_args, "--as-of", "2025-07-01"], spark) == 0
    assert_same_rows(warehouse.read("PH").select("tenant"), [("default",)] * 2)
    assert main(["verify", "PH", *common_args, "--output", findings_dir], spark) == 0
    assert spark.read.parquet(findings_dir).isEmpty()


def test_stream_updates_rows_loaded_by_batch_sync(spark, source, warehouse, tmp_path):
    common_args = ["--source", source, "--warehouse", warehouse.root]
    assert (
        main(["sync", *common_args, "--as-of", "2025-07-01", "--tenant", "good"], spark)
        == 0
    )
    write_table(
        tmp_path / "inbox/1.parquet",
        "doc_headers",
        [make_header(1, "PH", 1, cislo="edited")],
    )
    stream_args = [
        "--inbox",
        str(tmp_path / "inbox"),
        "--checkpoint",
        str(tmp_path / "progress"),
    ]
    assert main(["stream", "documents", *common_args, *stream_args], spark) == 0
    assert_same_rows(warehouse.read("PH").select("CisloDokladu"), [("edited",)] * 2)


def test_sync_uses_tenant_specific_jdbc_connection(
    spark, source, warehouse, tmp_path, capsys
):
    jdbc_path = tmp_path / "jdbc.json"
    jdbc_config = {
        "good": {"url": "jdbc:derby:memory:own"},
        "*": {"url": "jdbc:derby:memory:shared"},
    }
    jdbc_path.write_text(json.dumps(jdbc_config), encoding="utf-8")
    sync_args = [
        "--source",
        source,
        "--warehouse",
        warehouse.root,
        "--jdbc",
        str(jdbc_path),
    ]
    assert main(["sync", *sync_args, "--tenant", "good"], spark) == 1
    assert "'memory:own' not found" in capsys.readouterr().out
