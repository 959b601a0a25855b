import pytest

from ledgerlift.extracts.previews import preview_statement
from ledgerlift.plans.sync import run_all_tenants, sync_custom_extract
from ledgerlift.schemas import DATABASE_TABLES
from tests.comparison import assert_same_rows
from tests.sources import database, make_header, task, write_source, write_table


@pytest.fixture
def source(tmp_path):
    return write_source(
        tmp_path / "source",
        source_databases=[database(1, "a"), database(2, "a", 1), database(3, "b")],
        sync_tasks=[
            task("a", 1, "mine.sql", key_column="the key"),
            task("b", 1, "broken.sql"),
        ],
        doc_headers=[
            make_header(1, "FA", 1),
            make_header(1, "FA", 2),
            make_header(1, "PH", 3),
            make_header(2, "FA", 4),
        ],
    )


@pytest.fixture
def run_statement(spark, source, tmp_path):
    def run(statement, **options):
        path = tmp_path / "mine.sql"
        path.write_text(statement, encoding="utf-8")
        return preview_statement(spark, source, sql_path=path, **options)

    return run


def test_statement_runs_separately_for_each_current_database(run_statement):
    assert_same_rows(
        run_statement("SELECT count(*) AS Pocet FROM fa"), [("a", 2.0), ("b", 0.0)]
    )


def test_all_source_tables_resolve_case_insensitively(spark, run_statement):
    table_names = [table.name.swapcase() for table in DATABASE_TABLES]
    count_query = " UNION ALL ".join(
        f"SELECT '{name}' AS name, count(*) AS Pocet FROM {name}"
        for name in table_names
    )
    result_df = run_statement(count_query)
    assert result_df.count() == 2 * 20
    assert_same_rows(result_df.where("Pocet > 0"), [("a", "fa", 2.0), ("a", "ph", 1.0)])
    assert not spark.catalog.listTables()


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT :cutoff AS since, :days_back AS days, :as_of AS now; -- the end\n",
        "SELECT getdate() - <DAYS_BACK> AS since, <DAYS_BACK> AS days, GETDATE() AS now -- note\n;",
    ],
)
def test_lookback_parameters_are_substituted(run_statement, statement):
    result_df = run_statement(statement, days_back=14).drop("tenant").distinct()
    assert_same_rows(result_df, [("2025-06-17 02:00:00", "14", "2025-07-01 02:00:00")])


def test_result_column_names_are_deduplicated(run_statement):
    result_df = run_statement(
        "WITH own AS (SELECT ID FROM PH) SELECT ID, id, '{x}' AS tenant FROM own"
    )
    assert result_df.columns == ["tenant", "ID", "id_1", "tenant_1"]
    assert_same_rows(result_df, [("a", "3", "3", "{x}")])


def test_statement_reads_undeclared_columns_and_allows_missing_columns(
    spark, table, tmp_path
):
    write_table(
        tmp_path / "source_databases.parquet", "source_databases", [database(1, "a")]
    )
    headers_df = table("db_id int, agenda string, DatSplat string", (1, "FA", "soon"))
    headers_df.write.parquet(str(tmp_path / "doc_headers.parquet"))
    (tmp_path / "due.sql").write_text("SELECT * FROM FA")
    target_df = sync_custom_extract(spark, tmp_path, sql_path=tmp_path / "due.sql")
    assert [row.asDict() for row in target_df.collect()] == [
        {"tenant": "a", "DatSplat": "soon"}
    ]


def test_missing_sql_file_raises(spark, source, tmp_path):
    with pytest.raises(FileNotFoundError):
        sync_custom_extract(spark, source, sql_path=tmp_path / "FA.sql")


def test_tasks_run_custom_sql_files_and_isolate_failures_per_tenant(
    spark, source, warehouse, tmp_path
):
    (tmp_path / "mine.sql").write_text(
        "SELECT 'same' AS `the key`, ID AS `a.b` FROM FA"
    )
    (tmp_path / "broken.sql").write_text("SELECT nothing FROM FA")
    for _ in range(2):
        report_df = run_all_tenants(
            spark, source, warehouse_dir=warehouse.root, sql_dir=tmp_path
        )
    assert_same_rows(
        report_df.select(
            "tenant", "status", "rows_extracted", "rows_inserted", "rows_updated"
        ),
        [("a", "loaded", 2, 0, 1), ("b", "failed", None, None, None)],
    )
    assert warehouse.read("mine").columns == ["tenant", "the key", "a.b"]
    assert warehouse.read("mine").count() == 1
