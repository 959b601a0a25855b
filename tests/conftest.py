from __future__ import annotations

import os
import threading
from collections.abc import Callable, Iterator
from itertools import takewhile
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from ledgerlift.session import settings_table
from ledgerlift.sinks.warehouse import Warehouse
from tests.sources import generate_edge_case_tables, database, write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a local SparkSession in a time zone with daylight saving to expose time zone bugs."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.session.timeZone", "Europe/Prague")
        .config("spark.sql.warehouse.dir", str(temp_dir / "catalog"))
        .config("spark.checkpoint.dir", str(temp_dir / "shared"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    session._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return a source directory of realistic sample data. Skip the test if TEST_DATA_DIR is not set."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a source directory of edge-case data."""
    return write_source(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def source_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, *rows: settings_table(spark, rows, schema)


@pytest.fixture(scope="session")
def run_on(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., DataFrame]:
    """Run a job on the given source tables. By default, database 1 is tenant a's current database."""

    def run_job(
        job: Callable[[SparkSession, str], DataFrame], **tables: list[dict]
    ) -> DataFrame:
        tables.setdefault("source_databases", [database(1, "a")])
        return job(spark, write_source(tmp_path_factory.mktemp("source"), **tables))

    return run_job


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override the Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def executed_plans(spark: SparkSession) -> Callable[[], str]:
    """Provide the physical plans the test has executed so far, including materialized intermediate steps."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def iter_executions() -> Iterator:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        newest_first = status_store.executionsList().reverseIterator()
        while newest_first.hasNext():
            yield newest_first.next()

    baseline_id = next((execution.executionId() for execution in iter_executions()), -1)

    def get_plans() -> str:
        new_executions = takewhile(
            lambda execution: execution.executionId() > baseline_id, iter_executions()
        )
        return "\n".join(
            execution.physicalPlanDescription() for execution in new_executions
        )

    return get_plans


@pytest.fixture
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Simulate losing all shuffle output a few times, staying below Spark's stage attempt limit."""
    spark_env = spark._jsc.sc().env()
    stop_event = threading.Event()

    def drop_shuffle_output():
        for _ in range(3):
            if stop_event.wait(0.4):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    fault_injector = threading.Thread(target=drop_shuffle_output)
    fault_injector.start()
    yield
    stop_event.set()
    fault_injector.join()
