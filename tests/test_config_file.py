import json

import pytest

from ledgerlift.plans.steps import Task, read_tasks
from ledgerlift.sources.registry import read_databases
from ledgerlift.sources.tables import Source


def make_database_config(name):
    return {"linked_server": "host.invalid", "database": name}


@pytest.fixture
def configured(spark, tmp_path_factory):
    def make_source(config):
        path = tmp_path_factory.mktemp("config") / "config.json"
        path.write_text(json.dumps(config, indent=2), encoding="utf-8")
        return Source(spark, None, path)

    return make_source


def test_multi_tenant_config_preserves_database_and_task_order(configured):
    queries = [
        {"file": "SKz.sql", "mode": "full"},
        {"file": "FA.sql", "key": "Kod", "days_back": 0},
    ]
    first_tenant = {
        "name": "a",
        "databases": {
            "current": make_database_config("2025"),
            "history": [make_database_config("2024"), make_database_config("2023")],
        },
        "sync": {"days_back": 14, "backfill_days_back": 90, "queries": queries},
        "logging": {"ignored": True},
    }
    source = configured(
        [
            first_tenant,
            {"name": "b", "databases": {"current": make_database_config("2025")}},
        ]
    )

    databases = read_databases(source)
    assert [(db.tenant, db.db_name) for db in databases] == [
        ("a", "2024"),
        ("a", "2023"),
        ("a", "2025"),
        ("b", "2025"),
    ]
    assert len({db.db_id for db in databases}) == 4
    assert read_tasks(source) == [
        Task("a", 1, "SKz.sql", "full", "ID", 14, 90),
        Task("a", 2, "FA.sql", "incremental", "Kod", 0, 90),
    ]


def test_database_id_is_stable_when_moved_to_history(configured):
    [before] = read_databases(
        configured({"databases": {"current": make_database_config("2024")}})
    )
    next_year_config = {
        "databases": {
            "current": make_database_config("2025"),
            "history": [make_database_config("2024")],
        }
    }
    after, _ = read_databases(configured(next_year_config))
    assert (before.tenant, before.db_id) == ("default", after.db_id)


@pytest.mark.parametrize(
    ("query", "complaint"),
    [
        ({"mode": "full"}, "query.file is missing"),
        ({"file": "FA.sql", "days_back": "x"}, "MALFORMED"),
    ],
)
def test_invalid_setting_raises_instead_of_using_default(configured, query, complaint):
    with pytest.raises(Exception, match=complaint):
        read_tasks(configured({"sync": {"queries": [query]}}))


def test_same_name_config_blocks_are_namespaced_by_dataset(configured):
    block = {"databases": {"current": make_database_config("erp")}}
    source = configured(
        [
            block | {"target": {"dataset": "one"}},
            block | {"lake": {"dataset": "two"}},
            block,
        ]
    )
    assert len({(db.tenant, db.db_id) for db in read_databases(source)}) == 3
    assert [db.tenant for db in read_databases(source)] == ["default", "one", "two"]


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ([], "configures nothing"),
        ({}, "configures nothing"),
        ([{"sync": {"days_back": 1}}] * 2, "share the namespace 'default'"),
    ],
)
def test_rejects_empty_config_and_duplicate_namespaces(configured, content, complaint):
    with pytest.raises(ValueError, match=complaint):
        read_databases(configured(content))
