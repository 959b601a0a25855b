"""Block-wise window operations match a single window per group, regardless of block boundaries."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, floor, lag, lead, lit

from ledgerlift.operators.ordered import OrderedGroups
from tests.comparison import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def rows(table):
    rng = random.Random(7)
    random_rows = [
        (
            rng.choice(["hot", "hot", "hot", "b", None]),
            position,
            rng.choice([None, -2, 0, 5]),
        )
        for position in rng.sample(range(-200, 200), 150)
    ]
    return table("name string, place int, value int", ("single", 0, 1), *random_rows)


@pytest.fixture(params=[1, 3, 16, 1000, "range"])
def groups(request, rows, configure):
    if request.param == "range":
        configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
        return OrderedGroups.by_range(rows, ["name"], [desc("place")])
    block_id = floor(-F.col("place") / request.param)
    return OrderedGroups.by_position(rows, ["name"], [desc("place")], block_id)


@pytest.fixture
def whole_group(spark):
    return Window.partitionBy("name").orderBy(desc("place"))


def test_running_totals(rows, groups, whole_group):
    amounts = {"so_far": coalesce("value", lit(0)), "number": lit(1)}
    expected_df = rows.withColumns(
        {name: F.sum(col).over(whole_group) for name, col in amounts.items()}
    )
    assert_same_rows(groups.running_totals(amounts), rows_of(expected_df))


def test_previous_and_next_match_lag_and_lead(rows, groups, whole_group):
    for method, window_func in ((groups.with_previous, lag), (groups.with_next, lead)):
        expected_df = rows.withColumn("other", window_func("value").over(whole_group))
        assert_same_rows(method("other", F.col("value")), rows_of(expected_df))
