"""Test that approximate results stay within their documented error bounds."""

import math

from ledgerlift.audits.profile import (
    edit_lag_quantiles,
    profile_columns,
    profile_document_lines,
)
from ledgerlift.definitions import load_sql_definition
from ledgerlift.reports.customers import active_partner_estimates
from tests.comparison import connect, rows_of


def run_reference_query(name, source_dir):
    with connect(source_dir) as connection:
        return sorted(connection.sql(load_sql_definition(name)).fetchall())


def assert_close_counts(estimated_df, expected_rows, estimates):
    """Assert that rows match, allowing an error of max(2, 5%) in the last ``estimates`` columns."""
    for actual, expected in zip(
        sorted(rows_of(estimated_df)), expected_rows, strict=True
    ):
        assert actual[:-estimates] == expected[:-estimates]
        for estimate, exact_count in zip(
            actual[-estimates:], expected[-estimates:], strict=True
        ):
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)
            assert (estimate == 0) == (exact_count == 0)


def test_line_profile_is_within_tolerance(spark, source_dir):
    estimated_df = profile_document_lines(spark, source_dir)
    assert_close_counts(
        estimated_df, run_reference_query("exact_line_profile", source_dir), estimates=1
    )


def test_high_cardinality_profile_is_within_tolerance(spark):
    df = spark.range(600_000).selectExpr("'all' AS name", "string(id DIV 2) AS text")
    expected = [("all", "text", 600_000, 0, 0, 300_000)]
    assert_close_counts(profile_columns(df, ["name"], ["text"]), expected, estimates=1)


def test_active_partner_estimates_are_within_tolerance(spark, source_dir):
    estimated_df = active_partner_estimates(spark, source_dir)
    assert_close_counts(
        estimated_df,
        run_reference_query("exact_active_partners", source_dir),
        estimates=2,
    )


def test_edit_lag_quantiles_are_within_tolerance(spark, source_dir):
    estimated_rows = sorted(rows_of(edit_lag_quantiles(spark, source_dir)))
    for actual, (*group_key, lags) in zip(
        estimated_rows, run_reference_query("sorted_edit_lags", source_dir), strict=True
    ):
        assert actual[:4] == (*group_key, len(lags), sum(lag > 7 for lag in lags))
        for quantile, probability in zip(actual[4:], (0.5, 0.9, 0.99), strict=True):
            min_rank = max(math.floor((probability - 0.005) * len(lags)), 1)
            max_rank = min(math.ceil((probability + 0.005) * len(lags)) + 1, len(lags))
            assert lags[min_rank - 1] - 1e-9 <= quantile <= lags[max_rank - 1] + 1e-9
