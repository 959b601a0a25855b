"""Test that results are unchanged when Spark recomputes stages, e.g. after executor loss."""

import pytest

from ledgerlift.definitions import load_sql_definition
from ledgerlift.models.average_cost import moving_average_cost
from ledgerlift.models.partner_identity import partner_identity_groups
from ledgerlift.plans.backfill import backfill_invoice_lines
from ledgerlift.plans.sync import sync_all_tenants
from tests.comparison import assert_matches_sql


@pytest.mark.parametrize(
    "job",
    [
        sync_all_tenants,
        backfill_invoice_lines,
        moving_average_cost,
        partner_identity_groups,
    ],
    ids=lambda job: job.__name__,
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, awkward_dir, losing_shuffle_output, job
):
    assert_matches_sql(
        job(spark, awkward_dir), load_sql_definition(job.__name__), awkward_dir
    )
