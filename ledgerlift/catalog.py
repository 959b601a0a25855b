"""Registry of the reports and streaming jobs that can be run by name."""

from __future__ import annotations

from ledgerlift.audits import consistency, integrity, losses, profile, stock
from ledgerlift.extracts import sizing
from ledgerlift.models import (
    average_cost,
    card_categories,
    demand,
    load_time,
    partner_identity,
)
from ledgerlift.plans import batches
from ledgerlift.reports import customers, inventory, items, lots, margins, revenue
from ledgerlift.runlog import errors, events, loads, runs, status
from ledgerlift.streaming import documents, monitoring, orders

REPORTS = {
    report.__name__: report
    for report in (
        average_cost.moving_average_cost,
        batches.high_water_marks,
        batches.merge_statistics,
        card_categories.card_category_model,
        consistency.renamed_cost_centres,
        consistency.repeated_document_numbers,
        consistency.unknown_item_codes,
        customers.active_partner_estimates,
        customers.top_partners,
        demand.item_demand_forecast,
        errors.log_error_digest,
        events.log_events,
        integrity.dangling_references,
        integrity.document_number_gaps,
        integrity.line_amount_mismatches,
        inventory.stock_below_minimum,
        inventory.stock_running_balance,
        inventory.stock_value_by_category,
        items.basket_pairs,
        items.item_abc_classes,
        load_time.load_time_model,
        loads.log_lookback_gaps,
        loads.log_table_loads,
        losses.edits_missed_by_mark,
        losses.key_collisions,
        losses.reconcile_target_with_source,
        losses.unloaded_lines,
        lots.lot_expiry_ageing,
        lots.lot_recall_trace,
        margins.gross_margin_by_brand,
        margins.price_list_margins,
        partner_identity.partner_identity_groups,
        profile.edit_lag_quantiles,
        profile.profile_document_lines,
        revenue.invoice_totals_by_type,
        revenue.revenue_by_cost_centre,
        revenue.revenue_by_country,
        revenue.till_daily_takings,
        runs.log_failure_streaks,
        runs.log_runs,
        sizing.load_row_counts,
        status.log_last_run,
        status.log_recent_errors,
        stock.lot_balance_mismatches,
        stock.stock_card_changes,
    )
}

# Maps each streaming job name to its source table and job function.
STREAMS = {
    "documents": ("doc_headers", documents.sync_documents),
    "order_lines": ("fetched_rows", orders.follow_order_lines),
    "order_line_archive": ("fetched_rows", orders.archive_order_lines),
    "open_order_totals": ("fetched_rows", orders.total_open_orders),
    "run_status": ("run_log", monitoring.follow_run_status),
    "hourly_log_counts": ("run_log", monitoring.follow_hourly_counts),
}
