"""Each job equals its DuckDB statement on the shared tables and on odd rows."""

from __future__ import annotations

import pytest

from ledgerline import jobs
from ledgerline.operators import cursor, dashboards, dictionary, joins, marts, quality, restated, staging, together, versions
from ledgerline.plans import daily, history, loads, models, quarantine, upkeep
from ledgerline.streaming import dedup, ingest, late, latest
from tests.conftest import assert_same_rows, data_dir

CASES = {
    "stg_customers": staging.STG_CUSTOMERS_SQL,
    "stg_products": staging.STG_PRODUCTS_SQL,
    "stg_orders": staging.STG_ORDERS_SQL,
    "stg_order_items": staging.STG_ORDER_ITEMS_SQL,
    "paid_orders": staging.PAID_ORDERS_SQL,
    "join_order_lines": joins.JOIN_ORDER_LINES_SQL,
    "join_star": joins.JOIN_STAR_SQL,
    "customer_order_stats": marts.CUSTOMER_ORDER_STATS_SQL,
    "customer_revenue": marts.CUSTOMER_REVENUE_SQL,
    "dm_sales_daily": marts.DM_SALES_DAILY_SQL,
    "dm_sales_by_category": marts.DM_SALES_BY_CATEGORY_SQL,
    "dm_customers_orders": marts.DM_CUSTOMERS_ORDERS_SQL,
    "dm_customers_orders_nulls": marts.DM_CUSTOMERS_ORDERS_NULLS_SQL,
    "revenue_reconciliation": marts.REVENUE_RECONCILIATION_SQL,
    "bi_orders_overview": dashboards.BI_ORDERS_OVERVIEW_SQL,
    "bi_orders_by_status": dashboards.BI_ORDERS_BY_STATUS_SQL,
    "bi_revenue_trend": dashboards.BI_REVENUE_TREND_SQL,
    "bi_revenue_trend_monthly": dashboards.BI_REVENUE_TREND_MONTHLY_SQL,
    "bi_top_categories": dashboards.BI_TOP_CATEGORIES_SQL,
    "bi_customer_insights": dashboards.BI_CUSTOMER_INSIGHTS_SQL,
    "customer_cohorts": dashboards.CUSTOMER_COHORTS_SQL,
    "snapshot_orders": history.SNAPSHOT_ORDERS_SQL,
    "load_with_quarantine": quarantine.LOAD_WITH_QUARANTINE_SQL,
    "incremental_load_order_items": loads.NEW_ORDER_LINES_SQL,
    "top_spenders": dashboards.TOP_SPENDERS_SQL,
    "dq_email_gate": quality.DQ_EMAIL_GATE_SQL,
    "dq_unique": quality.DQ_UNIQUE_SQL,
    "dq_not_null": quality.DQ_NOT_NULL_SQL,
    "dq_accepted_values": quality.DQ_ACCEPTED_VALUES_SQL,
    "dq_relationships": quality.DQ_RELATIONSHIPS_SQL,
    "dq_range_checks": quality.DQ_RANGE_CHECKS_SQL,
    "dq_email_collisions": quality.DQ_EMAIL_COLLISIONS_SQL,
    "table_row_counts": jobs.TABLE_ROW_COUNTS_SQL,
    "watermark_advance": jobs.WATERMARK_ADVANCE_SQL,
    "source_full_scan": jobs.SOURCE_FULL_SCAN_SQL,
    "source_incremental_scan": jobs.SOURCE_INCREMENTAL_SCAN_SQL,
    "raw_conform_types": versions.RAW_CONFORM_TYPES_SQL,
    "dedup_orders": versions.DEDUP_ORDERS_SQL,
    "insert_ignore_conflicts": versions.INSERT_IGNORE_CONFLICTS_SQL,
    "cursor_missed_orders": cursor.CURSOR_MISSED_ORDERS_SQL,
    "cursor_orphan_lines": cursor.CURSOR_ORPHAN_LINES_SQL,
    "status_change_audit": cursor.STATUS_CHANGE_AUDIT_SQL,
    "replay_daily_loads": cursor.REPLAY_DAILY_LOADS_SQL,
    "full_refresh_customers": loads.FULL_REFRESH_CUSTOMERS_SQL,
    "full_refresh_products": loads.FULL_REFRESH_PRODUCTS_SQL,
    "full_refresh_order_items": loads.FULL_REFRESH_ORDER_ITEMS_SQL,
    "incremental_load_orders": loads.INCREMENTAL_LOAD_ORDERS_SQL,
    "merge_orders": loads.MERGE_ORDERS_SQL,
    "raw_sorted_write": loads.RAW_SORTED_WRITE_SQL,
    "load_if_empty": loads.LOAD_IF_EMPTY_SQL,
    "materialize_view": staging.STG_CUSTOMERS_SQL,
    "materialize_table": marts.DM_SALES_DAILY_SQL,
    "paid_orders_without_lines": quality.PAID_ORDERS_WITHOUT_LINES_SQL,
    "orders_before_signup": quality.ORDERS_BEFORE_SIGNUP_SQL,
    "dq_suite": quality.DQ_SUITE_SQL,
    "dq_source_constraints": quality.DQ_SOURCE_CONSTRAINTS_SQL,
    "build_marts": models.BUILD_MARTS_SQL,
    "daily_run": daily.DAILY_RUN_SQL,
    "stream_incremental_orders": ingest.STREAM_INCREMENTAL_ORDERS_SQL,
    "stream_dedup_extracts": dedup.STREAM_DEDUP_EXTRACTS_SQL,
    "stream_latest_order_status": latest.STREAM_LATEST_ORDER_STATUS_SQL,
    "stream_orders_by_status": latest.STREAM_ORDERS_BY_STATUS_SQL,
    "stream_sales_daily": latest.STREAM_SALES_DAILY_SQL,
    "repair_raw_orders": upkeep.REPAIR_RAW_ORDERS_SQL,
    "products_bought_together": together.PRODUCTS_BOUGHT_TOGETHER_SQL,
    "sales_daily_history": restated.SALES_DAILY_HISTORY_SQL,
    "data_dictionary": dictionary.data_dictionary_sql(),
    "stream_late_arrivals": late.STREAM_LATE_ARRIVALS_SQL,
}

ORDERED = {"customer_cohorts", "stream_sales_daily", "dm_sales_daily", "bi_revenue_trend", "bi_revenue_trend_monthly",
           "bi_top_categories", "top_spenders", "dm_sales_by_category"}


# The test tables hold faults, so these would raise after making their report.
REPORT_ONLY = {"dq_email_gate": {"enforce": False}, "dq_suite": {"enforce": False},
               "daily_run": {"raise_on_failure": False}}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder):
    source = data_dir(folder)
    df = getattr(jobs, name)(spark, source, **REPORT_ONLY.get(name, {}))
    assert_same_rows(df, CASES[name], source, ordered=name in ORDERED)
