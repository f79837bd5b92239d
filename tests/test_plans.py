"""Physical plans: filters reach the scans, columns are pruned, no slow paths."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.operators import marts
from ledgerline.plans.store import TableStore
from ledgerline.sources import read_sources
from tests.conftest import data_dir


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_paid_filter_and_pruning_reach_the_scan(spark):
    s = read_sources(spark, data_dir("sf0.001"))
    plan = plan_of(marts.sales_daily(s.orders, s.order_items))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,paid)" in plan
    assert "ReadSchema: struct<order_id:bigint,order_ts:timestamp_ntz,status:string>" in plan
    assert "ReadSchema: struct<order_id:bigint,qty:int,item_price:decimal(12,2)>" in plan


def test_cursor_filter_reaches_the_scan(spark):
    plan = plan_of(jobs.source_incremental_scan(spark, data_dir("sf0.001"), "2026-10-01 00:00:00"))
    assert "GreaterThan(order_ts,2026-10-01T00:00)" in plan


def test_backfill_reads_only_touched_months(spark, warehouse):
    store = TableStore(spark, warehouse)
    s = read_sources(spark, data_dir("sf0.001"))
    store.append_raw_orders(s.orders)
    raw = store.raw_orders_table.read(with_part=True).where(F.col("order_month").isin(["2026-09"]))
    assert "PartitionFilters: [isnotnull(order_month" in plan_of(raw)


def test_lines_are_summed_per_order_before_the_join(spark):
    s = read_sources(spark, data_dir("sf0.001"))
    plan = plan_of(marts.customer_revenue(s.orders, s.order_items))
    join_at = plan.index("Join")
    assert "HashAggregate" in plan[join_at:]


@pytest.mark.parametrize("name", ["dm_sales_daily", "dm_sales_by_category", "dm_customers_orders",
                                  "join_star", "dq_source_constraints", "cursor_missed_orders",
                                  "status_change_audit", "approx_order_value_quantiles",
                                  "orders_before_signup", "top_spenders"])
def test_no_python_or_cartesian_operators(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for slow in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                 "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas"):
        assert slow not in plan, slow


def test_top_spenders_is_a_distributed_top_k(spark):
    plan = plan_of(jobs.top_spenders(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_quality_report_scans_the_lines_once_for_counts_and_once_per_key(spark):
    plan = plan_of(jobs.dq_source_constraints(spark, data_dir("sf0.001")))
    assert plan.count("Scan parquet") // 2 <= 14
    lines = [l for l in plan.splitlines() if l.startswith("ReadSchema") and "item_price" in l]
    assert len(lines) == 1
