"""Results do not depend on the session time zone: all times here are zoneless."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline import jobs, schemas
from ledgerline.operators import cursor, dashboards, marts, staging
from ledgerline.plans import loads
from ledgerline.streaming import late
from tests.conftest import assert_same_rows, data_dir

CASES = {
    "stg_orders": staging.STG_ORDERS_SQL,
    "dm_sales_daily": marts.DM_SALES_DAILY_SQL,
    "dm_customers_orders": marts.DM_CUSTOMERS_ORDERS_SQL,
    "bi_revenue_trend_monthly": dashboards.BI_REVENUE_TREND_MONTHLY_SQL,
    "incremental_load_orders": loads.INCREMENTAL_LOAD_ORDERS_SQL,
    "replay_daily_loads": cursor.REPLAY_DAILY_LOADS_SQL,
    "watermark_advance": jobs.WATERMARK_ADVANCE_SQL,
    "stream_late_arrivals": late.STREAM_LATE_ARRIVALS_SQL,
}


@pytest.fixture
def zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("name", sorted(CASES))
def test_same_answer_in_another_zone(spark, zone, name):
    source = data_dir("sf0.01")
    assert_same_rows(getattr(jobs, name)(spark, source), CASES[name], source)


def test_hour_that_a_zone_skips(spark, tmp_path):
    """02:30 and 02:45 on this day do not exist in New York, but are ordinary zoneless times."""
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = [(1, 1, dt.datetime(2026, 3, 8, 2, 30), "new", dt.datetime(2026, 3, 9), 20260309),
                (2, 1, dt.datetime(2026, 3, 8, 2, 45), "new", dt.datetime(2026, 3, 10), 20260310)]
        for i, row in enumerate(rows):
            spark.createDataFrame([row], schemas.ORDER_EXTRACTS).write.parquet(str(tmp_path / "in" / str(i)))
            report = late.late_arrivals(spark, str(tmp_path / "in" / "*"), str(tmp_path / "out"), str(tmp_path / "state"))
        assert [r.late_rows for r in report.collect()] == [0, 0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
