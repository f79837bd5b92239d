"""Queries behind the shop dashboard's charts and tables.

Each reads a raw table or a mart. Orderings that the charts rely on are
applied here; a stored table promises no read order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import money_sum, whole_second

GRAINS = ("day", "week", "month", "quarter", "year")


def orders_overview(raw_orders: DataFrame) -> DataFrame:
    """Every raw order with its buyer, whole-second time and status as typed."""
    return raw_orders.select(
        "order_id", "customer_id", whole_second("order_ts").alias("order_ts"), "status"
    )


def orders_by_status(raw_orders: DataFrame) -> DataFrame:
    """Number of raw orders per exact status value; null is its own row."""
    return raw_orders.groupBy("status").agg(F.count(F.lit(1)).alias("order_count"))


def revenue_trend(sales_daily: DataFrame, grain: str = "day") -> DataFrame:
    """Daily mart revenue re-aggregated at ``grain``; periods without sales are absent.

    ``date`` is the first day of each period.
    """
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}")
    period = F.col("date") if grain == "day" else F.trunc("date", grain)
    return (
        sales_daily.groupBy(period.alias("date"))
        .agg(money_sum("total_revenue").alias("total_revenue"))
        .orderBy("date")
    )


def top_categories(sales_by_category: DataFrame, n: int | None = None) -> DataFrame:
    """Revenue per category, largest first, ties by category with null last."""
    out = (
        sales_by_category.groupBy("category")
        .agg(money_sum("total_revenue").alias("total_revenue"))
        .orderBy(F.desc("total_revenue"), F.asc_nulls_last("category"))
    )
    return out.limit(n) if n is not None else out


def customer_insights(customers_orders: DataFrame, n: int | None = None) -> DataFrame:
    """Every customer's name, paid order count and spend, highest spend first."""
    out = customers_orders.orderBy(F.desc("total_spend"), F.asc("customer_id"))
    if n is not None:
        out = out.limit(n)
    return out.select("full_name", "total_orders", "total_spend")


def customer_cohorts(customers_orders: DataFrame) -> DataFrame:
    """Paying customers and all their revenue by the month of their first paid order."""
    month = F.trunc(F.to_date("first_order_date"), "month")
    return (
        customers_orders.where(F.col("total_orders") > 0).groupBy(month.alias("cohort_month"))
        .agg(F.count(F.lit(1)).alias("paid_customers"), money_sum("total_spend").alias("total_revenue"))
        .orderBy("cohort_month")
    )


def top_spenders(customers_orders: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` customers with the highest spend, ranked 1 to ``n``.

    The limit runs as a distributed top-k (each partition keeps its best
    ``n``); only those ``n`` rows are ranked.
    """
    best = (
        customers_orders.select("customer_id", "full_name", "total_spend")
        .orderBy(F.desc("total_spend"), F.asc("customer_id"))
        .limit(n)
    )
    order = Window.orderBy(F.desc("total_spend"), F.asc("customer_id"))
    return best.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "customer_id", "full_name", "total_spend",
    )


BI_ORDERS_OVERVIEW_SQL = """
SELECT order_id, customer_id, date_trunc('second', order_ts) AS order_ts, status FROM src_orders
"""

BI_ORDERS_BY_STATUS_SQL = """
SELECT status, CAST(count(*) AS BIGINT) AS order_count FROM src_orders GROUP BY status
"""


def _sales_daily_sql() -> str:
    from ledgerline.operators.marts import DM_SALES_DAILY_SQL

    return DM_SALES_DAILY_SQL.replace("ORDER BY 1", "")


def _by_category_sql() -> str:
    from ledgerline.operators.marts import DM_SALES_BY_CATEGORY_SQL

    return DM_SALES_BY_CATEGORY_SQL.split("ORDER BY")[0]


def _customers_sql() -> str:
    from ledgerline.operators.marts import DM_CUSTOMERS_ORDERS_SQL

    return DM_CUSTOMERS_ORDERS_SQL


BI_REVENUE_TREND_SQL = f"""
SELECT date, CAST(sum(total_revenue) AS DECIMAL(38,2)) AS total_revenue
FROM ({_sales_daily_sql()}) GROUP BY date ORDER BY date
"""

BI_REVENUE_TREND_MONTHLY_SQL = f"""
SELECT CAST(date_trunc('month', date) AS DATE) AS date,
       CAST(sum(total_revenue) AS DECIMAL(38,2)) AS total_revenue
FROM ({_sales_daily_sql()}) GROUP BY 1 ORDER BY 1
"""

BI_TOP_CATEGORIES_SQL = f"""
SELECT category, CAST(sum(total_revenue) AS DECIMAL(38,2)) AS total_revenue
FROM ({_by_category_sql()}) GROUP BY category ORDER BY total_revenue DESC, category NULLS LAST
"""

BI_CUSTOMER_INSIGHTS_SQL = f"""
SELECT full_name, total_orders, total_spend FROM ({_customers_sql()})
ORDER BY total_spend DESC, customer_id
"""

TOP_SPENDERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_spend DESC, customer_id) AS INTEGER) AS rank,
       customer_id, full_name, total_spend
FROM ({_customers_sql()}) ORDER BY total_spend DESC, customer_id LIMIT 100
"""

CUSTOMER_COHORTS_SQL = """
WITH paid AS (SELECT * FROM src_orders WHERE status = 'paid'),
f AS (SELECT customer_id, CAST(date_trunc('month', min(order_ts)) AS DATE) AS cohort_month FROM paid GROUP BY 1),
v AS (SELECT p.customer_id, sum(i.item_price * i.qty) AS spend FROM paid p JOIN src_order_items i USING (order_id) GROUP BY 1)
SELECT cohort_month, CAST(count(*) AS BIGINT) AS paid_customers,
       CAST(sum(coalesce(spend, 0)) AS DECIMAL(38,2)) AS total_revenue
FROM src_customers JOIN f USING (customer_id) LEFT JOIN v USING (customer_id)
GROUP BY 1 ORDER BY 1
"""
