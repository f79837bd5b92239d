"""The three marts and the per-customer aggregates they are built from.

Order lines are summed per order before they meet the orders table: the join
then carries one row per order instead of five or six, and later groupings
need no distinct aggregation over lines. Grouping by (order_id, date) right
after the join on order_id reuses the join's partitioning, so it adds no
shuffle; the per-day grouping that follows is a small partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import is_paid, line_amount, money_sum, ts_literal, whole_second
from ledgerline.operators.joins import join_dimension, lines_with_category
from ledgerline.operators.staging import paid_orders, stg_customers, stg_products

# Values shown for customers without paid activity, as the warehouse's
# non-null outer joins produce them: zero counts, zero money, the epoch.
DEFAULT_COUNT = 0
DEFAULT_TIME = "1970-01-01 00:00:00"

# Order lines that one task joins and sums; it holds them in memory.
LINES_PER_TASK = 1_000_000


def order_totals(items: DataFrame) -> DataFrame:
    """Per order_id: exact line total and number of lines."""
    return items.groupBy("order_id").agg(
        money_sum(line_amount()).alias("order_value"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def paid_line_totals(orders: DataFrame, items: DataFrame, products: DataFrame,
                     lines_per_task: int = LINES_PER_TASK, **join_options) -> DataFrame:
    """Units and amount of the paid order lines per order and trimmed category, with buyer and day.

    Each mart follows from this table by one grouping, so the order lines (the
    largest table) meet the orders once for all of them. Lines whose product
    is unknown have ``known_product`` false: they count towards orders but not
    towards any category. The more lines there are, the more tasks share them,
    so a task needs the same memory for any number of lines.
    """
    parts = max(items.count() // lines_per_task + 1, items.sparkSession.sparkContext.defaultParallelism)
    categories = stg_products(products).select(
        "product_id", "category", F.lit(True).alias("known_product"))
    lines = join_dimension(items.select("order_id", "product_id", "qty", "item_price"),
                           categories, "product_id", "left", **join_options)
    paid = orders.where(is_paid()).select("order_id", "customer_id", F.to_date("order_ts").alias("date"))
    return lines.repartition(parts, "order_id").join(paid.repartition(parts, "order_id"), "order_id").groupBy(
        "order_id", "customer_id", "date", "category",
        F.coalesce("known_product", F.lit(False)).alias("known_product"),
    ).agg(F.sum("qty").cast("bigint").alias("qty"), money_sum(line_amount()).alias("amount"))


def sales_daily_from_totals(totals: DataFrame) -> DataFrame:
    """The daily mart from ``paid_line_totals``."""
    return totals.groupBy("date").agg(
        F.count_distinct("order_id").alias("total_orders"), money_sum("amount").alias("total_revenue")).orderBy("date")


def sales_by_category_from_totals(totals: DataFrame) -> DataFrame:
    """The category mart from ``paid_line_totals``."""
    return (
        totals.where("known_product").groupBy("category")
        .agg(F.sum("qty").cast("bigint").alias("total_qty_sold"),
             money_sum("amount").alias("total_revenue"))
        .orderBy(F.desc("total_revenue"), F.asc_nulls_last("category"))
    )


def customer_revenue_from_totals(totals: DataFrame) -> DataFrame:
    """``customer_revenue`` from ``paid_line_totals``."""
    return totals.groupBy("customer_id").agg(money_sum("amount").alias("total_spend"))


def paid_order_values(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row per paid order row that has lines: its time, buyer and value."""
    paid = paid_orders(orders).select("order_id", "customer_id", "order_ts")
    return paid.join(order_totals(items), "order_id")


def sales_daily(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Paid orders with lines and their revenue per calendar day, by day."""
    per_order = (
        paid_order_values(orders, items)
        .withColumn("date", F.to_date("order_ts"))
        .groupBy("order_id", "date")
        .agg(F.sum("order_value").alias("order_value"))
    )
    return (
        per_order.groupBy("date")
        .agg(F.count(F.lit(1)).alias("total_orders"), money_sum("order_value").alias("total_revenue"))
        .orderBy("date")
    )


def sales_by_category(orders: DataFrame, items: DataFrame, products: DataFrame,
                      **join_options) -> DataFrame:
    """Paid units and revenue per trimmed category, at each line's own price."""
    lines = lines_with_category(
        items.select("order_id", "product_id", "qty", "item_price"), products, **join_options
    )
    paid = paid_orders(orders).select("order_id")
    return (
        lines.join(paid, "order_id")
        .groupBy("category")
        .agg(
            F.sum("qty").cast("bigint").alias("total_qty_sold"),
            money_sum(line_amount()).alias("total_revenue"),
        )
        .orderBy(F.desc("total_revenue"), F.asc_nulls_last("category"))
    )


def customer_order_stats(orders: DataFrame) -> DataFrame:
    """Per buyer of paid orders: distinct paid orders and first and last time."""
    return (
        orders.where(is_paid())
        .groupBy("customer_id")
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            whole_second(F.min("order_ts")).alias("first_order_date"),
            whole_second(F.max("order_ts")).alias("last_order_date"),
        )
    )


def customer_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per buyer: exact spend over the lines of paid orders."""
    return (
        paid_order_values(orders, items)
        .groupBy("customer_id")
        .agg(money_sum("order_value").alias("total_spend"))
    )


def customers_orders(customers: DataFrame, orders: DataFrame, items: DataFrame,
                     unmatched: str = "defaults", revenue: DataFrame | None = None) -> DataFrame:
    """Every customer with paid-order count, spend and first and last paid time.

    ``unmatched="defaults"`` shows 0, 0.00 and the epoch for customers without
    paid activity; ``unmatched="null"`` gives standard outer-join nulls.
    Orders of unknown customers are ignored. ``revenue`` may pass in
    ``customer_revenue(orders, items)`` where it is at hand.
    """
    if unmatched not in ("defaults", "null"):
        raise ValueError("unmatched must be 'defaults' or 'null'")
    people = stg_customers(customers).select("customer_id", "full_name", "email")
    joined = (
        people.join(customer_order_stats(orders), "customer_id", "left")
        .join(customer_revenue(orders, items) if revenue is None else revenue, "customer_id", "left")
    )
    if unmatched == "defaults":
        epoch = ts_literal(DEFAULT_TIME)
        joined = joined.select(
            "customer_id", "full_name", "email",
            F.coalesce("total_orders", F.lit(DEFAULT_COUNT).cast("bigint")).alias("total_orders"),
            F.coalesce("total_spend", F.lit(0).cast("decimal(38,2)")).alias("total_spend"),
            F.coalesce("first_order_date", epoch).alias("first_order_date"),
            F.coalesce("last_order_date", epoch).alias("last_order_date"),
        )
    return joined.select(
        "customer_id", "full_name", "email", "total_orders", "total_spend",
        "first_order_date", "last_order_date",
    )


def revenue_reconciliation(daily: DataFrame, by_category: DataFrame,
                           by_customer: DataFrame) -> DataFrame:
    """Paid revenue summed in each mart, and whether it equals the daily mart's.

    Each mart collapses to one row before the union, so the comparison runs
    over three rows.
    """
    zero = F.lit(0).cast("decimal(38,2)")

    def total(df: DataFrame, mart: str, column: str) -> DataFrame:
        return df.agg(F.coalesce(money_sum(column), zero).alias("total_revenue")).select(
            F.lit(mart).alias("mart"), "total_revenue")

    totals = (
        total(daily, "dm_sales_daily", "total_revenue")
        .unionByName(total(by_category, "dm_sales_by_category", "total_revenue"))
        .unionByName(total(by_customer, "dm_customers_orders", "total_spend"))
    )
    daily_total = F.max(
        F.when(F.col("mart") == "dm_sales_daily", F.col("total_revenue"))
    ).over(Window.partitionBy(F.lit(1)))
    return totals.select(
        "mart", "total_revenue", (F.col("total_revenue") == daily_total).alias("matches_daily")
    )


DM_SALES_DAILY_SQL = """
SELECT CAST(o.order_ts AS DATE) AS date,
       CAST(count(DISTINCT o.order_id) AS BIGINT) AS total_orders,
       CAST(sum(i.item_price * i.qty) AS DECIMAL(38,2)) AS total_revenue
FROM src_orders o JOIN src_order_items i ON o.order_id = i.order_id
WHERE o.status = 'paid'
GROUP BY 1 ORDER BY 1
"""

DM_SALES_BY_CATEGORY_SQL = """
SELECT trim(p.category, ' ') AS category,
       CAST(sum(i.qty) AS BIGINT) AS total_qty_sold,
       CAST(sum(i.item_price * i.qty) AS DECIMAL(38,2)) AS total_revenue
FROM src_order_items i
JOIN src_products p ON i.product_id = p.product_id
JOIN src_orders o ON i.order_id = o.order_id
WHERE o.status = 'paid'
GROUP BY 1 ORDER BY total_revenue DESC, category NULLS LAST
"""

CUSTOMER_ORDER_STATS_SQL = """
SELECT customer_id, CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
       date_trunc('second', min(order_ts)) AS first_order_date,
       date_trunc('second', max(order_ts)) AS last_order_date
FROM src_orders WHERE status = 'paid' GROUP BY customer_id
"""

CUSTOMER_REVENUE_SQL = """
SELECT o.customer_id, CAST(sum(i.item_price * i.qty) AS DECIMAL(38,2)) AS total_spend
FROM src_orders o JOIN src_order_items i ON o.order_id = i.order_id
WHERE o.status = 'paid' GROUP BY o.customer_id
"""

_CUSTOMERS_ORDERS_BODY = f"""
WITH co AS ({CUSTOMER_ORDER_STATS_SQL}), cr AS ({CUSTOMER_REVENUE_SQL})
SELECT c.customer_id, trim(c.full_name, ' ') AS full_name,
       translate(trim(c.email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS email,
       {{orders}} AS total_orders, {{spend}} AS total_spend,
       {{first}} AS first_order_date, {{last}} AS last_order_date
FROM src_customers c
LEFT JOIN co ON c.customer_id = co.customer_id
LEFT JOIN cr ON c.customer_id = cr.customer_id
"""

DM_CUSTOMERS_ORDERS_SQL = _CUSTOMERS_ORDERS_BODY.format(
    orders="coalesce(co.total_orders, 0)",
    spend="coalesce(cr.total_spend, CAST(0 AS DECIMAL(38,2)))",
    first="coalesce(co.first_order_date, TIMESTAMP '1970-01-01 00:00:00')",
    last="coalesce(co.last_order_date, TIMESTAMP '1970-01-01 00:00:00')",
)

DM_CUSTOMERS_ORDERS_NULLS_SQL = _CUSTOMERS_ORDERS_BODY.format(
    orders="co.total_orders", spend="cr.total_spend",
    first="co.first_order_date", last="co.last_order_date",
)

REVENUE_RECONCILIATION_SQL = f"""
WITH d AS (SELECT sum(total_revenue) AS t FROM ({DM_SALES_DAILY_SQL})),
     c AS (SELECT sum(total_revenue) AS t FROM ({DM_SALES_BY_CATEGORY_SQL})),
     u AS (SELECT sum(total_spend) AS t FROM ({DM_CUSTOMERS_ORDERS_SQL}))
SELECT 'dm_sales_daily' AS mart, CAST(coalesce(d.t, 0) AS DECIMAL(38,2)) AS total_revenue, true AS matches_daily FROM d
UNION ALL
SELECT 'dm_sales_by_category', CAST(coalesce(c.t, 0) AS DECIMAL(38,2)), coalesce(c.t, 0) = coalesce(d.t, 0) FROM c, d
UNION ALL
SELECT 'dm_customers_orders', CAST(coalesce(u.t, 0) AS DECIMAL(38,2)), coalesce(u.t, 0) = coalesce(d.t, 0) FROM u, d
"""
