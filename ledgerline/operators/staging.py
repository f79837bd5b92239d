"""Staging models: the raw tables cleaned, one row per raw row.

Nothing here merges or drops rows; cleaning never deduplicates, even when
two cleaned e-mails coincide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerline.functions import clean_email, is_paid, strip_spaces, whole_second


def stg_customers(raw_customers: DataFrame) -> DataFrame:
    return raw_customers.select(
        "customer_id",
        strip_spaces("full_name").alias("full_name"),
        clean_email("email").alias("email"),
        whole_second("created_at").alias("created_at"),
    )


def stg_products(raw_products: DataFrame) -> DataFrame:
    return raw_products.select(
        "product_id",
        strip_spaces("name").alias("name"),
        strip_spaces("category").alias("category"),
        "price",
    )


def stg_orders(raw_orders: DataFrame) -> DataFrame:
    """Whole-second order times; status and repeated orders left alone."""
    return raw_orders.select(
        "order_id", "customer_id", whole_second("order_ts").alias("order_ts"), "status"
    )


def stg_order_items(raw_order_items: DataFrame) -> DataFrame:
    return raw_order_items.select("order_id", "product_id", "qty", "item_price")


def paid_orders(orders: DataFrame) -> DataFrame:
    """Orders whose status is exactly 'paid', with whole-second times."""
    return stg_orders(orders).where(is_paid("status"))


STG_CUSTOMERS_SQL = """
SELECT customer_id, trim(full_name, ' ') AS full_name,
       translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS email,
       date_trunc('second', created_at) AS created_at
FROM src_customers
"""

STG_PRODUCTS_SQL = """
SELECT product_id, trim(name, ' ') AS name, trim(category, ' ') AS category, price
FROM src_products
"""

STG_ORDERS_SQL = """
SELECT order_id, customer_id, date_trunc('second', order_ts) AS order_ts, status FROM src_orders
"""

STG_ORDER_ITEMS_SQL = "SELECT order_id, product_id, qty, item_price FROM src_order_items"

PAID_ORDERS_SQL = """
SELECT order_id, customer_id, date_trunc('second', order_ts) AS order_ts, status
FROM src_orders WHERE status = 'paid'
"""
