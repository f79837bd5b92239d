"""Fixed schemas of the source, raw and mart tables.

Sources are read with these schemas instead of inferring them, after a check
of the stored schema, so a changed extract fails with a clear message rather
than silently reshaping the warehouse.
"""

from __future__ import annotations

from pyspark.sql import types as T

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DecimalType(12, 2)),
])

ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_ts", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
])

ORDER_ITEMS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("qty", T.IntegerType()),
    T.StructField("item_price", T.DecimalType(12, 2)),
])

ORDER_EXTRACTS = T.StructType(ORDERS.fields + [
    T.StructField("extracted_at", T.TimestampNTZType()),
    T.StructField("batch_id", T.LongType()),
])

MERGED_VERSIONS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("extracted_at", T.TimestampNTZType()),
])

# Raw orders are stored partitioned by the month of order_ts.
RAW_ORDERS_PARTITIONED = T.StructType(ORDERS.fields + [
    T.StructField("order_month", T.StringType()),
])

CURSOR = T.StructType([T.StructField("cursor", T.TimestampNTZType())])

SOURCE_SCHEMAS = {
    "src_customers": CUSTOMERS,
    "src_products": PRODUCTS,
    "src_orders": ORDERS,
    "src_order_items": ORDER_ITEMS,
    "order_extracts": ORDER_EXTRACTS,
}
