"""Load the shop tables under their constraints and set aside the rows that break one.

Accepted rows become the tables ``customers``, ``products``, ``orders`` and
``order_items``. The others keep all their columns in ``NAME_quarantine``,
with the constraints they break in ``reasons``. Rows that belong to a rejected
row are rejected too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.joins import join_dimension
from ledgerline.operators.quality import ACCEPTED_STATUSES
from ledgerline.plans import fs
from ledgerline.plans.scratch import stage_at
from ledgerline.plans.store import TableStore


def _publish(store: TableStore, name: str, rows: DataFrame, columns: list[str], broken: dict[str, Column]) -> DataFrame:
    """Split ``rows`` by nulls and the ``broken`` constraints; returns the accepted ones as stored."""
    nulls = [F.when(F.col(c).isNull(), f"{c} is null") for c in columns]
    reasons = F.concat_ws("; ", *nulls, *(F.when(condition, reason) for reason, condition in broken.items()))
    path = store.scratch_dir(name)
    checked = stage_at(rows.select(*columns, reasons.alias("reasons")), path)
    store.publish(f"{name}_quarantine", checked.where("reasons != ''"))
    store.publish(name, checked.where("reasons = ''").drop("reasons"))
    fs.delete_own(store.spark, path)
    return store.read(name)


def _known(accepted: DataFrame, key: str, flag: str) -> DataFrame:
    return accepted.select(key).distinct().withColumn(flag, F.lit(True))


def load_with_quarantine(store: TableStore, customers: DataFrame, products: DataFrame,
                         orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Load all four tables; returns the number of accepted and rejected rows of each."""
    first = customers.where("email IS NOT NULL").groupBy("email").agg(F.min("customer_id").alias("first_id"))
    people = _publish(store, "customers", customers.join(first, "email", "left"), customers.columns,
                      {"email belongs to another customer": F.col("customer_id") != F.col("first_id")})
    goods = _publish(store, "products", products, products.columns, {"price is negative": F.col("price") < 0})
    placed = _publish(store, "orders", join_dimension(orders, _known(people, "customer_id", "buyer"), "customer_id", "left"),
                      orders.columns, {"status is unknown": ~F.col("status").isin(*ACCEPTED_STATUSES),
                                       "customer is missing or rejected": F.col("buyer").isNull()})
    lines = order_items.join(_known(placed, "order_id", "placed"), "order_id", "left")
    _publish(store, "order_items", join_dimension(lines, _known(goods, "product_id", "sold"), "product_id", "left"),
             order_items.columns, {"qty is not positive": F.col("qty") <= 0, "item_price is negative": F.col("item_price") < 0,
                                   "order is missing or rejected": F.col("placed").isNull(),
                                   "product is missing or rejected": F.col("sold").isNull()})
    names = ["customers", "products", "orders", "order_items"]
    counts = [(n, store.read(n).count(), store.read(f"{n}_quarantine").count()) for n in names]
    return store.spark.createDataFrame(counts, "table_name string, accepted_rows bigint, rejected_rows bigint")


LOAD_WITH_QUARANTINE_SQL = """
WITH c AS (SELECT * FROM src_customers WHERE COLUMNS(*) IS NOT NULL
             AND customer_id = (SELECT min(customer_id) FROM src_customers s WHERE s.email = src_customers.email)),
p AS (SELECT * FROM src_products WHERE COLUMNS(*) IS NOT NULL AND price >= 0),
o AS (SELECT * FROM src_orders WHERE COLUMNS(*) IS NOT NULL AND status IN ('new', 'paid', 'cancelled')
        AND customer_id IN (SELECT customer_id FROM c)),
i AS (SELECT * FROM src_order_items WHERE COLUMNS(*) IS NOT NULL AND qty > 0 AND item_price >= 0
        AND order_id IN (SELECT order_id FROM o) AND product_id IN (SELECT product_id FROM p)),
n AS (SELECT 'customers' AS table_name, (SELECT count(*) FROM c) AS accepted_rows, (SELECT count(*) FROM src_customers) AS n
      UNION ALL SELECT 'products', (SELECT count(*) FROM p), (SELECT count(*) FROM src_products)
      UNION ALL SELECT 'orders', (SELECT count(*) FROM o), (SELECT count(*) FROM src_orders)
      UNION ALL SELECT 'order_items', (SELECT count(*) FROM i), (SELECT count(*) FROM src_order_items))
SELECT table_name, accepted_rows, n - accepted_rows AS rejected_rows FROM n
"""
