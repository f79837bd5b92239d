"""The history of every order: which buyer, time and status held from when to when."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import schemas
from ledgerline.functions import whole_second
from ledgerline.plans import fs
from ledgerline.plans.partitions import by_id_range
from ledgerline.plans.scratch import stage_at
from ledgerline.plans.store import TableStore

VERSIONS = T.StructType(schemas.ORDERS.fields + [T.StructField("extracted_at", T.TimestampNTZType())])
HISTORY = T.StructType(schemas.ORDERS.fields + [T.StructField(name, T.TimestampNTZType()) for name in ("valid_from", "valid_to")])


def order_history(versions: DataFrame) -> DataFrame:
    """One row for each change of an order, valid until the next one.

    ``versions`` has one row per order and extraction. A version opens a row
    if buyer, time or status differ from the version before; null equals null.
    """
    in_time = Window.partitionBy("order_id").orderBy("valid_from")
    state = F.struct("customer_id", "order_ts", "status")
    changed = (versions.withColumnRenamed("extracted_at", "valid_from")
               .withColumn("before", F.lag(state).over(in_time))
               .where(F.col("before").isNull() | ~F.col("before").eqNullSafe(state)))
    return changed.select("order_id", "customer_id", "order_ts", "status", "valid_from",
                          F.lead("valid_from").over(in_time).alias("valid_to"))


def snapshot_orders(store: TableStore, extracts: DataFrame) -> DataFrame:
    """Add extract rows to the stored versions and bring the history of their orders up to date.

    Versions already stored are skipped, so batches may come again, in pieces
    and in any order. Both tables are stored by ranges of order ids, and only the
    ranges that the batch's orders lie in are read or replaced. The history
    follows from the versions alone, so a run that broke off is completed by a
    repeat of its batch.
    """
    spark, root = store.spark, store.root
    stored = by_id_range(spark, posixpath.join(root, "order_versions_by_id"), VERSIONS)
    periods = by_id_range(spark, posixpath.join(root, "order_periods"), HISTORY)
    key = ["order_id", "extracted_at"]
    rows = extracts.select("order_id", "customer_id", whole_second("order_ts").alias("order_ts"), "status", "extracted_at")
    path = store.scratch_dir("order-versions")
    batch = stage_at(rows.dropDuplicates(key), path, VERSIONS)
    ranges = stored.parts_of(batch)
    stored.append(batch.join(stored.read(parts=ranges).select(*key), key, "left_anti"))
    orders = batch.select("order_id").distinct()
    current = order_history(stored.read(parts=ranges).join(orders, "order_id", "left_semi"))
    periods.replace(ranges, lambda old: old.drop(periods.part_name).join(orders, "order_id", "left_anti").unionByName(current))
    fs.delete_own(spark, path)
    return periods.read()


SNAPSHOT_ORDERS_SQL = """
WITH v AS (SELECT DISTINCT order_id, customer_id, date_trunc('second', order_ts) AS order_ts, status, extracted_at
           FROM order_extracts),
p AS (SELECT *, row_number() OVER w AS n, lag(customer_id) OVER w AS c, lag(order_ts) OVER w AS t, lag(status) OVER w AS s
      FROM v WINDOW w AS (PARTITION BY order_id ORDER BY extracted_at))
SELECT order_id, customer_id, order_ts, status, extracted_at AS valid_from,
       lead(extracted_at) OVER (PARTITION BY order_id ORDER BY extracted_at) AS valid_to
FROM p WHERE n = 1 OR customer_id IS DISTINCT FROM c OR order_ts IS DISTINCT FROM t OR status IS DISTINCT FROM s
"""
