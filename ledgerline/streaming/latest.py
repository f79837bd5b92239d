"""Keep the latest extracted version of every order, and figures derived from it.

Each micro-batch is reduced to one row per order, its latest extraction, and
appended to a log of versions, so its cost does not depend on how many orders
there are. Readers fold the log to the newest version of each order; a version
that arrives late therefore never wins. Once the log has many segments, the
folded rows take its place.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import schemas
from ledgerline.functions import whole_second
from ledgerline.operators import marts
from ledgerline.operators.versions import latest_versions
from ledgerline.plans.partitions import MonthPartitionedTable
from ledgerline.streaming.common import append_stream, extract_stream, latest_in_batch

LATEST_SCHEMA = T.StructType(schemas.ORDERS.fields + [
    T.StructField("extracted_at", T.TimestampNTZType())])
# The log is folded when it has more segments than this.
MAX_SEGMENTS = 50


def latest_order_status(spark: SparkSession, landing: str, root: str, checkpoint: str,
                        max_files_per_trigger: int | None = None,
                        max_segments: int = MAX_SEGMENTS) -> DataFrame:
    """The latest extracted version of every order seen so far."""
    table = MonthPartitionedTable(spark, posixpath.join(root, "latest_orders"), LATEST_SCHEMA)

    def versions(batch: DataFrame) -> DataFrame:
        return latest_in_batch(batch).withColumn("order_ts", whole_second("order_ts"))

    def fold() -> None:
        if table.segment_count() > max_segments:
            table.compact(lambda stored: latest_versions(stored.select(*LATEST_SCHEMA.fieldNames())))

    append_stream(spark, extract_stream(spark, landing, max_files_per_trigger), checkpoint, table, versions, fold)
    return latest_versions(table.read())


def orders_by_status(spark: SparkSession, landing: str, root: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Orders per exact status, each order counted once under its latest status."""
    latest = latest_order_status(spark, landing, root, checkpoint, max_files_per_trigger)
    return latest.groupBy("status").agg(F.count(F.lit(1)).alias("order_count"))


def sales_daily(spark: SparkSession, landing: str, items: DataFrame, root: str,
                checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily paid orders and revenue by each order's current status, lines static."""
    return marts.sales_daily(latest_order_status(spark, landing, root, checkpoint, max_files_per_trigger), items)


_LATEST_SQL = """
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) AS rn
                 FROM order_extracts) WHERE rn = 1)
"""

STREAM_LATEST_ORDER_STATUS_SQL = f"""
WITH {_LATEST_SQL}
SELECT order_id, customer_id, date_trunc('second', order_ts) AS order_ts, status, extracted_at FROM latest
"""

STREAM_ORDERS_BY_STATUS_SQL = f"""
WITH {_LATEST_SQL}
SELECT status, CAST(count(*) AS BIGINT) AS order_count FROM latest GROUP BY status
"""

STREAM_SALES_DAILY_SQL = f"""
WITH {_LATEST_SQL},
v AS (SELECT order_id, sum(item_price * qty) AS value FROM src_order_items GROUP BY order_id)
SELECT CAST(l.order_ts AS DATE) AS date, CAST(count(*) AS BIGINT) AS total_orders,
       CAST(sum(v.value) AS DECIMAL(38,2)) AS total_revenue
FROM latest l JOIN v ON l.order_id = v.order_id
WHERE l.status = 'paid' GROUP BY 1 ORDER BY 1
"""
