"""Audit each extract batch as it arrives: rows, orders, and late rows.

A row is late when its order_ts is earlier than the largest order_ts in any
batch with a smaller batch_id. Each micro-batch's (batch_id, order_id,
order_ts) rows are logged under its epoch; the report is then recomputed only
for batch ids at or above the smallest one the micro-batch touched, seeded
with the running maximum of the batches before it. When batches arrive in
order that is just the new batches; a batch arriving out of order recomputes
the batches after it, so the report stays exact.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.joins import join_dimension
from ledgerline.plans.store import TableStore
from ledgerline.streaming.common import (
    committed_attempt,
    epoch_dir,
    extract_stream,
    run_until_caught_up,
    write_once,
)

LOG_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("order_ts", T.TimestampNTZType()),
])

REPORT_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("n_orders", T.LongType()),
    T.StructField("late_rows", T.LongType()),
    T.StructField("max_order_ts", T.TimestampNTZType()),
])


def batch_report(rows: DataFrame, prior_max=None) -> DataFrame:
    """Per batch_id: rows, distinct orders, late rows and largest order_ts.

    ``prior_max`` is the largest order_ts of all batches before these (None
    when there are none).
    """
    stats = rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("order_id").alias("n_orders"),
        F.max("order_ts").alias("max_order_ts"),
    )
    earlier = Window.partitionBy(F.lit(0)).orderBy("batch_id").rowsBetween(
        Window.unboundedPreceding, -1)
    seed = F.lit(prior_max).cast("timestamp_ntz") if prior_max is not None else F.lit(None).cast(
        "timestamp_ntz")
    before = stats.select("batch_id", F.greatest(F.max("max_order_ts").over(earlier), seed)
                          .alias("before"))
    late = (join_dimension(rows, before, "batch_id")
            .groupBy("batch_id")
            .agg(F.count_if(F.col("order_ts") < F.col("before")).alias("late_rows")))
    return (stats.join(late, "batch_id")
            .select("batch_id", "n_rows", "n_orders", "late_rows", "max_order_ts"))


INDEX_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("epoch", T.LongType()),
])


def late_arrivals(spark: SparkSession, landing: str, root: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain the per-batch audit over the extract stream and return it.

    Besides the report, two small tables are kept: the logged rows of each
    micro-batch, and an index of which micro-batches hold which batch ids,
    so a micro-batch reads back only the logged rows it has to recompute.
    """
    store = TableStore(spark, root)
    log_dir = posixpath.join(root, "batch_rows")

    def apply(batch: DataFrame, epoch_id: int) -> None:
        rows_in = batch.select(*LOG_SCHEMA.fieldNames()).persist()
        try:
            write_once(rows_in, epoch_dir(log_dir, epoch_id))
            touched = sorted(r[0] for r in rows_in.select("batch_id").distinct().collect())
        finally:
            rows_in.unpersist()
        if not touched:
            return
        index = store.read("late_arrivals_index", INDEX_SCHEMA)
        fresh_index = spark.createDataFrame([(b, epoch_id) for b in touched], INDEX_SCHEMA)
        index = index.unionByName(fresh_index).distinct()
        store.publish("late_arrivals_index", index.coalesce(1))
        index = store.read("late_arrivals_index", INDEX_SCHEMA)
        low = touched[0]
        epochs = sorted(r[0] for r in index.where(F.col("batch_id") >= low)
                        .select("epoch").distinct().collect())
        paths = [committed_attempt(spark, epoch_dir(log_dir, e)) for e in epochs]
        rows = (spark.read.schema(LOG_SCHEMA).parquet(*[p for p in paths if p])
                .where(F.col("batch_id") >= low))
        report = store.read("late_arrivals", REPORT_SCHEMA)
        prior = report.where(F.col("batch_id") < low)
        prior_max = prior.agg(F.max("max_order_ts").cast("string")).first()[0]
        fresh = batch_report(rows, prior_max)
        store.publish("late_arrivals", prior.unionByName(fresh).coalesce(1))

    run_until_caught_up(extract_stream(spark, landing, max_files_per_trigger), checkpoint,
                        each_batch=apply)
    return store.read("late_arrivals", REPORT_SCHEMA)


STREAM_LATE_ARRIVALS_SQL = """
WITH b AS (
  SELECT batch_id, count(*) AS n_rows, count(DISTINCT order_id) AS n_orders, max(order_ts) AS max_order_ts
  FROM order_extracts GROUP BY batch_id),
p AS (
  SELECT batch_id, max(max_order_ts) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM b),
l AS (
  SELECT e.batch_id, count(*) FILTER (WHERE e.order_ts < p.before) AS late_rows
  FROM order_extracts e JOIN p USING (batch_id) GROUP BY e.batch_id)
SELECT b.batch_id, CAST(b.n_rows AS BIGINT) AS n_rows, CAST(b.n_orders AS BIGINT) AS n_orders,
       CAST(l.late_rows AS BIGINT) AS late_rows, b.max_order_ts
FROM b JOIN l USING (batch_id)
"""
