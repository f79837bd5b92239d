"""Drop redelivered copies from the order extract stream.

Rows equal in (order_id, extracted_at) are copies. A copy can arrive days
after its original, so instead of holding every key ever seen in streaming
state, each micro-batch is checked against the target itself: the target is
partitioned by extraction day, and copies share their extraction time, so
only the days present in the micro-batch are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import schemas
from ledgerline.plans import fs
from ledgerline.streaming.common import extract_stream, run_until_caught_up

DAY = "extracted_day"
TARGET_SCHEMA = T.StructType(schemas.ORDER_EXTRACTS.fields + [T.StructField(DAY, T.DateType())])
KEY = ["order_id", "extracted_at"]


def _read_target(spark: SparkSession, target: str) -> DataFrame:
    if not fs.exists(spark, target):
        spark.createDataFrame([], TARGET_SCHEMA).write.partitionBy(DAY).parquet(target)
    return spark.read.schema(TARGET_SCHEMA).parquet(target)


def dedup_extract_files(spark: SparkSession, landing: str, target: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    def apply(batch: DataFrame, epoch_id: int) -> None:
        # The micro-batch is used twice (its days, then the rows), so keep it
        # for the length of this call instead of reading its files again.
        rows = batch.dropDuplicates(KEY).withColumn(DAY, F.to_date("extracted_at")).persist()
        try:
            days = [r[0] for r in rows.select(DAY).distinct().collect()]
            if not days:
                return
            seen = _read_target(spark, target).where(F.col(DAY).isin(days)).select(*KEY)
            fresh = rows.join(seen, KEY, "left_anti")
            # Range-partition on (day, order) so each task writes a contiguous
            # run of days (about one file per day) while a very large day is
            # still split over several tasks.
            (fresh.select(*TARGET_SCHEMA.fieldNames())
             .repartitionByRange(DAY, "order_id").sortWithinPartitions(DAY, "order_id")
             .write.mode("append").partitionBy(DAY).parquet(target))
        finally:
            rows.unpersist()

    _read_target(spark, target)
    run_until_caught_up(extract_stream(spark, landing, max_files_per_trigger), checkpoint,
                        each_batch=apply)
    return _read_target(spark, target).drop(DAY)


STREAM_DEDUP_EXTRACTS_SQL = """
SELECT order_id, customer_id, order_ts, status, extracted_at, batch_id FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id, extracted_at) AS rn FROM order_extracts)
WHERE rn = 1
"""
