"""Pieces shared by the extract stream jobs."""

from __future__ import annotations

import posixpath
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerline import schemas
from ledgerline.plans import fs
from ledgerline.plans.partitions import MonthPartitionedTable
from ledgerline.sources import stream_source

SUCCESS = "_SUCCESS"


def extract_stream(spark: SparkSession, landing: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_source(spark, landing, schemas.ORDER_EXTRACTS, max_files_per_trigger)


def run_until_caught_up(stream: DataFrame, checkpoint: str, *, sink_path: str | None = None,
                        each_batch: Callable[[DataFrame, int], None] | None = None,
                        name: str | None = None) -> None:
    """Process every available file once, then stop; progress lives in ``checkpoint``."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    if each_batch is not None:
        query = writer.foreachBatch(each_batch).start()
    else:
        query = writer.format("parquet").outputMode("append").start(sink_path)
    query.awaitTermination()


def stream_name(spark: SparkSession, checkpoint: str) -> str:
    """A name kept in ``checkpoint``, so that a stream started afresh gets a new one."""
    path = posixpath.join(checkpoint, "stream_name")
    fs.write_new(spark, path, uuid.uuid4().hex)
    return fs.read_text(spark, path)


def append_stream(spark: SparkSession, stream: DataFrame, checkpoint: str, table: MonthPartitionedTable,
                  change: Callable[[DataFrame], DataFrame], after: Callable[[], None] | None = None) -> None:
    """Append ``change`` of every new micro-batch to ``table``, exactly once each; then call ``after``."""
    name = stream_name(spark, checkpoint)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        table.append(change(batch), name, epoch_id)
        if after:
            after()

    run_until_caught_up(stream, checkpoint, each_batch=apply)


def committed(spark: SparkSession, path: str) -> bool:
    return fs.exists(spark, posixpath.join(path, SUCCESS))


def committed_attempt(spark: SparkSession, epoch_folder: str) -> str | None:
    """The first committed attempt folder of a micro-batch's output, if any."""
    for name in fs.list_dirs(spark, epoch_folder):
        path = posixpath.join(epoch_folder, name)
        if name.startswith("attempt-") and committed(spark, path):
            return path
    return None


def write_once(df: DataFrame, epoch_folder: str) -> None:
    """Write a micro-batch's output unless an earlier attempt committed it.

    Each attempt writes to a folder of its own, so a replayed micro-batch
    never touches what an earlier attempt left; readers take the first
    committed attempt.
    """
    spark = df.sparkSession
    if committed_attempt(spark, epoch_folder) is None:
        attempt = posixpath.join(epoch_folder, f"attempt-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}")
        df.write.mode("errorifexists").parquet(attempt)


def epoch_dir(folder: str, epoch_id: int) -> str:
    return posixpath.join(folder, f"epoch={epoch_id:012d}")


def latest_in_batch(batch: DataFrame) -> DataFrame:
    """Per order, the micro-batch row with the greatest extracted_at."""
    from ledgerline.operators.versions import latest_versions

    return latest_versions(batch.select(*schemas.ORDER_EXTRACTS.fieldNames()))
