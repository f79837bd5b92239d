"""Ingest arriving order extract files into raw orders exactly once each.

The rows go to the same raw orders as those of the batch loads. A micro-batch
is committed with its number, so after a restart no file is added twice and
none is skipped. Rows are not filtered by time, so late rows are kept; nothing
is deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerline.operators.versions import conform_orders
from ledgerline.plans.store import TableStore
from ledgerline.streaming.common import append_stream, extract_stream


def ingest_order_files(store: TableStore, landing: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    append_stream(store.spark, extract_stream(store.spark, landing, max_files_per_trigger), checkpoint,
                  store.raw_orders_table, conform_orders)
    return store.raw_orders()


STREAM_INCREMENTAL_ORDERS_SQL = """
SELECT order_id, customer_id, date_trunc('second', order_ts) AS order_ts, status FROM order_extracts
"""
