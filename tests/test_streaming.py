"""Stream jobs over extract files arriving in two waves, with a restart between.

Rows built here (names, e-mails, amounts) are made up for the tests.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.plans import loads
from ledgerline.plans.store import TableStore
from ledgerline.sources import read_source
from ledgerline.streaming import dedup, ingest, late, latest
from tests.conftest import assert_same_rows, data_dir


@pytest.fixture(scope="module")
def landing(spark):
    """The extract feed split into one folder of files per batch, in two waves."""
    source = os.path.join(data_dir("sf0.01"), "order_extracts.parquet")
    extracts = read_source(spark, source, schemas.ORDER_EXTRACTS)
    ids = sorted(r[0] for r in extracts.select("batch_id").distinct().collect())
    cut = ids[len(ids) // 2]
    root = tempfile.mkdtemp(prefix="ledgerline-landing-")
    staged = os.path.join(root, "all")
    extracts.repartition("batch_id").write.partitionBy("batch_id").parquet(staged)
    return spark, root, staged, cut


def _wave(spark, staged, folder, wave_filter):
    df = spark.read.parquet(staged).where(wave_filter)
    # The partition column comes back as int; write the feed with its fixed types.
    typed = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.ORDER_EXTRACTS.fields]
    df.select(*typed).repartition(16, "batch_id").write.mode("append").parquet(folder)


def _run_twice(landing, job):
    spark, root, staged, cut = landing
    folder = tempfile.mkdtemp(prefix="feed-", dir=root)
    work = tempfile.mkdtemp(prefix="work-", dir=root)
    _wave(spark, staged, folder, F.col("batch_id") < cut)
    job(spark, folder, work, max_files_per_trigger=5)
    _wave(spark, staged, folder, F.col("batch_id") >= cut)
    return job(spark, folder, work, max_files_per_trigger=5)


def test_ingest_restart_loads_each_file_once(landing):
    out = _run_twice(landing, lambda s, f, w, **k: ingest.ingest_order_files(
        TableStore(s, w), f, f"{w}/cp", **k))
    assert_same_rows(out, ingest.STREAM_INCREMENTAL_ORDERS_SQL, data_dir("sf0.01"))


def test_dedup_restart_lets_no_copy_through(landing):
    out = _run_twice(landing, lambda s, f, w, **k: dedup.dedup_extract_files(
        s, f, f"{w}/once", f"{w}/cp", **k))
    assert_same_rows(out.select("order_id", "extracted_at"),
                     "SELECT DISTINCT order_id, extracted_at FROM order_extracts",
                     data_dir("sf0.01"))


def test_latest_status_restart(landing):
    out = _run_twice(landing, lambda s, f, w, **k: latest.latest_order_status(
        s, f, w, f"{w}/cp", **k))
    assert_same_rows(out, latest.STREAM_LATEST_ORDER_STATUS_SQL, data_dir("sf0.01"))


def test_latest_status_with_a_folded_log(landing):
    out = _run_twice(landing, lambda s, f, w, **k: latest.latest_order_status(
        s, f, w, f"{w}/cp", max_segments=1, **k))
    assert_same_rows(out, latest.STREAM_LATEST_ORDER_STATUS_SQL, data_dir("sf0.01"))


def test_stream_and_batch_share_raw_orders(landing, warehouse):
    spark, _, staged, cut = landing
    feed = tempfile.mkdtemp(prefix="feed-")
    _wave(spark, staged, feed, F.col("batch_id") < cut)
    store = TableStore(spark, warehouse)
    streamed = ingest.ingest_order_files(store, feed, f"{warehouse}/cp").count()
    batch = spark.read.schema(schemas.ORDER_EXTRACTS).parquet(feed).limit(50)
    assert loads.append_orders(store, batch).count() == streamed + 50


def test_replayed_micro_batch_adds_nothing(spark, warehouse):
    table = TableStore(spark, warehouse).raw_orders_table
    rows = spark.createDataFrame([(1, 1, None, "new")], schemas.ORDERS)
    for epoch in (0, 0, 1):
        table.append(rows, "feed", epoch)
    assert table.read().count() == 2


def test_orders_by_status_restart(landing):
    out = _run_twice(landing, lambda s, f, w, **k: latest.orders_by_status(
        s, f, w, f"{w}/cp", **k))
    assert_same_rows(out, latest.STREAM_ORDERS_BY_STATUS_SQL, data_dir("sf0.01"))


def test_sales_daily_restart(landing):
    spark = landing[0]
    items = read_source(spark, os.path.join(data_dir("sf0.01"), "src_order_items.parquet"),
                        schemas.ORDER_ITEMS)
    out = _run_twice(landing, lambda s, f, w, **k: latest.sales_daily(
        s, f, items, w, f"{w}/cp", **k))
    assert_same_rows(out, latest.STREAM_SALES_DAILY_SQL, data_dir("sf0.01"), ordered=True)


def test_late_arrivals_restart(landing):
    out = _run_twice(landing, lambda s, f, w, **k: late.late_arrivals(
        s, f, w, f"{w}/cp", **k))
    assert_same_rows(out, late.STREAM_LATE_ARRIVALS_SQL, data_dir("sf0.01"))
