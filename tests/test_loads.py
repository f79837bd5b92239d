"""Load jobs: atomic refresh, retried increments, replay, backfill and merge.

Rows built here (names, e-mails, amounts) are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.plans import loads
from ledgerline.plans.store import TableStore
from ledgerline.sources import read_sources
from tests import fixtures
from tests.conftest import data_dir
from tests.fixtures import T


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_failed_refresh_keeps_previous_version(spark, warehouse):
    store = TableStore(spark, warehouse)
    c, *_ = fixtures.frames(spark)
    loads.full_refresh(store, "raw_customers", c, schemas.CUSTOMERS)
    before = _rows(store.read("raw_customers"))
    broken = c.withColumn("full_name", F.when(F.col("customer_id") == 3,
                                              F.raise_error(F.lit("source went away")))
                          .otherwise(F.col("full_name")))
    with pytest.raises(Exception):
        loads.full_refresh(store, "raw_customers", broken, schemas.CUSTOMERS)
    assert _rows(store.read("raw_customers")) == before
    assert store.read("raw_customers").where("customer_id = 1").first().created_at == T(2024, 1, 1, 9)


def test_refresh_from_empty_source_publishes_empty_table(spark, warehouse):
    store = TableStore(spark, warehouse)
    c, *_ = fixtures.frames(spark)
    loads.full_refresh(store, "raw_customers", c, schemas.CUSTOMERS)
    empty = spark.createDataFrame([], schemas.CUSTOMERS)
    assert loads.full_refresh(store, "raw_customers", empty, schemas.CUSTOMERS).count() == 0


def test_increment_keeps_cursor_fraction_and_is_strict(spark, warehouse):
    store = TableStore(spark, warehouse)
    _, _, orders, _ = fixtures.frames(spark)
    first = orders.where("order_id in (100, 101)")
    assert loads.incremental_load_orders(store, first).count() == 2
    assert store.read_cursor() == "2024-03-01 23:59:59.900000"
    assert loads.incremental_load_orders(store, first).count() == 2
    loads.incremental_load_orders(store, orders)
    assert store.read_cursor() == "2024-03-04 12:00:00.000000"
    late = spark.createDataFrame([(106, 1, T(2024, 3, 2, 9), "paid"),
                                  (107, 1, T(2024, 3, 4, 12), "paid")], schemas.ORDERS)
    raw = loads.incremental_load_orders(store, orders.unionByName(late))
    assert sorted(r.order_id for r in raw.collect()) == [100, 101, 102, 103, 104, 105]


def test_retry_after_crash_before_cursor_adds_nothing(spark, warehouse):
    store = TableStore(spark, warehouse)
    _, _, orders, _ = fixtures.frames(spark)
    loads.incremental_load_orders(store, orders.where("order_id < 102"))
    store.append_raw_orders(loads.conform(orders.where("order_id >= 102"), schemas.ORDERS))
    raw = loads.incremental_load_orders(store, orders)
    assert raw.count() == 6 and raw.select("order_id").distinct().count() == 6
    assert store.read_cursor() == "2024-03-04 12:00:00.000000"


def test_replay_in_pieces_equals_replay_at_once(spark, tmp_path):
    source = data_dir("sf0.001")
    extracts = read_sources(spark, source).order_extracts
    whole = _rows(loads.replay_daily_loads(TableStore(spark, str(tmp_path / "a")), extracts))
    pieces = TableStore(spark, str(tmp_path / "b"))
    for _ in range(3):
        loads.replay_daily_loads(pieces, extracts, max_batches=80)
    assert _rows(pieces.raw_orders()) == whole
    again = loads.replay_daily_loads(pieces, extracts)
    assert _rows(again) == whole


def _raw_with(store, rows):
    store.append_raw_orders(loads.conform(rows, schemas.ORDERS))


def test_backfill_replaces_days_and_leaves_cursor(spark, warehouse):
    store = TableStore(spark, warehouse)
    _, _, orders, _ = fixtures.frames(spark)
    stale = orders.where("order_id <= 103").unionByName(orders.where("order_id = 102"))
    _raw_with(store, stale)
    store.write_cursor("2024-03-02 00:00:00")
    changed = orders.withColumn("status", F.when(F.col("order_id") == 104, "paid")
                                .otherwise(F.col("status")))
    out = _rows(loads.backfill_date_range(store, changed, "2024-03-02", "2024-03-04"))
    got = sorted((r[0], r[3]) for r in out.elements())
    assert got == [(100, "paid"), (101, "paid"), (102, "paid"), (103, "cancelled"),
                   (104, "paid"), (105, "paid")]
    assert store.read_cursor() == "2024-03-02 00:00:00.000000"
    assert _rows(loads.backfill_date_range(store, changed, "2024-03-02", "2024-03-04")) == out


def test_backfill_no_ops(spark, warehouse):
    store = TableStore(spark, warehouse)
    _, _, orders, _ = fixtures.frames(spark)
    _raw_with(store, orders)
    before = _rows(store.raw_orders())
    assert _rows(loads.backfill_date_range(store, orders.limit(0), None, "2024-03-04")) == before
    assert _rows(loads.backfill_date_range(store, orders.limit(0), "2024-03-05", "2024-03-01")) == before


def test_backfill_can_empty_a_month(spark, warehouse):
    store = TableStore(spark, warehouse)
    _, _, orders, _ = fixtures.frames(spark)
    _raw_with(store, orders)
    out = loads.backfill_date_range(store, orders.limit(0), "2024-03-01", "2024-03-31")
    assert out.count() == 0


def test_merge_keeps_latest_version_and_reapply_is_harmless(spark, warehouse):
    store = TableStore(spark, warehouse)
    rows = [
        (1, 7, T(2024, 3, 1, 10), "new", T(2024, 3, 2, 1), 20240302),
        (1, 7, T(2024, 3, 1, 10), "paid", T(2024, 3, 3, 1), 20240303),
        (2, 8, T(2024, 3, 31, 23), "new", T(2024, 4, 1, 1), 20240401),
        (2, 8, T(2024, 3, 31, 23), "new", T(2024, 4, 1, 1), 20240401),
        (3, 9, T(2024, 4, 2, 5), None, T(2024, 4, 3, 1), 20240403),
    ]
    extracts = spark.createDataFrame(rows, schemas.ORDER_EXTRACTS)
    loads.merge_orders(store, extracts.where("batch_id <= 20240302"))
    out = _rows(loads.merge_orders(store, extracts))
    want = {(1, 7, T(2024, 3, 1, 10), "paid"), (2, 8, T(2024, 3, 31, 23), "new"),
            (3, 9, T(2024, 4, 2, 5), None)}
    assert out == Counter(want)
    assert _rows(loads.merge_orders(store, extracts.where("batch_id = 20240302"))) == out


def test_load_if_empty_writes_once(spark, warehouse):
    store = TableStore(spark, warehouse)
    c, p, o, i = fixtures.frames(spark)
    assert loads.load_if_empty(store, c, p, o, i)
    assert not loads.load_if_empty(store, c, p, o.limit(1), i)
    counts = {r.table_name: r.row_count for r in
              loads.table_counts(store, list(loads.TARGET_TABLES)).collect()}
    assert counts == {"customers": 4, "products": 4, "orders": 6, "order_items": 7}


def test_load_if_empty_with_empty_customers_still_writes_the_rest(spark, warehouse):
    store = TableStore(spark, warehouse)
    c, p, o, i = fixtures.frames(spark)
    assert loads.load_if_empty(store, c.limit(0), p, o, i)
    assert loads.load_if_empty(store, c.limit(0), p, o, i)


def test_clustered_write_sorts_files_by_time(spark, tmp_path):
    source = data_dir("sf0.001")
    orders = read_sources(spark, source).orders
    out = loads.write_clustered_orders(orders, str(tmp_path / "clustered"), partitions=4)
    assert out.count() == orders.count()
    parts = [p for p in os.listdir(tmp_path / "clustered") if p.startswith("order_month=")]
    assert len(parts) >= 2
    per_file = (out.withColumn("f", F.input_file_name()).groupBy("f")
                .agg(F.min("order_ts").alias("lo"), F.max("order_ts").alias("hi"))
                .orderBy("lo").collect())
    for a, b in zip(per_file, per_file[1:]):
        assert a.hi <= b.lo


def test_insert_ignore_conflicts_keeps_first_email_and_all_nulls(spark):
    from ledgerline.operators.versions import insert_ignore_conflicts

    rows = [(5, "e", "a@x", T(2024, 1, 1)), (2, "b", "a@x", T(2024, 1, 1)),
            (3, "c", None, T(2024, 1, 1)), (4, "d", None, T(2024, 1, 1)),
            (6, "f", "", T(2024, 1, 1)), (7, "g", "", T(2024, 1, 1)),
            (8, "h", "A@x", T(2024, 1, 1)), (9, "i", "old@x", T(2024, 1, 1))]
    df = spark.createDataFrame(rows, schemas.CUSTOMERS)
    target = spark.createDataFrame([(1, "z", "old@x", T(2020, 1, 1))], schemas.CUSTOMERS)
    got = sorted(r.customer_id for r in insert_ignore_conflicts(target, df).collect())
    assert got == [2, 3, 4, 6, 8]


def test_month_listing_spans_years():
    assert loads_months(dt.date(2024, 11, 5), dt.date(2025, 2, 1)) == [
        "2024-11", "2024-12", "2025-01", "2025-02"]


def loads_months(a, b):
    from ledgerline.plans.loads import _months_between

    return _months_between(a, b)


def test_increment_job_continues_from_the_stored_cursor(spark, warehouse):
    from ledgerline import jobs

    source = data_dir("sf0.001")
    first = jobs.incremental_load_orders(spark, source, warehouse, start_cursor="2026-12-01 00:00:00").count()
    store = TableStore(spark, warehouse)
    stored = store.read_cursor()
    again = jobs.incremental_load_orders(spark, source, warehouse, start_cursor="1970-01-01 00:00:00")
    assert again.count() == first and store.read_cursor() == stored


def test_new_warehouse_loads_every_order(spark, warehouse):
    from ledgerline import jobs

    source = data_dir("sf0.001")
    assert jobs.incremental_load_orders(spark, source, warehouse).count() == jobs.stg_orders(spark, source).count()


def _extract(spark, *rows):
    when = lambda day: dt.datetime(2024, 3, day)
    return spark.createDataFrame(
        [(order, 1, when(1), status, when(day), batch) for order, status, day, batch in rows], schemas.ORDER_EXTRACTS)


def test_merge_takes_any_order_of_arrival(spark, warehouse):
    store = TableStore(spark, warehouse)
    status = lambda raw: sorted((r.order_id, r.status) for r in raw.collect())
    loads.merge_orders(store, _extract(spark, (1, "paid", 3, 20240303)))
    older = loads.merge_orders(store, _extract(spark, (1, "new", 2, 20240302)))
    assert status(older) == [(1, "paid")]
    # More rows of a batch that was merged before.
    more = loads.merge_orders(store, _extract(spark, (2, "new", 3, 20240303)))
    assert status(more) == [(1, "paid"), (2, "new")]


def test_merge_replaces_repeated_rows_by_one(spark, warehouse):
    store = TableStore(spark, warehouse)
    loads.append_orders(store, _extract(spark, *[(1, "new", 2, 20240302)] * 3))
    raw = loads.merge_orders(store, _extract(spark, (1, "paid", 3, 20240303)))
    assert [r.status for r in raw.collect()] == ["paid"]


def test_clustered_files_are_sorted(spark, warehouse):
    import pyarrow.parquet as pq

    from ledgerline import jobs

    loads.write_clustered_orders(jobs.stg_orders(spark, data_dir("sf0.001")), f"{warehouse}/sorted")
    files = [os.path.join(d, f) for d, _, names in os.walk(f"{warehouse}/sorted") for f in names if f.endswith(".parquet")]
    assert files
    for file in files:
        rows = pq.ParquetFile(file).read(columns=["order_ts", "order_id"]).to_pylist()
        keys = [(r["order_ts"], r["order_id"]) for r in rows]
        assert keys == sorted(keys)


def test_view_follows_later_loads(spark, warehouse):
    from ledgerline.plans import models

    store = TableStore(spark, warehouse)
    rows = [(i, "A", f"a{i}@example.com", dt.datetime(2024, 1, 1)) for i in range(5)]
    loads.full_refresh(store, "raw_customers", spark.createDataFrame(rows[:2], schemas.CUSTOMERS), schemas.CUSTOMERS)
    models.materialize_customers_view(store)
    loads.full_refresh(store, "raw_customers", spark.createDataFrame(rows, schemas.CUSTOMERS), schemas.CUSTOMERS)
    assert spark.table("stg_customers").count() == 5


def test_cursor_in_a_clock_change_gap(spark, warehouse):
    store = TableStore(spark, warehouse)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        store.write_cursor("2026-03-08 02:30:00.5")
        assert store.read_cursor() == "2026-03-08 02:30:00.500000"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_first_population_is_repeated_after_a_crash(spark, warehouse):
    s = read_sources(spark, data_dir("sf0.001"))

    class Broken(TableStore):
        def publish(self, name, *args, **options):
            if name == "orders":
                raise OSError("made up for the test")
            return super().publish(name, *args, **options)

    with pytest.raises(OSError):
        loads.load_if_empty(Broken(spark, warehouse), s.customers, s.products, s.orders, s.order_items)
    store = TableStore(spark, warehouse)
    assert loads.load_if_empty(store, s.customers, s.products, s.orders, s.order_items)
    assert all(store.exists(name) for name in loads.TARGET_TABLES)


@pytest.mark.parametrize("change", ["backfill", "merge"])
def test_broken_month_change_loses_nothing(spark, warehouse, change, monkeypatch):
    from ledgerline.plans import partitions

    store = TableStore(spark, warehouse)
    loads.append_orders(store, _extract(spark, (1, "new", 2, 20240302), (2, "new", 2, 20240302)))
    before = _rows(store.raw_orders())
    newer = _extract(spark, (1, "paid", 3, 20240303))
    run = {"merge": lambda: loads.merge_orders(store, newer),
           "backfill": lambda: loads.backfill_date_range(store, newer, "2024-03-01", "2024-03-01")}[change]
    with monkeypatch.context() as broken:
        def fail(*_):
            raise OSError("made up for the test")
        broken.setattr(partitions.fs, "write_new", fail)
        with pytest.raises(OSError):
            run()
    assert _rows(store.raw_orders()) == before
    got = sorted((r.order_id, r.status) for r in run().collect())
    assert got == ([(1, "paid"), (2, "new")] if change == "merge" else [(1, "paid")])


def test_history_is_the_same_in_any_pieces(spark, tmp_path):
    from ledgerline.plans.history import snapshot_orders

    rows = [(1, "new", 2, 1), (1, "new", 3, 2), (1, "paid", 4, 3), (1, "new", 5, 4), (2, None, 2, 1), (2, None, 3, 2)]
    whole = _rows(snapshot_orders(TableStore(spark, str(tmp_path / "a")), _extract(spark, *rows, *rows)))
    assert sorted((k[0], k[3], k[4].day, k[5] and k[5].day) for k in whole if k[0] == 1) == [
        (1, "new", 2, 4), (1, "new", 5, None), (1, "paid", 4, 5)]
    assert len(whole) == 4 and set(whole.values()) == {1}
    pieces = TableStore(spark, str(tmp_path / "b"))
    for k in (3, 1, 2, 0, 1):
        out = snapshot_orders(pieces, _extract(spark, rows[k], *rows[4:]))
    assert _rows(out) == whole


def test_quarantine_names_reasons_and_a_reload_rejects_nothing(spark, tmp_path):
    from ledgerline.plans.quarantine import load_with_quarantine

    day = dt.datetime(2024, 3, 1)
    # Made up for the test: customer 2 repeats an e-mail, so order 11 and its line go with them.
    tables = [spark.createDataFrame(rows, schema) for rows, schema in (
        ([(1, "A", "a@example.com", day), (2, "B", "a@example.com", day)], schemas.CUSTOMERS),
        ([(5, "P", "Toys", Decimal("1.00"))], schemas.PRODUCTS),
        ([(10, 1, day, "paid"), (11, 2, day, "paid"), (12, 1, day, "Paid")], schemas.ORDERS),
        ([(10, 5, 1, Decimal("1.00")), (10, 5, 1, Decimal("1.00")), (11, 5, 0, Decimal("1.00"))], schemas.ORDER_ITEMS))]
    store = TableStore(spark, str(tmp_path / "a"))
    counts = {r[0]: r[1:] for r in map(tuple, load_with_quarantine(store, *tables).collect())}
    assert counts == {"customers": (1, 1), "products": (1, 0), "orders": (1, 2), "order_items": (2, 1)}
    assert store.read("order_items_quarantine").first().reasons == "qty is not positive; order is missing or rejected"
    again = load_with_quarantine(TableStore(spark, str(tmp_path / "b")), *map(store.read, counts))
    assert {r.rejected_rows for r in again.collect()} == {0}


def test_only_versions_written_here_are_removed(spark, warehouse):
    from ledgerline.plans import store as stores

    store = TableStore(spark, warehouse)
    rows = spark.range(3)
    foreign = store.publish("t", rows)
    stores.WRITTEN.discard(foreign)
    for _ in range(3):
        newest = store.publish("t", rows)
    assert store.remove_old_versions("t", 1) == 2
    assert os.path.isdir(foreign) and store.current_version("t") == newest
    assert store.remove_old_versions("t", 1) == 2


def test_order_lines_are_completed_after_a_crash(spark, warehouse):
    store, s = TableStore(spark, warehouse), read_sources(spark, data_dir("sf0.001"))
    loads.incremental_load_orders(store, s.orders)  # broke off here, before the lines
    first = _rows(loads.load_new_order_lines(store, s.order_items))
    assert first == _rows(s.order_items.join(s.orders, "order_id", "left_semi"))
    assert _rows(loads.load_new_order_lines(store, s.order_items)) == first
