"""Segmented tables: parallel writers, loads that touch only their own parts, and views kept by the warehouse."""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerline import schemas
from ledgerline.plans import fs, loads, models, partitions, upkeep
from ledgerline.plans.store import TableStore


def _files(store: TableStore) -> dict[str, float]:
    found = {}
    for folder, _, names in os.walk(store.root):
        if "_scratch" not in folder and "_commits" not in folder:
            found |= {os.path.join(folder, n): os.path.getmtime(os.path.join(folder, n)) for n in names if n.endswith(".parquet")}
    return found


def _orders(spark, *rows):
    day = lambda d: dt.datetime(2024, 3, d)
    return spark.createDataFrame([(i, 1, day(d), status, day(d), 20240300 + d) for i, status, d in rows], schemas.ORDER_EXTRACTS)


def test_one_writer_wins_each_name(spark, warehouse):
    with ThreadPoolExecutor(8) as pool:
        for i in range(30):
            won = list(pool.map(lambda text, i=i: fs.write_new(spark, f"{warehouse}/{i}.json", text), "abcdefgh"))
            assert won.count(True) == 1
            assert fs.read_text(spark, f"{warehouse}/{i}.json") == "abcdefgh"[won.index(True)]
    assert len([n for n in os.listdir(warehouse) if not n.startswith(".")]) == 30


def test_parallel_appends_lose_no_row(spark, warehouse):
    store = TableStore(spark, warehouse)

    def append(writer: int) -> None:
        for n in range(5):
            loads.append_orders(store, _orders(spark, (10 * writer + n, "new", 1)))

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(append, range(4)))
    assert sorted(r.order_id for r in store.raw_orders().collect()) == [10 * w + n for w in range(4) for n in range(5)]


@pytest.fixture
def small_ranges(monkeypatch):
    monkeypatch.setattr(partitions.by_id_range, "__defaults__", ("order_id", 10))


def test_merge_leaves_other_files_alone(spark, warehouse, small_ranges):
    store = TableStore(spark, warehouse)
    loads.merge_orders(store, _orders(spark, (1, "new", 1), (55, "new", 2)))
    before = _files(store)
    got = loads.merge_orders(store, _orders(spark, (55, "paid", 3), (1, "paid", 1)))
    after = _files(store)
    assert before.items() <= after.items()
    # An extraction as old as the merged one changes nothing.
    assert sorted((r.order_id, r.status) for r in got.collect()) == [(1, "new"), (55, "paid")]
    versions = store.merged_versions_table
    assert versions.parts_of(_orders(spark, (55, "x", 1))) == ["5"] and versions.read(parts=["5"]).count() == 2


def test_history_replaces_only_touched_ranges(spark, warehouse, small_ranges):
    from ledgerline.plans.history import snapshot_orders

    store = TableStore(spark, warehouse)
    snapshot_orders(store, _orders(spark, (1, "new", 1), (55, "new", 2), (56, "new", 2)))
    got = snapshot_orders(store, _orders(spark, (55, "paid", 3)))
    assert sorted((r.order_id, r.status, r.valid_to and r.valid_to.day) for r in got.collect()) == [
        (1, "new", None), (55, "new", 3), (55, "paid", None), (56, "new", None)]
    old = [p for p in got.inputFiles() if "id_range=0" in p]
    assert len(old) == 1 and old[0] not in [p for p in snapshot_orders(store, _orders(spark, (1, "paid", 9))).inputFiles()]


def _customers(spark, *rows):
    return spark.createDataFrame([(i, "A", email, dt.datetime(2024, 1, 1)) for i, email in rows], schemas.CUSTOMERS)


def test_inserts_only_add_files(spark, warehouse):
    store = TableStore(spark, warehouse)
    loads.insert_new_customers(store, _customers(spark, (1, "a"), (2, "b"), (3, None)))
    before = _files(store)
    got = loads.insert_new_customers(store, _customers(spark, (4, "b"), (5, "c"), (6, "c"), (7, None)))
    assert sorted(r.customer_id for r in got.collect()) == [1, 2, 3, 5, 7]
    assert before.items() <= _files(store).items()


def test_parallel_inserts_keep_emails_unique(spark, warehouse):
    store = TableStore(spark, warehouse)
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda i: loads.insert_new_customers(store, _customers(spark, (i, "a"), (10 + i, f"b{i}"))), range(4)))
    emails = [r.email for r in store.unique_customers_table.read().collect()]
    assert sorted(emails) == ["a", "b0", "b1", "b2", "b3"]


def test_lines_of_orders_that_waited(spark, warehouse):
    store = TableStore(spark, warehouse)
    line = lambda *ids: spark.createDataFrame([(i, 7, 1, None) for i in ids], schemas.ORDER_ITEMS)
    loads.append_orders(store, _orders(spark, (1, "new", 1), (2, "new", 1)))
    loads.load_new_order_lines(store, line(1, 1, 9))
    # Order 2 gets its lines later. Rewriting the month must not load those of order 1 again.
    loads.backfill_date_range(store, _orders(spark, (1, "paid", 1), (2, "new", 1)), "2024-03-01", "2024-03-01")
    for _ in range(2):
        got = loads.load_new_order_lines(store, line(1, 1, 2, 9))
        assert sorted(r.order_id for r in got.collect()) == [1, 1, 2]


def test_view_follows_loads_of_other_sessions(spark, warehouse):
    loads.full_refresh(TableStore(spark, warehouse), "raw_customers", _customers(spark, (1, " X@Y ")), schemas.CUSTOMERS)
    assert models.materialize_customers_view(TableStore(spark, warehouse)).count() == 1
    other = spark.newSession()
    loads.full_refresh(TableStore(other, warehouse), "raw_customers", _customers(other, (1, "a"), (2, "b")), schemas.CUSTOMERS)
    assert other.table("stg_customers").count() == 2
    assert models.refresh_views(TableStore(spark, warehouse), "raw_customers")["stg_customers"].count() == 2


def test_replay_never_moves_the_cursor_back(spark, warehouse):
    store = TableStore(spark, warehouse)
    loads.replay_daily_loads(store, _orders(spark, (1, "new", 1)))
    loads.incremental_load_orders(store, _orders(spark, (2, "new", 20)))
    loads.replay_daily_loads(store, _orders(spark, (1, "new", 1), (3, "new", 5)))
    assert store.read_cursor().startswith("2024-03-20")


def test_compaction_leaves_few_files_and_all_rows(spark, warehouse):
    store = TableStore(spark, warehouse)
    for n in range(4):
        loads.append_orders(store, _orders(spark, *[(i, "new", 1) for i in range(n, n + 30)]))
    loads.append_orders(store, spark.createDataFrame([(1, 1, dt.datetime(2024, 5, 1), None), (2, 1, None, None)], schemas.ORDERS))
    before = sorted(map(str, store.raw_orders().collect()))
    report = {r.order_month: tuple(r)[1:] for r in upkeep.compact_raw_orders(store, rows_per_file=50).collect()}
    assert report["2024-03"][0] == 120 and report["2024-03"][1] >= 4 and report["2024-03"][2] == 3
    assert report["2024-05"] == report["unknown"] == (1, 1, 1)
    assert sorted(map(str, store.raw_orders().collect())) == before
    segments = store.raw_orders_table.segments()
    upkeep.compact_raw_orders(store, rows_per_file=50)
    assert store.raw_orders_table.segments() == segments


def test_repaired_days_equal_the_source(spark, warehouse):
    store = TableStore(spark, warehouse)
    loads.append_orders(store, _orders(spark, (1, "new", 1), (2, "new", 2), (2, "new", 2), (3, "new", 3), (9, "new", 4), (5, "new", 6)))
    source = _orders(spark, (1, "new", 1), (2, "new", 2), (3, "paid", 3), (4, None, 3), (5, "new", 7))
    report = {r.order_date.day: tuple(r)[1:] for r in upkeep.repair_raw_orders(store, source).collect()}
    assert report == {2: (0, 0, 1, 1), 3: (1, 1, 0, 2), 4: (0, 0, 1, 0), 6: (0, 0, 1, 0), 7: (1, 0, 0, 1)}
    assert sorted(map(str, store.raw_orders().collect())) == sorted(map(str, source.select(*schemas.ORDERS.fieldNames()).collect()))
    assert upkeep.repair_raw_orders(store, source).isEmpty()


def test_parallel_replacements_of_one_month(spark, warehouse):
    store = TableStore(spark, warehouse)
    source = _orders(spark, *[(i, "new", 1 + i % 5) for i in range(20)])
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda _: loads.backfill_date_range(store, source, "2024-03-01", "2024-03-05"), range(4)))
    assert sorted(r.order_id for r in store.raw_orders().collect()) == list(range(20))
