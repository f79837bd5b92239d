"""Tasks stay small for large tables: more rows are dealt to more tasks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions import whole_second
from ledgerline.operators import dictionary, marts, quality
from ledgerline.plans import loads
from ledgerline.plans.store import TableStore
from ledgerline.sources import read_sources
from tests.conftest import data_dir


def test_large_order_lines_are_summed_by_more_tasks(spark):
    s = read_sources(spark, data_dir("sf0.001"))
    whole = marts.paid_line_totals(s.orders, s.order_items, s.products)
    dealt = marts.paid_line_totals(s.orders, s.order_items, s.products, lines_per_task=100)
    assert dealt.rdd.getNumPartitions() >= s.order_items.count() / 100
    assert sorted(map(str, dealt.collect())) == sorted(map(str, whole.collect()))


@pytest.mark.parametrize("rows_per_sort", [100, 10_000_000])
def test_a_large_refresh_is_sorted_in_ranges(spark, warehouse, rows_per_sort):
    items = read_sources(spark, data_dir("sf0.001")).order_items
    stored = loads.full_refresh(TableStore(spark, warehouse), "raw_order_items", items, schemas.ORDER_ITEMS, ["order_id"], rows_per_sort)
    assert sorted(map(str, stored.collect())) == sorted(map(str, items.collect()))
    largest = stored.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
    assert largest < 300 if rows_per_sort == 100 else largest == items.count()


def test_whole_second_drops_the_fraction_before_and_after_1970(spark):
    times = [dt.datetime(1969, 12, 31, 23, 59, 59, 999_999), dt.datetime(2026, 3, 29, 2, 30, 0, 1), dt.datetime(1, 1, 1), None]
    df = spark.createDataFrame([(n, t) for n, t in enumerate(times)], "n int, t timestamp_ntz")
    got = df.select("n", whole_second("t").alias("t")).orderBy("n")
    assert dict(got.dtypes)["t"] == "timestamp_ntz"
    assert [r.t for r in got.collect()] == [t and t.replace(microsecond=0) for t in times]


def test_columns_with_many_values_are_counted_by_more_tasks(spark):
    # Made up for the test: ids that never repeat, a value on half of the rows, nulls, and a name with a dot.
    table = spark.range(1000).selectExpr(
        "id", "IF(id % 2 = 0, 'often', IF(id % 10 = 1, NULL, string(id))) AS text", "CAST(id % 3 AS DECIMAL(12,2)) AS `a.b`",
        "timestamp_ntz'2026-03-29 02:30:00' + make_interval(0, 0, 0, 0, 0, 0, IF(id < 500, 0, id)) AS time")
    want = [("t", "id", "bigint", 1000, 0, 1000, "0", "999"), ("t", "text", "string", 1000, 100, 401, "103", "often"),
            ("t", "a.b", "decimal(12,2)", 1000, 0, 3, "0.00", "2.00"),
            ("t", "time", "timestamp_ntz", 1000, 0, 501, "2026-03-29 02:30:00", "2026-03-29 02:46:39")]
    for values_per_task in (100, 1_000_000):
        assert [tuple(r) for r in dictionary.data_dictionary({"t": table}, values_per_task).collect()] == want


def test_values_of_a_large_table_are_counted_by_more_tasks(spark):
    # Made up for the test: one value on half of the rows, nulls, and others that occur once or twice.
    rows = spark.range(0, 1000, 1, 4).selectExpr("IF(id % 2 = 0, -1, IF(id % 10 = 1, NULL, id div 4)) AS v")
    counted = quality._per_value(rows, "v", rows_per_task=50)
    assert counted.rdd.getNumPartitions() >= 20
    assert sorted(map(str, counted.collect())) == sorted(map(str, quality._per_value(rows, "v").collect()))
    assert {r.v: r.n for r in counted.collect()}[-1] == 500
