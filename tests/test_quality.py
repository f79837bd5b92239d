"""Quality checks catch seeded faults and treat nulls as declared.

Rows built here (names, e-mails, amounts) are made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from ledgerline import schemas
from ledgerline.operators import quality, staging
from ledgerline.operators.marts import customers_orders, sales_by_category, sales_daily
from ledgerline.plans import daily
from ledgerline.plans.store import TableStore
from tests import fixtures
from tests.fixtures import T


def _gate(spark, emails):
    rows = [(k, "n", e, T(2024, 1, 1)) for k, e in enumerate(emails)]
    return quality.email_gate(spark.createDataFrame(rows, schemas.CUSTOMERS)).first()


def test_email_gate_thresholds(spark):
    assert _gate(spark, [""] + ["a@x"] * 99).passed
    assert not _gate(spark, ["", None] + ["a@x"] * 98).passed
    empty = _gate(spark, [])
    assert empty.passed and empty.blank_ratio is None and empty.total_count == 0
    spaces = _gate(spark, [" "] * 10)
    assert spaces.passed and spaces.blank_count == 0


def test_enforced_gate_raises(spark):
    rows = [(1, "n", None, T(2024, 1, 1))]
    with pytest.raises(quality.DataQualityError):
        quality.enforce_email_gate(spark.createDataFrame(rows, schemas.CUSTOMERS))


def _suite(spark, c, p, o, i):
    stg = {"stg_customers": staging.stg_customers(c), "stg_products": staging.stg_products(p),
           "stg_orders": staging.stg_orders(o), "stg_order_items": staging.stg_order_items(i)}
    marts = {"dm_sales_daily": sales_daily(o, i), "dm_sales_by_category": sales_by_category(o, i, p),
             "dm_customers_orders": customers_orders(c, o, i)}
    both = {**stg, **marts}
    names = ["stg_customers", "stg_products", "stg_orders", "stg_order_items",
             "dm_sales_daily", "dm_sales_by_category", "dm_customers_orders"]
    return {(r.model, r.column_name, r.test): r.failures
            for r in quality.data_tests(*[both[n] for n in names]).collect()}


def test_clean_fixture_passes_all_seventeen(spark):
    report = _suite(spark, *fixtures.frames(spark))
    assert len(report) == 17 and all(v == 0 for v in report.values())


def test_seeded_faults_are_each_caught_once(spark):
    customers = fixtures.CUSTOMERS[:3] + [(4, "Di Eze", None, T(2024, 1, 4, 12))]
    orders = fixtures.ORDERS + [(100, 1, T(2024, 3, 1), "paid"), (106, 1, T(2024, 3, 5), "PAID")]
    items = fixtures.ITEMS + [(999, 10, 1, D("1.00"))]
    report = _suite(spark, *fixtures.frames(spark, customers=customers, orders=orders, items=items))
    failing = {k: v for k, v in report.items() if v}
    assert failing == {("stg_customers", "email", "not_null"): 1,
                       ("stg_orders", "order_id", "unique"): 1,
                       ("stg_orders", "status", "accepted_values"): 1,
                       ("stg_order_items", "order_id", "relationships"): 1}


def test_null_keys_pass_unique_accepted_and_relationships(spark):
    orders = fixtures.ORDERS + [(None, 1, T(2024, 3, 5), "new"), (None, 1, T(2024, 3, 5), None)]
    items = fixtures.ITEMS + [(None, 10, 1, D("1.00"))]
    report = _suite(spark, *fixtures.frames(spark, orders=orders, items=items))
    failing = {k: v for k, v in report.items() if v}
    assert failing == {("stg_orders", "order_id", "not_null"): 2,
                       ("stg_order_items", "order_id", "not_null"): 1}


def test_range_checks(spark):
    products = fixtures.PRODUCTS + [(14, "x", "Toys", D("-1.00")), (15, "y", "Toys", None)]
    items = fixtures.ITEMS + [(100, 10, 0, D("1.00")), (100, 10, -1, D("-2.00")),
                              (100, 10, 0, D("1.00"))]
    _, p, _, i = fixtures.frames(spark, products=products, items=items)
    got = {r.check_name: (r.failures, r.passed) for r in quality.range_checks(p, i).collect()}
    assert got == {"price_non_negative": (1, False), "qty_positive": (3, False),
                   "item_price_non_negative": (1, False)}


def test_source_constraints_report(spark):
    customers = fixtures.CUSTOMERS + [(5, "Ed", "bo@example.com", T(2024, 1, 5))]
    orders = fixtures.ORDERS + [(106, 77, T(2024, 3, 5), "refunded")]
    c, p, o, i = fixtures.frames(spark, customers=customers, orders=orders)
    report = {(r.table_name, r.column_name, r.test): r.failures
              for r in quality.source_constraints(c, p, o, i).collect()}
    assert len(report) == 27
    assert {k: v for k, v in report.items() if v} == {
        ("customers", "email", "unique"): 1,
        ("orders", "customer_id", "relationships"): 1,
        ("orders", "status", "accepted_values"): 1,
    }


def test_email_collisions(spark):
    rows = [(1, "a", " Ann@X.com", T(2024, 1, 1)), (2, "b", "ann@x.com", T(2024, 1, 1)),
            (3, "c", "ann@x.com", T(2024, 1, 1)), (4, "d", "É@x", T(2024, 1, 1)),
            (5, "e", "é@x", T(2024, 1, 1)), (6, "f", "", T(2024, 1, 1)), (7, "g", " ", T(2024, 1, 1))]
    got = {r.email: (r.n_customers, r.n_raw_values) for r in
           quality.email_collisions(spark.createDataFrame(rows, schemas.CUSTOMERS)).collect()}
    assert got == {"ann@x.com": (3, 2)}


def test_daily_run_publishes_and_reruns_identically(spark, warehouse):
    store = TableStore(spark, warehouse)
    c, p, o, i = fixtures.frames(spark)
    daily.daily_run(store, c, p, o, i)
    first = {r.table_name: r.row_count for r in daily.published_counts(store).collect()}
    assert first == {"raw_customers": 4, "raw_products": 4, "raw_order_items": 7, "raw_orders": 6,
                     "dm_sales_daily": 2, "dm_sales_by_category": 2, "dm_customers_orders": 4}
    daily.daily_run(store, c, p, o, i)
    assert {r.table_name: r.row_count for r in daily.published_counts(store).collect()} == first


def test_daily_run_stops_at_the_gate(spark, warehouse):
    store = TableStore(spark, warehouse)
    customers = fixtures.CUSTOMERS[:3] + [(4, "Di Eze", "", T(2024, 1, 4, 12))]
    c, p, o, i = fixtures.frames(spark, customers=customers)
    with pytest.raises(quality.DataQualityError):
        daily.daily_run(store, c, p, o, i)
    names = {r.table_name for r in daily.published_counts(store).collect()}
    assert names == {"raw_customers", "raw_products", "raw_order_items", "raw_orders"}


def test_daily_run_raises_after_publishing_when_a_test_fails(spark, warehouse):
    store = TableStore(spark, warehouse)
    orders = fixtures.ORDERS + [(106, 1, T(2024, 3, 5), "PAID")]
    c, p, o, i = fixtures.frames(spark, orders=orders)
    with pytest.raises(quality.DataQualityError) as err:
        daily.daily_run(store, c, p, o, i)
    assert len(err.value.report) == 17
    counts = {r.table_name: r.row_count for r in daily.published_counts(store).collect()}
    assert counts["dm_sales_daily"] == 2 and counts["raw_orders"] == 7
