"""Marts, staging and dashboards on the hand-built tables.

Rows built here (names, e-mails, amounts) are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from ledgerline.operators import approx, dashboards, joins, marts, staging
from tests import fixtures
from tests.fixtures import T


def test_staging_cleans_without_merging(spark):
    c, p, o, i = fixtures.frames(spark)
    rows = {r.customer_id: r for r in staging.stg_customers(c).collect()}
    assert rows[1].full_name == "Ann Lee"
    assert rows[1].email == "ann@example.com"
    assert rows[1].created_at == T(2024, 1, 1, 9)
    assert rows[3].email == "Écy@example.com"          # only A-Z are lowered
    cats = {r.product_id: r.category for r in staging.stg_products(p).collect()}
    assert cats[10] == "Books" and cats[11] == "Books"
    assert staging.stg_order_items(i).count() == 7


def test_trim_keeps_tabs(spark):
    rows = [(1, "\t Ann ", " X@Y.COM\t", T(2024, 1, 1))]
    c = spark.createDataFrame(rows, "customer_id bigint, full_name string, email string, created_at timestamp_ntz")
    r = staging.stg_customers(c).first()
    assert r.full_name == "\t Ann"
    assert r.email == "x@y.com\t"


def test_sales_daily(spark):
    c, p, o, i = fixtures.frames(spark)
    got = [tuple(r) for r in marts.sales_daily(o, i).collect()]
    assert got == [(dt.date(2024, 3, 1), 2, D("139.99")), (dt.date(2024, 3, 2), 1, D("299.97"))]


def test_sales_daily_counts_repeated_order_rows_in_revenue_only(spark):
    c, p, o, i = fixtures.frames(spark, orders=fixtures.ORDERS + [(102, 2, T(2024, 3, 2), "paid")])
    got = {r.date: (r.total_orders, r.total_revenue) for r in marts.sales_daily(o, i).collect()}
    assert got[dt.date(2024, 3, 2)] == (1, D("599.94"))


def test_sales_by_category(spark):
    c, p, o, i = fixtures.frames(spark)
    got = [tuple(r) for r in marts.sales_by_category(o, i, p).collect()]
    assert got == [("Toys", 4, D("389.96")), ("Books", 5, D("50.00"))]


def test_sales_by_category_hot_key_path_agrees(spark):
    c, p, o, i = fixtures.frames(spark)
    want = [("Toys", 4, D("389.96")), ("Books", 5, D("50.00"))]
    for share in (0.2, 0.99):
        forced = marts.sales_by_category(o, i, p, max_broadcast_rows=1, hot_share=share)
        assert [tuple(r) for r in forced.collect()] == want


def test_hot_keys_are_split_off(spark):
    from ledgerline.operators.joins import hot_keys, split_hot_join

    fact = spark.createDataFrame([(7, k) for k in range(90)] + [(k, k) for k in range(10)] + [(None, 0)],
                                 "product_id bigint, x bigint")
    dim = spark.createDataFrame([(k, f"p{k}") for k in range(10)], "product_id bigint, name string")
    assert hot_keys(fact, "product_id", 0.1) == [7]
    joined = split_hot_join(fact, dim, "product_id", "left", 0.1)
    assert joined.count() == 101
    assert joined.where("product_id = 7 and name = 'p7'").count() == 91


def test_customers_orders_defaults_and_nulls(spark):
    c, p, o, i = fixtures.frames(spark)
    got = {r.customer_id: tuple(r)[1:] for r in marts.customers_orders(c, o, i).collect()}
    epoch = T(1970, 1, 1)
    assert got[1] == ("Ann Lee", "ann@example.com", 2, D("139.99"), T(2024, 3, 1), T(2024, 3, 1, 23, 59, 59))
    assert got[2] == ("Bo Chen", "bo@example.com", 1, D("299.97"), T(2024, 3, 2), T(2024, 3, 2))
    assert got[3] == ("Cy Diaz", "Écy@example.com", 0, D("0.00"), epoch, epoch)
    assert got[4] == ("Di Eze", "di@example.com", 1, D("0.00"), T(2024, 3, 4, 12), T(2024, 3, 4, 12))
    nulls = {r.customer_id: tuple(r)[3:] for r in
             marts.customers_orders(c, o, i, unmatched="null").collect()}
    assert nulls[3] == (None, None, None, None)
    assert nulls[4] == (1, None, T(2024, 3, 4, 12), T(2024, 3, 4, 12))


def test_revenue_agrees_across_marts(spark):
    c, p, o, i = fixtures.frames(spark)
    rec = marts.revenue_reconciliation(marts.sales_daily(o, i), marts.sales_by_category(o, i, p),
                                       marts.customers_orders(c, o, i))
    rows = {r.mart: (r.total_revenue, r.matches_daily) for r in rec.collect()}
    assert rows == {m: (D("439.96"), True) for m in
                    ("dm_sales_daily", "dm_sales_by_category", "dm_customers_orders")}


def test_odd_statuses_are_not_paid(spark):
    orders = [(1, 1, T(2024, 1, 1), "PAID"), (2, 1, T(2024, 1, 1), " paid"),
              (3, 1, T(2024, 1, 1), None), (4, 1, T(2024, 1, 1), "paid")]
    c, p, o, i = fixtures.frames(spark, orders=orders,
                                 items=[(k, 10, 1, D("1.00")) for k in (1, 2, 3, 4)])
    assert [r.order_id for r in staging.paid_orders(o).collect()] == [4]
    assert [tuple(r)[1:] for r in marts.sales_daily(o, i).collect()] == [(1, D("1.00"))]
    by_status = {r.status: r.order_count for r in dashboards.orders_by_status(o).collect()}
    assert by_status == {"PAID": 1, " paid": 1, None: 1, "paid": 1}


def test_null_category_is_its_own_row_and_last_on_ties(spark):
    products = [(1, "a", None, D("1.00")), (2, "b", " x ", D("1.00"))]
    orders = [(1, 1, T(2024, 1, 1), "paid")]
    items = [(1, 1, 1, D("5.00")), (1, 2, 1, D("5.00")), (1, 99, 1, D("7.00"))]
    c, p, o, i = fixtures.frames(spark, products=products, orders=orders, items=items)
    got = [tuple(r) for r in dashboards.top_categories(marts.sales_by_category(o, i, p)).collect()]
    assert got == [("x", D("5.00")), (None, D("5.00"))]


def test_join_star_drops_lines_without_product_or_order(spark):
    c, p, o, i = fixtures.frames(spark, items=fixtures.ITEMS + [(100, 99, 1, D("1.00")),
                                                                (999, 10, 1, D("1.00"))])
    assert joins.join_star(i, p, o).count() == 7
    assert joins.join_order_lines(o, i).count() == 8


def test_revenue_trend_grains(spark):
    c, p, o, i = fixtures.frames(spark)
    daily = marts.sales_daily(o, i)
    month = [tuple(r) for r in dashboards.revenue_trend(daily, "month").collect()]
    assert month == [(dt.date(2024, 3, 1), D("439.96"))]


def test_top_spenders_ranks_and_breaks_ties_by_id(spark):
    c, p, o, i = fixtures.frames(spark)
    got = [tuple(r) for r in dashboards.top_spenders(marts.customers_orders(c, o, i), 3).collect()]
    assert got == [(1, 2, "Bo Chen", D("299.97")), (2, 1, "Ann Lee", D("139.99")),
                   (3, 3, "Cy Diaz", D("0.00"))]


def test_customer_insights_order(spark):
    c, p, o, i = fixtures.frames(spark)
    names = [r.full_name for r in dashboards.customer_insights(marts.customers_orders(c, o, i)).collect()]
    assert names == ["Bo Chen", "Ann Lee", "Cy Diaz", "Di Eze"]


def test_quantiles_are_order_values_within_rank_error(spark):
    orders = [(k, 1, T(2024, 1, 1), "paid") for k in range(1, 301)]
    items = [(k, 1, 1, D(k)) for k in range(1, 301)] + [(k, 1, 1, D(1)) for k in range(1, 301, 7)]
    c, p, o, i = fixtures.frames(spark, orders=orders, items=items)
    values = sorted(r[0] for r in marts.order_totals(i).collect())
    for r in approx.order_value_quantiles(o, i).collect():
        assert r.order_value in values
        share = sum(v <= r.order_value for v in values) / len(values)
        assert abs(share - r.quantile) <= 0.01 + 1 / len(values)


def test_paying_customers_estimate_is_close(spark):
    orders = [(k, k % 997, T(2024, 1, 1 + k % 3), "paid") for k in range(30000)]
    c, p, o, i = fixtures.frames(spark, orders=orders)
    exact = {}
    for k in range(30000):
        exact.setdefault(dt.date(2024, 1, 1 + k % 3), set()).add(k % 997)
    for r in approx.paying_customers_daily(o).collect():
        assert abs(r.paying_customers - len(exact[r.date])) <= 0.05 * len(exact[r.date])


def test_marts_from_shared_totals_equal_the_direct_marts(spark):
    from ledgerline.plans.models import computed_marts

    products = fixtures.PRODUCTS + [(14, "x", None, D("1.00"))]
    items = fixtures.ITEMS + [(100, 14, 2, D("1.00")), (102, 99, 1, D("7.00")), (100, 10, 2, D("2.50"))]
    orders = fixtures.ORDERS + [(102, 2, T(2024, 3, 2), "paid")]
    c, p, o, i = fixtures.frames(spark, products=products, items=items, orders=orders)
    views = {"stg_customers": staging.stg_customers(c), "stg_products": staging.stg_products(p),
             "stg_orders": staging.stg_orders(o), "stg_order_items": staging.stg_order_items(i)}
    with computed_marts(views) as computed:
        shared = {name: sorted(map(tuple, df.collect()), key=repr) for name, df in computed.items()}
    direct = {"dm_sales_daily": marts.sales_daily(o, i),
              "dm_sales_by_category": marts.sales_by_category(o, i, p),
              "dm_customers_orders": marts.customers_orders(c, o, i)}
    for name, df in direct.items():
        assert shared[name] == sorted(map(tuple, df.collect()), key=repr), name
