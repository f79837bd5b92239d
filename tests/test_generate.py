"""Generated tables: distributions, constraints and independence of partitioning.

Rows built here (names, e-mails, amounts) are made up for the tests.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from ledgerline.operators import quality
from ledgerline.sources import generate as g

AS_OF = "2024-07-01 00:00:00"


def _tables(spark, n_customers=200, n_products=50, n_orders=4000):
    c = g.gen_customers(spark, n_customers, AS_OF)
    p = g.gen_products(spark, n_products)
    o = g.gen_orders(spark, n_orders, n_customers, AS_OF)
    i = g.gen_order_items(o, p, n_products)
    return c, p, o, i


def test_generated_tables_pass_the_source_constraints(spark):
    report = quality.source_constraints(*_tables(spark))
    failing = [tuple(r) for r in report.collect() if not r.passed]
    assert failing == []


def test_distributions(spark):
    c, p, o, i = _tables(spark)
    status = Counter(r.status for r in o.select("status").collect())
    assert abs(status["paid"] / 4000 - 0.7) < 0.04
    assert abs(status["new"] / 4000 - 0.2) < 0.04
    lines = [r.n for r in i.groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).collect()]
    assert min(lines) == 1 and max(lines) == 10 and len(lines) == 4000
    stats = p.agg(F.min("price"), F.max("price")).first()
    assert stats[0] >= 10 and stats[1] <= 1000
    assert {r.category for r in p.select("category").distinct().collect()} <= set(g.CATEGORIES)
    span = o.agg(F.min("order_ts"), F.max("order_ts")).first()
    assert (span[1] - span[0]).days <= 180
    assert c.select("email").distinct().count() == 200


def test_item_price_is_the_list_price(spark):
    c, p, o, i = _tables(spark)
    mismatched = i.join(p, "product_id").where(F.col("item_price") != F.col("price")).count()
    assert mismatched == 0


def test_output_does_not_depend_on_partitioning(spark):
    a = g.gen_orders(spark, 3000, 100, AS_OF, partitions=1).collect()
    b = g.gen_orders(spark, 3000, 100, AS_OF, partitions=7).collect()
    assert sorted(a) == sorted(b)
    p1 = g.gen_products(spark, 40, partitions=1)
    p5 = g.gen_products(spark, 40, partitions=5)
    o = g.gen_orders(spark, 500, 100, AS_OF, partitions=3)
    assert sorted(g.gen_order_items(o, p1, 40).collect()) == sorted(g.gen_order_items(o, p5, 40).collect())


def test_no_orders_without_customers(spark):
    assert g.gen_orders(spark, 100, 0, AS_OF).count() == 0
