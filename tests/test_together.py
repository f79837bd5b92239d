"""Products bought together are counted in tasks of bounded size."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

from ledgerline.operators.together import products_bought_together

# Made up for the test: products 1 and 2 are in nearly every order, the others in a few.
BASKETS = {n: {p for p in (1, 2, 3 + n % 7, 10 + n % 11) if p > 2 or (n + p) % 5} for n in range(200)}


def test_pairs_are_dealt_to_as_many_tasks_as_they_need(spark):
    orders = spark.createDataFrame([(n, 1, "paid") for n in BASKETS], "order_id long, customer_id long, status string").selectExpr(
        "order_id", "customer_id", "timestamp_ntz'2026-01-01 00:00:00' AS order_ts", "status")
    items = spark.createDataFrame([(n, p) for n, products in BASKETS.items() for p in products] * 2, "order_id long, product_id long")
    got = products_bought_together(orders, items, best=3, pairs_per_task=100)

    pairs = Counter(pair for products in BASKETS.values() for pair in permutations(products, 2))
    want = []
    for product in {a for a, _ in pairs}:
        best = sorted((-n, b) for (a, b), n in pairs.items() if a == product)[:3]
        want += [(product, rank, b, -n) for rank, (n, b) in enumerate(best, 1)]
    assert sorted(map(tuple, got.collect())) == sorted(want)
    plan = got._jdf.queryExecution().executedPlan().toString()
    tasks = [int(n) for n in re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan)]
    assert tasks and min(tasks) >= sum(pairs.values()) / 100
