"""Approximate jobs against exact answers computed by DuckDB on the same tables."""

from __future__ import annotations

import bisect

import pytest

from ledgerline import jobs
from tests.conftest import data_dir, duck

EXACT_PAYING = """
SELECT CAST(order_ts AS DATE) AS date, count(DISTINCT customer_id) AS n
FROM src_orders WHERE status = 'paid' GROUP BY 1
"""

ORDER_VALUES = """
SELECT sum(i.item_price * i.qty) AS v FROM src_order_items i
WHERE i.order_id IN (SELECT order_id FROM src_orders WHERE status = 'paid')
GROUP BY i.order_id ORDER BY v
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_paying_customers_within_five_percent(spark, folder):
    source = data_dir(folder)
    exact = dict(duck(source).execute(EXACT_PAYING).fetchall())
    got = {r.date: r.paying_customers for r in jobs.approx_paying_customers_daily(spark, source).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_are_order_values_within_rank_error(spark, folder):
    source = data_dir(folder)
    values = [r[0] for r in duck(source).execute(ORDER_VALUES).fetchall()]
    rows = jobs.approx_order_value_quantiles(spark, source).collect()
    assert [r.quantile for r in rows] == [0.5, 0.9, 0.99]
    for r in rows:
        assert r.order_value in set(values)
        share = bisect.bisect_right(values, r.order_value) / len(values)
        assert abs(share - r.quantile) <= 0.01
