"""Readers see new marts only after all data tests passed."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.quality import DataQualityError
from ledgerline.plans import fs, quarantine, tested
from ledgerline.plans.store import TableStore
from ledgerline.sources import read_sources
from tests.conftest import data_dir, spark_rows


def test_a_failed_test_keeps_the_last_marts(spark, warehouse):
    store, s = TableStore(spark, warehouse), read_sources(spark, data_dir("odd"))
    quarantine.load_with_quarantine(store, s.customers, s.products, s.orders, s.order_items)
    valid = [store.read(name) for name in ("customers", "products", "orders", "order_items")]
    broken = [*valid[:2], valid[2].withColumn("status", F.lit("lost")), valid[3]]
    with pytest.raises(DataQualityError, match="stg_orders.status accepted_values"):
        tested.publish_tested_marts(store, *broken)
    assert tested.released_marts(store) == {}
    tested.publish_tested_marts(store, *valid)
    before = spark_rows(tested.mart_totals(tested.released_marts(store)))
    with pytest.raises(DataQualityError):
        tested.publish_tested_marts(store, *broken)
    assert spark_rows(tested.mart_totals(tested.released_marts(store))) == before and before[0][1] > 0
    assert len([d for d in fs.list_dirs(spark, f"{warehouse}/tested_marts") if d.startswith("build-")]) == 1
    tested.publish_tested_marts(store, valid[0], valid[1], valid[2].limit(0), valid[3].limit(0))
    assert [r[1] for r in spark_rows(tested.mart_totals(tested.released_marts(store)))][:2] == [0, 0]
