"""Marts that readers see only after their data tests have passed.

Each build writes its three marts to a folder of its own. If all tests pass, one
small release file names that folder, and readers follow the newest release; so
all three marts change at once. A build that fails leaves the last release as it
was, and its folder is deleted.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import money_sum
from ledgerline.operators import quality, staging
from ledgerline.plans import fs
from ledgerline.plans.daily import run_together
from ledgerline.plans.models import MART_MODELS, MART_SORT, STAGING_MODELS, computed_marts
from ledgerline.plans.scratch import stage_at
from ledgerline.plans.store import TableStore

MONEY = {"dm_sales_daily": "total_revenue", "dm_sales_by_category": "total_revenue", "dm_customers_orders": "total_spend"}


def _releases(store: TableStore) -> tuple[str, list[str]]:
    folder = posixpath.join(store.root, "tested_marts", "_releases")
    return folder, [name for name in fs.list_files(store.spark, folder) if name.isdigit()]


def released_marts(store: TableStore) -> dict[str, DataFrame]:
    """The three marts of the newest release; empty before the first one."""
    folder, names = _releases(store)
    if not names:
        return {}
    build = posixpath.join(store.root, "tested_marts", fs.read_text(store.spark, posixpath.join(folder, max(names))))
    return {name: store.spark.read.parquet(posixpath.join(build, name)) for name in MART_MODELS}


def publish_tested_marts(store: TableStore, customers: DataFrame, products: DataFrame,
                         orders: DataFrame, order_items: DataFrame) -> dict[str, DataFrame]:
    """Build the marts aside, test them with their staging models, and release them.

    Raises ``DataQualityError``, which names the failed tests, and releases nothing if any test fails.
    """
    spark = store.spark
    views = {"stg_customers": staging.stg_customers(customers), "stg_products": staging.stg_products(products),
             "stg_orders": staging.stg_orders(orders), "stg_order_items": staging.stg_order_items(order_items)}
    build = f"build-{uuid.uuid4().hex[:12]}"
    path = posixpath.join(store.root, "tested_marts", build)
    try:
        with computed_marts(views) as marts:
            built = run_together(*[
                (lambda name=name: stage_at(marts[name].sortWithinPartitions(*MART_SORT[name]), posixpath.join(path, name)))
                for name in MART_MODELS])
        quality.assert_tests_passed(quality.data_tests(*[views[name] for name in STAGING_MODELS], *built))
    except Exception:
        fs.delete_own(spark, path)
        raise
    released = False
    while not released:  # another build may take the number first
        folder, names = _releases(store)
        released = fs.write_new(spark, posixpath.join(folder, f"{int(max(names, default='0')) + 1:012d}"), build)
    return dict(zip(MART_MODELS, built, strict=True))


def mart_totals(marts: dict[str, DataFrame]) -> DataFrame:
    """Rows and money of each mart."""
    from functools import reduce

    return reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("row_count"), F.coalesce(money_sum(MONEY[name]), F.lit(0).cast("decimal(38,2)")).alias("revenue"))
        .select(F.lit(name).alias("mart"), "row_count", "revenue") for name, df in marts.items()])
