"""Staging views and published marts over the raw tables.

Staging models are temporary views over the current raw versions. A view
names the files of one version, so it is registered again after every
publish of its raw table; no data is rewritten for that. Marts are computed
from the views and published as new table versions, all at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.operators import marts, staging
from ledgerline.plans import fs
from ledgerline.plans.scratch import stage_at
from ledgerline.plans.store import TableStore
from ledgerline.session import fresh_dir

STAGING_MODELS = ("stg_customers", "stg_products", "stg_orders", "stg_order_items")
MART_MODELS = ("dm_sales_daily", "dm_sales_by_category", "dm_customers_orders")

# Sort keys the marts are stored in, so readers of a published mart get
# their rows in this order within each file.
MART_SORT = {
    "dm_sales_daily": ["date"],
    "dm_sales_by_category": ["category"],
    "dm_customers_orders": ["customer_id"],
}


def register_staging_views(store: TableStore, names: Sequence[str] = STAGING_MODELS) -> dict[str, DataFrame]:
    """(Re)register staging views over the current raw tables, all four by default."""
    models = {
        "stg_customers": lambda: staging.stg_customers(store.read("raw_customers", schemas.CUSTOMERS)),
        "stg_products": lambda: staging.stg_products(store.read("raw_products", schemas.PRODUCTS)),
        "stg_orders": lambda: staging.stg_orders(store.raw_orders()),
        "stg_order_items": lambda: staging.stg_order_items(store.read("raw_order_items", schemas.ORDER_ITEMS)),
    }
    for name in names:
        models[name]().createOrReplaceTempView(name)
    return {name: store.spark.table(name) for name in names}


@contextmanager
def computed_marts(views: dict[str, DataFrame]) -> Iterator[dict[str, DataFrame]]:
    """The three marts over the staging views, to be stored within the context.

    The paid order lines are joined and summed once and staged in the shared
    folder; every mart is one grouping of that table. It is deleted at the end.
    """
    orders, items = views["stg_orders"], views["stg_order_items"]
    path = fresh_dir(orders.sparkSession, "paid-line-totals")
    try:
        totals = stage_at(marts.paid_line_totals(orders, items, views["stg_products"]), path)
        yield {
            "dm_sales_daily": marts.sales_daily_from_totals(totals),
            "dm_sales_by_category": marts.sales_by_category_from_totals(totals),
            "dm_customers_orders": marts.customers_orders(
                views["stg_customers"], orders, items, revenue=marts.customer_revenue_from_totals(totals)),
        }
    finally:
        fs.delete_own(orders.sparkSession, path)


def publish_mart(store: TableStore, name: str, df: DataFrame) -> DataFrame:
    """Publish one mart as a new version and return it as stored."""
    store.publish(name, df, sort_within=MART_SORT.get(name))
    return store.read(name)


def build_marts(store: TableStore) -> dict[str, DataFrame]:
    """Register staging views, then publish the three marts; returns all seven models."""
    from ledgerline.plans.daily import run_together

    views = register_staging_views(store)
    with computed_marts(views) as computed:
        names = list(computed)
        stored = run_together(*[
            (lambda n=n: publish_mart(store, n, computed[n])) for n in names])
    return {**views, **dict(zip(names, stored))}


def model_counts(models: dict[str, DataFrame]) -> DataFrame:
    from functools import reduce

    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("model"), "row_count") for name, df in models.items()]
    return reduce(DataFrame.unionByName, parts)


def materialize_customers_view(store: TableStore) -> DataFrame:
    """The stg_customers view over the latest raw customers version, also after later loads.

    The warehouse keeps the definition, so loads in other sessions renew the view there too.
    """
    store.define_view("stg_customers", "raw_customers")
    return refresh_views(store, "raw_customers")["stg_customers"]


def refresh_views(store: TableStore, table: str) -> dict[str, DataFrame]:
    """Point the stored views of ``table`` at its current version, in this session."""
    wanted = store.views_of(table)
    return register_staging_views(store, wanted) if wanted else {}


def materialize_sales_daily(store: TableStore) -> DataFrame:
    """Rebuild the daily sales mart from the staging views and publish it at once."""
    views = register_staging_views(store)
    return publish_mart(store, "dm_sales_daily",
                        marts.sales_daily(views["stg_orders"], views["stg_order_items"]))



def _build_marts_sql() -> str:
    from ledgerline.operators import marts, staging

    models = {
        "stg_customers": staging.STG_CUSTOMERS_SQL, "stg_products": staging.STG_PRODUCTS_SQL,
        "stg_orders": staging.STG_ORDERS_SQL, "stg_order_items": staging.STG_ORDER_ITEMS_SQL,
        "dm_sales_daily": marts.DM_SALES_DAILY_SQL.replace("ORDER BY 1", ""),
        "dm_sales_by_category": marts.DM_SALES_BY_CATEGORY_SQL.split("ORDER BY")[0],
        "dm_customers_orders": marts.DM_CUSTOMERS_ORDERS_SQL,
    }
    return " UNION ALL ".join(
        f"SELECT '{n}' AS model, CAST(count(*) AS BIGINT) AS row_count FROM ({sql})"
        for n, sql in models.items())


BUILD_MARTS_SQL = _build_marts_sql()
