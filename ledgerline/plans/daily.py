"""The daily job: load, gate, model, test.

Steps run in order and a failed step stops every later one:

1. create the raw tables if absent;
2. full refresh of customers, products and order lines;
3. cursor increment of orders;
4. the e-mail gate on raw customers (raises; no mart is built);
5. staging views and the three published marts;
6. the seventeen data tests, which raise after everything is published.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgerline import schemas
from ledgerline.operators import quality
from ledgerline.plans import loads, models
from ledgerline.plans.store import TableStore

PUBLISHED_TABLES = ("raw_customers", "raw_products", "raw_order_items", "raw_orders",
                    "dm_sales_daily", "dm_sales_by_category", "dm_customers_orders")


@dataclass
class DailyResult:
    models: dict[str, DataFrame]
    test_report: DataFrame


def create_raw_tables(store: TableStore) -> None:
    run_together(
        lambda: store.create_if_absent("raw_customers", schemas.CUSTOMERS),
        lambda: store.create_if_absent("raw_products", schemas.PRODUCTS),
        lambda: store.create_if_absent("raw_order_items", schemas.ORDER_ITEMS),
        store.create_raw_orders_if_absent,
    )


def run_together(*steps: Callable[[], object]) -> list:
    """Run independent Spark jobs from parallel driver threads; re-raise failures.

    Spark schedules jobs submitted from different threads side by side, so
    small loads share the cluster instead of queueing behind each other.
    Every step is waited for before the first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        wait(futures)
    return [f.result() for f in futures]


def load_raw_tables(store: TableStore, customers: DataFrame, products: DataFrame,
                    orders: DataFrame, order_items: DataFrame) -> None:
    """The four loads, side by side: three full refreshes and the order increment."""
    create_raw_tables(store)
    run_together(
        lambda: loads.full_refresh(store, "raw_customers", customers, schemas.CUSTOMERS,
                                   ["customer_id"]),
        lambda: loads.full_refresh(store, "raw_products", products, schemas.PRODUCTS,
                                   ["product_id"]),
        lambda: loads.full_refresh(store, "raw_order_items", order_items, schemas.ORDER_ITEMS,
                                   ["order_id"]),
        lambda: loads.incremental_load_orders(store, orders),
    )


def daily_run(store: TableStore, customers: DataFrame, products: DataFrame,
              orders: DataFrame, order_items: DataFrame,
              gate_threshold: float = quality.EMAIL_GATE_THRESHOLD) -> DailyResult:
    """Run the whole daily job; raises ``DataQualityError`` on a failed gate or test."""
    load_raw_tables(store, customers, products, orders, order_items)
    quality.enforce_email_gate(store.read("raw_customers", schemas.CUSTOMERS), gate_threshold)
    built = models.build_marts(store)
    report = quality.data_tests(*[built[m] for m in models.STAGING_MODELS + models.MART_MODELS])
    quality.assert_tests_passed(report)
    return DailyResult(built, report)


def published_counts(store: TableStore) -> DataFrame:
    """Row counts of the published raw tables and marts, read back."""
    from functools import reduce

    from pyspark.sql import functions as F

    parts = []
    for name in PUBLISHED_TABLES:
        if name == "raw_orders":
            df = store.raw_orders()
        elif store.exists(name):
            df = store.read(name)
        else:
            continue
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("table_name"), "row_count"))
    return reduce(DataFrame.unionByName, parts)


def _daily_run_sql() -> str:
    from ledgerline.operators import marts, quality

    raw = [("raw_customers", "src_customers"), ("raw_products", "src_products"),
           ("raw_order_items", "src_order_items"), ("raw_orders", "src_orders")]
    parts = [f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {s}"
             for t, s in raw]
    mart_sql = {
        "dm_sales_daily": marts.DM_SALES_DAILY_SQL.replace("ORDER BY 1", ""),
        "dm_sales_by_category": marts.DM_SALES_BY_CATEGORY_SQL.split("ORDER BY")[0],
        "dm_customers_orders": marts.DM_CUSTOMERS_ORDERS_SQL,
    }
    gate = f"(SELECT passed FROM ({quality.DQ_EMAIL_GATE_SQL}))"
    parts += [f"SELECT '{n}', CAST(count(*) AS BIGINT) FROM ({sql}) WHERE {gate}"
              for n, sql in mart_sql.items()]
    body = " UNION ALL ".join(parts)
    return f"SELECT * FROM ({body}) WHERE table_name LIKE 'raw_%' OR {gate}"


DAILY_RUN_SQL = _daily_run_sql()
