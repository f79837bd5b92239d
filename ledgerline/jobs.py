"""Runnable jobs: each takes a SparkSession and the folder of source tables.

A source folder holds ``src_customers``, ``src_products``, ``src_orders``,
``src_order_items`` and ``order_extracts`` as Parquet. Every job reads what it
needs with fixed schemas and returns its result as a DataFrame. Jobs that
keep state (loads, streams) write under ``warehouse``; by default a fresh
folder inside the session's shared checkpoint folder.

Run one from the command line with ``python -m ledgerline JOB SOURCE_DIR``.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions import EPOCH, ts_literal
from ledgerline.operators import (
    approx,
    cursor,
    dashboards,
    dictionary,
    joins,
    marts,
    quality,
    restated,
    staging,
    together,
    versions,
)
from ledgerline.plans import daily, fs, history, loads, models, quarantine, tested, upkeep
from ledgerline.plans.scratch import stage_at
from ledgerline.plans.store import TableStore
from ledgerline.session import fresh_dir
from ledgerline.sources import generate, read_sources
from ledgerline.sources.tables import read_source, source_path

# The cursor of the preview of a next batch; pass another as a keyword.
EXAMPLE_CURSOR = "2026-10-01 00:00:00"


def _store(spark: SparkSession, warehouse: str | None) -> TableStore:
    return TableStore(spark, warehouse or fresh_dir(spark, "warehouse"))


# -- staging -------------------------------------------------------------
def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with names and e-mails stripped, e-mails lower-cased in ASCII, whole-second times."""
    return staging.stg_customers(read_sources(spark, source_dir).customers)


def stg_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products with names and categories stripped of spaces; case and prices unchanged."""
    return staging.stg_products(read_sources(spark, source_dir).products)


def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with whole-second times; status and repeated orders left alone."""
    return staging.stg_orders(read_sources(spark, source_dir).orders)


def stg_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines exactly as loaded; identical lines are never merged."""
    return staging.stg_order_items(read_sources(spark, source_dir).order_items)


def paid_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose status is exactly 'paid', the rows every mart starts from."""
    return staging.paid_orders(read_sources(spark, source_dir).orders)


# -- joins and aggregates ------------------------------------------------
def join_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order line with its order's header (inner join on order_id)."""
    s = read_sources(spark, source_dir)
    return joins.join_order_lines(s.orders, s.order_items)


def join_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order line with its product's trimmed category and its order's header."""
    s = read_sources(spark, source_dir)
    return joins.join_star(s.order_items, s.products, s.orders)


def customer_order_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per buyer of paid orders: number of paid orders and first and last paid time."""
    return marts.customer_order_stats(read_sources(spark, source_dir).orders)


def customer_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per buyer: spend over the lines of paid orders."""
    s = read_sources(spark, source_dir)
    return marts.customer_revenue(s.orders, s.order_items)


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of every source table, repeated and null-bearing rows included."""
    parts = [
        read_source(spark, source_path(source_dir, name), schema)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name, schema in schemas.SOURCE_SCHEMAS.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def watermark_advance(spark: SparkSession, source_dir: str,
                      cursor_value: str = EXAMPLE_CURSOR) -> DataFrame:
    """Size of the batch after the cursor and the next cursor (fraction kept)."""
    orders = read_sources(spark, source_dir).orders
    batch = orders.where(F.col("order_ts") > ts_literal(cursor_value))
    return batch.agg(
        F.count(F.lit(1)).alias("batch_rows"),
        F.coalesce(F.max("order_ts"), ts_literal(cursor_value)).alias("new_cursor"),
    )


# -- marts and dashboards ------------------------------------------------
# Row order of each mart as read back; a stored table promises no order.
MART_READ_ORDER = {
    "dm_sales_daily": [("date", "asc")],
    "dm_sales_by_category": [("total_revenue", "desc"), ("category", "asc_nulls_last")],
    "dm_customers_orders": [("customer_id", "asc")],
}


def _compute_mart(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    s = read_sources(spark, source_dir)
    if name == "dm_sales_daily":
        return marts.sales_daily(s.orders, s.order_items)
    if name == "dm_sales_by_category":
        return marts.sales_by_category(s.orders, s.order_items, s.products)
    return marts.customers_orders(s.customers, s.orders, s.order_items)


def _published_mart(spark: SparkSession, source_dir: str, name: str,
                    warehouse: str | None) -> DataFrame:
    """Compute a mart, publish it as a new table version, and read it back."""
    store = _store(spark, warehouse)
    published = models.publish_mart(store, name, _compute_mart(spark, source_dir, name))
    return published.orderBy(*[getattr(F.col(c), way)() for c, way in MART_READ_ORDER[name]])


def dm_sales_daily(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Paid orders with lines and their revenue per day, published as a table."""
    return _published_mart(spark, source_dir, "dm_sales_daily", warehouse)


def dm_sales_by_category(spark: SparkSession, source_dir: str,
                         warehouse: str | None = None) -> DataFrame:
    """Paid units and revenue per trimmed category, published as a table."""
    return _published_mart(spark, source_dir, "dm_sales_by_category", warehouse)


def dm_customers_orders(spark: SparkSession, source_dir: str,
                        warehouse: str | None = None) -> DataFrame:
    """Every customer with paid-order count, spend and times, published as a table."""
    return _published_mart(spark, source_dir, "dm_customers_orders", warehouse)


def dm_customers_orders_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer mart with outer-join nulls for customers without paid activity."""
    s = read_sources(spark, source_dir)
    return marts.customers_orders(s.customers, s.orders, s.order_items, unmatched="null")


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid revenue summed in each of the three marts, and whether each equals the daily mart's."""
    return marts.revenue_reconciliation(
        _compute_mart(spark, source_dir, "dm_sales_daily"),
        _compute_mart(spark, source_dir, "dm_sales_by_category"),
        _compute_mart(spark, source_dir, "dm_customers_orders"),
    )


def bi_orders_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard table: every raw order with its buyer, time and status."""
    return dashboards.orders_overview(read_sources(spark, source_dir).orders)


def bi_orders_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard pie: raw orders per exact status value."""
    return dashboards.orders_by_status(read_sources(spark, source_dir).orders)


def bi_revenue_trend(spark: SparkSession, source_dir: str, grain: str = "day") -> DataFrame:
    """Dashboard line: paid revenue per period (``grain``, a day by default) from the daily mart."""
    return dashboards.revenue_trend(dm_sales_daily(spark, source_dir), grain)


def bi_revenue_trend_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard line: paid revenue per calendar month from the daily mart."""
    return bi_revenue_trend(spark, source_dir, "month")


def bi_top_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard bar: paid revenue per category, largest first."""
    return dashboards.top_categories(dm_sales_by_category(spark, source_dir))


def bi_customer_insights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard table: every customer's name, paid order count and spend, highest spend first."""
    return dashboards.customer_insights(dm_customers_orders(spark, source_dir))


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard table: paying customers and their revenue by month of first paid order."""
    return dashboards.customer_cohorts(dm_customers_orders(spark, source_dir))


def top_spenders(spark: SparkSession, source_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` customers with the highest paid spend, ranked."""
    return dashboards.top_spenders(dm_customers_orders(spark, source_dir), n)


def approx_paying_customers_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct paying customers per day, within a few percent."""
    return approx.paying_customers_daily(read_sources(spark, source_dir).orders)


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of paid order value."""
    s = read_sources(spark, source_dir)
    return approx.order_value_quantiles(s.orders, s.order_items)


# -- data quality --------------------------------------------------------
def dq_email_gate(spark: SparkSession, source_dir: str, enforce: bool = True) -> DataFrame:
    """The gate's row for raw customers; a failing gate raises unless ``enforce`` is off."""
    customers = read_sources(spark, source_dir).customers
    if enforce:
        quality.enforce_email_gate(customers)
    return quality.email_gate(customers)


def dq_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order ids repeated in the raw order log (every extracted row)."""
    return quality.repeated_values(read_sources(spark, source_dir).order_extracts, "order_id")


def dq_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer rows whose e-mail is null."""
    return quality.null_rows(read_sources(spark, source_dir).customers, "email")


def dq_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order status values outside new, paid and cancelled, with their row counts."""
    return quality.unaccepted_values(read_sources(spark, source_dir).orders, "status")


def dq_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines whose order does not exist."""
    s = read_sources(spark, source_dir)
    return quality.orphan_rows(s.order_items, s.orders, "order_id")


def dq_range_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows breaking price >= 0, qty > 0 and item_price >= 0, one row per check."""
    s = read_sources(spark, source_dir)
    return quality.range_checks(s.products, s.order_items)


def dq_source_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """The source tables audited against the operational database's constraints."""
    s = read_sources(spark, source_dir)
    return quality.source_constraints(s.customers, s.products, s.orders, s.order_items)


def dq_email_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct e-mails that become one after trimming and ASCII lower-casing."""
    return quality.email_collisions(read_sources(spark, source_dir).customers)


def paid_orders_without_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid orders with no line: the gap between the daily and customer marts' order counts."""
    s = read_sources(spark, source_dir)
    return quality.paid_orders_without_lines(s.orders, s.order_items)


def orders_before_signup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders placed before their customer's account was created."""
    s = read_sources(spark, source_dir)
    return quality.orders_before_signup(s.customers, s.orders)


def dq_suite(spark: SparkSession, source_dir: str, enforce: bool = True) -> DataFrame:
    """The seventeen data tests on staging and marts; a failed one raises unless ``enforce`` is off."""
    s = read_sources(spark, source_dir)
    stg = {
        "stg_customers": staging.stg_customers(s.customers),
        "stg_products": staging.stg_products(s.products),
        "stg_orders": staging.stg_orders(s.orders),
        "stg_order_items": staging.stg_order_items(s.order_items),
    }
    # Each mart feeds several tests, so they are stored once, as the daily job
    # publishes them, and removed when the report's few rows are there.
    paths = {n: fresh_dir(spark, n) for n in models.MART_MODELS}
    try:
        with models.computed_marts(stg) as computed:
            stored = daily.run_together(*[(lambda n=n: stage_at(computed[n], paths[n])) for n in paths])
        built = {**stg, **dict(zip(paths, stored))}
        report = quality.data_tests(*[built[m] for m in models.STAGING_MODELS + models.MART_MODELS])
        rows = quality.assert_tests_passed(report) if enforce else report.collect()
    finally:
        for path in paths.values():
            fs.delete_own(spark, path)
    return spark.createDataFrame(rows, report.schema)


# -- sources, versions and cursor audits ---------------------------------
def source_full_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every source order line, read in parallel with its fixed schema."""
    return read_sources(spark, source_dir).order_items


def source_incremental_scan(spark: SparkSession, source_dir: str,
                            cursor_value: str = EPOCH) -> DataFrame:
    """Source orders strictly after the cursor; the filter reaches the Parquet scan."""
    orders = read_sources(spark, source_dir).orders
    return orders.where(F.col("order_ts") > ts_literal(cursor_value))


def raw_conform_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source orders coerced to the raw schema with whole-second times."""
    return versions.conform_orders(read_sources(spark, source_dir).orders)


def dedup_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct row of the raw order log (every extracted row) once."""
    return versions.distinct_versions(read_sources(spark, source_dir).order_extracts)


def insert_ignore_conflicts(spark: SparkSession, source_dir: str,
                            warehouse: str | None = None) -> DataFrame:
    """Insert customers into an e-mail-unique table, skipping conflicting e-mails."""
    return loads.insert_new_customers(_store(spark, warehouse), read_sources(spark, source_dir).customers)


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each product, the ten others most often bought in the same paid order."""
    s = read_sources(spark, source_dir)
    return together.products_bought_together(s.orders, s.order_items)


def cursor_missed_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders that arrived in the extracts but that the strict-cursor load never loaded."""
    extracts = read_sources(spark, source_dir).order_extracts
    return cursor.missed_orders(extracts, cursor.batch_cursors(extracts))


def cursor_orphan_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines left without a raw order because the cursor load missed their order."""
    return cursor.orphaned_lines(read_sources(spark, source_dir).order_items, cursor_missed_orders(spark, source_dir))


def status_change_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loaded orders whose status is stale because later changes were never loaded."""
    s = read_sources(spark, source_dir)
    loaded, _ = cursor.replay_cursor_load(s.order_extracts)
    return cursor.stale_statuses(loaded, s.orders)


# -- stateful loads ------------------------------------------------------
def full_refresh_customers(spark: SparkSession, source_dir: str,
                           warehouse: str | None = None) -> DataFrame:
    """Replace raw customers with a fresh copy of the source, published at once."""
    return loads.full_refresh(_store(spark, warehouse), "raw_customers",
                              read_sources(spark, source_dir).customers, schemas.CUSTOMERS,
                              ["customer_id"])


def full_refresh_products(spark: SparkSession, source_dir: str,
                          warehouse: str | None = None) -> DataFrame:
    """Replace raw products with a fresh copy of the source, published at once."""
    return loads.full_refresh(_store(spark, warehouse), "raw_products",
                              read_sources(spark, source_dir).products, schemas.PRODUCTS,
                              ["product_id"])


def full_refresh_order_items(spark: SparkSession, source_dir: str,
                             warehouse: str | None = None) -> DataFrame:
    """Replace raw order lines with a fresh copy of the source, published at once."""
    return loads.full_refresh(_store(spark, warehouse), "raw_order_items",
                              read_sources(spark, source_dir).order_items, schemas.ORDER_ITEMS,
                              ["order_id"])


def incremental_load_orders(spark: SparkSession, source_dir: str,
                            warehouse: str | None = None,
                            start_cursor: str = EPOCH) -> DataFrame:
    """Cursor increment of orders into raw orders.

    ``start_cursor`` is stored first only when the warehouse has no cursor
    yet, as when a new warehouse is pointed at a start time; later runs
    continue from the stored cursor.
    """
    store = _store(spark, warehouse)
    if not store.exists("orders_cursor"):
        store.write_cursor(start_cursor)
    return loads.incremental_load_orders(store, read_sources(spark, source_dir).orders)


def replay_daily_loads(spark: SparkSession, source_dir: str,
                       warehouse: str | None = None,
                       max_batches: int | None = None) -> DataFrame:
    """Catch up: run the strict-cursor load over every pending extract batch in order."""
    return loads.replay_daily_loads(_store(spark, warehouse),
                                    read_sources(spark, source_dir).order_extracts, max_batches)


def backfill_orders(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                    start_date: str | None = None, end_date: str | None = None) -> DataFrame:
    """Reload the orders of the days from ``start_date`` to ``end_date`` into raw orders; the cursor stays."""
    return loads.backfill_date_range(_store(spark, warehouse), read_sources(spark, source_dir).orders, start_date, end_date)


def repair_raw_orders(spark: SparkSession, source_dir: str,
                      warehouse: str | None = None) -> DataFrame:
    """Run the pending daily loads, then reload the days on which raw orders differ from the source."""
    store, s = _store(spark, warehouse), read_sources(spark, source_dir)
    loads.replay_daily_loads(store, s.order_extracts)
    return upkeep.repair_raw_orders(store, s.orders)


def merge_orders(spark: SparkSession, source_dir: str,
                 warehouse: str | None = None) -> DataFrame:
    """Upsert every extract batch into raw orders so each order holds its latest version."""
    return loads.merge_orders(_store(spark, warehouse),
                              read_sources(spark, source_dir).order_extracts)


def snapshot_orders(spark: SparkSession, source_dir: str,
                    warehouse: str | None = None) -> DataFrame:
    """Full history of every order: each buyer, time and status with the period it held."""
    return history.snapshot_orders(_store(spark, warehouse), read_sources(spark, source_dir).order_extracts)


def incremental_load_order_items(spark: SparkSession, source_dir: str,
                                 warehouse: str | None = None) -> DataFrame:
    """Load new orders, then only the lines of orders that have none yet."""
    store = _store(spark, warehouse)
    s = read_sources(spark, source_dir)
    loads.incremental_load_orders(store, s.orders)
    return loads.load_new_order_lines(store, s.order_items)


def load_with_quarantine(spark: SparkSession, source_dir: str,
                         warehouse: str | None = None) -> DataFrame:
    """Load the source tables under their constraints; rows that break one are set aside with the reason."""
    s = read_sources(spark, source_dir)
    return quarantine.load_with_quarantine(_store(spark, warehouse), s.customers, s.products, s.orders, s.order_items)


def gen_shop_tables(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                    factor: float = 1, seed: int = 1, as_of: str = "2026-12-31 00:00:00") -> DataFrame:
    """Synthetic shop tables with ``factor`` times the rows of the source tables, for load tests."""
    store, s = _store(spark, warehouse), read_sources(spark, source_dir)
    size = lambda table: round(factor * table.count())
    n_customers, n_products = size(s.customers), size(s.products)
    days = (dt.datetime.fromisoformat(as_of) - dt.datetime(2020, 1, 1)).days
    make = {
        "customers": lambda: generate.gen_customers(spark, n_customers, as_of, 4 * seed, days=days),
        "products": lambda: generate.gen_products(spark, n_products, 4 * seed + 1),
        "orders": lambda: generate.gen_orders(spark, size(s.orders) if n_products else 0, n_customers, as_of, 4 * seed + 2),
        "order_items": lambda: generate.gen_order_items(store.read("orders"), store.read("products"), n_products, 4 * seed + 3),
    }
    for name, rows in make.items():
        store.publish(name, rows())
    tables = [store.read(name).withColumn("table_name", F.lit(name)) for name in make]
    columns = dict.fromkeys(c for name in make for c in loads.TARGET_TABLES[name].fieldNames())
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables).select("table_name", *columns)


def raw_sorted_write(spark: SparkSession, source_dir: str,
                     warehouse: str | None = None) -> DataFrame:
    """Write raw orders partitioned by month, each file a narrow sorted time range."""
    store = _store(spark, warehouse)
    return loads.write_clustered_orders(read_sources(spark, source_dir).orders,
                                        f"{store.root}/raw_orders_clustered")


def load_if_empty(spark: SparkSession, source_dir: str,
                  warehouse: str | None = None, runs: int = 2) -> DataFrame:
    """Populate the four targets when customers is empty; later runs do nothing."""
    store = _store(spark, warehouse)
    s = read_sources(spark, source_dir)
    for _ in range(runs):
        loads.load_if_empty(store, s.customers, s.products, s.orders, s.order_items)
    return loads.table_counts(store, list(loads.TARGET_TABLES))


def materialize_view(spark: SparkSession, source_dir: str,
                     warehouse: str | None = None) -> DataFrame:
    """Load raw customers and expose the cleaned customers view over them."""
    store = _store(spark, warehouse)
    loads.full_refresh(store, "raw_customers", read_sources(spark, source_dir).customers,
                       schemas.CUSTOMERS, ["customer_id"])
    return models.materialize_customers_view(store)


def _load_raw(store: TableStore, source_dir: str) -> None:
    s = read_sources(store.spark, source_dir)
    daily.load_raw_tables(store, s.customers, s.products, s.orders, s.order_items)


def materialize_table(spark: SparkSession, source_dir: str,
                      warehouse: str | None = None) -> DataFrame:
    """Load raw orders and their lines, then rebuild and publish the daily sales mart."""
    store = _store(spark, warehouse)
    s = read_sources(spark, source_dir)
    daily.run_together(
        lambda: loads.full_refresh(store, "raw_order_items", s.order_items, schemas.ORDER_ITEMS, ["order_id"]),
        lambda: loads.incremental_load_orders(store, s.orders))
    return models.materialize_sales_daily(store)


def build_marts(spark: SparkSession, source_dir: str,
                warehouse: str | None = None) -> DataFrame:
    """Load the raw tables, build staging and marts, and count every model."""
    store = _store(spark, warehouse)
    _load_raw(store, source_dir)
    return models.model_counts(models.build_marts(store))


def publish_tested_marts(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Build and test the marts aside, release them if every test passes, and show their rows and money.

    A failed test is raised, and readers keep the marts that were released before.
    """
    s = read_sources(spark, source_dir)
    return tested.mart_totals(tested.publish_tested_marts(_store(spark, warehouse), s.customers, s.products, s.orders, s.order_items))


def sales_daily_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each day's sales figures after every extract batch that changed them."""
    s = read_sources(spark, source_dir)
    return restated.sales_daily_history(s.order_extracts, s.order_items)


def data_dictionary(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load the raw tables, build the marts, and describe every column of them."""
    store = _store(spark, warehouse)
    _load_raw(store, source_dir)
    built = models.build_marts(store)
    raw = {name: store.read(name) for name in ("raw_customers", "raw_products", "raw_order_items")}
    return dictionary.data_dictionary(raw | {"raw_orders": store.raw_orders()} | {name: built[name] for name in models.MART_MODELS})


def daily_run(spark: SparkSession, source_dir: str, warehouse: str | None = None,
              raise_on_failure: bool = True) -> DataFrame:
    """Run the daily job and report the row counts of what it published.

    A failed gate or data test stops the job and is raised. Without
    ``raise_on_failure`` the report shows what had been published by then.
    """
    store = _store(spark, warehouse)
    s = read_sources(spark, source_dir)
    try:
        daily.daily_run(store, s.customers, s.products, s.orders, s.order_items)
    except quality.DataQualityError:
        if raise_on_failure:
            raise
    return daily.published_counts(store)


TABLE_ROW_COUNTS_SQL = """
SELECT 'src_customers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM src_customers
UNION ALL SELECT 'src_products', count(*) FROM src_products
UNION ALL SELECT 'src_orders', count(*) FROM src_orders
UNION ALL SELECT 'src_order_items', count(*) FROM src_order_items
UNION ALL SELECT 'order_extracts', count(*) FROM order_extracts
"""

WATERMARK_ADVANCE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS batch_rows,
       coalesce(max(order_ts), TIMESTAMP '2026-10-01 00:00:00') AS new_cursor
FROM src_orders WHERE order_ts > TIMESTAMP '2026-10-01 00:00:00'
"""

SOURCE_FULL_SCAN_SQL = "SELECT order_id, product_id, qty, item_price FROM src_order_items"

SOURCE_INCREMENTAL_SCAN_SQL = """
SELECT order_id, customer_id, order_ts, status FROM src_orders
WHERE order_ts > TIMESTAMP '1970-01-01 00:00:00'
"""


# -- streams over the extract feed ---------------------------------------
def _stream_paths(spark: SparkSession, source_dir: str, warehouse: str | None):
    from ledgerline.sources.tables import source_path

    root = warehouse or fresh_dir(spark, "stream")
    return source_path(source_dir, "order_extracts"), root, f"{root}/_checkpoint"


def stream_incremental_orders(spark: SparkSession, source_dir: str,
                              warehouse: str | None = None) -> DataFrame:
    """Ingest extract files into raw orders exactly once each, late rows kept."""
    from ledgerline.streaming.ingest import ingest_order_files

    landing, root, checkpoint = _stream_paths(spark, source_dir, warehouse)
    return ingest_order_files(TableStore(spark, root), landing, checkpoint)


def stream_dedup_extracts(spark: SparkSession, source_dir: str,
                          warehouse: str | None = None) -> DataFrame:
    """Drop redelivered copies from the extract stream."""
    from ledgerline.streaming.dedup import dedup_extract_files

    landing, root, checkpoint = _stream_paths(spark, source_dir, warehouse)
    return dedup_extract_files(spark, landing, f"{root}/order_extracts_once", checkpoint)


def stream_latest_order_status(spark: SparkSession, source_dir: str,
                               warehouse: str | None = None) -> DataFrame:
    """Keep the latest extracted version of every order from the extract stream."""
    from ledgerline.streaming.latest import latest_order_status

    landing, root, checkpoint = _stream_paths(spark, source_dir, warehouse)
    return latest_order_status(spark, landing, root, checkpoint)


def stream_orders_by_status(spark: SparkSession, source_dir: str,
                            warehouse: str | None = None) -> DataFrame:
    """Keep orders per status, each order under its latest status, from the extract stream."""
    from ledgerline.streaming.latest import orders_by_status

    landing, root, checkpoint = _stream_paths(spark, source_dir, warehouse)
    return orders_by_status(spark, landing, root, checkpoint)


def stream_sales_daily(spark: SparkSession, source_dir: str,
                       warehouse: str | None = None) -> DataFrame:
    """Keep daily paid orders and revenue as status changes stream in."""
    from ledgerline.streaming.latest import sales_daily

    landing, root, checkpoint = _stream_paths(spark, source_dir, warehouse)
    items = read_sources(spark, source_dir).order_items
    return sales_daily(spark, landing, items, root, checkpoint)


def stream_late_arrivals(spark: SparkSession, source_dir: str,
                         warehouse: str | None = None) -> DataFrame:
    """Audit each extract batch: rows, distinct orders and late rows."""
    from ledgerline.streaming.late import late_arrivals

    landing, root, checkpoint = _stream_paths(spark, source_dir, warehouse)
    return late_arrivals(spark, landing, root, checkpoint)
