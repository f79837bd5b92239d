"""Load jobs: full refresh, cursor increment, batch replay, backfill, merge.

Full refreshes publish a complete new version of a table at once. Orders go
to the raw orders log, stored by month: increments append to it, while
backfills and merges replace only the months they touch, in one commit.

Every job is safe to rerun after a failure: appends skip orders already
loaded, and the cursor is stored only after the rows it covers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import schemas
from ledgerline.functions import EPOCH, month_text, ts_literal, whole_second
from ledgerline.operators.cursor import replay_cursor_load
from ledgerline.operators.joins import DEFAULT_BROADCAST_ROWS, fits_broadcast
from ledgerline.operators.versions import conform_orders, insert_ignore_conflicts
from ledgerline.plans import fs
from ledgerline.plans.models import refresh_views
from ledgerline.plans.scratch import stage_at
from ledgerline.plans.store import TableStore

REPLAY_LOG = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("cursor_after", T.TimestampNTZType()),
])

ORDER_IDS = T.StructType([schemas.ORDERS["order_id"]])


# -- conforming ----------------------------------------------------------
def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast to ``schema``; timestamps lose their fraction of a second."""
    cols = []
    for field in schema.fields:
        c = F.col(field.name).cast(field.dataType)
        if isinstance(field.dataType, T.TimestampNTZType):
            c = whole_second(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


# -- full refresh --------------------------------------------------------
# Rows that one task sorts; it holds them in memory.
ROWS_PER_SORT = 2_000_000


def full_refresh(store: TableStore, name: str, source: DataFrame,
                 schema: T.StructType, sort_key: list[str] | None = None,
                 rows_per_sort: int = ROWS_PER_SORT) -> DataFrame:
    """Publish a fresh copy of ``source`` as the new version of ``name``.

    Rows are kept as they are (repeats, nulls and out-of-range values
    included); timestamps become whole seconds. Returns the published table.
    Compressed files can hold many more rows than a task can sort in memory, so
    with over ``rows_per_sort`` rows a task they are dealt out by ranges of the key.
    """
    rows = conform(source, schema)
    if sort_key and (parts := source.count() // rows_per_sort + 1) > max(source.rdd.getNumPartitions(), 1):
        rows = rows.repartitionByRange(parts, *sort_key)
    store.publish(name, rows, sort_within=sort_key)
    refresh_views(store, name)
    return store.read(name, schema)


# -- orders already loaded -----------------------------------------------
def drop_loaded(rows: DataFrame, raw_orders: DataFrame,
                max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Remove rows whose order_id is already in raw orders.

    A batch of at most ``max_broadcast_rows`` ids is broadcast against the raw
    log's order_id column, so the log is scanned without being shuffled; a
    larger batch uses a shuffled anti join.
    """
    ids = rows.select("order_id")
    if fits_broadcast(ids, max_broadcast_rows):
        present = raw_orders.select("order_id").join(F.broadcast(ids.distinct()), "order_id", "left_semi")
        return rows.join(present.distinct(), "order_id", "left_anti")
    return rows.join(raw_orders.select("order_id"), "order_id", "left_anti")


def _stage(store: TableStore, df: DataFrame, label: str, schema: T.StructType,
           partition_by: str | None = None) -> tuple[str, DataFrame]:
    """Stage ``df`` in the store's scratch folder; returns its path and rows."""
    path = store.scratch_dir(label)
    return path, stage_at(df, path, schema, partition_by)


# -- cursor increment ----------------------------------------------------
def incremental_load_orders(store: TableStore, source_orders: DataFrame,
                            default_cursor: str = EPOCH) -> DataFrame:
    """Append source orders strictly newer than the stored cursor; advance it.

    The increment is staged once, so its rows and its maximum come from the
    same read. The new cursor keeps its fraction of a second and is stored
    only after the append; a retry appends nothing twice.
    """
    cursor = store.read_cursor(default=default_cursor)
    batch = source_orders.select(*schemas.ORDERS.fieldNames()).where(
        F.col("order_ts") > ts_literal(cursor))
    staged_path, staged = _stage(store, batch, "orders-increment", schemas.ORDERS)
    new_cursor = staged.agg(F.max("order_ts").cast("string")).first()[0]
    if new_cursor is not None:
        store.append_raw_orders(drop_loaded(conform_orders(staged), store.raw_orders()))
        store.write_cursor(new_cursor)
    fs.delete_own(store.spark, staged_path)
    return store.raw_orders()


def load_new_order_lines(store: TableStore, source_items: DataFrame) -> DataFrame:
    """Add the source lines of those raw orders that have no lines yet.

    Only orders in segments that came since the last load are looked at, and
    those that still wait for their first line. Which segments were seen, and
    which orders wait, is committed together with the lines, so a repeat adds
    nothing, and a load that broke off is done again.
    """
    spark, orders, lines = store.spark, store.raw_orders_table, store.raw_order_lines_table
    notes, segments = lines.notes(), orders.segments()
    new = orders.read(segments=[s for s in segments if s not in notes.get("seen", [])]).select("order_id")
    if notes.get("waiting"):
        new = new.union(spark.read.schema(ORDER_IDS).parquet(notes["waiting"]))
    new = new.where("order_id IS NOT NULL").distinct()
    # Months that were written anew hold orders whose lines are there already.
    loaded = lines.read(parts=lines.parts_of(new)).select("order_id")
    new_path, new = _stage(store, new.join(loaded, "order_id", "left_anti"), "orders-without-lines", ORDER_IDS)
    ids = F.broadcast(new) if fits_broadcast(new) else new
    rows = source_items.select(*schemas.ORDER_ITEMS.fieldNames()).join(ids, "order_id", "left_semi")
    added_path, added = _stage(store, rows, "new-order-lines", schemas.ORDER_ITEMS)
    waiting = store.publish("orders_without_lines", new.join(added, "order_id", "left_anti"))
    lines.append(added, notes={"seen": segments, "waiting": waiting})
    for path in (new_path, added_path):
        fs.delete_own(spark, path)
    return lines.read()


def reset_cursor_and_load(store: TableStore, source_orders: DataFrame, t: str) -> DataFrame:
    """Rewind the cursor to ``t``, then load newer orders not yet in raw."""
    store.write_cursor(t)
    return incremental_load_orders(store, source_orders)


# -- replay of daily extract batches ------------------------------------
def replay_daily_loads(store: TableStore, extracts: DataFrame,
                       max_batches: int | None = None) -> DataFrame:
    """Run the strict-cursor load over pending extract batches in batch order.

    The cursor after every batch is stored in a replay log; a restart resumes
    at the first batch after the last logged one. ``max_batches`` limits how
    many batches one call processes (all pending by default); any split of
    the batches gives the same raw orders.
    """
    spark = store.spark
    log = store.read("orders_replay_log", REPLAY_LOG)
    # The log is written before the cursor, so after a crash between the two
    # it alone says how far the load got.
    done, logged_cursor = log.agg(F.max("batch_id"), F.max("cursor_after").cast("string")).first()
    pending = extracts.select(*schemas.ORDER_EXTRACTS.fieldNames())
    if done is not None:
        pending = pending.where(F.col("batch_id") > F.lit(done))
    if max_batches is not None:
        last = (pending.select("batch_id").distinct().orderBy("batch_id")
                .limit(max_batches).agg(F.max("batch_id")).first()[0])
        if last is None:
            return store.raw_orders()
        pending = pending.where(F.col("batch_id") <= F.lit(last))
    staged_path, staged = _stage(store, pending, "replay-batches", schemas.ORDER_EXTRACTS)
    loaded, cursors = replay_cursor_load(staged, logged_cursor or store.read_cursor())
    cursors_path, cursors = _stage(store, cursors.select("batch_id", "cursor_after"),
                                   "replay-cursors", REPLAY_LOG)
    last_cursor = cursors.agg(F.max("cursor_after").cast("string")).first()[0]
    if last_cursor is not None:
        store.append_raw_orders(drop_loaded(conform_orders(loaded), store.raw_orders()))
        store.publish("orders_replay_log", log.unionByName(cursors).coalesce(1))
        store.advance_cursor(last_cursor)
    fs.delete_own(spark, staged_path)
    fs.delete_own(spark, cursors_path)
    return store.raw_orders()


# -- partition rewrites --------------------------------------------------
def _months_between(start: dt.date, end: dt.date) -> list[str]:
    months, y, m = [], start.year, start.month
    while (y, m) <= (end.year, end.month):
        months.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return months


def backfill_date_range(store: TableStore, source_orders: DataFrame,
                        start_date: dt.date | str | None,
                        end_date: dt.date | str | None) -> DataFrame:
    """Reload source orders for the days ``start_date``..``end_date`` inclusive.

    Raw rows on those days are replaced by the source rows on those days;
    everything else, repeats included, is kept. The cursor is not touched. A
    missing bound, or a start after the end, changes nothing.
    """
    if start_date is None or end_date is None:
        return store.raw_orders()
    start = dt.date.fromisoformat(str(start_date))
    end = dt.date.fromisoformat(str(end_date))
    if start > end:
        return store.raw_orders()
    lo, hi = ts_literal(start), ts_literal(end + dt.timedelta(days=1))
    months = _months_between(start, end)
    in_range = (F.col("order_ts") >= lo) & (F.col("order_ts") < hi)
    fresh = conform_orders(source_orders.where(in_range))
    store.raw_orders_table.replace(
        months, lambda stored: stored.where(~in_range).drop("order_month").unionByName(fresh))
    return store.raw_orders()


def merge_orders(store: TableStore, extracts: DataFrame) -> DataFrame:
    """Upsert delivered extract rows into raw orders by order_id.

    Each order ends with its most recently extracted version, in whatever order
    and pieces the batches arrive. The extraction time of every merged order is
    kept beside the table, by ranges of ids: a merge reads the ranges its own
    orders lie in, and adds its own times. Only a later version replaces a row.
    The times are stored after the rows, so a rerun after a crash merges the same rows again.
    """
    rank = F.struct("extracted_at", "batch_id")
    latest = (extracts.groupBy("order_id")
              .agg(F.max_by(F.struct("customer_id", "order_ts", "status", "extracted_at"), rank).alias("r"))
              .select("order_id", "r.*"))
    schema = T.StructType([*schemas.ORDERS.fields, schemas.MERGED_VERSIONS["extracted_at"]])
    latest_path, latest = _stage(store, latest.select(*schema.fieldNames()), "latest-versions", schema)
    merged = store.merged_versions_table
    known = (merged.read(parts=merged.parts_of(latest)).groupBy("order_id")
             .agg(F.max("extracted_at").alias("merged_at")))
    newer = latest.join(known, "order_id", "left").where("merged_at IS NULL OR extracted_at > merged_at").drop("merged_at")
    staged_path, staged = _stage(store, newer.select(*schema.fieldNames()), "merge-orders", schema)
    if not staged.isEmpty():
        store.raw_orders_table.upsert(conform_orders(staged))
        merged.append(staged)
    for path in (latest_path, staged_path):
        fs.delete_own(store.spark, path)
    return store.raw_orders()


def insert_new_customers(store: TableStore, customers: DataFrame) -> DataFrame:
    """Insert customers whose e-mail is not in the table yet, and return the table.

    The table is stored by a hash of the e-mail, so only the buckets of the new
    rows are read, and nothing stored is rewritten. Parallel inserts never add
    the same e-mail twice.
    """
    table = store.unique_customers_table
    table.append_checked(lambda stored: insert_ignore_conflicts(stored, customers), table.parts_of(customers))
    return table.read()


# -- plain append and clustered write ----------------------------------
def append_orders(store: TableStore, batch: DataFrame) -> DataFrame:
    """Append a batch of order rows as they are; nothing is merged or removed."""
    store.append_raw_orders(conform_orders(batch))
    return store.raw_orders()


def write_clustered_orders(orders: DataFrame, path: str, partitions: int | None = None) -> DataFrame:
    """Write orders partitioned by month, each file a narrow, sorted time range.

    Rows are range-partitioned on (order_ts, order_id) and sorted within each
    task, so row-group statistics let time-range reads skip most files.
    """
    rows = conform_orders(orders).withColumn("order_month", month_text("order_ts"))
    ranged = (rows.repartitionByRange(partitions, "order_ts", "order_id") if partitions
              else rows.repartitionByRange("order_ts", "order_id"))
    (ranged.sortWithinPartitions("order_month", "order_ts", "order_id")
     .write.mode("errorifexists").partitionBy("order_month").parquet(path))
    return orders.sparkSession.read.schema(schemas.RAW_ORDERS_PARTITIONED).parquet(path)


# -- first population ----------------------------------------------------
TARGET_TABLES = {
    "customers": schemas.CUSTOMERS,
    "products": schemas.PRODUCTS,
    "orders": schemas.ORDERS,
    "order_items": schemas.ORDER_ITEMS,
}


def load_if_empty(store: TableStore, customers: DataFrame, products: DataFrame,
                  orders: DataFrame, order_items: DataFrame) -> bool:
    """Copy the four sources into empty targets; do nothing once customers has rows.

    Returns True when the tables were written. Customers come last, so a run
    that broke off is done again.
    """
    if store.exists("customers") and not store.read("customers").isEmpty():
        return False
    sources = {"customers": customers, "products": products, "orders": orders,
               "order_items": order_items}
    for name, schema in reversed(TARGET_TABLES.items()):
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
        store.publish(name, sources[name].select(*cols))
    return True


def table_counts(store: TableStore, names: list[str], label: str = "table_name") -> DataFrame:
    """Row count of each named published table, read back from the store."""
    from functools import reduce

    parts = [store.read(n).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias(label), "row_count") for n in names if store.exists(n)]
    if not parts:
        schema = T.StructType([T.StructField(label, T.StringType()),
                               T.StructField("row_count", T.LongType())])
        return store.spark.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, parts)


FULL_REFRESH_CUSTOMERS_SQL = """
SELECT customer_id, full_name, email, date_trunc('second', created_at) AS created_at FROM src_customers
"""

FULL_REFRESH_PRODUCTS_SQL = "SELECT product_id, name, category, price FROM src_products"

FULL_REFRESH_ORDER_ITEMS_SQL = "SELECT order_id, product_id, qty, item_price FROM src_order_items"

INCREMENTAL_LOAD_ORDERS_SQL = """
SELECT order_id, customer_id, date_trunc('second', order_ts) AS order_ts, status
FROM src_orders WHERE order_ts > TIMESTAMP '1970-01-01 00:00:00'
"""

NEW_ORDER_LINES_SQL = "SELECT * FROM src_order_items WHERE order_id IN (SELECT order_id FROM src_orders)"

MERGE_ORDERS_SQL = """
SELECT order_id, customer_id, date_trunc('second', order_ts) AS order_ts, status FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY batch_id DESC, extracted_at DESC) AS rn
  FROM order_extracts) WHERE rn = 1
"""

RAW_SORTED_WRITE_SQL = """
SELECT order_id, customer_id, date_trunc('second', order_ts) AS order_ts, status,
       strftime(order_ts, '%Y-%m') AS order_month
FROM src_orders
"""

LOAD_IF_EMPTY_SQL = """
SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM src_customers
UNION ALL SELECT 'products', count(*) FROM src_products
UNION ALL SELECT 'orders', count(*) FROM src_orders
UNION ALL SELECT 'order_items', count(*) FROM src_order_items
"""
