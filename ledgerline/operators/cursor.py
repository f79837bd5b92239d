"""The strict-cursor order load, replayed over daily extract batches as one job.

The daily load takes rows whose order_ts is strictly after the cursor and then
moves the cursor to the largest order_ts it took. Because a batch with any
row after the cursor lifts the cursor to that batch's maximum, the cursor
before batch ``b`` is the running maximum of the earlier batches' maxima (or
the starting cursor). That turns the day-by-day loop into one grouped,
windowed and joined Spark job:

1. one aggregate row per batch (its largest order_ts),
2. a running maximum over those rows, in batch order,
3. a join that marks each extract row as a candidate or not,
4. per order, its candidate row from the earliest batch (latest extraction
   within that batch).

Step 2 sorts one row per batch, so its size grows with the number of days,
not with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import EPOCH, ts_literal
from ledgerline.operators.joins import join_dimension

EXTRACT_COLUMNS = ["order_id", "customer_id", "order_ts", "status", "extracted_at", "batch_id"]


def batch_cursors(extracts: DataFrame, start_cursor: str = EPOCH) -> DataFrame:
    """Per batch_id: its largest order_ts and the cursor before and after it."""
    start = ts_literal(start_cursor)
    per_batch = extracts.groupBy("batch_id").agg(F.max("order_ts").alias("batch_max"))
    earlier = Window.partitionBy(F.lit(0)).orderBy("batch_id").rowsBetween(
        Window.unboundedPreceding, -1)
    before = F.greatest(start, F.coalesce(F.max("batch_max").over(earlier), start))
    return per_batch.select("batch_id", "batch_max", before.alias("cursor_before")).withColumn(
        "cursor_after", F.greatest("cursor_before", "batch_max"))


def cursor_candidates(extracts: DataFrame, cursors: DataFrame) -> DataFrame:
    """Extract rows strictly after the cursor in force when their batch ran."""
    marks = cursors.select("batch_id", "cursor_before")
    return (join_dimension(extracts.select(*EXTRACT_COLUMNS), marks, "batch_id")
            .where(F.col("order_ts") > F.col("cursor_before"))
            .drop("cursor_before"))


def first_candidates(candidates: DataFrame) -> DataFrame:
    """Per order, its candidate from the earliest batch, latest extraction first."""
    cols = [c for c in EXTRACT_COLUMNS if c != "order_id"]
    rank = F.struct((-F.col("batch_id")).alias("b"), F.col("extracted_at").alias("e"))
    return (candidates.groupBy("order_id")
            .agg(F.max_by(F.struct(*cols), rank).alias("r"))
            .select("order_id", *[F.col(f"r.{c}").alias(c) for c in cols]))


def replay_cursor_load(extracts: DataFrame, start_cursor: str = EPOCH):
    """Replay the strict-cursor load from an empty table.

    Returns ``(loaded, cursors)``: the row each loaded order got (order_ts
    untruncated, with its batch_id and extracted_at), and the per-batch cursor
    table.
    """
    cursors = batch_cursors(extracts, start_cursor)
    loaded = first_candidates(cursor_candidates(extracts, cursors))
    return loaded, cursors


def missed_orders(extracts: DataFrame, cursors: DataFrame) -> DataFrame:
    """Orders that arrived in some batch but were never loaded.

    ``cursors`` comes from ``batch_cursors``. An order is loaded if any of its
    rows is after its batch's cursor, so one grouping finds the others. Each
    comes with the first batch it appeared in and its order_ts there.
    """
    marks = cursors.select("batch_id", "cursor_before")
    rank = F.struct((-F.col("batch_id")).alias("b"), F.col("extracted_at").alias("e"))
    return (join_dimension(extracts.select("order_id", "order_ts", "extracted_at", "batch_id"), marks, "batch_id")
            .groupBy("order_id")
            .agg(F.max_by(F.struct("batch_id", "order_ts"), rank).alias("r"),
                 F.count_if(F.col("order_ts") > F.col("cursor_before")).alias("candidates"))
            .where("candidates = 0")
            .select("order_id", F.col("r.batch_id").alias("first_batch_id"),
                    F.col("r.order_ts").alias("order_ts")))


def orphaned_lines(items: DataFrame, missed: DataFrame) -> DataFrame:
    """Order lines of extracted orders that the cursor load never loaded."""
    return items.where(F.col("order_id").isNotNull()).join(
        missed.select("order_id"), "order_id", "left_semi")


def stale_statuses(loaded: DataFrame, current_orders: DataFrame) -> DataFrame:
    """Loaded orders whose loaded status differs from the current source status."""
    cur = current_orders.select("order_id", F.col("status").alias("current_status"))
    return (loaded.select("order_id", F.col("status").alias("loaded_status"))
            .join(cur, "order_id")
            .where(~F.col("loaded_status").eqNullSafe(F.col("current_status"))))


REPLAY_SQL = """
WITH per_batch AS (
  SELECT batch_id, max(order_ts) AS batch_max FROM order_extracts GROUP BY batch_id),
cur AS (
  SELECT batch_id, coalesce(max(batch_max) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                            TIMESTAMP '1970-01-01 00:00:00') AS cursor_before
  FROM per_batch),
cand AS (
  SELECT e.* FROM order_extracts e JOIN cur USING (batch_id) WHERE e.order_ts > cur.cursor_before),
loaded AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY batch_id, extracted_at DESC) AS rn
                 FROM cand) WHERE rn = 1)
"""

REPLAY_DAILY_LOADS_SQL = REPLAY_SQL + """
SELECT order_id, customer_id, date_trunc('second', order_ts) AS order_ts, status FROM loaded
"""

CURSOR_MISSED_ORDERS_SQL = REPLAY_SQL + """,
never AS (SELECT * FROM order_extracts WHERE order_id NOT IN (SELECT order_id FROM loaded))
SELECT order_id, batch_id AS first_batch_id, order_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY batch_id, extracted_at DESC) AS rn FROM never)
WHERE rn = 1
"""

CURSOR_ORPHAN_LINES_SQL = REPLAY_SQL + """
SELECT i.* FROM src_order_items i
WHERE i.order_id IN (SELECT order_id FROM order_extracts)
  AND i.order_id NOT IN (SELECT order_id FROM loaded)
"""

STATUS_CHANGE_AUDIT_SQL = REPLAY_SQL + """
SELECT l.order_id, l.status AS loaded_status, o.status AS current_status
FROM loaded l JOIN src_orders o ON l.order_id = o.order_id
WHERE l.status IS DISTINCT FROM o.status
"""
