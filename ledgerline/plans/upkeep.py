"""Upkeep of raw orders: fewer and larger files, and repairs of days that differ from the shop database."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.cursor import REPLAY_DAILY_LOADS_SQL
from ledgerline.operators.versions import conform_orders
from ledgerline.plans import fs
from ledgerline.plans.partitions import MONTH
from ledgerline.plans.scratch import stage_at
from ledgerline.plans.store import TableStore

COMPACTED = "order_month string, row_count long, files_before long, files_after long"
DIFFERENCES = T.StructType([T.StructField("order_date", T.DateType())] + [
    T.StructField(name, T.LongType()) for name in ("missing_orders", "stale_orders", "surplus_orders")])


def compact_raw_orders(store: TableStore, rows_per_file: int = 1_000_000) -> DataFrame:
    """Rewrite the months of raw orders that lie in more files than their rows need.

    The new files take effect in one commit, so readers find every row exactly
    once at any time. A month that is compact already isn't touched.
    """
    table = store.raw_orders_table
    before = table.data_files()
    rows = {r[MONTH]: r["count"] for r in table.read(with_part=True).groupBy(MONTH).count().collect()}
    wanted = {month: -(-n // rows_per_file) for month, n in rows.items()}
    months = sorted(month for month in rows if before[month] > wanted[month])
    if months:
        # Each new file has a number of its own, and a month's rows are dealt evenly to its files.
        first, total = {}, 0
        for month in months:
            first[month], total = total, total + wanted[month]
        pair = lambda numbers: F.element_at(F.create_map(*[F.lit(x) for m in months for x in (m, numbers[m])]), F.col(MONTH))

        def larger(stored: DataFrame) -> DataFrame:
            file = pair(first) + F.pmod(F.xxhash64("order_id", "order_ts"), pair(wanted))
            return stored.repartitionById(total, file.cast("int"))

        table.replace(months, larger)
    after = table.data_files()
    report = [(month, n, before[month], after[month]) for month, n in sorted(rows.items())]
    return store.spark.createDataFrame(report, COMPACTED)


def repair_raw_orders(store: TableStore, source_orders: DataFrame) -> DataFrame:
    """Make raw orders equal to the source on all days where they differ, and report those days.

    An order belongs to the day of its time, in each table by its own value.
    Missing orders are in the source only, surplus ones in raw orders only (a
    repeated copy counts too), and stale ones differ. Other days and the load
    cursor are left alone. Orders without a time are not compared.
    """
    spark, table, day = store.spark, store.raw_orders_table, F.to_date("order_ts").alias("order_date")
    source = conform_orders(source_orders).where("order_ts IS NOT NULL")
    state = F.struct("customer_id", "order_ts", "status")

    def by_order(orders: DataFrame, name: str) -> DataFrame:
        return orders.where("order_ts IS NOT NULL").groupBy(day, "order_id").agg(
            F.min(state).alias(f"{name}_least"), F.max(state).alias(f"{name}_most"), F.count(F.lit(1)).alias(f"{name}_rows"))

    both = by_order(source, "source").join(by_order(table.read(), "raw"), ["order_date", "order_id"], "full")
    same = F.col("source_least").eqNullSafe(F.col("raw_least")) & F.col("source_most").eqNullSafe(F.col("raw_most"))
    more = F.coalesce("raw_rows", F.lit(0)) - F.coalesce("source_rows", F.lit(0))
    found = both.groupBy("order_date").agg(
        F.sum(F.greatest(-more, F.lit(0))).alias("missing_orders"),
        F.count_if(F.col("source_rows").isNotNull() & F.col("raw_rows").isNotNull() & ~same).alias("stale_orders"),
        F.sum(F.greatest(more, F.lit(0))).alias("surplus_orders"))
    path = store.scratch_dir("different-days")
    report = stage_at(found.where("missing_orders + stale_orders + surplus_orders > 0"), path, DIFFERENCES)
    days = [r[0] for r in report.select("order_date").collect()]
    if days:
        differs = F.coalesce(F.to_date("order_ts").isin(days), F.lit(False))
        months = sorted({f"{d:%Y-%m}" for d in days})
        table.replace(months, lambda stored: stored.drop(MONTH).where(~differs).unionByName(source.where(differs)))
    after = table.read().groupBy(day).agg(F.count(F.lit(1)).alias("orders_after"))
    result = report.join(after, "order_date", "left").withColumn("orders_after", F.coalesce("orders_after", F.lit(0)))
    rows = result.collect()  # one row a day at most
    fs.delete_own(spark, path)
    return spark.createDataFrame(rows, T.StructType([*DIFFERENCES.fields, T.StructField("orders_after", T.LongType())]))


REPAIR_RAW_ORDERS_SQL = f"""
WITH r AS (SELECT *, CAST(order_ts AS DATE) AS d FROM ({REPLAY_DAILY_LOADS_SQL})),
s AS (SELECT order_id, customer_id, date_trunc('second', order_ts) AS order_ts, status, CAST(order_ts AS DATE) AS d FROM src_orders),
j AS (SELECT COALESCE(r.d, s.d) AS order_date, r.order_id IS NULL AS missing, s.order_id IS NULL AS surplus,
             r.order_id IS NOT NULL AND s.order_id IS NOT NULL AND (r.customer_id IS DISTINCT FROM s.customer_id
               OR r.order_ts IS DISTINCT FROM s.order_ts OR r.status IS DISTINCT FROM s.status) AS stale
      FROM r FULL JOIN s ON r.order_id = s.order_id AND r.d = s.d)
SELECT order_date, count(*) FILTER (WHERE missing) AS missing_orders, count(*) FILTER (WHERE stale) AS stale_orders,
       count(*) FILTER (WHERE surplus) AS surplus_orders, (SELECT count(*) FROM s WHERE s.d = order_date) AS orders_after
FROM j GROUP BY order_date HAVING count(*) FILTER (WHERE missing OR stale OR surplus) > 0
"""
