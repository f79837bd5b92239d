"""How the daily sales figures changed as later extracts arrived."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import money_sum
from ledgerline.operators.marts import order_totals


def sales_daily_history(extracts: DataFrame, items: DataFrame) -> DataFrame:
    """The figures of each day after every extract batch that changed them.

    After a batch, each order counts with its most recently extracted version
    so far. A batch moves an order from the day it was sold on, if any, to the
    one it is sold on now; those moves are summed by day and batch and added up
    over time. So the work grows with the number of versions, not with batches
    times orders. A day that loses its last sale gets a row of zeros.
    """
    version = F.struct("extracted_at", F.to_date("order_ts").alias("date"), F.col("status").eqNullSafe("paid").alias("paid"))
    by_batch = Window.partitionBy("order_id").orderBy("batch_id")
    sold_on = lambda state: F.when(F.col(f"{state}.paid"), F.col(f"{state}.date"))
    moved = (
        extracts.groupBy("order_id", "batch_id").agg(F.max(version).alias("version"))
        .withColumn("now", F.max("version").over(by_batch))
        .withColumn("before", F.lag("now").over(by_batch))
        .select("order_id", "batch_id", sold_on("now").alias("now"), sold_on("before").alias("before"))
        .where(~F.col("now").eqNullSafe(F.col("before")))
    )

    def move(day: str, sign: int) -> Column:
        return F.struct(F.col(day).alias("date"), F.lit(sign).alias("orders"),
                        (F.col("order_value") if sign > 0 else -F.col("order_value")).alias("revenue"))

    changes = (
        moved.join(order_totals(items), "order_id")
        .select("batch_id", F.inline(F.array(move("now", 1), move("before", -1))))
        .where("date IS NOT NULL").groupBy("date", "batch_id")
        .agg(F.sum("orders").alias("orders"), money_sum("revenue").alias("revenue"))
        .where("orders != 0 OR revenue != 0")
    )
    so_far = Window.partitionBy("date").orderBy("batch_id")
    return changes.select("date", "batch_id", F.sum("orders").over(so_far).alias("total_orders"),
                          F.sum("revenue").over(so_far).cast("decimal(38,2)").alias("total_revenue"))


SALES_DAILY_HISTORY_SQL = """
WITH batches AS (SELECT DISTINCT batch_id FROM order_extracts),
latest AS (SELECT b.batch_id, order_id, max_by({'day': CAST(order_ts AS DATE), 'status': status}, extracted_at) AS r
           FROM batches b JOIN order_extracts e ON e.batch_id <= b.batch_id GROUP BY ALL),
worth AS (SELECT order_id, sum(item_price * qty) AS amount FROM src_order_items GROUP BY ALL),
figures AS (SELECT batch_id, r.day AS date, count(*) AS n, sum(amount) AS amount
            FROM latest JOIN worth USING (order_id) WHERE r.status = 'paid' GROUP BY ALL),
every AS (SELECT batch_id, date, coalesce(n, 0) AS n, coalesce(amount, 0) AS amount
          FROM batches CROSS JOIN (SELECT DISTINCT date FROM figures) LEFT JOIN figures USING (batch_id, date)),
steps AS (SELECT *, lag(n, 1, 0) OVER w AS n_before, lag(amount, 1, 0) OVER w AS amount_before
          FROM every WINDOW w AS (PARTITION BY date ORDER BY batch_id))
SELECT date, batch_id, CAST(n AS BIGINT) AS total_orders, CAST(amount AS DECIMAL(38,2)) AS total_revenue
FROM steps WHERE n <> n_before OR amount <> amount_before
"""
