"""Products bought together, for recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.staging import paid_orders
from ledgerline.session import stage_table

# Pairs that one task counts; it holds them in memory, with their counts.
PAIRS_PER_TASK = 2_000_000


def products_bought_together(orders: DataFrame, items: DataFrame, best: int = 10,
                             pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """For each product the ``best`` others that most paid orders have together with it.

    An order counts once for a pair, however many lines it has of either. Pairs
    are dealt out by product so that a task counts about ``pairs_per_task`` of
    them, and needs the same memory however many orders there are. A bestseller's
    pairs are dealt to several tasks, each of which passes on only its own best
    ones; pairs of two bestsellers are counted in part before they meet.
    """
    lines = items.join(paid_orders(orders).select("order_id"), "order_id", "left_semi")
    baskets = stage_table(
        lines.groupBy("order_id").agg(F.collect_set("product_id").alias("products")).where(F.size("products") > 1), "baskets")
    others = F.size("products").cast("bigint") - 1
    n_pairs = baskets.agg(F.sum((others + 1) * others)).first()[0] or 0
    parts = max(n_pairs // pairs_per_task + 1, baskets.sparkSession.sparkContext.defaultParallelism)

    pieces = F.ceil(F.sum(others) * 10 / pairs_per_task).cast("int")
    bestsellers = (baskets.select("products", F.explode("products").alias("product_id"))
                   .groupBy("product_id").agg(pieces.alias("pieces")).where("pieces > 1"))  # at most 10 for each task
    pairs = (baskets.repartition(parts, "order_id").select("products", F.explode("products").alias("product_id"))
             .join(F.broadcast(bestsellers), "product_id", "left")
             .select("product_id", "pieces", F.explode("products").alias("other_product_id"))
             .where("product_id <> other_product_id")
             .join(F.broadcast(bestsellers.select(F.col("product_id").alias("other_product_id"), F.lit(True).alias("both"))),
                   "other_product_id", "left")
             .withColumn("both", F.col("pieces").isNotNull() & F.col("both").isNotNull()))
    piece = F.coalesce(F.pmod(F.hash("other_product_id"), "pieces"), F.lit(0))
    together = F.count(F.lit(1)).alias("orders_together")
    counted = (pairs.where("NOT both").select("product_id", "other_product_id", piece.alias("piece"))
               .repartition(parts, "product_id", "piece")
               .groupBy("product_id", "piece", "other_product_id").agg(together).drop("piece")
               .unionByName(pairs.where("both").groupBy("product_id", "other_product_id").agg(together)))
    ranked = Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "other_product_id")
    return (counted.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= best)
            .select("product_id", "rank", "other_product_id", "orders_together"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM src_order_items
           WHERE order_id IN (SELECT order_id FROM src_orders WHERE status = 'paid')),
p AS (SELECT a.product_id, b.product_id AS other_product_id, count(*) AS orders_together
      FROM b a JOIN b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2)
SELECT product_id, CAST(rank AS INT) AS rank, other_product_id, orders_together FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY orders_together DESC, other_product_id) AS rank FROM p)
WHERE rank <= 10
"""
