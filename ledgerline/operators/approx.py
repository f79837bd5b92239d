"""Approximate aggregates for dashboards over long histories.

Both use Spark's mergeable sketches, so they aggregate partially on every
partition and ship only sketches through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.marts import order_totals
from ledgerline.operators.staging import paid_orders

QUANTILES = (0.5, 0.9, 0.99)


def paying_customers_daily(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct paying customers per calendar day (HyperLogLog++).

    With ``rsd=0.01`` the standard error is 1%, so estimates stay well inside
    a 5% band; small days are counted nearly exactly.
    """
    return (
        paid_orders(orders)
        .groupBy(F.to_date("order_ts").alias("date"))
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("paying_customers"))
        .orderBy("date")
    )


def order_value_quantiles(orders: DataFrame, items: DataFrame,
                          quantiles: tuple[float, ...] = QUANTILES,
                          accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of paid order value; each answer is an actual value.

    The rank error is at most 1/``accuracy`` of the number of orders.
    """
    paid_ids = paid_orders(orders).select("order_id")
    values = order_totals(items).join(paid_ids, "order_id", "left_semi")
    probs = F.array(*[F.lit(float(q)) for q in quantiles])
    answer = values.agg(F.percentile_approx("order_value", probs, accuracy).alias("v"))
    # One row per requested quantile, even when there are no paid orders.
    return answer.select(F.posexplode(probs).alias("i", "quantile"), "v").select(
        F.col("quantile").cast("double").alias("quantile"),
        F.element_at("v", F.col("i") + 1).cast("decimal(38,2)").alias("order_value"),
    )
