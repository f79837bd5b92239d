"""Joins of order lines with their orders and products.

Dimension joins broadcast the dimension only after a bounded row count proves
it small. Beyond the bound they split off hot keys: the few keys that each
hold more than a set share of the fact rows (at most ``1 / share`` of them
can) are joined against just their own dimension rows, broadcast; every
other key takes an ordinary shuffle join. A product on a third of all lines
therefore never lands in a single task, and the large dimension is shuffled
once rather than copied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import whole_second
from ledgerline.operators.staging import stg_products

# Largest dimension, in rows, that is shipped whole to every executor.
DEFAULT_BROADCAST_ROWS = 1_000_000
# A key holding more than this share of the fact rows is joined on its own.
DEFAULT_HOT_SHARE = 0.01


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Each task sends only its own count.
    """
    return df.count() <= max_rows


# Rows looked at when searching a large fact table for hot keys.
HOT_KEY_SAMPLE_ROWS = 200_000


def hot_keys(fact: DataFrame, key: str, share: float = DEFAULT_HOT_SHARE,
             sample_rows: int = HOT_KEY_SAMPLE_ROWS) -> list:
    """Keys holding more than ``share`` of the rows of ``fact``.

    A large table is searched through a sample of about ``sample_rows`` rows,
    with the bar halved so a hot key is not missed; a key found by mistake is
    only joined by broadcast, which is still correct. At most ``2 / share``
    keys are returned, so only a short list reaches the driver.
    """
    total = fact.count()
    rows, bar = fact, share * total
    if total > sample_rows:
        fraction = sample_rows / total
        rows, bar = fact.sample(fraction=fraction, seed=17), share * sample_rows / 2
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n")).limit(int(2 / share)).collect()
    return [r[key] for r in top if r["n"] > bar]


def split_hot_join(fact: DataFrame, dim: DataFrame, key: str, how: str = "inner",
                   share: float = DEFAULT_HOT_SHARE) -> DataFrame:
    """Join with hot keys broadcast on their own and the rest shuffled."""
    if how not in ("inner", "left"):
        raise ValueError("split_hot_join keeps fact rows on the left: use inner or left")
    hot = hot_keys(fact, key, share)
    if not hot:
        return fact.join(dim, key, how)
    is_hot = F.col(key).isin(hot)
    cold = ~is_hot | F.col(key).isNull()
    hot_part = fact.where(is_hot).join(F.broadcast(dim.where(is_hot)), key, how)
    cold_part = fact.where(cold).join(dim.where(cold), key, how)
    return hot_part.unionByName(cold_part)


def join_dimension(fact: DataFrame, dim: DataFrame, key: str, how: str = "inner",
                   max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                   hot_share: float = DEFAULT_HOT_SHARE) -> DataFrame:
    """Join a large fact table to a dimension keyed by ``key``."""
    if fits_broadcast(dim, max_broadcast_rows):
        return fact.join(F.broadcast(dim), key, how)
    return split_hot_join(fact, dim, key, how, hot_share)


def join_order_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each order line with its order header (inner join on order_id)."""
    header = orders.select(
        "order_id", "customer_id", whole_second("order_ts").alias("order_ts"), "status"
    )
    lines = items.select("order_id", "product_id", "qty", "item_price")
    return lines.join(header, "order_id").select(
        "order_id", "customer_id", "order_ts", "status", "product_id", "qty", "item_price"
    )


def lines_with_category(items: DataFrame, products: DataFrame, **join_options) -> DataFrame:
    """Order lines with their product's trimmed category (lines without a product drop)."""
    categories = stg_products(products).select("product_id", "category")
    return join_dimension(items, categories, "product_id", "inner", **join_options)


def join_star(items: DataFrame, products: DataFrame, orders: DataFrame, **join_options) -> DataFrame:
    """Each order line with its cleaned category and its order header."""
    lines = lines_with_category(
        items.select("order_id", "product_id", "qty", "item_price"), products, **join_options
    )
    header = orders.select(
        "order_id", "customer_id", whole_second("order_ts").alias("order_ts"), "status"
    )
    return lines.join(header, "order_id").select(
        "order_id", "product_id", "qty", "item_price", "category",
        "customer_id", "order_ts", "status",
    )


JOIN_ORDER_LINES_SQL = """
SELECT i.order_id, o.customer_id, date_trunc('second', o.order_ts) AS order_ts, o.status,
       i.product_id, i.qty, i.item_price
FROM src_order_items i JOIN src_orders o ON i.order_id = o.order_id
"""

JOIN_STAR_SQL = """
SELECT i.order_id, i.product_id, i.qty, i.item_price, trim(p.category, ' ') AS category,
       o.customer_id, date_trunc('second', o.order_ts) AS order_ts, o.status
FROM src_order_items i
JOIN src_products p ON i.product_id = p.product_id
JOIN src_orders o ON i.order_id = o.order_id
"""
