"""Synthetic shop tables for load tests, generated as Spark jobs.

Each table is a ``spark.range`` job: no row passes through the driver, and
every random draw is a hash of (seed, field, row id), so the output is the
same however the work is partitioned and whichever task is retried. The
tables follow the shop's seed distributions:

- customers: a two-word name, a unique e-mail, creation time in the decade
  before ``as_of``;
- products: a capitalised word, one of five categories, a price uniform in
  10-1000;
- orders: a uniform customer, a time in the 180 days before ``as_of``,
  status new, paid or cancelled with weights 20/70/10;
- order lines: 1-10 per order, a uniform product, quantity 1-5, priced at
  the product's price.

Ids are serial from 1.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions import ts_literal
from ledgerline.operators.joins import join_dimension

# The five product categories of the shop.
CATEGORIES = ["Electronics", "Books", "Home", "Clothing", "Toys"]
# Order statuses with their cumulative weights (20% new, 70% paid, 10% cancelled).
STATUS_WEIGHTS = [("new", 0.2), ("paid", 0.9), ("cancelled", 1.0)]

CONSONANTS = "bcdfghklmnprstvz"
VOWELS = "aeiou"
UNIT = float(1 << 53)


def draw(seed: int, field: str, idx: Column | str, n: Column | int) -> Column:
    """A uniform integer in [0, n) from a hash of (seed, field, idx)."""
    idx = F.col(idx) if isinstance(idx, str) else idx
    n = F.lit(n) if isinstance(n, int) else n
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(field), idx), n)


def uniform(seed: int, field: str, idx: Column | str) -> Column:
    """A uniform double in [0, 1) from a hash of (seed, field, idx)."""
    return draw(seed, field, idx, 1 << 53).cast("double") / F.lit(UNIT)


def word(seed: int, field: str, idx: Column | str, syllables: int = 3) -> Column:
    """A pronounceable lower-case word built from consonant-vowel syllables."""
    parts = []
    for k in range(syllables):
        parts.append(F.substring(F.lit(CONSONANTS), draw(seed, f"{field}c{k}", idx, len(CONSONANTS)).cast("int") + 1, 1))
        parts.append(F.substring(F.lit(VOWELS), draw(seed, f"{field}v{k}", idx, len(VOWELS)).cast("int") + 1, 1))
    return F.concat(*parts)


def _as_of(as_of: dt.datetime | str) -> Column:
    return ts_literal(as_of)


def gen_customers(spark: SparkSession, n: int, as_of: dt.datetime | str, seed: int = 1,
                  partitions: int | None = None, days: int = 3650) -> DataFrame:
    """Customers whose accounts were created in the ``days`` before ``as_of``."""
    first = word(seed, "first", "id")
    last = word(seed, "last", "id", 4)
    created = _as_of(as_of) - F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), (uniform(seed, "created", "id") * (days * 86400)).cast("decimal(18,6)"))
    return spark.range(1, n + 1, numPartitions=partitions).select(
        F.col("id").alias("customer_id"),
        F.concat(F.initcap(first), F.lit(" "), F.initcap(last)).alias("full_name"),
        F.concat(first, F.lit("."), last, F.col("id").cast("string"), F.lit("@example.com")).alias("email"),
        created.alias("created_at"),
    )


def gen_products(spark: SparkSession, n: int, seed: int = 2,
                 partitions: int | None = None) -> DataFrame:
    categories = F.array(*[F.lit(c) for c in CATEGORIES])
    price = F.round(F.lit(10.0) + uniform(seed, "price", "id") * F.lit(990.0), 2)
    return spark.range(1, n + 1, numPartitions=partitions).select(
        F.col("id").alias("product_id"),
        F.initcap(word(seed, "name", "id")).alias("name"),
        F.element_at(categories, draw(seed, "category", "id", len(CATEGORIES)).cast("int") + 1).alias("category"),
        price.cast("decimal(12,2)").alias("price"),
    )


def gen_orders(spark: SparkSession, n: int, n_customers: int, as_of: dt.datetime | str,
               seed: int = 3, partitions: int | None = None) -> DataFrame:
    """Orders; none at all when there are no customers to place them."""
    if n_customers <= 0:
        n = 0
    u = uniform(seed, "status", "id")
    status = F.when(u < STATUS_WEIGHTS[0][1], STATUS_WEIGHTS[0][0])
    for name, cumulative in STATUS_WEIGHTS[1:]:
        status = status.when(u < cumulative, name)
    age = (uniform(seed, "age", "id") * F.lit(180 * 86400)).cast("decimal(18,6)")
    return spark.range(1, n + 1, numPartitions=partitions).select(
        F.col("id").alias("order_id"),
        (draw(seed, "customer", "id", max(n_customers, 1)) + 1).alias("customer_id"),
        (_as_of(as_of) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), age)).alias("order_ts"),
        status.alias("status"),
    )


def gen_order_items(orders: DataFrame, products: DataFrame, n_products: int,
                    seed: int = 4) -> DataFrame:
    """1-10 lines per order, each a uniform product priced at its list price."""
    if n_products <= 0:
        return orders.sparkSession.createDataFrame([], schemas.ORDER_ITEMS)
    lines = orders.select(
        "order_id",
        F.explode(F.sequence(F.lit(1), (draw(seed, "lines", "order_id", 10) + 1).cast("int"))).alias("line"),
    )
    line_id = F.col("order_id") * F.lit(16) + F.col("line")
    picked = lines.select(
        "order_id",
        (draw(seed, "product", line_id, n_products) + 1).alias("product_id"),
        (draw(seed, "qty", line_id, 5) + 1).cast("int").alias("qty"),
    )
    prices = products.select("product_id", F.col("price").alias("item_price"))
    return join_dimension(picked, prices, "product_id").select(
        "order_id", "product_id", "qty", "item_price")
