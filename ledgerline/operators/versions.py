"""Operators over versions of the same order, and key-conflict inserts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions import whole_second


def conform_orders(df: DataFrame) -> DataFrame:
    """Coerce order rows to the raw orders schema with whole-second times."""
    cols = []
    for field in schemas.ORDERS.fields:
        c = F.col(field.name).cast(field.dataType)
        if field.name == "order_ts":
            c = whole_second(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def distinct_versions(order_log: DataFrame) -> DataFrame:
    """Each distinct row of the raw order log once (null equals null here)."""
    return conform_orders(order_log).distinct()


def latest_versions(extracts: DataFrame, key: str = "order_id",
                    version: str = "extracted_at") -> DataFrame:
    """Per key, the row with the greatest ``version`` (ties are copies).

    ``max_by`` aggregates partially before the shuffle, so an order with many
    versions never gathers them all in one place.
    """
    cols = [c for c in extracts.columns if c != key]
    return (extracts.groupBy(key)
            .agg(F.max_by(F.struct(*cols), F.col(version)).alias("r"))
            .select(key, *[F.col(f"r.{c}").alias(c) for c in cols]))


def insert_ignore_conflicts(target: DataFrame, rows: DataFrame, key: str = "email",
                            order_by: str = "customer_id") -> DataFrame:
    """Rows of ``rows`` to insert into ``target`` under a unique ``key``.

    Rows are offered in ascending ``order_by``: of rows sharing a key only the
    first is inserted, and none whose key is already in ``target``. Null keys
    never conflict, so every null-key row is inserted.
    """
    cols = rows.columns
    null_keys = rows.where(F.col(key).isNull())
    first = (
        rows.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min_by(F.struct(*cols), F.col(order_by)).alias("r"))
        .select("r.*")
    )
    existing = target.select(key).where(F.col(key).isNotNull())
    fresh = first.join(existing, key, "left_anti").select(*cols)
    return fresh.unionByName(null_keys.select(*cols))


DEDUP_ORDERS_SQL = """
SELECT DISTINCT order_id, customer_id, date_trunc('second', order_ts) AS order_ts, status
FROM order_extracts
"""

INSERT_IGNORE_CONFLICTS_SQL = """
SELECT customer_id, full_name, email, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY email ORDER BY customer_id) AS rn
  FROM src_customers WHERE email IS NOT NULL) WHERE rn = 1
UNION ALL
SELECT customer_id, full_name, email, created_at FROM src_customers WHERE email IS NULL
"""


RAW_CONFORM_TYPES_SQL = """
SELECT order_id, customer_id, date_trunc('second', order_ts) AS order_ts, status FROM src_orders
"""
