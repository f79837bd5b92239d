"""A data dictionary: what values each column of some tables holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ledgerline import schemas
from ledgerline.operators.joins import hot_keys

COLUMNS = "table_name string, column_name string, data_type string, row_count long, null_count long, distinct_count long, min_value string, max_value string"

# Different values of a column that one task holds in memory.
VALUES_PER_TASK = 1_000_000


def count_values(table: DataFrame, column: str, about: int, values_per_task: int = VALUES_PER_TASK) -> int:
    """Exact number of different non-null values of a column that has ``about`` so many.

    The values are dealt out to as many tasks as they need. Frequent ones are
    counted on their own, so that no task gets all rows of one.
    """
    values = table.select(F.col(f"`{column}`").alias("value")).where("value IS NOT NULL")
    value_hash = F.xxhash64("value")
    frequent = value_hash.isin(hot_keys(values.select(value_hash.alias("hash")), "hash"))
    parts = max(about // values_per_task + 1, table.sparkSession.sparkContext.defaultParallelism)
    return values.where(frequent).distinct().count() + values.where(~frequent).repartition(parts, "value").distinct().count()


def describe_columns(name: str, table: DataFrame, values_per_task: int = VALUES_PER_TASK) -> list[tuple]:
    """One row for each column of ``table``: type, rows, nulls, distinct values, and the smallest and largest as text.

    Text is compared by code points, all else by value. Columns with few
    different values are counted together in one scan, each other one by itself,
    so a task needs the same memory for any number of rows.
    """
    def column(field: StructField) -> Column:
        c = F.col(f"`{field.name}`")
        return F.struct(
            F.count(F.lit(1)).alias("rows"), F.count_if(c.isNull()).alias("nulls"), F.approx_count_distinct(c).alias("about"),
            F.min(c).cast("string").alias("least"), F.max(c).cast("string").alias("most"))

    fields = table.schema.fields
    found = dict(zip(table.columns, table.agg(F.array(*map(column, fields))).first()[0]))
    few = [c for c in found if found[c].about <= values_per_task]
    distinct = dict(zip(few, table.agg(*[F.count_distinct(F.col(f"`{c}`")) for c in few]).first())) if few else {}
    distinct |= {c: count_values(table, c, found[c].about, values_per_task) for c in found if c not in distinct}
    return [(name, f.name, f.dataType.simpleString(), r.rows, r.nulls, distinct[f.name], r.least, r.most)
            for f, r in zip(fields, found.values())]


def data_dictionary(tables: dict[str, DataFrame], values_per_task: int = VALUES_PER_TASK) -> DataFrame:
    """The columns of all ``tables``, by their names."""
    rows = [row for name, table in tables.items() for row in describe_columns(name, table, values_per_task)]
    return next(iter(tables.values())).sparkSession.createDataFrame(rows, COLUMNS)


def dictionary_sql(tables: dict[str, tuple[str, dict[str, str]]]) -> str:
    """The same in SQL; each table is a query with the names and types of its columns."""
    return " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, '{column}' AS column_name, '{kind}' AS data_type, count(*) AS row_count, "
        f"count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count, "
        f"CAST(min({column}) AS VARCHAR) AS min_value, CAST(max({column}) AS VARCHAR) AS max_value FROM ({query})"
        for name, (query, columns) in tables.items() for column, kind in columns.items())


def _types(schema: StructType) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in schema.fields}


def data_dictionary_sql() -> str:
    """What the data dictionary of the raw tables and marts returns, from the source tables."""
    from ledgerline.operators import marts
    from ledgerline.plans import loads

    orders = "SELECT order_id, customer_id, date_trunc('second', order_ts) AS order_ts, status FROM src_orders"
    return dictionary_sql({
        "raw_customers": (loads.FULL_REFRESH_CUSTOMERS_SQL, _types(schemas.CUSTOMERS)),
        "raw_products": (loads.FULL_REFRESH_PRODUCTS_SQL, _types(schemas.PRODUCTS)),
        "raw_orders": (orders, _types(schemas.ORDERS)),
        "raw_order_items": (loads.FULL_REFRESH_ORDER_ITEMS_SQL, _types(schemas.ORDER_ITEMS)),
        "dm_sales_daily": (marts.DM_SALES_DAILY_SQL, {"date": "date", "total_orders": "bigint", "total_revenue": "decimal(38,2)"}),
        "dm_sales_by_category": (marts.DM_SALES_BY_CATEGORY_SQL, {"category": "string", "total_qty_sold": "bigint", "total_revenue": "decimal(38,2)"}),
        "dm_customers_orders": (marts.DM_CUSTOMERS_ORDERS_SQL, {
            "customer_id": "bigint", "full_name": "string", "email": "string", "total_orders": "bigint", "total_spend": "decimal(38,2)",
            "first_order_date": "timestamp_ntz", "last_order_date": "timestamp_ntz"}),
    })
