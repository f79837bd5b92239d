"""Data-quality checks.

Row-level checks return their failing rows or values as a DataFrame and pass
when it is empty. Report checks return one row per test with a failure count.
Checks over the same table share one aggregate scan where they can.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCEPTED_STATUSES = ("new", "paid", "cancelled")
EMAIL_GATE_THRESHOLD = 0.01

# Rows whose values one task counts; it holds them in memory.
ROWS_PER_TASK = 2_000_000

REPORT_COLUMNS = ["model", "column_name", "test", "failures", "passed"]


class DataQualityError(RuntimeError):
    """Raised when a gate or a test suite fails; carries the report rows."""

    def __init__(self, message: str, report: list | None = None):
        super().__init__(message)
        self.report = report or []


# -- row-level checks ----------------------------------------------------
def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` occurring more than once, with n_rows."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is null; '' and spaces are not null."""
    return df.where(F.col(column).isNull())


def unaccepted_values(df: DataFrame, column: str,
                      accepted: tuple[str, ...] = ACCEPTED_STATUSES) -> DataFrame:
    """Distinct non-null values outside ``accepted`` (exact), with n_rows."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(*accepted))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def orphan_rows(child: DataFrame, parent: DataFrame, child_key: str,
                parent_key: str | None = None) -> DataFrame:
    """Child rows whose non-null key matches no parent row (anti join)."""
    parent_key = parent_key or child_key
    keys = parent.select(F.col(parent_key).alias(child_key))
    return child.where(F.col(child_key).isNotNull()).join(keys, child_key, "left_anti")


def email_gate(raw_customers: DataFrame, threshold: float = EMAIL_GATE_THRESHOLD) -> DataFrame:
    """One row: total, blank (null or exactly '') and their ratio; an empty table passes."""
    blank = F.col("email").isNull() | (F.col("email") == F.lit(""))
    counts = raw_customers.agg(
        F.count(F.lit(1)).alias("total_count"),
        F.count_if(blank).alias("blank_count"),
    )
    ratio = F.try_divide(F.col("blank_count").cast("double"), F.col("total_count").cast("double"))
    return counts.select(
        "total_count", "blank_count", ratio.alias("blank_ratio"),
        ((F.col("total_count") == 0) | (ratio <= F.lit(threshold))).alias("passed"),
    )


def enforce_email_gate(raw_customers: DataFrame,
                       threshold: float = EMAIL_GATE_THRESHOLD) -> dict:
    """Evaluate the gate (one small row to the driver) and raise if it fails."""
    row = email_gate(raw_customers, threshold).first().asDict()
    if not row["passed"]:
        raise DataQualityError(
            f"e-mail gate failed: {row['blank_count']} of {row['total_count']} e-mails blank "
            f"(ratio {row['blank_ratio']:.4f} > {threshold})", [row])
    return row


def range_checks(products: DataFrame, items: DataFrame) -> DataFrame:
    """Rows breaking price >= 0, qty > 0 and item_price >= 0; nulls pass."""
    rows = _counts(products, "products", {("price", "price_non_negative"): F.count_if(F.col("price") < 0)}).unionByName(
        _counts(items, "order_items", {("qty", "qty_positive"): F.count_if(F.col("qty") <= 0),
                                       ("item_price", "item_price_non_negative"): F.count_if(F.col("item_price") < 0)}))
    return rows.select(F.col("test").alias("check_name"), "failures", (F.col("failures") == 0).alias("passed"))


def email_collisions(customers: DataFrame) -> DataFrame:
    """Cleaned e-mails shared by two or more customers, with their raw spellings."""
    from ledgerline.functions import clean_email

    cleaned = (
        customers.where(F.col("email").isNotNull())
        .select("customer_id", "email", clean_email("email").alias("clean"))
        .where(F.col("clean") != F.lit(""))
    )
    return (
        cleaned.groupBy(F.col("clean").alias("email"))
        .agg(
            F.count(F.lit(1)).alias("n_customers"),
            F.count_distinct("email").alias("n_raw_values"),
        )
        .where(F.col("n_customers") >= 2)
    )


# -- report checks -------------------------------------------------------
def _counts(df: DataFrame, model: str, counts: dict[tuple[str, str], Column]) -> DataFrame:
    """One report row for each (column, test) with its aggregate, all from one scan of ``df``."""
    rows = [F.struct(F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.lit(test).alias("test"),
                     F.coalesce(count, F.lit(0)).cast("bigint").alias("failures"))
            for (column, test), count in counts.items()]
    return df.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def _repeats(column: str) -> Column:
    return F.count_if(F.col(column).isNotNull() & (F.col("n") > 1))


def _per_value(df: DataFrame, column: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Number of rows of each value.

    A large table's rows are dealt out so that a task counts about
    ``rows_per_task``; those of a frequent value go to several tasks first.
    """
    parts = df.count() // rows_per_task + 1
    if parts <= df.sparkSession.sparkContext.defaultParallelism:
        return df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    pieces = df.select(column, F.spark_partition_id().alias("piece")).repartition(parts, column, "piece")
    counted = pieces.groupBy(column, "piece").agg(F.count(F.lit(1)).alias("n"))
    return counted.repartition(parts, column).groupBy(column).agg(F.sum("n").alias("n"))


def count_unique_failures(df: DataFrame, model: str, column: str) -> DataFrame:
    return _counts(_per_value(df, column), model, {(column, "unique"): _repeats(column)})


def count_unique_and_null_failures(df: DataFrame, model: str, column: str) -> DataFrame:
    """``unique`` and ``not_null`` failures of one column from a single grouping.

    The null group holds the null rows, and every other group with more than
    one row is a repeated value.
    """
    return _counts(_per_value(df, column), model, {
        (column, "unique"): _repeats(column),
        (column, "not_null"): F.sum(F.when(F.col(column).isNull(), F.col("n")))})


def null_counts(columns: list[str]) -> dict[tuple[str, str], Column]:
    return {(c, "not_null"): F.count_if(F.col(c).isNull()) for c in columns}


def unaccepted_count(column: str, accepted: tuple[str, ...] = ACCEPTED_STATUSES) -> dict[tuple[str, str], Column]:
    """Number of different values outside ``accepted``."""
    return {(column, "accepted_values"): F.count_distinct(F.when(~F.col(column).isin(*accepted), F.col(column)))}


def count_orphan_failures(child: DataFrame, parent: DataFrame, model: str,
                          column: str, parent_key: str | None = None) -> DataFrame:
    """Child rows without a parent, counted per key first, so that a frequent key is one row in the join."""
    orphans = orphan_rows(_per_value(child, column), parent, column, parent_key)
    return _counts(orphans, model, {(column, "relationships"): F.sum("n")})


def finish_report(parts: list[DataFrame], model_column: str = "model") -> DataFrame:
    report = reduce(DataFrame.unionByName, parts)
    out = report.withColumn("passed", F.col("failures") == 0)
    if model_column != "model":
        out = out.withColumnRenamed("model", model_column)
    return out


def data_tests(stg_customers: DataFrame, stg_products: DataFrame, stg_orders: DataFrame,
               stg_order_items: DataFrame, dm_sales_daily: DataFrame,
               dm_sales_by_category: DataFrame, dm_customers_orders: DataFrame) -> DataFrame:
    """The seventeen declared tests on the staging models and marts, one row each."""
    parts = [
        count_unique_and_null_failures(stg_customers, "stg_customers", "customer_id"),
        _counts(stg_customers, "stg_customers", null_counts(["email"])),
        count_unique_and_null_failures(stg_products, "stg_products", "product_id"),
        count_unique_and_null_failures(stg_orders, "stg_orders", "order_id"),
        _counts(stg_orders, "stg_orders", unaccepted_count("status")),
        _counts(stg_order_items, "stg_order_items", null_counts(["order_id"])),
        count_orphan_failures(stg_order_items, stg_orders, "stg_order_items", "order_id"),
        count_unique_and_null_failures(dm_sales_daily, "dm_sales_daily", "date"),
        _counts(dm_sales_daily, "dm_sales_daily", null_counts(["total_revenue"])),
        count_unique_and_null_failures(dm_sales_by_category, "dm_sales_by_category", "category"),
        count_unique_and_null_failures(dm_customers_orders, "dm_customers_orders", "customer_id"),
    ]
    return finish_report(parts)


def assert_tests_passed(report: DataFrame) -> list:
    """Collect the (small) report and raise if any test failed."""
    rows = report.collect()
    failed = [r for r in rows if not r["passed"]]
    if failed:
        names = ", ".join(f"{r[0]}.{r[1]} {r[2]} ({r[3]})" for r in failed)
        raise DataQualityError(f"{len(failed)} data test(s) failed: {names}", rows)
    return rows


def source_constraints(customers: DataFrame, products: DataFrame, orders: DataFrame,
                       items: DataFrame) -> DataFrame:
    """Audit the four source tables against the operational database's constraints."""
    below_zero = lambda column: {(column, "range"): F.count_if(F.col(column) < 0)}
    parts = [
        count_unique_failures(customers, "customers", "customer_id"),
        count_unique_failures(customers, "customers", "email"),
        count_unique_failures(products, "products", "product_id"),
        count_unique_failures(orders, "orders", "order_id"),
        _counts(customers, "customers", null_counts(customers.columns)),
        _counts(products, "products", null_counts(products.columns) | below_zero("price")),
        _counts(orders, "orders", null_counts(orders.columns) | unaccepted_count("status")),
        _counts(items, "order_items", null_counts(items.columns) | below_zero("item_price")
                | {("qty", "range"): F.count_if(F.col("qty") <= 0)}),
        count_orphan_failures(orders, customers, "orders", "customer_id"),
        count_orphan_failures(items, orders, "order_items", "order_id"),
        count_orphan_failures(items, products, "order_items", "product_id"),
    ]
    return finish_report(parts, model_column="table_name")


DQ_NOT_NULL_SQL = "SELECT * FROM src_customers WHERE email IS NULL"

DQ_UNIQUE_SQL = """
SELECT order_id, CAST(count(*) AS BIGINT) AS n_rows FROM order_extracts
WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
"""

DQ_ACCEPTED_VALUES_SQL = """
SELECT status, CAST(count(*) AS BIGINT) AS n_rows FROM src_orders
WHERE status IS NOT NULL AND status NOT IN ('new', 'paid', 'cancelled') GROUP BY status
"""

DQ_RELATIONSHIPS_SQL = """
SELECT i.* FROM src_order_items i
WHERE i.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM src_orders o WHERE o.order_id = i.order_id)
"""

DQ_RANGE_CHECKS_SQL = """
SELECT 'price_non_negative' AS check_name, CAST(count(*) FILTER (WHERE price < 0) AS BIGINT) AS failures,
       count(*) FILTER (WHERE price < 0) = 0 AS passed FROM src_products
UNION ALL
SELECT 'qty_positive', CAST(count(*) FILTER (WHERE qty <= 0) AS BIGINT),
       count(*) FILTER (WHERE qty <= 0) = 0 FROM src_order_items
UNION ALL
SELECT 'item_price_non_negative', CAST(count(*) FILTER (WHERE item_price < 0) AS BIGINT),
       count(*) FILTER (WHERE item_price < 0) = 0 FROM src_order_items
"""

DQ_EMAIL_GATE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_count,
       CAST(count(*) FILTER (WHERE email IS NULL OR email = '') AS BIGINT) AS blank_count,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE email IS NULL OR email = ''))::DOUBLE / count(*) END AS blank_ratio,
       count(*) = 0 OR (count(*) FILTER (WHERE email IS NULL OR email = ''))::DOUBLE / count(*) <= 0.01 AS passed
FROM src_customers
"""

DQ_EMAIL_COLLISIONS_SQL = """
WITH c AS (
  SELECT customer_id, email,
         translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS clean
  FROM src_customers WHERE email IS NOT NULL)
SELECT clean AS email, CAST(count(*) AS BIGINT) AS n_customers,
       CAST(count(DISTINCT email) AS BIGINT) AS n_raw_values
FROM c WHERE clean <> '' GROUP BY clean HAVING count(*) >= 2
"""


# -- DuckDB statements for the two reports -------------------------------
def _sql_failures(relation: str, column: str, test: str, parent: tuple[str, str] | None = None) -> str:
    if test == "unique":
        return (f"(SELECT count(*) FROM (SELECT {column} FROM {relation} WHERE {column} IS NOT NULL "
                f"GROUP BY {column} HAVING count(*) > 1))")
    if test == "not_null":
        return f"(SELECT count(*) FROM {relation} WHERE {column} IS NULL)"
    if test == "accepted_values":
        values = ", ".join(f"'{v}'" for v in ACCEPTED_STATUSES)
        return (f"(SELECT count(DISTINCT {column}) FROM {relation} WHERE {column} IS NOT NULL "
                f"AND {column} NOT IN ({values}))")
    if test == "relationships":
        p_rel, p_col = parent
        return (f"(SELECT count(*) FROM {relation} c WHERE c.{column} IS NOT NULL AND NOT EXISTS "
                f"(SELECT 1 FROM {p_rel} p WHERE p.{p_col} = c.{column}))")
    raise ValueError(test)


def _sql_report(label: str, tests: list[tuple]) -> str:
    parts = []
    for name, relation, column, test, *extra in tests:
        failures = extra[0] if test == "range" else _sql_failures(
            relation, column, test, extra[0] if extra else None)
        parts.append(f"SELECT '{name}' AS {label}, '{column}' AS column_name, '{test}' AS test, "
                     f"CAST({failures} AS BIGINT) AS failures")
    return " UNION ALL ".join(parts)


def _suite_sql() -> str:
    from ledgerline.operators import marts, staging

    models = {
        "stg_customers": staging.STG_CUSTOMERS_SQL, "stg_products": staging.STG_PRODUCTS_SQL,
        "stg_orders": staging.STG_ORDERS_SQL, "stg_order_items": staging.STG_ORDER_ITEMS_SQL,
        "dm_sales_daily": marts.DM_SALES_DAILY_SQL.replace("ORDER BY 1", ""),
        "dm_sales_by_category": marts.DM_SALES_BY_CATEGORY_SQL.split("ORDER BY")[0],
        "dm_customers_orders": marts.DM_CUSTOMERS_ORDERS_SQL,
    }
    ctes = ",\n".join(f"m_{n} AS ({sql})" for n, sql in models.items())
    tests = [
        ("stg_customers", "m_stg_customers", "customer_id", "unique"),
        ("stg_customers", "m_stg_customers", "customer_id", "not_null"),
        ("stg_customers", "m_stg_customers", "email", "not_null"),
        ("stg_products", "m_stg_products", "product_id", "unique"),
        ("stg_products", "m_stg_products", "product_id", "not_null"),
        ("stg_orders", "m_stg_orders", "order_id", "unique"),
        ("stg_orders", "m_stg_orders", "order_id", "not_null"),
        ("stg_orders", "m_stg_orders", "status", "accepted_values"),
        ("stg_order_items", "m_stg_order_items", "order_id", "not_null"),
        ("stg_order_items", "m_stg_order_items", "order_id", "relationships",
         ("m_stg_orders", "order_id")),
        ("dm_sales_daily", "m_dm_sales_daily", "date", "unique"),
        ("dm_sales_daily", "m_dm_sales_daily", "date", "not_null"),
        ("dm_sales_daily", "m_dm_sales_daily", "total_revenue", "not_null"),
        ("dm_sales_by_category", "m_dm_sales_by_category", "category", "unique"),
        ("dm_sales_by_category", "m_dm_sales_by_category", "category", "not_null"),
        ("dm_customers_orders", "m_dm_customers_orders", "customer_id", "unique"),
        ("dm_customers_orders", "m_dm_customers_orders", "customer_id", "not_null"),
    ]
    return (f"WITH {ctes}\nSELECT *, failures = 0 AS passed FROM ("
            f"{_sql_report('model', tests)})")


def _constraints_sql() -> str:
    columns = {
        "customers": ["customer_id", "full_name", "email", "created_at"],
        "products": ["product_id", "name", "category", "price"],
        "orders": ["order_id", "customer_id", "order_ts", "status"],
        "order_items": ["order_id", "product_id", "qty", "item_price"],
    }
    tests = [
        ("customers", "src_customers", "customer_id", "unique"),
        ("customers", "src_customers", "email", "unique"),
        ("products", "src_products", "product_id", "unique"),
        ("orders", "src_orders", "order_id", "unique"),
    ]
    for table, cols in columns.items():
        tests += [(table, f"src_{table}", c, "not_null") for c in cols]
    tests += [
        ("orders", "src_orders", "customer_id", "relationships", ("src_customers", "customer_id")),
        ("order_items", "src_order_items", "order_id", "relationships", ("src_orders", "order_id")),
        ("order_items", "src_order_items", "product_id", "relationships",
         ("src_products", "product_id")),
        ("orders", "src_orders", "status", "accepted_values"),
        ("products", "src_products", "price", "range",
         "(SELECT count(*) FROM src_products WHERE price < 0)"),
        ("order_items", "src_order_items", "qty", "range",
         "(SELECT count(*) FROM src_order_items WHERE qty <= 0)"),
        ("order_items", "src_order_items", "item_price", "range",
         "(SELECT count(*) FROM src_order_items WHERE item_price < 0)"),
    ]
    return f"SELECT *, failures = 0 AS passed FROM ({_sql_report('table_name', tests)})"


DQ_SUITE_SQL = _suite_sql()
DQ_SOURCE_CONSTRAINTS_SQL = _constraints_sql()


# -- audits that explain differences between marts ----------------------
def paid_orders_without_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Paid orders with no order line.

    The customer mart counts them and the daily mart does not, so they are
    exactly the gap between the two marts' order counts.
    """
    from ledgerline.operators.staging import paid_orders

    return paid_orders(orders).join(items.select("order_id"), "order_id", "left_anti")


def orders_before_signup(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders whose time precedes their customer's account creation.

    Customers are a dimension: they are broadcast when a bounded count proves
    them small; otherwise hot customers (one wholesale account can hold a
    large share of all orders) are split off and joined on their own.
    """
    from ledgerline.operators.joins import join_dimension

    accounts = customers.select("customer_id", "created_at").where(F.col("customer_id").isNotNull())
    return (join_dimension(orders.select("order_id", "customer_id", "order_ts"), accounts,
                           "customer_id")
            .where(F.col("order_ts") < F.col("created_at"))
            .select("order_id", "customer_id", "order_ts", "created_at"))


PAID_ORDERS_WITHOUT_LINES_SQL = """
SELECT order_id, customer_id, date_trunc('second', order_ts) AS order_ts, status FROM src_orders o
WHERE status = 'paid' AND NOT EXISTS (SELECT 1 FROM src_order_items i WHERE i.order_id = o.order_id)
"""

ORDERS_BEFORE_SIGNUP_SQL = """
SELECT o.order_id, o.customer_id, o.order_ts, c.created_at
FROM src_orders o JOIN src_customers c ON o.customer_id = c.customer_id
WHERE o.order_ts < c.created_at
"""
