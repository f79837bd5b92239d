"""ledgerline: a Spark warehouse for a small online shop's order data.

Loads customers, products, orders and order lines from Parquet or JDBC sources
by full refresh, cursor-based increment, backfill or merge; cleans them into
staging views; checks them with data-quality rules; and builds the daily-sales,
category and customer marts with the dashboard queries that read them. All
work is expressed with Spark DataFrames and Structured Streaming.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
