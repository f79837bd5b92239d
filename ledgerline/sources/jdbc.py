"""JDBC source and sink.

Reads split a numeric key range into parallel partitions; writes insert in
pages of ``batch_size`` rows per round trip and let errors propagate, so a
failed page fails the job instead of being skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_jdbc_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    fetch_size: int = 10_000,
    properties: dict[str, str] | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Read a table in ``num_partitions`` parallel ranges of ``partition_column``.

    The bounds only shape the ranges; rows outside them land in the first or
    last partition, so every row is read exactly once.
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lower_bound))
        .option("upperBound", str(upper_bound))
        .option("numPartitions", str(num_partitions))
        .option("fetchsize", str(fetch_size))
        .option("preferTimestampNTZ", "true")
    )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    df = reader.load()
    if schema is not None:
        from pyspark.sql import functions as F

        df = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def write_jdbc_pages(
    df: DataFrame,
    url: str,
    table: str,
    batch_size: int = 1_000,
    mode: str = "append",
    column_types: str | None = None,
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> None:
    """Insert every row of ``df`` into ``table``, ``batch_size`` rows per batch.

    Each task commits its own partition; a failing batch raises and fails the
    job. ``num_partitions`` caps concurrent connections to the database.
    """
    if num_partitions:
        df = df.coalesce(num_partitions)
    writer = (
        df.write.format("jdbc")
        .mode(mode)
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .option("isolationLevel", "READ_COMMITTED")
    )
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
