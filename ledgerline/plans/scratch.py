"""Staging intermediate results in the shared folder.

Writing a result once and reading it back cuts its lineage: later steps, and
tasks retried after a lost executor, read the stored rows instead of
recomputing everything before them. It also lets a job read a table and then
replace it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def stage_at(df: DataFrame, path: str, schema: StructType | None = None,
             partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and return it read back."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(schema or df.schema).parquet(path)
