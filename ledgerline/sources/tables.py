"""Parquet sources read with their fixed schemas.

A source folder holds one Parquet table per source (``src_customers.parquet``
and so on). Each may be a single file or a folder of files; Spark splits the
read into parallel file ranges either way, so the result does not depend on
how the read is split.
"""

from __future__ import annotations

import posixpath
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerline import schemas


def source_path(source_dir: str, name: str) -> str:
    return posixpath.join(source_dir.rstrip("/"), f"{name}.parquet")


class SchemaMismatch(ValueError):
    """A source table lacks a column of its fixed schema, or stores it with another type."""


def check_schema(found: StructType, expected: StructType, where: str) -> None:
    """Raise ``SchemaMismatch`` unless every expected column is stored with its type.

    Extra columns are allowed (they are not read). Without this check an
    explicit-schema read would silently fill a missing column with nulls.
    """
    stored = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in expected.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(f"{field.name} is {stored[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))


def read_source(spark: SparkSession, path: str, schema: StructType,
                check: bool = True) -> DataFrame:
    """Read a Parquet table with an explicit schema (no inference).

    With ``check``, the stored schema (read from file footers only) must hold
    every column of ``schema`` with the same type.
    """
    if check:
        check_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


class ShopSources:
    """The shop's source tables, each read (and schema-checked) on first use."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self._spark = spark
        self._dir = source_dir
        self._tables: dict[str, DataFrame] = {}

    def _table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_source(
                self._spark, source_path(self._dir, name), schemas.SOURCE_SCHEMAS[name])
        return self._tables[name]

    @property
    def customers(self) -> DataFrame:
        return self._table("src_customers")

    @property
    def products(self) -> DataFrame:
        return self._table("src_products")

    @property
    def orders(self) -> DataFrame:
        return self._table("src_orders")

    @property
    def order_items(self) -> DataFrame:
        return self._table("src_order_items")

    @property
    def order_extracts(self) -> DataFrame:
        return self._table("order_extracts")


def read_sources(spark: SparkSession, source_dir: str) -> ShopSources:
    return ShopSources(spark, source_dir)


def stream_source(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a landing folder of Parquet files as a stream with a fixed schema.

    ``path`` may name the folder new files land in, or one Parquet file; a
    file is streamed through its parent folder with a name filter, because the
    file stream source only lists folders. A file already waiting there is
    checked against ``schema`` first.
    """
    from ledgerline.plans import fs

    sample = fs.first_file(spark, path)
    if sample is not None:
        # Files already waiting must carry the fixed schema; the stream reads
        # them with it, so a drifted file would otherwise show up as nulls.
        check_schema(spark.read.parquet(sample).schema, schema, sample)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.rstrip("/").endswith(".parquet") and _is_file(spark, path):
        parent, name = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    from ledgerline.plans import fs

    return fs.is_file(spark, path)
