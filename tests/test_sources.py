"""Source reads check the stored schema; stream sources take a file or a folder."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.sources import read_source
from ledgerline.sources.tables import SchemaMismatch


def test_missing_column_is_refused(spark, tmp_path):
    path = str(tmp_path / "orders.parquet")
    df = spark.range(3).select(F.col("id").alias("order_id"), F.col("id").alias("customer_id"))
    df.write.parquet(path)
    with pytest.raises(SchemaMismatch, match="missing column order_ts"):
        read_source(spark, path, schemas.ORDERS)


def test_changed_type_is_refused(spark, tmp_path):
    path = str(tmp_path / "items.parquet")
    df = spark.range(3).select(F.col("id").alias("order_id"), F.col("id").alias("product_id"),
                               F.lit(1.5).alias("qty"), F.lit(2).cast("decimal(12,2)").alias("item_price"))
    df.write.parquet(path)
    with pytest.raises(SchemaMismatch, match="qty is double"):
        read_source(spark, path, schemas.ORDER_ITEMS)


def test_extra_columns_are_ignored(spark, tmp_path):
    path = str(tmp_path / "products.parquet")
    spark.range(2).select(F.col("id").alias("product_id"), F.lit("n").alias("name"),
                          F.lit("Toys").alias("category"), F.lit(1).cast("decimal(12,2)").alias("price"),
                          F.lit("x").alias("warehouse_note")).write.parquet(path)
    df = read_source(spark, path, schemas.PRODUCTS)
    assert df.columns == ["product_id", "name", "category", "price"] and df.count() == 2


def test_stream_refuses_a_landing_file_with_another_schema(spark, tmp_path):
    from ledgerline.sources import stream_source

    landing = str(tmp_path / "landing")
    spark.range(2).select(F.col("id").alias("order_id")).write.parquet(landing)
    with pytest.raises(SchemaMismatch, match="missing column extracted_at"):
        stream_source(spark, landing, schemas.ORDER_EXTRACTS)


def test_stream_accepts_an_empty_landing_folder(spark, tmp_path):
    from ledgerline.sources import stream_source

    landing = tmp_path / "empty-landing"
    landing.mkdir()
    assert stream_source(spark, str(landing), schemas.ORDER_EXTRACTS).isStreaming
