"""Embedding whitening with Spark's distributed block matrices.

Components are whole numbers, as quantised embeddings have them, so their sums
are exact. Centred rows are packed into blocks of a distributed matrix; its
transpose times itself is the scatter. Only that small matrix, with a row and a
column for each component, comes to the driver for its eigenvectors. A second
product projects all rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix, MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerline.session import stage_table

BLOCK_ROWS = 1024
BLOCKS_A_TASK = 8  # blocks that a task of the transposed product takes
NO_VARIANCE = 1e-10  # share of the largest eigenvalue below which a direction counts as constant

BLOCK = StructType([
    StructField("place", StructType([StructField("row", LongType(), False), StructField("column", LongType(), False)]), False),
    StructField("matrix", MatrixUDT(), False)])


def quantised(vectors: DataFrame, steps: int = 64) -> DataFrame:
    """``vec_id`` and the components as whole numbers ``x``, ``steps`` of them to one, rounded down.

    Rows of ``vectors`` (vec_id, embedding) are left out if their vector is null
    or empty, or holds null, non-finite or immensely large components.
    """
    usable = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < 2.0**62 / steps))
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * steps).cast("long"))
    return vectors.where(usable & (F.size("embedding") > 0)).select("vec_id", x.alias("x"))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack rows into blocks: the ids, and the components row after row."""
    def block(table: pa.Table) -> pa.RecordBatch:
        ids, x = (table[name].combine_chunks() for name in ("vec_id", "x"))
        return pa.RecordBatch.from_arrays([
            pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
            pa.array([x.flatten().to_numpy()], pa.list_(pa.int64()))], ["vec_ids", "x"])

    waiting, rows = [], 0
    for batch in batches:
        waiting.append(batch)
        rows += len(batch)
        while rows >= BLOCK_ROWS:
            table = pa.Table.from_batches(waiting)
            yield block(table.slice(0, BLOCK_ROWS))
            waiting, rows = table.slice(BLOCK_ROWS).to_batches(), rows - BLOCK_ROWS
    if rows:
        yield block(pa.Table.from_batches(waiting))


def _matrices(batch: pa.RecordBatch, values: list[np.ndarray], columns: int) -> pa.RecordBatch:
    """Arrow rows that Spark reads as blocks of a matrix; each of ``values`` has the rows of one."""
    rows = len(values)
    matrix = pa.StructArray.from_arrays([
        pa.array([1] * rows, pa.int8()), pa.array([BLOCK_ROWS] * rows, pa.int32()), pa.array([columns] * rows, pa.int32()),
        pa.nulls(rows, pa.list_(pa.int32())), pa.nulls(rows, pa.list_(pa.int32())),
        pa.array(values, pa.list_(pa.float64())), pa.array([True] * rows)],
        ["type", "numRows", "numCols", "colPtrs", "rowIndices", "values", "isTransposed"])
    place = pa.StructArray.from_arrays([batch["block"], pa.array([0] * rows, pa.int64())], ["row", "column"])
    return pa.RecordBatch.from_arrays([place, matrix], ["place", "matrix"])


def _centred(sums: np.ndarray, n: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Blocks of centred rows. The last rows of a block that isn't full are zero, which adds nothing to a scatter."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = []
            for x in batch["x"]:
                rows = x.values.to_numpy().reshape(-1, len(sums)) - sums // n
                full = np.zeros((BLOCK_ROWS, len(sums)))
                full[:len(rows)] = rows - sums % n / n
                blocks.append(full.ravel())
            yield _matrices(batch, blocks, len(sums))

    return run


def _block_matrix(blocks: DataFrame, columns: int) -> BlockMatrix:
    # The public constructor takes an RDD of Python objects, number by number; a DataFrame stays in the JVM.
    return BlockMatrix(callMLlibFunc("createBlockMatrix", blocks, BLOCK_ROWS, columns, 0, columns), BLOCK_ROWS, columns)


def _scatter(rows: BlockMatrix, blocks: int) -> np.ndarray:
    """The transpose of ``rows`` times ``rows``.

    The product has a single block, so without a split of the summed dimension
    one task would receive all rows.
    """
    splits = -(-blocks // BLOCKS_A_TASK)
    product = rows.transpose()._java_matrix_wrapper.call("multiply", rows._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, rows.colsPerBlock, rows.colsPerBlock).toLocalMatrix().toArray()


def _unpacked(sums: np.ndarray, n: int, explained: np.ndarray, error: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row for each vector and component of a block."""
    count = len(explained)

    def deviations(x: np.ndarray) -> pa.Array:
        apart = x - sums // n
        if (np.square(n * (np.abs(apart) + 1.0)).sum(axis=1) < 2.0**63).all():
            return pa.array(np.square(n * apart - sums % n).sum(axis=1))
        exact = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums % n, strict=True)) for row in apart]
        return pa.array([d if d < 2**63 else None for d in exact], pa.int64())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrices = batch["matrix"]
            for ids, x, values, by_rows in zip(batch["vec_ids"], batch["x"], matrices.field("values"), matrices.field("isTransposed"), strict=True):
                rows = len(ids)
                white = values.values.to_numpy().reshape((BLOCK_ROWS, count) if by_rows.as_py() else (count, BLOCK_ROWS))
                white = white[:rows] if by_rows.as_py() else white.T[:rows]
                each = np.repeat(np.arange(rows), count)
                yield pa.RecordBatch.from_arrays([
                    ids.values.take(pa.array(each)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), rows)),
                    pa.array(np.full(rows * count, n)), deviations(x.values.to_numpy().reshape(rows, -1)).take(pa.array(each)),
                    pa.array(white.ravel()), pa.array(np.tile(explained, rows)), pa.array(np.full(rows * count, error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return run


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Whitened coordinates of ``vectors`` (vec_id, x: whole numbers), one row for each vector and component.

    The components are those of greatest variance, numbered from 1.
    ``explained`` is a component's share of all variance, ``identity_error`` the
    largest difference between the result's covariance and the identity.
    ``deviation`` is the squared distance from the mean, times the square of the
    number of vectors ``n``; null where a long can't hold it.

    Vectors that are shorter or longer than most are left out. Repeated rows
    count each time. Directions in which all vectors agree can't be whitened and
    aren't returned, so fewer than two different vectors give no rows.
    """
    spark = vectors.sparkSession
    result = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    empty = spark.createDataFrame([], result)
    usual = vectors.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if usual is None:
        return empty
    length = usual["length"]
    packed = vectors.where(F.size("x") == length).select("vec_id", "x").mapInArrow(_packed, "vec_ids array<long>, x array<long>")
    packed = stage_table(packed.withColumn("key", F.monotonically_increasing_id()), "vectors")
    # One row for each block, with its key alone, is numbered without gaps.
    numbers = packed.select("key").withColumn("block", F.row_number().over(Window.orderBy("key")).cast("long") - 1)
    packed = stage_table(packed.join(numbers, "key").drop("key"), "blocks")

    totals = packed.select(F.inline(F.arrays_zip("x", F.transform("x", lambda _, i: i % length).alias("at")))).groupBy("at").agg(
        F.sum("x").alias("sum"), F.count(F.lit(1)).alias("n")).orderBy("at").collect()
    sums, n, blocks = np.array([t["sum"] for t in totals]), totals[0]["n"], packed.count()
    rows = _block_matrix(packed.select("block", "x").mapInArrow(_centred(sums, n), BLOCK), length)
    values, directions = np.linalg.eigh(_scatter(rows, blocks) / n)
    values, directions = values[::-1], directions[:, ::-1]
    kept = int((values[:components] > max(values[0], 0) * NO_VARIANCE).sum())
    if not kept:
        return empty
    whitening = spark.createDataFrame([((0, 0), DenseMatrix(length, kept, (directions[:, :kept] / np.sqrt(values[:kept])).ravel(order="F")))], BLOCK)
    whitening = BlockMatrix(callMLlibFunc("createBlockMatrix", whitening, length, kept, length, kept), length, kept)
    white = callMLlibFunc("getMatrixBlocks", rows.multiply(whitening)._java_matrix_wrapper._java_model)
    place = F.struct(F.col("_1._1").cast("long").alias("row"), F.col("_1._2").cast("long").alias("column"))
    white = stage_table(white.select(place.alias("place"), F.col("_2").alias("matrix")), "whitened")
    error = float(np.abs(_scatter(_block_matrix(white, kept), blocks) / n - np.eye(kept)).max())
    found = packed.join(white.select(F.col("place.row").alias("block"), "matrix"), "block").select("vec_ids", "x", "matrix")
    return found.mapInArrow(_unpacked(sums, n, values[:kept] / values.clip(0).sum(), error), result)
