"""Exact duplicates: documents whose texts are the same up to white space.

Documents are grouped by a 128-bit digest of their normalised text. Only texts
whose digest occurs more than once are then brought together and compared byte
for byte, so texts that merely share a digest stay apart, and all others never
leave their task. Copies are combined before the shuffle, so a text that fills
a third of the table still sends one row from each task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.joins import fits_broadcast
from ledgerline.session import stage_table

# Up to so many repeated digests are sent to every task; with more, all texts are grouped by a shuffle.
SENT_DIGESTS = 1_000_000


def normalised(text: str | Column = "text") -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def digest(plain: str | Column) -> Column:
    return F.unhex(F.md5(plain))


def _hashed(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """``docs`` with the normalised text and its digest."""
    return docs.select(*columns, normalised().alias("plain")).withColumn("digest", digest("plain"))


def _split(rows: DataFrame, digests: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Those of ``rows`` that can have a copy, and the others, or None if they aren't told apart."""
    repeated = stage_table(digests.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("digest"), "digests")
    if not fits_broadcast(repeated, SENT_DIGESTS):
        return rows, None
    repeated = F.broadcast(repeated)
    return rows.join(repeated, "digest", "left_semi"), rows.join(repeated, "digest", "left_anti")


def exact_groups(docs: DataFrame) -> DataFrame:
    """Of each document of ``docs`` (doc_id, text): the copy that stays, and its group's size.

    The smallest doc_id of a group stays; a null id stays only where the group
    has no other. Where the staying id is repeated within a group, only one of
    its rows is kept. Every row is returned, dropped ones too.
    """
    sha = F.sha2("plain", 256).alias("text_sha256")
    rows = stage_table(_hashed(docs, "doc_id").select("doc_id", "digest", sha), "documents")
    repeated, _ = _split(_hashed(docs, "doc_id"), rows)
    groups = repeated.groupBy("digest", "plain").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups = groups.where("group_size > 1").select("digest", sha, "keep_id", "group_size")
    # Rows with the same id and text differ in nothing that counts here.
    rows = rows.groupBy("doc_id", "digest", "text_sha256").agg(F.count(F.lit(1)).cast("int").alias("copies"))
    rows = rows.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    size = F.col("group_size")
    found = rows.join(groups, ["digest", "text_sha256"], "left").withColumn(
        "keep_id", F.when(size.isNull(), F.col("doc_id")).otherwise(F.col("keep_id")))
    return found.select(
        "doc_id", "keep_id", F.coalesce(size, F.lit(1)).alias("group_size"),
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """One row of each group of equal texts, with all its columns: that with the smallest doc_id.

    Null ids come last. Ties between rows of one id go to the smallest row by
    its columns in order.
    """
    whole = F.struct(F.col("doc_id").isNull().alias("without_id"), *[F.col(f"`{c}`") for c in ["doc_id", *(c for c in docs.columns if c != "doc_id")]])
    rows = _hashed(docs, whole.alias("row"))
    repeated, single = _split(rows, rows.select("digest"))
    first = repeated.groupBy("digest", "plain").agg(F.min("row").alias("row")).select("row")
    kept = first if single is None else first.union(single.select("row"))
    return kept.select("row.*").select(*[F.col(f"`{c}`") for c in docs.columns])
