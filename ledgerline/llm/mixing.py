"""Mixing sources to target weights by thresholds on a hash of each document.

Each source gets a target number of words. A target above the source's size is
met by whole repeats of the source and a part of it; the part holds the
documents whose hash lies under a threshold. To find it, words are summed by
source and hash bucket, the bucket in which the sum passes the target is cut
into finer buckets, and so on until one hash is left. Documents are never sorted.
Sizes, targets and thresholds stay in tables with a row for each source, so
there can be any number of sources.
"""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.joins import join_dimension
from ledgerline.session import stage_table

WORD = r"[^\x20\x09-\x0D]+"
HASH_BITS = 60
BUCKET_BITS = 12


def targets(sizes: dict[str | None, int], weights: tuple[int, ...] = (5, 2, 1), repeats: int = 3) -> dict[str | None, Fraction]:
    """Words wanted of each source, for sizes at hand; ``_wanted`` does the same for a table of them.

    Sources in code-point order, null last, take the weights in turn and share
    all words by them. None gets over ``repeats`` times its size: what is
    above that is shared again among the others.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, found = Fraction(sum(sizes.values())), set(order), {}
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if share * weight[s] > repeats * sizes[s]}
        if not full:
            return found | {s: share * weight[s] for s in open_}
        found |= {s: Fraction(repeats * sizes[s]) for s in full}
        left -= sum(found[s] for s in full)
        open_ -= full
    return found


def _whole(number: int | Column) -> Column:
    """A whole number of up to 38 digits."""
    return (number if isinstance(number, Column) else F.lit(Decimal(number))).cast("decimal(38,0)")


def _weighted(totals: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """``totals`` (key, size) with each source's weight, taken in turn in the order of the keys."""
    dealt = stage_table(totals.repartitionByRange("key").withColumn("part", F.spark_partition_id()), "sources")
    counts = sorted(tuple(r) for r in dealt.groupBy("part").count().collect())
    before = accumulate((n for _, n in counts), initial=0)
    starts = dealt.sparkSession.createDataFrame([(part, n) for (part, _), n in zip(counts, before, strict=False)], "part int, before long")
    place = F.col("before") + F.row_number().over(Window.partitionBy("part").orderBy("key")) - 1
    return dealt.join(F.broadcast(starts), "part").select("key", "size", F.lit(list(weights))[(place % len(weights)).cast("int")].alias("weight"))


def _wanted(totals: DataFrame, weights: tuple[int, ...], repeats: int) -> DataFrame:
    """For each source of ``totals`` (key, size): its target, its whole repeats, and the words wanted beyond them."""
    sources = stage_table(_weighted(totals, weights), "sources")
    most, weight = _whole(F.col("size")) * _whole(repeats), _whole(F.col("weight"))
    words, shares = (int(x or 0) for x in sources.agg(F.sum(_whole(F.col("size"))), F.sum("weight")).first())
    left, open_ = words, shares
    while True:
        # Each source gets left / open_ words for each unit of its weight, up to its most.
        full = _whole(left) * weight > most * _whole(open_)
        taken, closed = (int(x or 0) for x in sources.where(full).agg(F.sum(most), F.sum("weight")).first())
        if shares - closed == open_:
            break
        left, open_ = words - taken, shares - closed
    found = sources.select(
        "key", "size", full.alias("full"), most.alias("most"), (_whole(left) * weight).alias("part"), _whole(open_).alias("of"),
        (_whole(F.col("size")) * _whole(open_)).alias("once"))
    found = found.withColumn("whole", F.when(F.col("size") == 0, 0).when(F.col("full"), repeats).otherwise(F.expr("part div nullif(once, 0)")).cast("int"))
    found = found.withColumn("rest", F.when(F.col("full") | (F.col("size") == 0), _whole(0)).otherwise(F.col("part") - _whole(F.col("whole")) * F.col("once")))
    over = 2 * (F.col("rest") % F.col("of"))
    down = F.expr("rest div of")
    up = (over > F.col("of")) | ((over == F.col("of")) & (down % 2 == 1))  # halves go to the even number
    target = F.when(F.col("full"), F.col("most").cast("double")).otherwise(F.col("part").cast("double") / F.col("of").cast("double"))
    return found.select("key", F.col("size").alias("source_size"), target.alias("target"), "whole", (down + up.cast("long")).alias("budget"))


def _thresholds(docs: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each source of ``budgets`` (key, budget) the hash below which its documents hold about so many words."""
    found = []
    open_ = budgets.where("budget > 0").select("key", F.lit(0).cast("long").alias("start"), "budget")
    for shift in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        inside = join_dimension(docs, open_, "key").where(
            F.shiftright("hash", shift + BUCKET_BITS) == F.shiftright("start", shift + BUCKET_BITS))
        sums = inside.groupBy("key", "budget", F.shiftright("hash", shift).alias("bucket")).agg(
            F.sum("size").alias("size"), F.min("hash").alias("low"), F.max("hash").alias("high"))
        through = F.sum("size").over(Window.partitionBy("key").orderBy("bucket"))
        edge = sums.withColumn("through", through).where("through >= budget").groupBy("key").agg(
            F.min_by(F.struct("bucket", "size", "low", "high", (F.col("budget") - F.col("through") + F.col("size")).alias("left")), "bucket").alias("edge"))
        edges = stage_table(edge.select("key", "edge.*"), "edges")
        one = F.col("low") == F.col("high")  # one document, taken if that is nearer
        found.append(edges.where(one).select("key", (F.col("low") + (2 * F.col("left") >= F.col("size")).cast("long")).alias("below")))
        open_ = edges.where(~one).select("key", F.shiftleft("bucket", shift).alias("start"), F.col("left").alias("budget"))
        if open_.isEmpty():
            break
    return reduce(DataFrame.union, found)


def _key() -> Column:
    """The source as a key that is never null and sorts null last."""
    return F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1"))


def _size() -> Column:
    return F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")


def _hash() -> Column:
    return F.shiftrightunsigned(F.xxhash64("doc_id", F.coalesce("text", F.lit(""))), 64 - HASH_BITS)


def _plan(sized: DataFrame, weights: tuple[int, ...], repeats: int) -> DataFrame:
    """For each source: its size and target, its whole repeats, and the hash below which documents come once more."""
    totals = stage_table(sized.groupBy("key").agg(F.sum("size").alias("size")), "sources")
    wanted = stage_table(_wanted(totals, weights, repeats), "sources")
    plan = wanted.join(_thresholds(sized, wanted), "key", "left")
    return stage_table(plan.select("key", "source_size", "target", "whole", F.coalesce("below", F.lit(0)).alias("below")), "sources")


def mix(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), repeats: int = 3) -> DataFrame:
    """How often the mix takes each document of ``docs`` (doc_id, source, text).

    Returns doc_id, the document's size in words, its source's size and target,
    and ``taken``, the words taken with repeats counted. Null texts have no
    words. A document's hash comes from its id and text alone, so reruns agree,
    and repeated rows are taken or left together.
    """
    sized = stage_table(docs.select("doc_id", _key().alias("key"), _size().alias("size"), _hash().alias("hash")), "sizes")
    times = F.col("whole") + (F.col("hash") < F.col("below")).cast("int")
    return join_dimension(sized, _plan(sized, weights, repeats), "key").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * times).alias("taken"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), repeats: int = 3) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it is taken, with all their columns."""
    sized = stage_table(docs.select(_key().alias("key"), _size().alias("size"), _hash().alias("hash")), "sizes")
    plan = _plan(sized, weights, repeats).select(*(F.col(c).alias(f"mix {c}") for c in ("key", "whole", "below")))
    times = F.col("mix whole") + (_hash() < F.col("mix below")).cast("int")
    taken = join_dimension(docs.withColumn("mix key", _key()), plan, "mix key").withColumn("mix times", times).where("`mix times` > 0")
    return taken.withColumn("mix times", F.explode(F.sequence(F.lit(1), "mix times"))).select(*(F.col(f"`{c}`") for c in docs.columns))
