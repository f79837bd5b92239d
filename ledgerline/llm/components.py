"""Connected components of a table of links, by joins and aggregates only.

Links are turned into stars: a large-star step points a node's larger
neighbours at its smallest one, a small-star step does so for the smaller
ones. The steps alternate until nothing changes, after about as many rounds as
the logarithm of the longest chain. No node's neighbours are ever gathered
into one row, so a node may have any number of links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import stage_table


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least).distinct()


def _state(links: DataFrame) -> tuple:
    mixed = F.xxhash64("a", "b")
    return tuple(links.agg(F.count(F.lit(1)), F.sum(mixed.cast("decimal(20,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches, as ``node`` and ``root``.

    ``links`` has two columns of whole numbers, in any order and repeated at
    will. Nodes without a link to another one, and nulls, don't appear; the
    smallest node of a component is listed with itself.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("a") != F.col("b"))).distinct()
    links = stage_table(links, "links")
    before, now = None, _state(links)
    while now != before:
        links = stage_table(_small_star(_large_star(links)), "links")
        before, now = now, _state(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
