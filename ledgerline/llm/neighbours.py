"""Nearest neighbours by cosine with a forest of hash prefixes.

Every tree gives each vector a string of bits, one for each random plane that
has the vector on its front side, and keeps the strings in a sorted array.
Vectors that share a prefix of a query's string lie next to each other
there. A search starts at the longest shared prefixes and shortens them in all
trees at the same time until the trees together offer enough candidates;
these are compared exactly.

The vectors are dealt out in blocks, and each block has its own forest, so
that no task holds more than a block of vectors and a block of queries.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 24


def _unit(vectors: np.ndarray) -> np.ndarray:
    # The largest component goes first, as squares of very large or small ones don't fit.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class Forest:
    """Sorted arrays of bit strings of some unit vectors."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int = 11):
        self.vectors = vectors
        self.planes = np.random.default_rng(seed).standard_normal((trees, vectors.shape[1], BITS))
        strings = self._strings(vectors)
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=1)

    def _strings(self, vectors: np.ndarray) -> np.ndarray:
        weights = 1 << np.arange(BITS - 1, -1, -1)
        return np.stack([((vectors @ p) > 0) @ weights for p in self.planes])

    def candidates(self, queries: np.ndarray, wanted: int, least: int) -> list[np.ndarray]:
        """For each query, at least ``wanted`` entries of the trees, fewest bits given up.

        They name ``least`` different vectors or more, if there are as many.
        """
        strings = self._strings(queries)
        low = np.zeros((BITS + 1, *strings.shape), np.int64)
        high = low.copy()
        for given_up in range(BITS + 1):
            first = (strings >> given_up) << given_up
            for tree, row in enumerate(self.sorted):
                low[given_up, tree] = np.searchsorted(row, first[tree])
                high[given_up, tree] = np.searchsorted(row, first[tree] + (1 << given_up))
        enough = (high - low).sum(axis=1) >= wanted
        level = np.where(enough.any(axis=0), enough.argmax(axis=0), BITS)
        result = []
        for q, k in enumerate(level):
            found = np.zeros(len(self.vectors), bool)
            for given_up in range(k, BITS + 1):
                for tree, order in enumerate(self.order):
                    found[order[low[given_up, tree, q]:high[given_up, tree, q]]] = True
                if found.sum() >= least:
                    break
            result.append(np.flatnonzero(found))
        return result


def _search(nearest: int, trees: int, share: float) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def run(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(queries):
            ids = rows["vec_id"].to_numpy()
            vectors, wanted = _unit(np.stack(rows["vector"])), _unit(np.stack(queries["vector"]))
            offered = Forest(vectors, trees).candidates(wanted, int(share * trees * len(rows)) + 50 * nearest, nearest + 1)
            for query, vector, near in zip(queries["vec_id"], wanted, offered, strict=True):
                near = near[ids[near] != query]
                scores = np.einsum("ij,j->i", vectors[near], vector)
                if len(near) > nearest:  # all that tie with the last one stay for the order by id
                    last = np.partition(scores, -nearest)[-nearest]
                    near, scores = near[scores >= last], scores[scores >= last]
                best = np.lexsort((ids[near], -scores))[:nearest]
                found += [(query, ids[near[i]], scores[i]) for i in best]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    return run


def usable(vectors: DataFrame) -> DataFrame:
    """Distinct ``vec_id`` and ``vector`` (doubles), without nulls, zero vectors and non-finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    one = kept.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    return one.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))


def nearest_neighbours(vectors: DataFrame, every: int = 50, nearest: int = 5, trees: int = 96, share: float = 0.005, block: int = 20_000, query_block: int = 5_000) -> DataFrame:
    """The ``nearest`` vectors of every vector whose ``vec_id`` is divisible by ``every``.

    ``vectors`` has vec_id and embedding. Vectors that are null or zero, or hold
    null or non-finite components, take no part. Of rows with the same vec_id
    the one with the smallest embedding counts. Only vectors of the same length are compared.
    Returns query_id, rank from 1, vec_id and the cosine, ties by smaller vec_id.

    ``share`` sets how many candidates are looked at: the trees' prefixes are
    shortened until they hold this share of all their entries.
    """
    rows = usable(vectors).withColumn("length", F.size("vector"))
    is_query = F.col("vec_id") % every == 0
    counts = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if(is_query).alias("queries")).first()
    parts, query_parts = -(-counts["rows"] // block) or 1, -(-counts["queries"] // query_block) or 1
    part, query_part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)), F.pmod(F.xxhash64("vec_id"), F.lit(query_parts))
    every_part = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))
    left = rows.select("vec_id", "vector", "length", part.alias("part"), every_part(query_parts).alias("query_part"))
    right = rows.where(is_query).select("vec_id", "vector", "length", every_part(parts).alias("part"), query_part.alias("query_part"))
    on = ["length", "part", "query_part"]
    found = left.groupBy(on).cogroup(right.groupBy(on)).applyInPandas(
        _search(nearest, trees, share), "query_id long, vec_id long, score double")
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id"))), 1, nearest)
    return found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("place", "near")).select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("near.vec_id").alias("vec_id"), (-F.col("near.far")).alias("score"))
