"""Token counts of byte-pair encodings by merging whole batches of arrays.

Texts are cut into parts that no vocabulary piece can span. The distinct parts
of a batch lie one after the other in one array of symbols. Each round finds
the best-ranked adjacent pair of every part, the leftmost on ties, and merges
all of these pairs at once. A part is done when none of its pairs is in the
vocabulary; the symbols left are its tokens.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.pieces import MARK, Vocabulary, cut, default_model, read_vocabulary
from ledgerline.llm.ragged import chunks, sum_by

NEVER = np.int32(2**31 - 1)  # rank of a pair that does not merge
LONG_PART = 400  # parts with more symbols are merged one by one with a heap
PARTS_AT_ONCE = 100_000


def _width(points: np.ndarray) -> np.ndarray:
    """UTF-8 bytes of each code point."""
    return 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF).astype(np.int64)


class Merges:
    """The pairs of symbols that merge, in a hash table probed by whole arrays."""

    def __init__(self, vocabulary: Vocabulary):
        normal = np.flatnonzero(vocabulary.normal)
        _, ranks = np.unique(-vocabulary.scores[normal], return_inverse=True)
        names = [vocabulary.pieces[i] for i in normal]
        letters = sorted({c for name in names for c in name} - set(names))
        ids = {name: i for i, name in enumerate(names + letters)}
        pairs = [(ids[name[:k]], ids[name[k:]], ranks[i], i) for i, name in enumerate(names)
                 for k in range(1, len(name)) if name[:k] in ids and name[k:] in ids]
        self.weights = np.append(np.ones(len(names), np.int64), _width(np.array([ord(c) for c in letters])))
        self.letters = np.full(0x110000, -1, np.int32)
        for name, i in ids.items():
            if len(name) == 1:
                self.letters[ord(name)] = i
        self.bits = max(8, int(np.ceil(np.log2(4 * len(pairs) + 8))))
        self.keys = np.full((1 << self.bits) + 64, -1, np.int64)
        self.ranks = np.full(len(self.keys), NEVER, np.int32)
        self.made = np.full(len(self.keys), -1, np.int32)
        for left, right, rank, made in pairs:
            key = (left << 32) | right
            slot = int(self._slot(np.array([key]))[0])
            while self.keys[slot] != -1:
                slot += 1
            self.keys[slot], self.ranks[slot], self.made[slot] = key, rank, made

    def tokens(self, symbols: np.ndarray) -> np.ndarray:
        """Tokens that each left-over symbol stands for; an unknown one is minus its bytes."""
        return np.where(symbols < 0, -symbols, self.weights[np.maximum(symbols, 0)])

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair and the symbol it becomes."""
        keys = (left.astype(np.int64) << 32) | right
        keys[(left < 0) | (right < 0)] = -2
        slot = self._slot(keys)
        seen = self.keys[slot]
        open_ = np.flatnonzero((seen != keys) & (seen != -1))
        while len(open_):
            slot[open_] += 1
            seen = self.keys[slot[open_]]
            open_ = open_[(seen != keys[open_]) & (seen != -1)]
        return self.ranks[slot], self.made[slot]


def _merge_long(merges: Merges, symbols: np.ndarray) -> np.ndarray:
    """The symbols left of one long part, by a heap of its pairs."""
    symbols = symbols.tolist()
    after = [*range(1, len(symbols)), -1]
    before = list(range(-1, len(symbols) - 1))
    ranks, made = merges.find(np.array(symbols[:-1]), np.array(symbols[1:]))
    heap = [(r, i, symbols[i], symbols[i + 1], m)
            for i, (r, m) in enumerate(zip(ranks.tolist(), made.tolist(), strict=True)) if r != NEVER]
    heapq.heapify(heap)
    gone = -9
    while heap:
        _, i, left, right, new = heapq.heappop(heap)
        j = after[i]
        if j < 0 or symbols[i] != left or symbols[j] != right:
            continue
        symbols[i], symbols[j], after[i] = new, gone, after[j]
        if after[j] >= 0:
            before[after[j]] = i
        for a, b in ((before[i], i), (i, after[i])):
            if a >= 0 and b >= 0:
                rank, made = merges.find(np.array([symbols[a]]), np.array([symbols[b]]))
                if rank[0] != NEVER:
                    heapq.heappush(heap, (int(rank[0]), a, symbols[a], symbols[b], int(made[0])))
    return np.array([s for s in symbols if s != gone])


def _count(merges: Merges, data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Tokens of each part; an unknown character counts one for each of its bytes."""
    points = np.frombuffer(data.tobytes().decode().replace(" ", MARK).encode("utf-32-le"), np.uint32)
    heads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[at]
    symbols = merges.letters[points]
    unknown = symbols < 0
    symbols[unknown] = -_width(points[unknown])
    counts = np.zeros(len(at) - 1, np.int64)
    lengths = np.diff(heads)
    for part in np.flatnonzero(lengths > LONG_PART):
        counts[part] = merges.tokens(_merge_long(merges, symbols[heads[part]:heads[part + 1]])).sum()
    of = np.repeat(np.arange(len(lengths)), lengths)
    short = lengths[of] <= LONG_PART
    of, symbols = of[short], symbols[short]
    ranks, made = _pairs(merges, symbols, of)
    while len(of):
        begins = np.flatnonzero(np.concatenate([[True], of[1:] != of[:-1]]))
        sizes = np.diff(np.append(begins, len(of)))
        best = np.minimum.reduceat(ranks, begins)
        done = np.repeat(best == NEVER, sizes)
        if done.any():
            counts += np.bincount(of[done], merges.tokens(symbols[done]), len(counts)).astype(np.int64)
        hits = np.flatnonzero((ranks == np.repeat(best, sizes)) & ~done)
        hits = hits[np.concatenate([[True], of[hits][1:] != of[hits][:-1]])] if len(hits) else hits
        symbols[hits] = made[hits]
        keep = ~done
        keep[hits + 1] = False
        moved = (np.cumsum(keep) - 1)[hits]
        of, symbols, ranks, made = of[keep], symbols[keep], ranks[keep], made[keep]
        for i in (moved[(moved > 0)] - 1, moved):
            j = np.minimum(i + 1, len(of) - 1)
            ranks[i], made[i] = merges.find(symbols[i], symbols[j])
            ranks[i[(j == i) | (of[j] != of[i])]] = NEVER
    return counts


def _pairs(merges: Merges, symbols: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rank and outcome of each symbol with the next one of its part."""
    if not len(symbols):
        return np.empty(0, np.int32), np.empty(0, np.int32)
    ranks, made = merges.find(symbols, np.append(symbols[1:], -1))
    ranks[np.append(of[1:] != of[:-1], True)] = NEVER
    return ranks, made


def count_tokens(merges: Merges, texts: pa.Array) -> np.ndarray:
    """Tokens of each text of an Arrow array; null and empty texts have none."""
    totals = [np.empty(0, np.int64)]
    for piece in chunks(texts):
        codes, bounds, data, at = cut(piece)
        counts = [np.empty(0, np.int64)]
        for i in range(0, len(at) - 1, PARTS_AT_ONCE):
            own = at[i:i + PARTS_AT_ONCE + 1]
            counts.append(_count(merges, data[own[0]:own[-1]], own - own[0]))
        totals.append(sum_by(np.concatenate(counts)[codes], bounds))
    return np.concatenate(totals)


@lru_cache(maxsize=2)
def _merges(path: str) -> Merges:
    return Merges(read_vocabulary(path))


def token_counter(spark: SparkSession, model: str) -> Callable[[Column], Column]:
    """A column function that counts tokens under the BPE model file ``model``.

    The file is read where the query is built; tasks get its merge table, whose
    size the vocabulary bounds.
    """
    table = spark.sparkContext.broadcast(_merges(model))

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(count_tokens(table.value, texts))

    return count


def token_counts(docs: DataFrame, model: str | None = None, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens.

    A null text counts as empty. Repeated rows are counted each on their own;
    other columns of ``docs`` are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    count = token_counter(docs.sparkSession, model or default_model())
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                          count(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
