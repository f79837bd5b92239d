"""Spelling variants: words one edit apart, and the form that most texts use.

Every word becomes a vector of letter counts. An inserted or deleted letter
changes that vector by one, a replaced letter by two, so the near words of a
word lie in a small box around its own vector. K-d trees search that box,
separately for each pair of lengths: same length, and one letter longer. What
they offer is checked letter by letter.

A coarse tree for each length, fitted on a sample, only deals the words out.
Each task then builds the fine tree of its piece and searches it for all words
that can have a near word there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.ragged import spread
from ledgerline.session import stage_table

LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PIECE = 20_000  # words of one length in a piece, about
SAMPLE = 20_000  # words of one length that its coarse tree is fitted on, about
LEAF = 24
QUERIES = 2_000  # words searched for at once


class CountTree:
    """A k-d tree over letter counts. Each node splits at the letter that halves its words best.

    ``order`` lists the words leaf by leaf, and ``bounds`` tells which part of it belongs to a node.
    """

    def __init__(self, counts: np.ndarray, leaf: int):
        self.order = np.arange(len(counts))
        bounds, children, splits = [(0, len(counts))], [], []
        for start, stop in bounds:  # grows while it is read
            inside = self.order[start:stop]
            split = self._split(counts[inside]) if stop - start > leaf else None
            children.append(len(bounds) if split else -1)
            splits.append(split or (0, 0))
            if split:
                left = counts[inside, split[0]] <= split[1]
                self.order[start:stop] = np.concatenate([inside[left], inside[~left]])
                middle = start + int(left.sum())
                bounds += [(start, middle), (middle, stop)]
        self.bounds, self.children, self.splits = np.array(bounds), np.array(children), np.array(splits)

    @staticmethod
    def _split(counts: np.ndarray) -> tuple[int, int] | None:
        """A letter and the highest count of the left side; None if all words have the same counts."""
        middle = np.partition(counts, len(counts) // 2, axis=0)[len(counts) // 2].astype(np.int64)
        limits = np.stack([middle, middle - 1])
        uneven = np.abs(2 * (counts <= limits[:, None, :]).sum(axis=1) - len(counts))
        side, letter = np.unravel_index(uneven.argmin(), uneven.shape)
        return None if uneven[side, letter] == len(counts) else (int(letter), int(limits[side, letter]))

    def reach(self, counts: np.ndarray, more: bool, fewer: bool) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and a leaf that can hold words with the query's letters, or nearly.

        With ``more`` the words may have one letter that the query lacks, with
        ``fewer`` they may lack one that it has. A box that takes a second such
        letter to reach is cut off.
        """
        query = np.arange(len(counts))
        node = np.zeros(len(counts), np.int64)
        added, lacking = np.full((2, len(counts)), -1)  # the letter already given up to get here
        leaves = []
        while len(query):
            inner = self.children[node] >= 0
            leaves.append((query[~inner], node[~inner]))
            query, node, added, lacking = query[inner], node[inner], added[inner], lacking[inner]
            letter, limit = self.splits[node].T
            over = counts[query, letter] - limit
            # To the left a query may have one of the letter too many, to the right one too few.
            left = (over <= 0) | (fewer & (over == 1) & ((lacking == -1) | (lacking == letter)))
            right = (over >= 1) | (more & (over == 0) & ((added == -1) | (added == letter)))
            child = self.children[node]
            node = np.concatenate([child[left], child[right] + 1])
            added = np.concatenate([added[left], np.where(over == 0, letter, added)[right]])
            lacking = np.concatenate([np.where(over == 1, letter, lacking)[left], lacking[right]])
            query = np.concatenate([query[left], query[right]])
        return np.concatenate([q for q, _ in leaves]), np.concatenate([n for _, n in leaves])


def _letters(words: pd.Series, length: int) -> np.ndarray:
    """The letters of words of one length as numbers: a to z, then those of Latin-1 with accents."""
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(-1, length)
    return np.where(points < 0xC0, points - ord("a"), points - 0xC0 + 26).astype(np.uint8)


def _counts(letters: np.ndarray) -> np.ndarray:
    rows = np.repeat(np.arange(len(letters)), letters.shape[1])
    return np.bincount(rows * 90 + letters.ravel(), minlength=90 * len(letters)).reshape(-1, 90).astype(np.int32)


def _halves(letters: np.ndarray, first: int, second: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers for the first letters and for those from ``second`` on. Equal parts have equal numbers."""
    powers = np.uint64(0x9E3779B97F4A7C15) ** np.arange(1, letters.shape[1] + 1, dtype=np.uint64)
    of = lambda part: (part + np.uint64(1)) @ powers[:part.shape[1]]
    return of(letters[:, :first].astype(np.uint64)), of(letters[:, second:].astype(np.uint64))


def _one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Which rows differ by exactly one replaced letter or, where ``long`` has one more, one inserted letter."""
    if short.shape == long.shape:
        return (short != long).sum(axis=1) == 1
    length = short.shape[1]
    ahead = np.cumprod(short == long[:, :length], axis=1).sum(axis=1)
    behind = np.cumprod((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return ahead + behind >= length


def _near_pairs(stored: np.ndarray, tree: CountTree, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``queries`` and of ``stored`` that are one edit apart. ``stored`` is in the tree's order."""
    length, longer = queries.shape[1], stored.shape[1] > queries.shape[1]
    half = length // 2
    # One edit leaves one half of a word as it was, which rules out most candidates at once.
    heads, tails = _halves(stored, half, half + longer)
    for start in range(0, len(queries), QUERIES):
        some = queries[start:start + QUERIES]
        query, leaf = tree.reach(_counts(some), more=True, fewer=not longer)
        low, high = tree.bounds[leaf].T
        found, query = spread(low, high - low), np.repeat(query, high - low)
        head, tail = _halves(some, half, half)
        likely = (heads[found] == head[query]) | (tails[found] == tail[query])
        found, query = found[likely], query[likely]
        near = _one_edit(some[query], stored[found])
        yield query[near] + start, found[near]


def _searched(piece: pd.DataFrame) -> pd.DataFrame:
    """Near words between the stored words of a piece and all words looked up there, in both directions."""
    own = piece[piece["stored"]]
    result = []
    if len(own):
        length = int(piece["length"].iloc[0])
        letters = _letters(own["word"], length)
        tree = CountTree(_counts(letters), LEAF)
        own, letters = own.iloc[tree.order], letters[tree.order]
        sizes = piece["word"].str.len()
        for size in (length, length - 1):
            asked = piece[(sizes == size) & ~piece["stored"]]
            for query, found in _near_pairs(letters, tree, _letters(asked["word"], size)) if len(asked) else ():
                sides = asked.iloc[query], own.iloc[found]
                for one, other in (sides, sides[::-1]) if size < length else (sides,):
                    result.append(pd.DataFrame({"word": one["word"].to_numpy(), "near": other["word"].to_numpy(), "near_n": other["n"].to_numpy()}))
    return pd.concat(result) if result else pd.DataFrame({"word": [], "near": [], "near_n": []}).astype({"word": str, "near": str, "near_n": "int64"})


def _dealt(trees: dict[int, CountTree]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Send each word to its own piece, and as a query to all pieces that can hold near words."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, words in batch.groupby(batch["word"].str.len()):
                counts = _counts(_letters(words["word"], size)) if size in trees or size + 1 in trees else None
                for length, stored, edits in ((size, True, (False, False)), (size, False, (True, True)), (size + 1, False, (True, False))):
                    row, leaf = trees[length].reach(counts, *edits) if length in trees else (np.arange(len(words)), 0)
                    yield words.iloc[row].assign(length=length, piece=leaf, stored=stored)

    return run


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (word, n) one edit apart, in both directions: word, near, near_n."""
    length = F.char_length("word")
    sizes = {r["length"]: r["count"] for r in words.groupBy(length.alias("length")).count().where(F.col("count") > PIECE).collect()}
    trees = {}
    if sizes:
        thin = F.element_at(F.create_map(*[F.lit(x) for size, n in sizes.items() for x in (size, -(-n // SAMPLE))]), length)
        sample = words.where(F.pmod(F.xxhash64("word"), thin) == 0).select("word").toPandas()
        for size, some in sample.groupby(sample["word"].str.len()):
            trees[size] = CountTree(_counts(_letters(some["word"], size)), max(len(some) * PIECE // sizes[size], 1))
    pieces = len(sizes) + sum((tree.children < 0).sum() for tree in trees.values())
    dealt = words.select("word", "n").mapInPandas(_dealt(trees), "word string, n long, length int, piece int, stored boolean")
    # The rows are few bytes but much work, so their number of partitions follows the pieces, not their size.
    dealt = dealt.repartition(int(2 * pieces) + 32, "length", "piece")
    return dealt.groupBy("length", "piece").applyInPandas(_searched, "word string, near string, near_n long")


def _followed(forms: DataFrame, most: int) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms, for all words that have a form.

    ``most`` is the highest number of occurrences. A form is at least twice as
    frequent as the word before it, so a chain has no more steps than ``most``
    has binary digits, and each round doubles how far a word has come.
    """
    ahead = stage_table(forms.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    for _ in range(most.bit_length().bit_length()):
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        ahead = stage_table(ahead.join(further, "root", "left").select("word", F.coalesce("beyond", "root").alias("root")), "roots")
    return ahead


def words_of(docs: DataFrame) -> DataFrame:
    """Every word of ``docs`` (doc_id, text) as a row of its own: runs of Latin letters, with A-Z in lower case."""
    text = F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("word"))


def spelling_variants(words: DataFrame, least_length: int = 5, least: int = 3, ratio: int = 2) -> DataFrame:
    """For each distinct word of ``words`` (word: one row for each occurrence) the form most texts use.

    Words of fewer than ``least_length`` letters or ``least`` occurrences are
    left out, as are nulls. A word's near words are one inserted, deleted or
    replaced letter away; ``n_near`` counts them. ``form`` is the most frequent of them (ties:
    the smallest by code points) if it occurs at least ``ratio`` times as often
    as the word (two at the least), else null. ``root`` is where the chain of forms ends, the word
    itself if it has none. Letters are a to z and the accented ones of Latin-1,
    as ``words_of`` returns them.
    """
    counted = words.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counted = stage_table(counted.where(F.col("n") >= least), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(counted).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    near_n = -F.col("best.less")
    common = near_n >= ratio * F.col("n")
    forms = stage_table(counted.join(near, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, near_n).alias("form_n")), "forms")
    most = forms.agg(F.max("n")).first()[0] or 0
    roots = _followed(forms, most)
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
