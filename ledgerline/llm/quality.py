"""Quality classifier on learned subword embeddings.

Every word, each of its character n-grams, and each repetition of the word
before it hash to a bucket with a learned vector. A document is the average of
its vectors, and a softmax layer turns the average into class probabilities.
The model is fitted with numpy by stochastic gradient descent on a bounded
sample of labelled documents, of which the fit sees only the shares of buckets. For scoring, each bucket's vector is multiplied
with the softmax weights beforehand, so a document takes one sum of numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.ragged import chunks, distinct, flat, is_space, spread, sum_by

BUCKETS = 1 << 17
NGRAMS = (2, 3, 4)
REPEATED = 0  # bucket of a word that repeats the one before it
WORDS_AT_ONCE = 100_000
HISTOGRAM = T.StructType([T.StructField("buckets", T.ArrayType(T.IntegerType())), T.StructField("shares", T.ArrayType(T.FloatType()))])


def _bucket(hashes: np.ndarray) -> np.ndarray:
    mixed = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return 1 + ((mixed >> np.uint64(33)) % np.uint64(BUCKETS - 1)).astype(np.int32)


def word_features(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of words given as bytes and offsets: all in a row, and each word's bounds.

    White space after a word counts as one end mark.
    """
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32).astype(np.uint64)
    heads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[at]
    space = is_space(points)
    lengths = np.diff(heads) - sum_by(space, heads) + 1  # letters and the end mark
    points = np.where(space, np.uint64(32), points)
    found, of = [], []
    hashes = np.zeros(len(points), np.uint64)
    for n in range(1, max(NGRAMS) + 1):
        hashes = hashes[:len(points) - n + 1] * np.uint64(0x100000001B3) + points[n - 1:]
        if n in NGRAMS:
            counts = np.maximum(lengths - n + 1, 0)
            found.append(_bucket(hashes[spread(heads[:-1], counts)] + np.uint64(n)))
            of.append(np.repeat(np.arange(len(lengths)), counts))
    places = np.arange(len(points), dtype=np.uint64) - np.repeat(heads[:-1], np.diff(heads)).astype(np.uint64)
    whole = (points + np.uint64(1)) * (places * np.uint64(0x9E3779B97F4A7C15) + np.uint64(0x632BE59BD9B4E019))
    inside = places < np.repeat(lengths, np.diff(heads)).astype(np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(np.where(inside, whole ^ (whole >> np.uint64(31)), np.uint64(0)), dtype=np.uint64)])
    found.append(_bucket(sums[heads[1:]] - sums[heads[:-1]]))
    of.append(np.arange(len(lengths)))
    found, of = np.concatenate(found), np.concatenate(of)
    order = np.argsort(of, kind="stable")
    return found[order], np.concatenate([[0], np.cumsum(np.bincount(of, minlength=len(lengths)))])


class _Split:
    """Texts cut into words: each word's distinct form, and whether it repeats the word before it."""

    def __init__(self, texts: pa.Array):
        # A space after every text ends its last word.
        texts = pc.binary_join_element_wise(texts, pa.scalar("", texts.type), pa.scalar(" ", texts.type))
        data, at = flat(texts)
        space = is_space(data)
        first = ~space
        first[1:] &= space[:-1]
        starts = np.flatnonzero(first)
        self.codes, self.data, self.at = distinct(data, starts)
        self.bounds = np.searchsorted(starts, at)
        self.again = np.zeros(len(self.codes), bool)
        self.again[1:] = self.codes[1:] == self.codes[:-1]
        self.again[self.bounds[:-1][self.bounds[:-1] < len(self.codes)]] = False


def _histograms(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Buckets of each text and their shares."""
    result = []
    for piece in chunks(texts, 1 << 20):
        split = _Split(piece)
        features, ends = word_features(split.data, split.at)
        counts = np.diff(ends)
        for low, high in zip(split.bounds[:-1], split.bounds[1:], strict=True):
            codes = split.codes[low:high]
            own = features[spread(ends[codes], counts[codes])]
            own = np.append(own, np.full(int(split.again[low:high].sum()), REPEATED, np.int32))
            buckets, times = np.unique(own, return_counts=True)
            result.append((buckets, (times / max(len(own), 1)).astype(np.float32)))
    return result


@F.arrow_udf(HISTOGRAM)
def histogram(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Buckets of each text and their shares, as a column."""
    for texts in batches:
        rows = _histograms(texts)
        ends = pa.array(np.cumsum([0, *(len(buckets) for buckets, _ in rows)]), pa.int32())
        lists = [pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, kind), *(row[i] for row in rows)]))
                 for i, kind in enumerate((np.int32, np.float32))]
        yield pa.StructArray.from_arrays(lists, ["buckets", "shares"])


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, size: int = 8, steps: int = 1200, batch: int = 16, rate: float = 30.0, seed: int = 7) -> np.ndarray:
    """Learn vectors and softmax weights in ``steps`` batches; returns each bucket's log-odds of label 1.

    Each of ``rows`` has a document's buckets and their shares. The last entry is the log-odds that every document starts from.
    """
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / size, 1 / size, (BUCKETS, size)).astype(np.float32)
    weights, bias = random.normal(0, 0.5, (size, 2)).astype(np.float32), np.zeros(2, np.float32)
    truth = np.eye(2, dtype=np.float32)[labels]
    order = np.concatenate([random.permutation(len(rows)) for _ in range(-(-steps * batch // len(rows)))])
    for turn in range(steps):
        step = rate * (1 - turn / steps)
        chosen = order[turn * batch:(turn + 1) * batch]
        filled = [i for i in chosen if len(rows[i][0])]
        if not filled:
            continue
        buckets = np.concatenate([rows[i][0] for i in filled])
        shares = np.concatenate([rows[i][1] for i in filled])
        begins = np.cumsum([0, *(len(rows[i][0]) for i in filled[:-1])])
        average = np.add.reduceat(vectors[buckets] * shares[:, None], begins)
        scores = average @ weights + bias
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        error = (odds / odds.sum(axis=1, keepdims=True) - truth[filled]) / len(filled)
        back = np.repeat(error @ weights.T, np.diff(np.append(begins, len(buckets))), axis=0) * shares[:, None]
        weights -= 0.1 * step * average.T @ error
        bias -= 0.01 * step * error.sum(axis=0)
        np.subtract.at(vectors, buckets, step * back)
    return np.append(vectors @ (weights[:, 1] - weights[:, 0]), bias[1] - bias[0]).astype(np.float32)


def score(model: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Probability of label 1 for each text; a text without words gets the base rate."""
    results = [np.empty(0)]
    for piece in chunks(texts):
        split = _Split(piece)
        sums, counts = [np.empty(0)], [np.empty(0)]
        for i in range(0, len(split.at) - 1, WORDS_AT_ONCE):
            own = split.at[i:i + WORDS_AT_ONCE + 1]
            features, ends = word_features(split.data[own[0]:own[-1]], own - own[0])
            sums.append(sum_by(model[features].astype(np.float64), ends))
            counts.append(np.diff(ends))
        again = sum_by(split.again, split.bounds)
        total = sum_by(np.concatenate(sums)[split.codes], split.bounds) + again * float(model[REPEATED])
        number = sum_by(np.concatenate(counts)[split.codes], split.bounds) + again
        results.append(1 / (1 + np.exp(-np.clip(total / np.maximum(number, 1) + model[-1], -50, 50))))
    return np.concatenate(results)


def is_held_out() -> Column:
    """A quarter of all documents by a checksum of their id, never used for fitting."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def fit_on_labels(docs: DataFrame, labels: DataFrame, sample: int = 4000) -> np.ndarray:
    """Fit on at most ``sample`` labelled documents that are not held out.

    They are chosen by a hash of their id, so reruns agree. Of documents that
    share an id, the first text in code-point order stands for all. What comes to
    the driver is at most one number for each bucket and document, however long
    the texts are. Without any label, every document scores one half.
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out()).select("doc_id", "quality")
    chosen = known.distinct().orderBy(F.xxhash64("doc_id"), "quality").limit(sample)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "quality").agg(F.min("text").alias("text"))
    rows = texts.select("doc_id", "quality", histogram("text").alias("found")).select("doc_id", "quality", "found.*").toArrow()
    rows = rows.take(pc.sort_indices(rows, [("doc_id", "ascending"), ("quality", "ascending")]))
    if not rows.num_rows:
        return np.zeros(BUCKETS + 1, np.float32)
    found = [(b.values.to_numpy(), s.values.to_numpy()) for b, s in zip(rows["buckets"], rows["shares"], strict=True)]
    return fit(found, rows["quality"].to_numpy().astype(int))


def scorer(docs: DataFrame, model: np.ndarray) -> Callable[[Column | str], Column]:
    """A column function that scores texts with a fitted model."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(score(shared.value, texts))

    return quality


def classify(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, sample: int = 4000) -> DataFrame:
    """Quality of every document of ``docs`` (doc_id, text), learned from ``labels`` (doc_id, quality).

    Returns doc_id, whether it was held out of fitting, the score from 0 to 1,
    and 1 where the score reaches ``threshold``. Null and empty texts get the
    score that the classes' base rate gives. Repeated rows are scored each.
    """
    quality = scorer(docs, fit_on_labels(docs, labels, sample))
    return docs.select("doc_id", is_held_out().alias("held_out"), quality("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, sample: int = 4000) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, with all their columns."""
    quality = scorer(docs, fit_on_labels(docs, labels, sample))
    return docs.where(quality("text") >= threshold)
