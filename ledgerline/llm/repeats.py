"""Removal of long passages that occur more than once anywhere in the corpus.

A word goes if a window of ``window`` consecutive words covers it whose words
also start somewhere else. Windows are found level by level. First, windows of
half the length are looked for, in a sample that takes at least one from
every full window by its content, so copies of a passage give the same sample.
Only where such a half is repeated are windows extended to twice that length:
again first a sample by content, then those between, whose words may be covered
by repeated ones on both sides already. What survives the last level is removed.

Halves only narrow the search and are compared by 64-bit hashes. What is removed
is decided on full windows, compared by two independent hashes of 64 bits each:
among 10^14 windows, the chance that any two different ones agree is below 10^-10.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.ragged import chunks, distinct, flat, is_space, spread

MULTIPLIER = 0x9E3779B97F4A7C15
SAMPLED = 8  # one in so many full windows is compared first
SEEN = 1 << 62  # position of a row that only says that its hash occurs


def _powers(base: int, last: int) -> np.ndarray:
    """The powers of ``base`` up to ``last``, in 64 bits."""
    factors = np.full(last + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


class Words:
    """The words of some texts as hashes, in a row; ``bounds`` says where each text starts."""

    def __init__(self, texts: pa.Array):
        import xxhash

        data, at = flat(texts)
        space = is_space(data)
        first = ~space
        first[1:] &= space[:-1]
        heads = at[:-1][at[:-1] < at[1:]]
        first[heads] = ~space[heads]
        starts = np.flatnonzero(first)
        codes, found, offsets = distinct(data, starts)
        found, offsets = found.tobytes(), offsets.tolist()
        digests = b"".join(xxhash.xxh3_128_digest(found[a:b].rstrip()) for a, b in zip(offsets[:-1], offsets[1:], strict=True))
        self.hashes, self.checks = (part[codes] for part in np.frombuffer(digests, np.uint64).reshape(-1, 2).T)
        self.bounds = np.searchsorted(starts, at)
        self.sizes = np.diff(self.bounds)
        self.powers, self.inverse = _powers(MULTIPLIER, len(codes)), _powers(pow(MULTIPLIER, -1, 1 << 64), len(codes))
        self.sums = self._sums(self.hashes)

    def _sums(self, hashes: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * self.powers[:-1], dtype=np.uint64)])

    def windows(self, starts: np.ndarray, length: int, sums: np.ndarray | None = None) -> np.ndarray:
        """A hash of ``length`` words from each start on, the same wherever they stand."""
        sums = self.sums if sums is None else sums
        total = sums[starts + length] - sums[starts]
        total *= self.inverse[starts]  # as if all started at the first word
        total ^= total >> np.uint64(32)
        total *= np.uint64(0xD6E8FEB86659FD93)
        return total ^ (total >> np.uint64(32))

    def named(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Both hashes of the windows, one row each."""
        return np.stack([self.windows(starts, length), self.windows(starts, length, self._sums(self.checks))])

    def starts(self, length: int) -> np.ndarray:
        """Where a window of ``length`` words fits within its text."""
        return spread(self.bounds[:-1], np.maximum(self.sizes - length + 1, 0))


def _half_windows(words: Words, window: int, half: int) -> tuple[np.ndarray, np.ndarray]:
    """From every full window the half-length window with the least hash: hashes (the second ones zero) and starts."""
    span = window - half + 1
    mark = np.uint64((1 << max(1, (span - 1).bit_length())) - 1)
    full = words.starts(window)
    if not len(full):
        return np.empty((2, 0), np.uint64), full
    every = np.arange(len(words.hashes) - half + 1)
    hashes = words.windows(every, half)
    turn = every % span
    places = []
    # Where a window has its least hash at several places, two of them are
    # taken: that hash is repeated, even if the text only overlaps with itself.
    for order in (turn, span - 1 - turn):
        least = (hashes & ~mark) | order.astype(np.uint64)
        done = 1
        while done < span:
            step = min(done, span - done)
            least = np.minimum(least[:-step], least[step:])
            done += step
        chosen = (least[full] & mark).astype(np.int64)
        places.append(full + ((chosen if order is turn else span - 1 - chosen) - full) % span)
    place = np.unique(np.concatenate(places))
    return np.stack([hashes[place] & ~mark, np.zeros(len(place), np.uint64)]), place


def _grouped(names: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Groups of windows with the same two hashes: one member of each, each window's group, and the sizes."""
    order = np.lexsort(names[::-1])
    new = np.ones(len(order), bool)
    new[1:] = (names[:, order[1:]] != names[:, order[:-1]]).any(axis=0)
    of = np.empty(len(order), np.int64)
    of[order] = np.cumsum(new) - 1
    return order[new], of, np.bincount(of, minlength=int(new.sum()))


def _marks(lists: pa.Array, words: Words) -> np.ndarray:
    """Which words of the texts are named in the lists of positions."""
    marked = np.zeros(len(words.hashes) + 1, bool)
    counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    marked[lists.flatten().to_numpy(zero_copy_only=False) + np.repeat(words.bounds[:-1], counts)] = True
    return marked[:-1]


def _within(marked: np.ndarray, before: int, after: int) -> np.ndarray:
    """Positions with a mark from ``before`` places back to ``after`` places ahead."""
    total = np.concatenate([[0], np.cumsum(marked)])
    i = np.arange(len(marked))
    return total[np.minimum(i + after + 1, len(marked))] > total[np.maximum(i - before, 0)]


def _candidates(words: Words, halves: np.ndarray, window: int, half: int) -> tuple[np.ndarray, np.ndarray]:
    """Full windows that hold a repeated half: their starts, and which are in the sample."""
    full = words.starts(window)
    full = full[_within(halves, 0, window - half)[full]] if len(full) else full
    return full, words.windows(full, window) % np.uint64(SAMPLED) == 0


def _between(words: Words, halves: np.ndarray, found: np.ndarray, window: int, half: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Candidates outside the sample, and the hashes of those that repeated sampled windows cover already."""
    full, sampled = _candidates(words, halves, window, half)
    repeated = np.flatnonzero(found)
    covered = np.zeros(len(full), bool)
    if len(repeated) > 1:
        after = np.searchsorted(repeated, full)
        inside = (after > 0) & (after < len(repeated))
        low, high = repeated[np.maximum(after - 1, 0)], repeated[np.minimum(after, len(repeated) - 1)]
        text = np.searchsorted(words.bounds, [low, high], side="right")
        covered = inside & (high - low <= window) & (text[0] == text[1])
    keep = ~sampled & ~covered
    return words.named(full[keep], window), full[keep], words.named(full[~sampled & covered], window)


def _emit(pick: Callable[..., tuple[np.ndarray, ...]]) -> Callable:
    """Rows of hash, document key and place for the windows that ``pick`` chooses.

    ``pick`` may add hashes that matter to other texts only. Windows that occur
    twice within a batch are known to be repeated. They are marked by a negative
    place, and a single row tells the other tasks of their hashes; so a passage
    that fills the table is not sent to one task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, others, row = [], [], 0
            for texts in chunks(batch["text"]):
                own = batch.slice(row, len(texts))
                row += len(texts)
                words = Words(texts)
                names, starts, *other = pick(words, *[_marks(own[c], words) for c in own.schema.names if c not in ("doc_id", "key", "text")])
                others += other
                text = np.searchsorted(words.bounds, starts, side="right") - 1
                parts.append((names, own["key"].to_numpy()[text],
                              (words.sizes[text] << 32) | (starts - words.bounds[text])))
            if not parts:
                continue
            names, keys, places = (np.concatenate(x, axis=-1) for x in zip(*parts, strict=True))
            one, of, counts = _grouped(names)
            places = np.where(counts[of] > 1, ~places, places)
            told = np.concatenate([names[:, one[counts > 1]], *others], axis=1)
            told = told[:, _grouped(told)[0]]
            hashes, checks = np.concatenate([names, told], axis=1).view(np.int64)
            keys, places = np.concatenate([keys, told[0].view(np.int64)]), np.concatenate([places, np.full(told.shape[1], SEEN)])
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (hashes, checks, keys, places)], ["hash", "second", "key", "place"])

    return run


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of the rows dealt by hash, keep the places whose two hashes occur more than once."""
    batches = list(batches)
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    hashes, checks, keys, places = (table[c].to_numpy() for c in ("hash", "second", "key", "place"))
    known = places < 0
    _, of, counts = _grouped(np.stack([hashes[~known], checks[~known]]))
    again = known.copy()
    again[~known] = counts[of] > 1
    again &= places != SEEN
    places = np.where(places < 0, ~places, places)[again]
    yield pa.RecordBatch.from_arrays(
        [pa.array(keys[again]), pa.array((places >> 32).astype(np.int32)), pa.array((places & 0xFFFFFFFF).astype(np.int32))],
        ["key", "size", "place"])


def _repeated(texts: DataFrame, pick: Callable, name: str) -> DataFrame:
    """For each text, the places of the windows chosen by ``pick`` that occur more than once."""
    rows = texts.mapInArrow(_emit(pick), "hash long, second long, key long, place long")
    dealt = rows.repartition(F.when(F.col("place") < 0, F.xxhash64("key", "place")).otherwise(F.col("hash")))
    return dealt.mapInArrow(_find, "key long, size int, place int").groupBy("key", "size").agg(F.collect_set("place").alias(name))


def _result(window: int) -> Callable:
    """Counts and the hash of the words that stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            found = zip(batch["text"], batch["sampled"], batch["filled"], strict=True)
            for text, sampled, filled in found:
                words = text.as_py().encode().split()
                starts = np.array([*(sampled.as_py() or ()), *(filled.as_py() or ())], np.int64)
                removed = 0
                if len(starts):
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, starts + window, -1)
                    stays = np.cumsum(edges[:-1]) == 0
                    removed = len(words) - int(stays.sum())
                    words = [words[i] for i in np.flatnonzero(stays)]
                kept = b" ".join(words)
                rows.append((len(words) + removed, removed, kept.decode()))
            n, removed, kept = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"])

    return run


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Every document of ``docs`` (doc_id, text) without its repeated passages.

    Returns doc_id, the number of words, how many are removed, and ``kept``,
    the words that stay joined by single spaces. Null texts have no words.
    Repeated rows count as separate documents, so each one's long enough text
    is removed. Words are separated by ASCII white space and compared as they are.
    """
    if window < 2:
        raise ValueError("a window has two words or more")
    half = (window + 1) // 2
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", text.alias("text"), F.xxhash64("doc_id", text).alias("key"),
                        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("size"))
    on = ["key", "size"]
    halves = _repeated(texts.select("key", "text"), lambda words: _half_windows(words, window, half), "halves")

    def sample(words: Words, halves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        full, sampled = _candidates(words, halves, window, half)
        return words.named(full[sampled], window), full[sampled]

    def fill(words: Words, halves: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, ...]:
        return _between(words, halves, found, window, half)

    # Each of these joins reads the same columns, so that Spark shuffles the texts once.
    with_halves = texts.join(halves, on, "left")
    sampled = _repeated(with_halves.select("doc_id", "key", "text", "halves"), sample, "sampled")
    filled = _repeated(with_halves.join(sampled, on, "left").select("doc_id", "key", "text", "halves", "sampled"), fill, "filled")
    return texts.join(sampled, on, "left").join(filled, on, "left").select("doc_id", "text", "sampled", "filled").mapInArrow(
        _result(window), "doc_id long, n_words long, n_removed long, kept string")
