"""SentencePiece encoding and decoding with a unigram language model.

Encoding finds, for each text, the sequence of vocabulary pieces with the
highest sum of log scores (Viterbi). Pieces are looked up in a double-array
trie over their UTF-8 bytes: all positions of a batch walk down the trie
together, then the best sequence is found for all parts of the batch at once.
A character that no piece covers is written as the pieces of its bytes.
Decoding joins the pieces, turns byte pieces back into bytes and space marks
into spaces, and drops the space that encoding puts before the text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType

from ledgerline.llm.pieces import MARK, Vocabulary, cut, default_model, read_vocabulary
from ledgerline.llm.ragged import chunks, flat, spread

UNKNOWN_PENALTY = 10.0  # an unknown character scores this much below the worst piece
PARTS_AT_ONCE = 20_000
IDS_AT_ONCE = 500_000
BYTES_AT_ONCE = 2 << 20


def rank_scores(vocabulary: Vocabulary) -> np.ndarray:
    """Log scores for a vocabulary that stores merge ranks: Zipf's law over the piece order."""
    order = np.cumsum(vocabulary.normal)
    weights = np.where(vocabulary.normal, 1 / np.maximum(order, 1), 0)
    return np.log(np.where(vocabulary.normal, weights / weights.sum(), 1))


class Trie:
    """Double-array trie: from state ``s``, byte ``b`` leads to ``base[s] + b + 1`` if its check is ``s``."""

    def __init__(self, keys: list[bytes], ids: list[int]):
        order = sorted(range(len(keys)), key=keys.__getitem__)
        words, ids = [keys[i] for i in order], [ids[i] for i in order]
        size = 8 * sum(map(len, words)) + 1024
        self.base = np.zeros(size, np.int32)
        self.check = np.full(size, -1, np.int32)
        self.value = np.full(size, -1, np.int32)
        self.depth = max(map(len, words), default=0)
        used = bytearray(size)
        used[0] = 1
        todo, free = [(0, 0, 0, len(words))], 257
        while todo:
            state, depth, low, high = todo.pop()
            if low < high and len(words[low]) == depth:
                self.value[state] = ids[low]
                low += 1
            if low == high:
                continue
            children = []  # (byte, first word, last word)
            start = low
            for i in range(low + 1, high + 1):
                if i == high or words[i][depth] != words[start][depth]:
                    children.append((words[start][depth], start, i))
                    start = i
            # Slots before ``free`` are nearly all used, so the search starts there.
            at, full = free, 0
            offsets = [b - children[0][0] for b, _, _ in children]
            while any(used[at + k] for k in offsets):
                full += used[at]
                at += 1
            if full >= 0.9 * (at - free + 1):
                free = at
            base = at - children[0][0] - 1
            self.base[state] = base
            for b, first, last in children:
                used[base + b + 1] = 1
                self.check[base + b + 1] = state
                todo.append((base + b + 1, depth + 1, first, last))
        end = int(np.flatnonzero(np.frombuffer(used, np.uint8))[-1]) + 258
        self.base, self.check, self.value = self.base[:end], self.check[:end], self.value[:end]

    def matches(self, data: np.ndarray, ends: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every piece found at ``starts``: its start, length and id. ``ends`` bounds each start's part."""
        state = np.zeros(len(starts), np.int32)
        found = []
        for depth in range(self.depth):
            inside = starts + depth < ends
            starts, ends, state = starts[inside], ends[inside], state[inside]
            if not len(starts):
                break
            after = self.base[state] + data[starts + depth] + 1
            fits = self.check[after] == state
            starts, ends, state = starts[fits], ends[fits], after[fits]
            ids = self.value[state]
            hit = ids >= 0
            found.append((starts[hit], np.full(int(hit.sum()), depth + 1, np.int32), ids[hit]))
        if not found:
            return np.empty(0, np.int64), np.empty(0, np.int32), np.empty(0, np.int32)
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))


class Unigram:
    """A vocabulary with log scores, ready to encode and decode."""

    def __init__(self, vocabulary: Vocabulary, scores: np.ndarray | None = None):
        scores = vocabulary.scores if scores is None else scores
        normal = np.flatnonzero(vocabulary.normal)
        self.trie = Trie([vocabulary.pieces[i].encode() for i in normal], normal.tolist())
        self.scores = scores.astype(np.float64)
        self.unknown = float(scores[normal].min()) - UNKNOWN_PENALTY
        self.byte_ids = vocabulary.byte_ids.astype(np.int32)
        spelled = [p.replace(MARK, " ").encode() if n else b""
                   for p, n in zip(vocabulary.pieces, vocabulary.normal, strict=True)]
        for byte, i in enumerate(self.byte_ids):
            spelled[i] = bytes([byte])
        self.spelling, self.spelled_at = flat(pa.array(spelled, pa.binary()))

    def encode_parts(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of parts given as bytes and offsets: all ids in a row, and each part's number of ids."""
        lengths = np.diff(at)
        part_start, part_end = np.repeat(at[:-1], lengths), np.repeat(at[1:], lengths)
        heads = np.flatnonzero((data & 0xC0) != 0x80)
        start, length, ids = self.trie.matches(data, part_end[heads], heads)
        width = np.diff(np.append(heads, len(data)))
        width_at = np.zeros(len(data) + 1, np.int32)
        width_at[heads] = width
        alone = np.zeros(len(data) + 1, bool)
        alone[start[length == width_at[start]]] = True
        lost = heads[~alone[heads]]
        start = np.concatenate([start, lost])
        length = np.concatenate([length, width_at[lost]])
        ids = np.concatenate([ids, np.full(len(lost), -1, np.int32)])
        score = np.where(ids < 0, self.unknown, self.scores[ids])

        # Pieces that start at the same offset of their parts end at different
        # places, so each offset's pieces extend the best sequences at once.
        offset = start - part_start[start]
        order = np.argsort(offset.astype(np.int32), kind="stable")
        start, length, ids, score = start[order], length[order], ids[order], score[order]
        # One slot more for each part, as a part's end is the next part's start.
        shift = np.repeat(np.arange(len(lengths)), lengths)[start] if len(start) else start
        source, target = start + shift, start + shift + length
        best = np.full(len(data) + len(lengths) + 1, -np.inf)
        best[at[:-1] + np.arange(len(lengths))] = 0
        last = np.full(len(best), -1, np.int64)
        steps = np.concatenate([[0], np.cumsum(np.bincount(offset))])
        for a, b in zip(steps[:-1].tolist(), steps[1:].tolist(), strict=True):
            if a == b:
                continue
            reached, to = best[source[a:b]] + score[a:b], target[a:b]
            better = np.flatnonzero(reached > best[to])
            best[to[better]] = reached[better]
            last[to[better]] = better + a

        # Walk back from every part's end, one piece of each part at a time.
        part = np.flatnonzero(lengths)
        here = at[1:][part] + part
        walked = []
        while len(part):
            edge = last[here]
            walked.append((part, edge))
            here = source[edge]
            more = here > at[:-1][part] + part
            part, here = part[more], here[more]
        if not walked:
            return np.empty(0, np.int32), np.zeros(len(lengths), np.int64)
        part, edge = (np.concatenate(x[::-1]) for x in zip(*walked, strict=True))
        order = np.argsort(part, kind="stable")
        part, edge = part[order], edge[order]
        chosen, spelled = ids[edge], np.where(ids[edge] < 0, length[edge], 1)
        out = np.repeat(chosen, spelled)
        raw = np.flatnonzero(out < 0)
        if len(raw):
            out[raw] = self.byte_ids[data[spread(start[edge[chosen < 0]], spelled[chosen < 0])]]
        return out, np.bincount(part, spelled, len(lengths)).astype(np.int64)

    def encode(self, texts: pa.Array) -> pa.Array:
        """A list of piece ids for each text; a null or empty text has none."""
        results = [pa.array([], pa.list_(pa.int32()))]
        for piece in chunks(texts):
            codes, bounds, data, at = cut(piece)
            # A cut part keeps plain spaces; pieces have the three-byte mark.
            marked = _mark_spaces(data, at)
            ids, counts = [np.empty(0, np.int32)], [np.empty(0, np.int64)]
            for i in range(0, len(at) - 1, PARTS_AT_ONCE):
                own = marked[1][i:i + PARTS_AT_ONCE + 1]
                got = self.encode_parts(marked[0][own[0]:own[-1]], own - own[0])
                ids.append(got[0])
                counts.append(got[1])
            ids, counts = np.concatenate(ids), np.concatenate(counts)
            begins = np.cumsum(counts) - counts
            values = ids[spread(begins[codes], counts[codes])]
            ends = np.concatenate([[0], np.cumsum(counts[codes])])[bounds]
            results.append(pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values, pa.int32())))
        return pa.concat_arrays(results)

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of each list of ids; bytes that are no UTF-8 become replacement characters."""
        through = np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        texts, row = [], 0
        while row < len(ids):  # a few lists at once, as every byte takes some numbers on the way
            before = through[row - 1] if row else 0
            stop = max(row + 1, int(np.searchsorted(through, before + IDS_AT_ONCE, side="right")))
            texts += self._decode(ids.slice(row, stop - row), np.append(0, through[row:stop] - before))
            row = stop
        return pa.array(texts, pa.string())

    def _decode(self, ids: pa.Array, bounds: np.ndarray) -> list[str | None]:
        values = ids.flatten().to_numpy(zero_copy_only=False)
        lengths = np.diff(self.spelled_at)[values]
        data = self.spelling[spread(self.spelled_at[:-1][values], lengths)].tobytes()
        ends = np.concatenate([[0], np.cumsum(lengths)])[bounds].tolist()
        return [None if missing else data[a + (data[a:a + 1] == b" "):b].decode(errors="replace")
                for a, b, missing in zip(ends[:-1], ends[1:], ids.is_null().to_pylist(), strict=True)]


def _mark_spaces(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same parts with each space written as the space mark."""
    space = data == 32
    width = np.where(space, 3, 1)
    moved = np.concatenate([[0], np.cumsum(width)])
    out = np.repeat(data, width)
    first = moved[:-1][space]
    for k, byte in enumerate(MARK.encode()):
        out[first + k] = byte
    return out, moved[at]


@lru_cache(maxsize=2)
def _model(path: str, ranked: bool) -> Unigram:
    vocabulary = read_vocabulary(path)
    return Unigram(vocabulary, rank_scores(vocabulary) if ranked else None)


def codec(spark: SparkSession, model: str, ranked: bool = True) -> tuple[Callable[[Column], Column], Callable[[Column], Column]]:
    """Column functions that encode texts to piece ids and decode ids to texts.

    ``ranked`` says that the model file stores merge ranks, not log scores.
    Tasks get the vocabulary's trie, whose size the vocabulary bounds.
    """
    shared = spark.sparkContext.broadcast(_model(model, ranked))

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield shared.value.encode(texts)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            yield shared.value.decode(ids)

    return encode, decode


def encode_documents(docs: DataFrame, model: str | None = None, ranked: bool = True) -> DataFrame:
    """Piece ids of every document, their number, and whether decoding them gives the text back.

    A null text counts as empty and has no ids. Repeated rows are encoded each
    on their own; other columns of ``docs`` are ignored. A text that holds the
    space mark itself decodes to a space there.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_model(model or default_model(), ranked))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for texts in chunks(batch["text"], BYTES_AT_ONCE):  # ids go out before the next texts are encoded
                ids = shared.value.encode(texts)
                restored = pc.equal(shared.value.decode(ids), texts.cast(pa.string()))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(row, len(texts)), ids, restored], ["doc_id", "piece_ids", "restored"])
                row += len(texts)

    schema = StructType([docs.select("doc_id").schema[0], StructField("piece_ids", ArrayType(IntegerType())), StructField("restored", BooleanType())])
    coded = docs.select("doc_id", "text").mapInArrow(run, schema)
    return coded.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), "restored")
