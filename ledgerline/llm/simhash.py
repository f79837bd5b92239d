"""Near-duplicate documents by SimHash fingerprints and a binary trie.

A fingerprint has 64 bits, each decided by the majority of the document's
shingle hashes. To find all fingerprints that differ in few bits, the binary
trie of fingerprints is joined with itself: pairs of nodes go down together,
add up the bits in which they differ, and are dropped beyond the limit.

The work is dealt out by the trie's top. If the 64 bits are cut into one block
more than bits may differ, some block agrees in any pair that counts. So there is
one trie for each block, with that block's bits first, and the nodes below
the first block are joined each with itself. A node with many fingerprints is
split into pairs of its children, over as many levels as it takes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import components
from ledgerline.session import stage_table

SEED = 42
SPLIT_BITS = 8
PAIRS_AT_ONCE = 1 << 20


def fingerprint(text: str | None, words: int = 3) -> int:
    """The SimHash of a text over shingles of ``words`` words; zero for a text without words."""
    import xxhash

    digest = xxhash.xxh64_intdigest
    joined = b" ".join((text or "").encode("utf-8", "surrogatepass").lower().split())
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts, ends = [0, *(gaps + 1).tolist()], [*gaps.tolist(), len(joined)]
    hashes = [digest(joined[a:b], SEED) for a, b in zip(starts, ends[words - 1:] or ends[-1:])]
    bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


def simhash(words: int = 3) -> Callable[[Column | str], Column]:
    """A column function that gives a text's fingerprint, a signed 64-bit number."""

    @F.arrow_udf("long")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([fingerprint(t.as_py(), words) for t in texts], pa.int64())

    return of


def _find_root(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of ``a`` and ``b`` in ``root``, which names each node's smallest member."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(up := root[root], root):
            root[:] = up


def _descend(keys: np.ndarray, nodes: tuple, limit: int, root: np.ndarray, of: np.ndarray) -> None:
    """Join the trie below pairs of nodes, and join the sets of all fingerprints within ``limit`` bits.

    ``keys`` are sorted within each node. ``nodes`` holds arrays: the range of
    the left node, the range of the right node, the depth and the differing bits.
    """
    stack = [nodes]
    while stack:
        a0, a1, b0, b1, depth, bits = stack.pop()
        if len(a0) > PAIRS_AT_ONCE:
            half = len(a0) // 2
            stack += [tuple(x[:half] for x in (a0, a1, b0, b1, depth, bits)),
                      tuple(x[half:] for x in (a0, a1, b0, b1, depth, bits))]
            continue
        few = (a1 - a0) * (b1 - b0) <= 16
        if few.any():
            size = ((a1 - a0) * (b1 - b0))[few]
            pair = np.repeat(np.flatnonzero(few), size)
            k = np.arange(len(pair)) - np.repeat(np.cumsum(size) - size, size)
            wide = (b1 - b0)[pair]
            x, y = a0[pair] + k // wide, b0[pair] + k % wide
            apart = root[of[x]] != root[of[y]]
            x, y = x[apart], y[apart]
            near = np.bitwise_count(keys[x] ^ keys[y]) <= limit
            _find_root(root, of[x[near]], of[y[near]])
        a0, a1, b0, b1, depth, bits = (v[~few] for v in (a0, a1, b0, b1, depth, bits))
        if not len(a0):
            continue
        a, b = _middle(keys, a0, a1, depth), _middle(keys, b0, b1, depth)
        same = (a0 == b0) & (a1 == b1)
        children = [(a0, a, b0, b, bits), (a, a1, b, b1, bits), (a0, a, b, b1, bits + 1),
                    tuple(v[~same] for v in (a, a1, b0, b, bits + 1))]
        down = [*(depth + 1 for _ in range(3)), (depth + 1)[~same]]
        new = [np.concatenate(x) for x in zip(*children, strict=True)]
        new.insert(4, np.concatenate(down))
        keep = (new[0] < new[1]) & (new[2] < new[3]) & (new[5] <= limit)
        stack.append(tuple(v[keep] for v in new))


def _middle(keys: np.ndarray, low: np.ndarray, high: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """Where in each range of sorted keys the bit at ``depth`` turns to one."""
    low, high = low.copy(), high.copy()
    shift = (63 - depth).astype(np.uint64)
    while (open_ := low < high).any():
        middle = (low + high) // 2
        one = (keys[np.minimum(middle, len(keys) - 1)] >> shift) & np.uint64(1) == 1
        high = np.where(open_ & one, middle, high)
        low = np.where(open_ & ~one, middle + 1, low)
    return low


def _join_nodes(limit: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Link the fingerprints of whole trie nodes; each output row joins a fingerprint to its set's first one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        got = {c: table[c].to_numpy() for c in table.column_names}
        keys = got["key"].view(np.uint64)
        order = np.lexsort((keys, got["side"], got["right_node"], got["left_node"], got["block"]))
        got, keys = {c: v[order] for c, v in got.items()}, keys[order]
        values, of = np.unique(got["fingerprint"], return_inverse=True)
        root = np.arange(len(values))
        changed = np.zeros(len(keys), bool)
        for c in ("block", "left_node", "right_node"):
            changed[1:] |= got[c][1:] != got[c][:-1]
        changed[0] = True
        begin = np.flatnonzero(changed)
        end = np.append(begin[1:], len(keys))
        rights = np.concatenate([[0], np.cumsum(got["side"] == 1)])
        itself = (got["left_node"] == got["right_node"])[begin]
        split = end - (rights[end] - rights[begin])
        nodes = (begin, split, np.where(itself, begin, split), end, got["depth"][begin].astype(np.int64), got["bits"][begin].astype(np.int64))
        filled = (nodes[0] < nodes[1]) & (nodes[2] < nodes[3]) & (end - begin > 1)
        _descend(keys, tuple(v[filled] for v in nodes), limit, root, of)
        moved = np.flatnonzero(root != np.arange(len(root)))
        yield pa.RecordBatch.from_arrays([pa.array(values[moved]), pa.array(values[root[moved]])], ["a", "b"])

    return run


def near_links(prints: DataFrame, limit: int = 3, node_size: int = 50_000) -> DataFrame:
    """Links that connect all fingerprints within ``limit`` bits, as columns ``a`` and ``b``.

    ``prints`` has one column of distinct fingerprints. Not every close pair is
    returned, but each one's two fingerprints are connected by returned links.
    A trie node with more than ``node_size`` fingerprints is split.
    """
    value = F.col("fingerprint")
    blocks = limit + 1
    width = 64 // blocks
    turned = [F.struct(F.lit(k).alias("block"), (F.shiftleft(value, k * width).bitwiseOR(
        F.shiftrightunsigned(value, 64 - k * width)) if k else value).alias("key")) for k in range(blocks)]
    top = F.shiftrightunsigned("key", 64 - width)
    nodes = prints.select("fingerprint", F.inline(F.array(*turned))).select(
        "fingerprint", "block", "key", top.alias("left_node"), top.alias("right_node"),
        F.lit(0).alias("side"), F.lit(width).alias("depth"), F.lit(0).alias("bits"))
    name = ["block", "left_node", "right_node"]
    links, depth = None, width
    while True:
        sizes = nodes.groupBy(name).count().where(F.col("count") > node_size) if depth < 64 else None
        if sizes is None or sizes.isEmpty():
            found = _link(nodes, limit)
            return found if links is None else links.union(found)
        nodes = stage_table(nodes, "trie")
        sizes = stage_table(nodes.groupBy(name).count().where(F.col("count") > node_size).select(name), "trie")
        found = _link(nodes.join(sizes, name, "left_anti"), limit)
        links = found if links is None else links.union(found)
        step = min(SPLIT_BITS, 64 - depth)
        nodes = _children(nodes.join(sizes, name, "left_semi"), depth, step, limit)
        depth += step


def _link(nodes: DataFrame, limit: int) -> DataFrame:
    return nodes.repartition("block", "left_node", "right_node").mapInArrow(_join_nodes(limit), "a long, b long")


def _children(nodes: DataFrame, depth: int, step: int, limit: int) -> DataFrame:
    """Replace each pair of nodes by the pairs of their children ``step`` bits below that stay within the limit."""
    own = F.shiftrightunsigned("key", 64 - depth - step).bitwiseAND((1 << step) - 1)
    masks = F.array(*[F.lit(m) for m in range(1 << step) if m.bit_count() <= limit])
    wide = nodes.withColumn("own", own).withColumn("mask", F.explode(masks)).withColumn("other", F.col("own").bitwiseXOR(F.col("mask")))
    wide = wide.withColumn("bits", F.col("bits") + F.bit_count("mask")).where(F.col("bits") <= limit)
    itself = F.col("left_node") == F.col("right_node")
    side = F.when(itself, (F.col("own") > F.col("other")).cast("int")).otherwise(F.col("side"))
    first = F.when(side == 0, F.col("own")).otherwise(F.col("other"))
    second = F.when(side == 0, F.col("other")).otherwise(F.col("own"))
    down = lambda node, child: F.shiftleft(node, step).bitwiseOR(child)
    return wide.select("fingerprint", "block", "key", down("left_node", first).alias("left_node"),
                       down("right_node", second).alias("right_node"), side.alias("side"),
                       F.lit(depth + step).alias("depth"), "bits")


def _groups(prints: DataFrame, limit: int, first: Column) -> DataFrame:
    """For each fingerprint the smallest ``first`` of all rows of ``prints`` that are connected with it."""
    firsts = prints.groupBy("fingerprint").agg(F.min(first).alias("first"))
    groups = components(near_links(firsts.select("fingerprint"), limit))
    rooted = firsts.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    return rooted.join(rooted.groupBy("root").agg(F.min("first").alias("group")), "root").select("fingerprint", "group")


def near_duplicates(docs: DataFrame, words: int = 3, limit: int = 3) -> DataFrame:
    """Fingerprint and group of every document of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id among all documents that are
    connected by fingerprints within ``limit`` bits. Empty and null texts have
    the fingerprint zero and are grouped like any other. Each repeated row is
    returned. Null ids are skipped when the smallest is sought, so the group is
    null only if it has no other id.
    """
    prints = stage_table(docs.select("doc_id", simhash(words)("text").alias("fingerprint")), "fingerprints")
    return prints.join(_groups(prints, limit, F.col("doc_id")), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("group").alias("component_id"))


def drop_near_copies(docs: DataFrame, words: int = 3, limit: int = 3) -> DataFrame:
    """One row of each group of near duplicates, with all its columns: that with the smallest doc_id.

    Null ids come last. Rows with the same id are told apart by a hash of their
    text; rows that agree in both are taken for one document and stay together.
    """
    order = F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", F.xxhash64("text").alias("text"))
    prints = stage_table(docs.select(order.alias("row"), simhash(words)("text").alias("fingerprint")), "fingerprints")
    stay = _groups(prints, limit, F.col("row")).select(F.col("group").alias("near row")).distinct()
    return docs.withColumn("near row", order).join(stay, "near row", "left_semi").select(*(F.col(f"`{c}`") for c in docs.columns))
