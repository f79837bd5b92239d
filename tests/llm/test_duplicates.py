"""Exact and near duplicates and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerline.llm import exact, repeats, simhash
from ledgerline.llm.components import components

SCHEMA = "doc_id long, text string, fingerprint string, row string, size int"


@pytest.fixture(scope="module")
def texts():
    """Random texts with copies, near copies, shared passages and odd rows, made up for the tests."""
    rnd = random.Random(5)
    words = [f"w{i}é" for i in range(300)]
    passage = rnd.choices(words, k=50)
    found = []
    for _ in range(60):
        text = rnd.choices(words, k=rnd.choice([1, 3, 40, 120]))
        if rnd.random() < 0.4:
            at = rnd.randrange(len(text))
            text[at:at] = passage[:rnd.choice([34, 35, 36, 50])]
        found.append(" ".join(text))
    near = found[3].split() * 4
    found += [" ".join([*near[:i], "new", *near[i:]]) for i in range(0, 40, 3)]
    found += [found[0], found[0].replace(" ", "\n\t "), found[1].upper(), "", None, " ", " ", "same " * 38, "a b " * 60, "x" * 5000]
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "x", "y", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, texts[6], None, None, None)], SCHEMA).repartition(3)


def test_exact_groups(docs):
    rows = [(r.doc_id, re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "")) for r in docs.collect()]
    groups = {}
    for i, text in rows:
        groups.setdefault(text, []).append(i)
    got = exact.exact_groups(docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in got) == Counter(
        (i, min((x for x in groups[t] if x is not None), default=None), len(groups[t])) for i, t in rows)
    assert sum(r.kept for r in got) == len(groups)
    kept = exact.drop_exact_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in got if r.kept}
    assert {(r.doc_id, r.text_sha256) for r in got} == {(i, hashlib.sha256(t.encode()).hexdigest()) for i, t in rows}


@pytest.mark.parametrize("sent", [0, 1_000_000])
def test_texts_that_share_a_digest_stay_apart(docs, monkeypatch, sent):
    want = Counter(exact.exact_groups(docs).collect()), Counter(exact.drop_exact_copies(docs).collect())
    monkeypatch.setattr(exact, "digest", lambda plain: F.unhex(F.lpad(F.hex(F.length(plain) % 2), 32, "0")))
    monkeypatch.setattr(exact, "SENT_DIGESTS", sent)
    assert (Counter(exact.exact_groups(docs).collect()), Counter(exact.drop_exact_copies(docs).collect())) == want


def test_only_possible_copies_are_moved(spark):
    texts = spark.createDataFrame([(i, f"text {i}") for i in range(50)] + [(99, "text 7")], "doc_id long, text string")
    repeated, single = exact._split(exact._hashed(texts, "doc_id"), exact._hashed(texts).select("digest"))
    assert sorted(r.doc_id for r in repeated.collect()) == [7, 99] and single.count() == 49


def _fingerprint(text: str | None) -> int:
    """The fingerprint as defined: for each bit, whether most hashes of three words in a row have it set."""
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode())
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs):
    rows = [(r.doc_id, _fingerprint(r.text)) for r in docs.collect()]
    group = {}
    for _, print_ in rows:
        if print_ not in group:
            reached, todo = set(), [print_]
            while todo:
                x = todo.pop()
                if x not in reached:
                    reached.add(x)
                    todo += [y for _, y in rows if (x ^ y).bit_count() <= 3]
            first = min(i for i, y in rows if y in reached and i is not None)
            group |= dict.fromkeys(reached, first)
    got = Counter((r.doc_id, r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert got == Counter((i, f"{p:016x}", group[p]) for i, p in rows)
    once = exact.drop_exact_copies(docs)
    kept = simhash.drop_near_copies(once)
    assert kept.columns == docs.columns and kept.count() == len(set(group.values()))


def test_large_trie_nodes_are_split(spark):
    rnd = random.Random(1)
    values = {rnd.getrandbits(20) for _ in range(300)}  # the upper bits are all the same
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    whole = components(simhash.near_links(prints)).collect()
    assert whole and Counter(components(simhash.near_links(prints, node_size=40)).collect()) == Counter(whole)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(50, 90)] + [(3, 3), (None, 1)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {**dict.fromkeys(range(100, 141), 100), **dict.fromkeys([7, *range(50, 90)], 7)}


@pytest.mark.parametrize("window", [35, 4])
def test_repeated_passages(docs, window):
    rows = [(r.doc_id, (r.text or "").encode().split()) for r in docs.collect()]
    seen = Counter(tuple(w[i:i + window]) for _, w in rows for i in range(len(w) - window + 1))
    want = Counter()
    for i, words in rows:
        gone = set()
        for k in range(len(words) - window + 1):
            if seen[tuple(words[k:k + window])] > 1:
                gone |= set(range(k, k + window))
        want[i, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()] += 1
    assert Counter(tuple(r) for r in repeats.remove_repeats(docs, window).collect()) == want


def test_empty_tables(docs):
    none = docs.where(F.lit(False))
    for result in (exact.exact_groups(none), exact.drop_exact_copies(none), simhash.near_duplicates(none), simhash.drop_near_copies(none), repeats.remove_repeats(none)):
        assert result.isEmpty()


def test_windows_that_share_one_hash_stay_apart():
    rows = {"hash": [5, 5, 5, 9], "second": [1, 2, 2, 1], "key": [10, 11, 12, 13], "place": [0, 1, 2, 3]}
    found = pa.Table.from_batches(repeats._find(pa.table(rows).to_batches()))
    assert found["key"].to_pylist() == [11, 12]
