"""Spelling variants against comparing all words."""

from __future__ import annotations

import random

import pytest

from ledgerline.llm import spelling


def _near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _expected(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if v != w and abs(len(v) - len(w)) < 2 and _near(v, w)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None
    rows = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return rows


@pytest.fixture(scope="module")
def counts():
    rng = random.Random(5)
    words = {"".join(rng.choices("abéÿ", k=rng.randint(5, 8))): rng.randint(3, 40) for _ in range(900)}
    # A chain of forms, each twice as frequent as the last, and one very long word with a variant.
    return words | {"zzzzz": 3, "zzzzy": 6, "zzzyy": 12, "zzyyy": 24, "x" * 3000: 9, "x" * 3001: 3}


@pytest.mark.parametrize("piece", [50, 20_000])
def test_variants_match_comparing_all_words(spark, monkeypatch, counts, piece):
    monkeypatch.setattr(spelling, "PIECE", piece)  # a small piece makes the coarse trees deal words out
    monkeypatch.setattr(spelling, "LEAF", 4)
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,), ("rare",), ("seldom",)]
    got = spelling.spelling_variants(spark.createDataFrame(rows, "word string")).collect()
    assert len(got) == len(counts) and set(map(tuple, got)) == _expected(counts)


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Élan ÉLAN, it's x2y"), (2, None), (None, "")], "doc_id long, text string")
    assert sorted(r.word for r in spelling.words_of(docs).collect()) == sorted(["Élan", "Élan", "it", "s", "x", "y"])
    assert spelling.spelling_variants(spelling.words_of(docs)).count() == 0
