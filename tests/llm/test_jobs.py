"""The columns that the corpus jobs derive, and the pipeline as a chain, on small tables made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

import corpus_pipeline
from ledgerline.llm import jobs
from ledgerline.session import stage_table


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Clean and spoilt documents, each with copies; the credentials in them are invented."""
    rnd, path = random.Random(8), str(tmp_path_factory.mktemp("corpus"))
    good = [f"{a}{b}" for a in ("gar", "riv", "mount", "light", "wood") for b in ("den", "er", "ain", "house", "land", "ing")]
    rows = []
    for i in range(240):
        bad = i % 4 == 3
        words = rnd.choices(["$$$", "click", "!!!", "win", "zzz"] if bad else good, k=60)
        rows.append((i, " ".join(words), ("a", "b", None)[i % 3], "en"))
    shared = " ".join(rnd.choices(good, k=40))
    rows += [(240, rows[0][1].replace(" ", "\n"), "a", "en"), (241, rows[0][1] + " end", "b", "en"), (242, None, "b", None), (243, "", "a", "en"),
             (244, f"é {shared} one", "a", "en"), (245, f"two {shared}", "b", "en"),
             (246, "𝔸 password = hunter2hunter2, AKIA" + "Q7" * 8 + " " + "0a1b" * 8, "a", "en")]
    spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i % 4 != 3)) for i in range(240)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path, {r[0]: r[1] or "" for r in rows}


def test_secrets_as_text(spark, folder):
    path, texts = folder
    found = {r.doc_id: r for r in jobs.document_secrets(spark, path).collect()}
    assert found.keys() == texts.keys()
    text, row = texts[246], found[246]
    places = {"assign": re.search(r"hunter2\w+", text), "access": re.search("AKIA[A-Z0-9]+", text), "hex": re.search("(0a1b)+", text)}
    spans = {kind: (m.start(), m.end()) for kind, m in places.items()}
    assert (row.n_assign, row.n_access, row.n_hex) == (1, 1, 1)
    known = [s for s in row.spans.split(",") if not s.startswith("random")]
    assert hashlib.sha256(",".join(known).encode()).hexdigest() == row.base_sha256
    assert [s.split(":")[0] for s in known] == ["assign", "access", "hex"]
    assert all(s.split(":")[2] == str(spans[s.split(":")[0]][1]) for s in known)
    assert found[242].base_sha256 == found[243].base_sha256 == hashlib.sha256(b"").hexdigest() and found[242].spans == ""


def test_repeated_passages_as_digests(spark, folder):
    path, texts = folder
    found = {r.doc_id: r for r in jobs.repeated_passages(spark, path).collect()}
    kept = {0: "", 242: "", 244: "é one", 245: "two", 246: " ".join(texts[246].split())}
    for doc_id, text in kept.items():
        assert found[doc_id].kept_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert (found[244].n_words, found[244].n_removed) == (42, 40)


def test_pipeline_stages_follow_each_other(spark, folder):
    path, texts = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    columns, left = docs.columns, [docs]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left.append(stage_table(stage(spark, left[-1], path), "corpus"))
        assert left[-1].columns == columns
    ids = [{r.doc_id for r in d.select("doc_id").collect()} for d in left]
    clean = {i for i in range(240) if i % 4 != 3}
    assert clean <= ids[1] and not ids[1] & (set(range(240)) - clean)
    assert {0, 240} & ids[2] == {0} and clean <= ids[2]
    assert {0, 241} & ids[3] == {0}
    encoded = corpus_pipeline.run(spark, path)
    assert {r.doc_id for r in encoded.select("doc_id").collect()} == ids[4] <= ids[3]
