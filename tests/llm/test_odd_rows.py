"""Every operator on rows with nulls, repeats, very long texts and extra columns named like its own."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import exact, mixing, neighbours, quality, repeats, secrets, simhash, token_counts, unigram, urls

CLASHING = ["fingerprint", "size", "hash", "high", "low", "plain", "row", "group", "key", "name", "component_id", "score",
            "quality", "part", "spans", "taken", "kept", "keep_id", "target", "block", "a.b", "node", "root", "first"]


def _extra(df):
    return df.select("*", *[F.lit("x").alias(c) for c in CLASHING])


@pytest.fixture(scope="module")
def odd(spark):
    long = " ".join(f"word{i % 5003}" for i in range(200_000))
    rows = [(1, "web", "some plain words here"), (1, "web", "some plain words here"), (2, None, None), (3, "web", ""),
            (None, "news", "no id"), (None, None, None), (4, "news", long), (5, "news", " \t\n"), (6, "web", "é" * 70_000),
            (7, "web", "\x00 ▁ \U0001f600 <s>")]
    return _extra(spark.createDataFrame(rows, "doc_id long, source string, text string")), len(rows)


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(1, 1), (2, 0), (3, None), (None, 1), (4, 0), (5, 1), (6, 0), (99, 1)]
    return _extra(spark.createDataFrame(rows, "doc_id long, quality int").withColumnRenamed("quality", "q")).drop("quality").withColumnRenamed("q", "quality")


@pytest.mark.parametrize("name,run", [
    ("encode", unigram.encode_documents), ("count", token_counts.token_counts), ("secrets", secrets.find_secrets),
    ("exact", exact.exact_groups), ("near", simhash.near_duplicates), ("repeats", repeats.remove_repeats), ("mix", mixing.mix)])
def test_one_result_for_each_row(odd, name, run):
    docs, n = odd
    got = run(docs).select("doc_id").collect()
    assert len(got) == n and sum(r.doc_id is None for r in got) == 2


def test_quality_scores_each_row(odd, labels):
    docs, n = odd
    got = quality.classify(docs, labels).collect()
    assert len(got) == n and all(0 <= r.score <= 1 for r in got)


def test_filters_keep_all_columns(odd, labels):
    docs, _ = odd
    for kept in (quality.keep_good(docs, labels), exact.drop_exact_copies(docs), simhash.drop_near_copies(docs), mixing.mixed_documents(docs)):
        assert kept.columns == docs.columns
        kept.collect()


def test_pages_and_vectors(spark):
    pages = _extra(spark.createDataFrame([(1, None), (None, "http://A.example.net/en/x"), (2, ""), (2, ""), (3, "http://h/" + "a" * 50_000)], "page_id long, url string"))
    assert urls.judge_urls(pages).count() == 5
    vectors = _extra(spark.createDataFrame([
        (0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, None), (None, [1.0, 1.0]), (4, [0.0, 0.0]),
        (5, [None, 1.0]), (6, [float("nan"), 1.0]), (50, [0.0, 1.0]), (7, [])], "vec_id long, embedding array<float>"))
    got = neighbours.nearest_neighbours(vectors).where("query_id = 0").orderBy("rank").collect()
    assert [r.vec_id for r in got] == [1, 2, 50]
