"""Each corpus operator applied to its whole table of a source folder.

Every function takes a ``SparkSession`` and a folder with the Parquet tables
``documents``, ``labels``, ``pages`` and ``embeddings``, as far as it needs them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    disclosure, exact, mixing, neighbours, quality, repeats, secrets, simhash, spelling, token_counts, unigram, urls, whitening,
)


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, and whether they decode to its text."""
    return unigram.encode_documents(_table(spark, source_dir, "documents"))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and places of the secrets in every document.

    Spans are written as kind:start:end. ``base_sha256`` is a digest of those
    with a known pattern, ``spans`` also has the random-looking strings.
    """
    found = secrets.find_secrets(_table(spark, source_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == secrets.KINDS.index(kind))).cast("long")
    names = F.array(*map(F.lit, secrets.KINDS))
    write = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
    known = F.filter("spans", lambda s: s["kind"] != secrets.KINDS.index("random"))
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
                        F.sha2(write(known), 256).alias("base_sha256"), write("spans").alias("spans"))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether to allow or block each page by its URL."""
    return urls.judge_urls(_table(spark, source_dir, "pages"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return quality.classify(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, source_dir, "documents"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document repeat passages found elsewhere, and a digest of the rest."""
    left = repeats.remove_repeats(_table(spark, source_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def vector_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return neighbours.nearest_neighbours(_table(spark, source_dir, "embeddings"))


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.token_counts(_table(spark, source_dir, "documents"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from every document."""
    return mixing.mix(_table(spark, source_dir, "documents"))


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document the copy of it that stays."""
    return exact.exact_groups(_table(spark, source_dir, "documents"))


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The embeddings on their 32 axes of greatest variance, each axis scaled to variance one."""
    return whitening.whiten(whitening.quantised(_table(spark, source_dir, "embeddings")))


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and places of the personal data in every document.

    Spans are written as kind:start:end. ``base_sha256`` is a digest of the
    addresses and numbers, ``spans`` also has the terms that reveal them.
    """
    found = disclosure.find_personal_data(_table(spark, source_dir, "documents"))
    kinds = disclosure.KINDS
    names = F.array(*map(F.lit, kinds))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kinds.index(kind))).cast("long").alias(f"n_{kind}")
    write = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
    known = F.filter("spans", lambda s: s["kind"] < kinds.index("term"))
    return found.select("doc_id", *map(count, ("email", "ip", "card", "phone")),
                        F.sha2(write(known), 256).alias("base_sha256"), write("spans").alias("spans"))


def word_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most used spelling of every word of the documents."""
    return spelling.spelling_variants(spelling.words_of(_table(spark, source_dir, "documents")))
