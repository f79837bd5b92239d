"""From raw documents to training tokens, in five stages.

Low-quality documents go, then exact copies, then near copies. The sources of
what is left are mixed to their target weights, and the mix is encoded. Each
stage takes (spark, docs, source_dir) and works on all documents that the stage
before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm import exact, mixing, quality, simhash, unigram
from ledgerline.session import stage_table


def good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))


def without_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact.drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_copies(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The token ids of every document."""
    return unigram.encode_documents(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", without_exact_copies),
    ("SimHash near-dedup", without_near_copies),
    ("mixing sources to target weights", mixed_sources),
    ("SentencePiece encoding and decoding", encoded),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of ``source_dir``, each stored before the next reads it."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stage_table(stage(spark, docs, source_dir), "corpus")
    return STAGES[-1][1](spark, docs, source_dir)
