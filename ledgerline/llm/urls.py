"""URL filter: rules for hosts and paths, and a learned verdict for the rest.

A logistic regression on hashed character n-grams of host and path, fitted on
a small labelled table, decides for every URL that no rule covers. All work is
done by Spark's own functions and its machine-learning library.
"""

from __future__ import annotations

import csv
from pathlib import Path

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Verdict and rule, a host suffix with a path prefix.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
NGRAMS = (3, 4, 5)
BUCKETS = 1 << 16

# URLs to learn from when the caller has none. They were written by hand for
# this filter, by the kinds of sites that public block lists name (gambling,
# adult, phishing, trackers, pirated or fake goods, link and money schemes) and
# the usual public, educational and local sites. None was taken from a corpus.
LABELLED = Path(__file__).with_name("labelled_urls.csv")


def parts(url: str | Column) -> Column:
    """Host and path of a URL; both are empty for null and where ``://`` is missing."""
    url = F.coalesce(url, F.lit(""))
    take = lambda group: F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group)
    host = F.translate(take(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.struct(host.alias("host"), take(2).alias("path"))


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """Verdict and text of the longest rule that fits, else null. Of equally long ones the first counts."""
    fits = None
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        name, slash, prefix = rule.partition("/")
        fit = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + prefix)
        value = F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))
        fits = F.when(fit, value) if fits is None else fits.when(fit, value)
    return F.lit(None).cast("struct<verdict:string,rule:string>") if fits is None else fits


def _ngrams(host: str, path: str) -> Column:
    """Character n-grams of the host between marks, and of the path."""
    def of(chars: Column) -> Column:
        # The characters are split once, so a long URL costs no more for each n-gram than a short one.
        size = F.size(chars)

        def grams(n: int) -> Column:
            starts = F.sequence(F.lit(0), F.greatest(size - n, F.lit(0)))
            joined = F.transform(starts, lambda i: F.concat(*[chars[i + k] for k in range(n)]))
            return F.when(size >= n, joined).otherwise(F.array().cast("array<string>"))

        return F.concat(*map(grams, NGRAMS))

    marked = F.when(F.col(host) == "", F.lit("")).otherwise(F.concat(F.lit("^"), F.col(host), F.lit("$")))
    return F.flatten(F.transform(F.array(*[F.split(text, "") for text in (marked, F.col(path))]), of))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in table of labelled URLs: ``url`` and ``label``, 1 for those to block."""
    with LABELLED.open() as file:
        rows = [(row["url"], float(row["verdict"] == "block")) for row in csv.DictReader(file)]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*[
        F.struct(F.lit(url).alias("url"), F.lit(label).alias("label")) for url, label in rows])))


def judge_urls(pages: DataFrame, labelled: DataFrame | None = None, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """Host, path, rule and verdict (``allow`` or ``block``) of every row of ``pages`` (page_id, url).

    A rule fits its host and all subdomains if the path starts with the
    rule's, and the longest wins. Where none fits, ``rule`` is null and the
    classifier decides, with its probability in ``score``. A null or malformed
    URL has empty parts and gets what the classifier says without any n-gram.
    ``labelled`` (url, label: 1 to block) is small, and null URLs in it are skipped.
    """
    split = lambda urls, *columns: urls.select(*columns, F.inline(F.array(parts("url")))).withColumn("grams", _ngrams("host", "path"))
    labelled = labelled_urls(pages.sparkSession) if labelled is None else labelled
    model = Pipeline(stages=[
        HashingTF(inputCol="grams", outputCol="features", numFeatures=BUCKETS, binary=True),
        LogisticRegression(regParam=0.01, maxIter=50),
    ]).fit(split(labelled.where("url is not null and label is not null").coalesce(1), F.col("label").cast("double").alias("label")))
    scored = model.transform(split(pages, "page_id"))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    score = vector_to_array("probability")[1]
    return scored.select("page_id", "host", "path", rule["rule"].alias("rule"), F.coalesce(
        rule["verdict"], F.when(score >= 0.5, "block").otherwise("allow")).alias("verdict"), score.alias("score"))
