"""Personal data: addresses and numbers by pattern, and the terms that give them away.

Replacing an e-mail address by a blank does not hide whose it is when the words
around it occur nowhere else. How much a term reveals is measured over the whole
corpus: the share of its documents in which it stands next to the protected
value. The doubt that the term leaves is the negative logarithm of that share,
in bits. Terms that leave hardly any doubt are removed, those that leave little
are replaced by their kind.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import stage_table

# The first four are protected values; the others are terms that reveal one.
KINDS = ("email", "ip", "card", "phone", "term", "hint")
# Possessive runs take each address part once, so long runs that lead to nothing cost no more than others.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?+")
IP = re.compile(r"[0-9]++(?:\.[0-9]+\.[0-9]+\.[0-9]+)?+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TERM = r"[\p{L}\p{N}]{3,}"
TERMS = regex.compile(TERM)
REACH = 80  # code points before and after a protected value in which terms count as next to it
CONTEXTS = 3  # different surroundings that a term must share with a value; one passage and its copies prove nothing
REMOVED, GENERAL = 1.0, 2.0  # bits of doubt up to which a term is removed, or replaced by its kind

FOUND = "key long, doc_id long, spans array<struct<kind:int,start:int,end:int>>, near array<struct<value:string,term:string,start:int,end:int,around:string>>"


def _luhn(digits: str) -> bool:
    doubled = [int(d) for d in digits[::-1]]
    doubled[1::2] = [d * 2 - 9 * (d > 4) for d in doubled[1::2]]
    return sum(doubled) % 10 == 0


def protected(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end of all e-mail and IP addresses, card and phone numbers."""
    found = []
    if "@" in text:
        found += [(0, *m.span()) for m in EMAIL.finditer(text) if "@" in m[0]]
    if "." in text:
        found += [(1, *m.span()) for m in IP.finditer(text) if "." in m[0] and all(
            len(part.lstrip("0")) < 4 and int(part[-3:]) < 256 for part in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() > 15:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _luhn(digits):
                found.append((2, *m.span()))
    if "+" in text:
        found += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def _next_to(text: str, spans: list[tuple[int, int, int]]) -> Iterator[tuple[str, str, int, int, str]]:
    """The terms next to each protected value, with the words before and after each of them."""
    parts, at = [], 0
    for _, start, end in sorted(spans, key=lambda s: s[1:]):
        parts += [text[at:start], "\0" * (end - max(start, at))]
        at = max(at, end)
    rest = "".join([*parts, text[at:]])
    for kind, start, end in spans:
        value = f"{KINDS[kind]}:{text[start:end].lower()}"
        for low, high in ((max(start - REACH, 0), start), (end, min(end + REACH, len(text)))):
            # A term that the edge cuts in two is left out.
            terms = [m for m in TERMS.finditer(rest, low, high) if not (
                m.start() == low > 0 and rest[low - 1].isalnum() or m.end() == high < len(rest) and rest[high].isalnum())]
            words = ["", *[m[0] for m in terms], ""]
            for i, m in enumerate(terms):
                yield value, m[0], m.start(), m.end(), f"{words[i]} {words[i + 2]}"


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
    near = pa.struct([("value", pa.string()), ("term", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("around", pa.string())])
    for batch in batches:
        spans, terms = [], []
        for text in batch["text"]:
            text = text.as_py()
            found = protected(text)
            spans.append([dict(zip(("kind", "start", "end"), s, strict=True)) for s in found])
            terms.append([dict(zip(("value", "term", "start", "end", "around"), t, strict=True)) for t in _next_to(text, found)] if found else [])
        yield pa.RecordBatch.from_arrays([batch["key"], batch["doc_id"], pa.array(spans, pa.list_(span)), pa.array(terms, pa.list_(near))], ["key", "doc_id", "spans", "near"])


def revealing_terms(near: DataFrame, docs: DataFrame) -> DataFrame:
    """``value``, ``term`` and ``doubt`` in bits of all terms that give a protected value away.

    ``near`` has one row for each document ``key``, value and term next to it. A
    value that stands in very many documents is next to many terms by chance, so
    a term also has to tell at least half of what there is to know about it.
    """
    texts = F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0))
    pairs = near.groupBy("value", "term", "around").agg(F.count(F.lit(1)).alias("both")).groupBy("value", "term").agg(
        F.count(F.lit(1)).alias("contexts"), F.sum("both").alias("both")).where(F.col("contexts") >= CONTEXTS)
    pairs = stage_table(pairs, "terms")
    values = near.select("key", "value").distinct().groupBy("value").agg(F.count(F.lit(1)).alias("with_value"))
    terms = docs.select(F.explode(F.array_distinct(texts)).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("with_term"))
    doubt = F.greatest(F.log2(F.col("with_term") / F.col("both")), F.lit(0.0))
    information = F.log2(F.lit(docs.count()) / F.col("with_value"))
    return pairs.join(terms, "term").join(values, "value").withColumn("doubt", doubt).where(
        (F.col("doubt") <= GENERAL) & (F.col("doubt") <= information / 2)).select("value", "term", "doubt")


def _personal(docs: DataFrame) -> DataFrame:
    """``key``, ``doc_id`` and ``spans`` of each row of ``docs`` (key, doc_id, text)."""
    docs = docs.select("key", "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = stage_table(docs.mapInArrow(_scanned, FOUND), "personal")
    near = found.select("key", F.inline("near")).withColumn("term", F.lower("term"))
    once = near.groupBy("key", "value", "term").agg(F.min(F.struct("start", "around")).alias("first"))
    terms = revealing_terms(stage_table(once.select("key", "value", "term", "first.around"), "near"), docs)
    hidden = near.join(terms, ["value", "term"]).groupBy("key", "start", "end").agg(F.min("doubt").alias("doubt"))
    kind = F.when(F.col("doubt") <= REMOVED, KINDS.index("term")).otherwise(KINDS.index("hint")).alias("kind")
    hidden = hidden.groupBy("key").agg(F.collect_list(F.struct(kind, "start", "end")).alias("terms"))
    none = F.array().cast("array<struct<kind:int,start:int,end:int>>")
    spans = F.array_sort(F.concat("spans", F.coalesce("terms", none)))
    return found.select("key", "doc_id", "spans").join(hidden, "key", "left").select("key", "doc_id", spans.alias("spans"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every document of ``docs`` (doc_id, text), as an array of (kind, start, end) in this order.

    Positions are code points, ends exclusive; kinds are numbered as in
    ``KINDS``. A term is judged only where it stands next to a value that it
    reveals. Null texts count as empty; each repeated row gets its own result.
    """
    return _personal(docs.select(F.monotonically_increasing_id().alias("key"), "doc_id", "text")).drop("key")


def without_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns, and personal data taken out of ``text``.

    Protected values and terms that hint at them become their kind in brackets,
    such as ``[email]`` or ``[number]``. Terms that reveal a value are removed.
    Null texts stay null.
    """
    stored = stage_table(docs.select(F.monotonically_increasing_id().alias("key"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")), "documents")
    spans = _personal(stored.select("key", "row.doc_id", "row.text")).select(
        "key", F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"]))).alias("spans"))
    text = F.col("row.text")
    names = F.array(*[F.lit(f"[{kind}]") for kind in KINDS])

    def add(done: Column, span: Column) -> Column:
        start, end, kind = span["start"], span["end"], span["kind"]
        general = F.when(F.substring(text, start + 1, end - start).rlike("[0-9]"), "[number]").otherwise("[word]")
        shown = F.when(kind == KINDS.index("term"), "").when(kind == KINDS.index("hint"), general).otherwise(names[kind])
        more = F.concat(done["text"], F.substring(text, done["at"] + 1, start - done["at"]), shown)
        return F.when(start < done["at"], F.struct(F.greatest(end, done["at"]).alias("at"), done["text"].alias("text"))).otherwise(
            F.struct(end.alias("at"), more.alias("text")))

    clean = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), add,
                        lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.char_length(text))))
    rows = stored.join(spans, "key").select("row", F.when(F.size("spans") > 0, clean).otherwise(text).alias("clean"))
    return rows.select(*[F.col("clean").alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])
