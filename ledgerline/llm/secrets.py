"""Secrets in texts: known patterns, and strings that look random.

Three kinds of secrets have a pattern: assigned passwords and tokens, access
keys, and long hexadecimal strings. A fourth kind, ``random``, is any other long
string that passes a battery of randomness tests for the encoding its
characters suggest: an even use of the alphabet (chi-squared), runs of
characters of one kind, and how each character follows from the one before it.
What order letters have in ordinary words is counted in the texts themselves.
Each test tells how unlikely the string is as ordinary text, that is words,
names and paths, and the three are combined into one p-value. How random
ordinary text can look by chance depends on the string's length, so the
false-discovery rate is controlled separately for each range of lengths, over
the whole corpus.

All work is done by Spark's own functions.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import stage_table

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Of these two only matches of the least length or more count; greedy runs make the shorter ones end earlier.
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}={0,2}"
KINDS = ("assign", "access", "hex", "random")

# Encodings by their alphabets, the narrowest that holds a string's characters applies.
DIGITS, LOWER, UPPER = string.digits, string.ascii_lowercase, string.ascii_uppercase
ALPHABETS = {
    "decimal": DIGITS, "hex": DIGITS + "abcdef", "HEX": DIGITS + "ABCDEF", "lower": LOWER, "upper": UPPER,
    "base32": UPPER + "234567", "base36": DIGITS + LOWER, "BASE36": DIGITS + UPPER,
    "letters": UPPER + LOWER, "base62": UPPER + LOWER + DIGITS, "base64": UPPER + LOWER + DIGITS + "+/", "base64url": UPPER + LOWER + DIGITS + "-_",
}
TEXT_MATCH = 0.05  # chance that two letters of ordinary text are the same, at the least
UNEVEN = 1.6  # ordinary strings of a small alphabet repeat characters so many times as often as random ones
CHANGES = 0.35  # chance that a character of ordinary text is of another kind than the one before it, at the most
WORD = "[A-Za-z]{2,19}"  # ordinary words: runs of letters too short to be a candidate
UNSEEN = 26.0  # pairs that every letter counts as seen with, spread evenly, before any text is read
LENGTHS = (20, 28, 40, 64, 128)  # lower ends of the ranges of lengths
STRUCTURE_LIMIT = 3.3  # standard deviations beyond which runs or correlation show structure
LEAST_VALUE = 8  # characters of an assigned secret
MOST_TENTHS = 400  # p-values are kept as tenths of -log10, up to here


def _matches(pattern: str, group: int = 0) -> Column:
    """Start, end and group of every match in ``text``, in code points."""
    text = F.col("text")
    kind = "array<struct<start:int,end:int,part:string>>"
    steps = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part"))

    def add(done: Column, step: Column) -> Column:
        start = done["at"] + F.char_length(step["gap"])
        end = start + F.char_length(step["match"])
        return F.struct(end.alias("at"), F.concat(done["out"], F.array(F.struct(
            start.alias("start"), end.alias("end"), step["part"].alias("part")))).alias("out"))

    found = F.aggregate(F.filter(steps, lambda step: step["match"].isNotNull()),
                        F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("out")), add, lambda done: done["out"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(kind))


def _spans(kind: str, matches: Column) -> Column:
    return F.transform(matches, lambda m: F.struct(m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["end"].alias("end")))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once and use it several times in an expression."""
    return F.transform(F.array(value), use)[0]


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def _encoding(chars: str) -> Column:
    """An alphabet, and what its strings' characters tell by their kind (others, lower case, upper case, digits).

    ``stay`` and ``change`` are log10 of how many times as likely a random
    string keeps or leaves a kind as ordinary text does. ``whole`` tells
    whether all 26 letters of a kind are in use.
    """
    sizes = [sum(c in kind for c in chars) for kind in (LOWER, UPPER, DIGITS)]
    sizes = [len(chars) - sum(sizes), *sizes]
    mixed = [0 < size < len(chars) for size in sizes]
    stay = [math.log10(size / len(chars) / (1 - CHANGES)) if m else 0.0 for size, m in zip(sizes, mixed, strict=True)]
    change = [math.log10((1 - size / len(chars)) / CHANGES) if m else 0.0 for size, m in zip(sizes, mixed, strict=True)]
    return F.struct(F.lit(chars).alias("chars"), F.lit(stay).alias("stay"), F.lit(change).alias("change"),
                    F.lit([size == 26 for size in sizes]).alias("whole"))


def letter_order(texts: DataFrame) -> list[float]:
    """For each letter (in rows of 26) and the next: log10 of how many times as likely it is in a random string as in words.

    All words of ``texts`` count, each distinct one once for all its occurrences.
    """
    words = texts.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0))).alias("word")).groupBy("word").count()
    places = F.transform(F.split("word", ""), lambda c: F.ascii(c) - ord("a"))
    pairs = _let(places, lambda p: F.zip_with(F.slice(p, 1, F.size(p) - 1), F.slice(p, 2, F.size(p) - 1), lambda a, b: a * 26 + b))
    counts = {r["pair"]: r["n"] for r in words.select(F.explode(pairs).alias("pair"), "count").groupBy("pair").agg(F.sum("count").alias("n")).collect()}
    table = []
    for first in range(26):
        seen = [counts.get(first * 26 + second, 0) + UNSEEN / 26 for second in range(26)]
        table += [math.log10(sum(seen) / 26 / n) for n in seen]
    return table


def _unlike_text(token: Column, encoding: Column, order: list[float]) -> Column:
    """log10 of how many times as likely the runs and the order of letters are in a random string as in ordinary text.

    Both are steps of one chain of characters, so their chances multiply, and
    ordinary text reaches a ratio of r with a chance of 1/r at the most.
    """
    places = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(LOWER + UPPER + DIGITS), c))
    follows = F.lit(order)

    def step(a: Column, b: Column) -> Column:
        kind = lambda place: F.floor((place + 25) / 26).cast("int")
        letters = F.when(encoding["whole"][kind(a)], follows[(a - 1) % 26 * 26 + (b - 1) % 26]).otherwise(0.0)
        return F.when(kind(a) == kind(b), encoding["stay"][kind(a)] + letters).otherwise(encoding["change"][kind(a)])

    return _let(places, lambda p: _total(F.zip_with(F.slice(p, 1, F.size(p) - 1), F.slice(p, 2, F.size(p) - 1), step)))


def _tested(token: Column, order: list[float]) -> Column:
    """The battery's verdict on a string: its range of lengths, and tenths of -log10 of its p-value.

    The p-value is the chance that ordinary text looks as random in all three
    tests together. It is one (zero tenths) for a string whose order no random
    string has, such as the alphabet itself.
    """
    encoding = F.coalesce(*[F.when(F.translate(token, chars, "") == "", _encoding(chars)) for chars in ALPHABETS.values()],
                          _encoding(ALPHABETS["base64"] + "-_="))

    def counted(s: Column) -> Column:
        times = F.transform(F.split(s["alphabet"], ""), lambda c: F.char_length(s["token"]) - F.char_length(F.replace(s["token"], c)))
        codes = F.transform(F.split(s["token"], ""), lambda c: F.instr(s["alphabet"], c).cast("double"))
        return F.struct(F.char_length(s["token"]).cast("double").alias("n"), F.char_length(s["alphabet"]).cast("double").alias("k"),
                        _total(F.transform(times, lambda c: (c * c).cast("double"))).alias("squares"), codes.alias("codes"), s["unlike"].alias("unlike"))

    def centred(s: Column) -> Column:
        return _let(_total(s["codes"]) / s["n"], lambda mean: F.struct(
            s["n"].alias("n"), s["k"].alias("k"), s["squares"].alias("squares"), s["unlike"].alias("unlike"),
            F.transform(s["codes"], lambda x: x - mean).alias("codes")))

    def summed(s: Column) -> Column:
        ahead = F.slice(s["codes"], F.lit(2), s["n"].cast("int"))
        return F.struct(
            s["n"].alias("n"), s["k"].alias("k"), s["squares"].alias("squares"), s["unlike"].alias("unlike"),
            _total(F.transform(s["codes"], lambda x: x * x)).alias("variance"),
            _total(F.transform(s["codes"], lambda x: (x > 0).cast("double"))).alias("above"),
            _total(F.zip_with(s["codes"], ahead, lambda a, b: F.coalesce(a * b, F.lit(0.0)))).alias("serial"),
            _total(F.zip_with(s["codes"], ahead, lambda a, b: F.coalesce(((a > 0) != (b > 0)).cast("double"), F.lit(0.0)))).alias("turns"))

    def scored(s: Column) -> Column:
        n, k, above = s["n"], s["k"], s["above"]
        # The chi-squared statistic, and from it the share of equal pairs of
        # characters, whose mean and deviation in ordinary text are known.
        chi = k / n * s["squares"] - n
        pairs = n * (n - 1) / 2
        equal = ((chi + n) * n / k - n) / 2 / pairs
        usual = F.greatest(F.lit(UNEVEN) / k, F.lit(TEXT_MATCH))
        mean_runs = 1 + 2 * above * (n - above) / n
        spread = F.greatest((mean_runs - 1) * (mean_runs - 2) / (n - 1), F.lit(1e-9))
        return F.struct(
            n.alias("n"), s["unlike"].alias("unlike"), ((usual - equal) / F.sqrt(usual * (1 - usual) / pairs)).alias("even"),
            ((1 + s["turns"] - mean_runs) / F.sqrt(spread)).alias("runs"),
            (s["serial"] / F.greatest(s["variance"], F.lit(1e-9)) * F.sqrt(n)).alias("serial"))

    def judged(s: Column) -> Column:
        x = s["even"]
        # The normal distribution's upper tail, by a closed form good to a few
        # percent. More repeats than usual count against the string.
        tail = F.when(x > 0, F.log10((x + F.sqrt(x * x + 8 / math.pi)) * math.sqrt(math.pi / 2))).otherwise(0.0) + x * F.abs(x) / 2 * math.log10(math.e)
        both = tail + s["unlike"]
        # A product of two p-values is small more often than each of them (Fisher's method).
        joint = F.when(both > 0, both - F.log10(1 + both * math.log(10))).otherwise(0.0)
        structured = (F.abs(s["runs"]) > STRUCTURE_LIMIT) | (F.abs(s["serial"]) > STRUCTURE_LIMIT)
        band = sum(((s["n"] >= low).cast("int") for low in LENGTHS[1:]), F.lit(0))
        return F.struct(band.alias("band"), F.when(structured, 0).otherwise(
            F.least(F.floor(10 * joint), F.lit(MOST_TENTHS))).cast("int").alias("tenths"))

    start = _let(encoding, lambda e: F.struct(token.alias("token"), e["chars"].alias("alphabet"), _unlike_text(token, e, order).alias("unlike")))
    return _let(_let(_let(_let(_let(start, counted), centred), summed), scored), judged)


def _limits(tested: DataFrame, rate: float) -> list[int]:
    """For each range of lengths the least tenths that keep false discoveries below ``rate`` (Benjamini-Hochberg)."""
    counts = {(r["band"], r["tenths"]): r["count"] for r in tested.groupBy("band", "tenths").count().collect()}
    limits = []
    for band in range(len(LENGTHS)):
        total = sum(c for (b, _), c in counts.items() if b == band)
        through, limit = 0, MOST_TENTHS + 1
        for tenths in range(MOST_TENTHS, 0, -1):
            through += counts.get((band, tenths), 0)
            if through and total * 10 ** (-tenths / 10) <= rate * through:
                limit = tenths
        limits.append(limit)
    return limits


def find_secrets(docs: DataFrame, rate: float = 0.01) -> DataFrame:
    """Secrets of every document of ``docs`` (doc_id, text), as an array of (start, kind, end).

    Positions are code points, ends exclusive; kinds are numbered as in
    ``KINDS``. Spans are in order of start, then kind. A random string is listed
    only where no other kind overlaps it. Null texts have no secrets; each
    repeated row gets its own result. ``rate`` is the share of false ones
    accepted among the random strings of each range of lengths.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    assigned = F.filter(_matches(ASSIGN, 2), lambda m: F.char_length(m["part"]) >= LEAST_VALUE)
    base = F.array_sort(F.concat(_spans("assign", assigned), _spans("access", _matches(ACCESS)), _spans("hex", _matches(HEX))))
    order = letter_order(texts)
    candidates = F.transform(_matches(CANDIDATE), lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"), _tested(m["part"], order).alias("test")))
    found = stage_table(texts.select("doc_id", base.alias("base"), candidates.alias("candidates")), "secrets")
    # Strings of a known kind are no discoveries of the tests, so they do not count for the rate either.
    found = found.select("doc_id", "base", F.filter("candidates", lambda c: ~F.exists(
        "base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"]))).alias("candidates"))
    limits = F.array(*[F.lit(x) for x in _limits(found.select(F.inline("candidates.test")), rate)])
    random = F.filter("candidates", lambda c: c["test"]["tenths"] >= limits[c["test"]["band"]])
    return found.select("doc_id", F.array_sort(F.concat("base", _spans("random", random))).alias("spans"))
