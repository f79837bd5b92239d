"""Personal data by pattern, and terms that reveal it. All addresses and numbers are made up for the tests."""

from __future__ import annotations

import re

import pytest

from ledgerline.llm import disclosure

TEXTS = [
    "", None, "write to a.b+c@mail.example.com, or a@b, or x@y.z@q.r.s now", "@example.com a@.com a@b..c é@ü.de",
    "10.0.0.1 and 1.2.3.4.5.6.7.8 but 300.1.1.1 and 001.002.003.0255 and 1.2.3",
    "4539 1488 0343 6467 and 4539-1488-0343-6468 and 4539148803436467000012 and 4539148803436467",
    "+49 (30) 123.456-78 +1 +12 34 5 +1234567890123456 (+44 20 7946 0958)", "a" * 30_000 + "@" + "b" * 30_000, "1" * 50_000, "+1" + "(" * 50_000,
]


def _luhn(number: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(number)):
        value = int(digit) * (1 + place % 2)
        total += value // 10 + value % 10
    return total % 10 == 0


def _by_pattern(text: str) -> list[tuple]:
    """The patterns as they stand, without the care taken for long runs."""
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) <= 255]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        found += [("card", *m.span())] if 16 <= len(digits) <= 19 and _luhn(digits) else []
    found += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return found


def test_patterns(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    got = {r.doc_id: [(disclosure.KINDS[s.kind], s.start, s.end) for s in r.spans] for r in disclosure.find_personal_data(docs).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        if text is None or len(text) < 10_000:
            assert got[i] == _by_pattern(text or ""), text
        else:
            assert got[i] == []


@pytest.fixture(scope="module")
def letters(spark):
    """Made-up letters: Quillfeather always signs beside one address, and ordinary words are everywhere."""
    signed = [f"the {w} letter {v} Quillfeather at q@mail.example.com about other things" for w, v in (
        ("first", "from"), ("second", "signed"), ("third", "about"), ("fourth", "for"))]
    others = [f"the {w} letter about other things and nothing else" for w in ("first", "second", "third", "fourth") for _ in range(20)]
    copies = ["see Brandywine at b@mail.example.com"] * 5
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate([*signed, *others, *copies, None])], "doc_id long, text string, `a.b` string")


def test_revealing_terms(letters):
    texts = {r.doc_id: r.text for r in letters.collect()}
    found = disclosure.find_personal_data(letters).collect()
    terms = {texts[r.doc_id][s.start:s.end] for r in found for s in r.spans if s.kind >= 4}
    # The copies have one surrounding between them, which proves nothing about the name in them.
    assert terms == {"Quillfeather"} and len(found) == letters.count()


def test_texts_without_personal_data(letters):
    clean = disclosure.without_personal_data(letters)
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert clean.columns == letters.columns
    assert texts[0] == "the first letter from  at [email] about other things"
    assert texts[10] == "the first letter about other things and nothing else"
    assert texts[84] == "see Brandywine at [email]" and texts[89] is None


def test_empty_table(spark):
    assert disclosure.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
