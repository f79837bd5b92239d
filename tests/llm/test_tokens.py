"""SentencePiece encoding and token counts against the sentencepiece library."""

from __future__ import annotations

import struct

import pyarrow as pa
import pytest
import sentencepiece

from ledgerline.llm import token_counts, unigram
from ledgerline.llm.pieces import default_model, read_vocabulary

TEXTS = ["", None, "one two", " a  b ", "   ", "\n", "tab\tand\nline", "é日本 語", "<s>hi</s>", "a▁b ▁ ▁c", "\x00a",
         "😀😀 x😀", "a" * 1500, "ab" * 700 + " " + " " * 900 + "x", "=====-----====" * 60, "one two", "The hearing was adjourned."]


def _field(number: int, value: bytes | int) -> bytes:
    def number_bytes(n: int) -> bytes:
        return bytes([n]) if n < 128 else bytes([n % 128 + 128]) + number_bytes(n // 128)

    if isinstance(value, int):
        return number_bytes(number * 8) + number_bytes(value)
    return number_bytes(number * 8 + 2) + number_bytes(len(value)) + value


@pytest.fixture(scope="module")
def library_and_ours():
    """The same pieces and log scores as a unigram model of the library."""
    vocabulary = read_vocabulary(default_model())
    scores = unigram.rank_scores(vocabulary)
    model = b""
    for i, piece in enumerate(vocabulary.pieces):
        kind = 1 if vocabulary.normal[i] else 6 if i in set(vocabulary.byte_ids.tolist()) else 2 if i == 0 else 3
        score = struct.pack("<Bf", 2 * 8 + 5, scores[i] if kind == 1 else 0)
        model += _field(1, _field(1, piece.encode()) + score + _field(3, kind))
    model += _field(2, _field(3, 1) + _field(35, 1))
    model += _field(3, _field(1, b"identity") + _field(3, 1) + _field(4, 0) + _field(5, 1))
    return sentencepiece.SentencePieceProcessor(model_proto=model), unigram.Unigram(vocabulary, scores)


def test_encoding_has_the_best_score(library_and_ours):
    library, ours = library_and_ours
    unknown = set(ours.byte_ids.tolist())
    total = lambda ids: sum(ours.unknown if i in unknown else ours.scores[i] for i in ids)
    for text, ids in zip(TEXTS, ours.encode(pa.array(TEXTS)).to_pylist(), strict=True):
        want = library.encode(text or "")
        assert ids == want or total(ids) == pytest.approx(total(want), rel=1e-5), text  # ties may fall either way


def test_decoding_gives_texts_back(library_and_ours):
    ours = library_and_ours[1]
    got = ours.decode(ours.encode(pa.array(TEXTS))).to_pylist()
    assert got == [(t or "").replace("▁", " ") for t in TEXTS]
    assert ours.decode(pa.array([None, [int(ours.byte_ids[0xFF])]], pa.list_(pa.int32()))).to_pylist() == [None, "�"]


def _docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens string")


def test_counts_equal_the_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=default_model())
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.token_counts(_docs(spark), limit=500).collect()}
    for i, text in enumerate(TEXTS):
        n = len(library.encode(text or ""))
        assert got[i] == (len((text or "").encode()), n, n > 500), text


def test_encoded_documents(spark):
    rows = unigram.encode_documents(_docs(spark)).collect()
    assert len(rows) == len(TEXTS)
    assert all(r.restored == ("▁" not in (TEXTS[r.doc_id] or "")) and r.n_pieces == len(r.piece_ids) for r in rows)
    encode, decode = unigram.codec(spark, default_model())
    both = _docs(spark).select("text", decode(encode("text")).alias("again")).where("text not like '%▁%'")
    assert both.where("again != text").isEmpty()


def test_empty_tables(spark):
    none = _docs(spark).limit(0)
    assert token_counts.token_counts(none).isEmpty()
    assert unigram.encode_documents(none).isEmpty()
