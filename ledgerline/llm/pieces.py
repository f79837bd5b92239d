"""Vocabulary of a SentencePiece model, and texts cut where no piece can span."""

from __future__ import annotations

import os
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerline.llm.ragged import distinct, flat

MARK = "▁"  # stands for a space inside pieces


@dataclass(frozen=True)
class Vocabulary:
    """Pieces by id, with their scores; ``byte_ids`` has the id of each byte's piece."""

    pieces: list[str]
    scores: np.ndarray
    normal: np.ndarray
    byte_ids: np.ndarray


def default_model() -> str:
    """The model file used when a job is given none, in the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_vocabulary(path: str) -> Vocabulary:
    """Read the vocabulary of a model file with byte fallback.

    Pieces may hold the space mark only at their start, so that a text can be
    cut before each run of spaces; other vocabularies are refused.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    pieces = [model.id_to_piece(i) for i in range(size)]
    special = np.array([model.is_byte(i) or model.is_control(i) or model.is_unknown(i) for i in range(size)])
    byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
    if not all(model.is_byte(int(i)) for i in byte_ids):
        raise ValueError("the model has no byte fallback")
    if any(re.search(f"[^{MARK}]{MARK}", p) for p, s in zip(pieces, special, strict=True) if not s):
        raise ValueError("a piece continues over a space")
    return Vocabulary(pieces, np.array([model.get_score(i) for i in range(size)]), ~special, byte_ids)


def cut(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts, each with a space put before it, before every run of spaces.

    Returns the number of each part's distinct form, the bounds of each text's
    parts, and the distinct parts as bytes and offsets. An empty text has no parts.
    """
    texts = pc.replace_substring(texts, MARK, " ")
    spaced = pc.binary_join_element_wise(pa.scalar("", texts.type), texts, pa.scalar(" ", texts.type))
    spaced = pc.if_else(pc.equal(pc.binary_length(texts), 0), pa.scalar("", texts.type), spaced)
    data, at = flat(spaced)
    space = data == 32
    first = space.copy()
    first[1:] &= ~space[:-1]
    first[at[:-1][at[:-1] < at[1:]]] = True
    starts = np.flatnonzero(first)
    codes, found, offsets = distinct(data, starts)
    return codes, np.searchsorted(starts, at), found, offsets
