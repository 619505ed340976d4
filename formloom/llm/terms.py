"""Normalize texts and split them into terms for matching, ignoring ASCII case, punctuation and whitespace."""

from __future__ import annotations

import re

import pyarrow as pa

from formloom.llm.batches import TokenizedBatch

# A term is a run of ASCII letters, ASCII digits and non-ASCII characters.
TERM_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

_NORMALIZE_TABLE = bytes(
    byte if TERM_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
_TERM_MASK_TABLE = bytes(
    byte if byte == ord(" ") else ord("x") for byte in _NORMALIZE_TABLE
)


def normalize_texts(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8, with ASCII letters lowercased and each non-term character replaced by a space."""
    return [
        text.translate(_NORMALIZE_TABLE) for text in texts.cast(pa.binary()).to_pylist()
    ]


def extract_terms(texts: pa.Array) -> TokenizedBatch:
    return TokenizedBatch.of(
        pa.array(normalize_texts(texts), pa.binary()).cast(pa.string())
    )


def count_terms(texts: pa.Array) -> pa.Array:
    """Count the terms in each text, including duplicates, without materializing them."""
    masks = (
        b" " + text.translate(_TERM_MASK_TABLE)
        for text in texts.cast(pa.binary()).to_pylist()
    )
    return pa.array([mask.count(b" x") for mask in masks], pa.int64())
