"""Load a byte-level BPE tokenizer from a file in the ``tokenizers`` library's format."""

from __future__ import annotations

import codecs
import json
import os
import re
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
# Added tokens must look like ``<|endoftext|>`` or ``[PAD]``, so that they cannot match or overlap an ordinary word.
_ADDED_TOKEN_PATTERN = re.compile(r"[<\[][^\s.,]*")

# Byte-level vocabularies map visible Latin-1 bytes to themselves, and all other bytes to code points from U+0100 up.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte).isspace() or not chr(byte).isprintable()
]
_BYTE_ALPHABET = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)


def to_byte_alphabet(text: str) -> str:
    return codecs.charmap_decode(text.encode(), "strict", _BYTE_ALPHABET)[0]


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast[str]:
    """Broadcast the tokenizer's JSON definition, so that executors don't need access to its file.

    ``path`` defaults to ``byte_bpe_50k.json`` in the directory set by the ``TOKENIZER_DIR`` environment variable. The
    operators rely on how plain byte-level BPE splits text, so any other kind of tokenizer raises ``ValueError``.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    definition = file.read_text(encoding="utf-8")
    if not _is_plain_byte_level(json.loads(definition)):
        raise ValueError(f"{file.name} is not a plain byte-level BPE tokenizer")
    return spark.sparkContext.broadcast(definition)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added_tokens = config.get("added_tokens", [])
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(map(model.get, _MODEL_OPTIONS))
        and not any(
            token.get(option)
            for token in added_tokens
            for option in _ADDED_TOKEN_OPTIONS
        )
        and all(
            _ADDED_TOKEN_PATTERN.fullmatch(token["content"]) for token in added_tokens
        )
    )
