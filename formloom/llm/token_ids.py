"""Encode batches of texts to token ids that exactly match the output of a byte-level BPE tokenizer.

No token spans the boundary from a non-whitespace character to whitespace, and only added tokens such as
``<|endoftext|>`` span the boundary from a letter to punctuation. Splitting at those boundaries yields words that can
be tokenized independently, and most of them repeat, so they can be deduplicated and cached.
"""

from __future__ import annotations

import re
import struct
from string import punctuation, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from formloom.llm.batches import lengths_to_offsets
from formloom.llm.vocabulary import to_byte_alphabet
from formloom.llm.worker_memory import get_or_create_cached

# Unicode whitespace and Latin letters.
_SPACE = re.compile(
    r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
)
_LETTER = re.compile("[A-Za-zÀ-ÖØ-öø-ɏ]")
_PLAIN_WORD = f"^ ?{_LETTER.pattern}+$"
_MAX_CACHED_WORDS = 170_000
_MAX_CACHED_BYTES = 48


def _build_utf8_suffix_table(characters: re.Pattern) -> np.ndarray:
    """Build a lookup table of the byte pairs that can end the UTF-8 encoding of one of the ``characters``."""
    table = np.zeros((256, 256), bool)
    for *leading_bytes, last_byte in map(
        str.encode, characters.findall("".join(map(chr, range(0x3001))))
    ):
        table[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = True
    return table


_ENDS_SPACE = _build_utf8_suffix_table(_SPACE)
_ENDS_LETTER = _build_utf8_suffix_table(_LETTER)


def encode_packed_ids(texts: pa.Array, definition: str) -> list[bytes]:
    """Return each text's token ids packed as little-endian uint32 values, without adding special tokens."""
    tokenizer = _get_word_tokenizer(definition)
    content = b"".join(texts.cast(pa.binary()).to_pylist())
    text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[text_offsets] = is_boundary[tokenizer.safe_cuts(content)] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(content)
    )

    encoded = words.dictionary_encode()
    ids = tokenizer.ids_of(
        encoded.dictionary, np.bincount(encoded.indices.to_numpy())
    ).take(encoded.indices)
    ids_by_text = pa.LargeListArray.from_arrays(
        np.searchsorted(word_offsets, text_offsets), ids
    )
    return pc.binary_join(ids_by_text, pa.scalar(b"", pa.large_binary())).to_pylist()


class _WordTokenizer:
    """Tokenizes individual words, including their leading whitespace.

    The cache is bounded and only holds words that repeat within a batch. Words seen once are far more numerous and
    would take up worker memory that persists across tasks.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, bytes] = {}
        added_chars = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._opens_word = np.isin(
            range(256), [*map(ord, set(whitespace + punctuation) - set(added_chars))]
        ).tobytes()

    def safe_cuts(self, content: bytes) -> np.ndarray:
        """Return byte offsets that are guaranteed token boundaries. A missed boundary only makes a word longer."""
        offsets = (
            np.flatnonzero(np.frombuffer(content.translate(self._opens_word), bool)[2:])
            + 2
        )
        byte_values = np.frombuffer(content, np.uint8)
        prev_bytes = byte_values[offsets - 2], byte_values[offsets - 1]
        return offsets[
            _ENDS_LETTER[prev_bytes]
            | (_ENDS_SPACE[0][byte_values[offsets]] & ~_ENDS_SPACE[prev_bytes])
        ]

    def ids_of(self, words: pa.Array, uses: np.ndarray) -> pa.Array:
        """Return the packed token ids of the distinct ``words``. ``uses`` holds each word's count in the batch."""
        ids = pa.array(
            map(self._known.get, words.to_numpy(zero_copy_only=False)),
            pa.large_binary(),
            size=len(words),
        )
        is_cache_miss = ids.is_null().to_numpy(zero_copy_only=False)
        misses = words.filter(is_cache_miss)
        is_plain = pc.match_substring_regex(misses, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        new_words = misses.to_numpy(zero_copy_only=False)
        new_ids = np.empty(len(misses), object)
        new_ids[is_plain] = self._merged(new_words[is_plain])
        new_ids[~is_plain] = self._split_and_merged(new_words[~is_plain])

        should_cache = (uses[is_cache_miss] > 1) & (
            pc.binary_length(misses).to_numpy() <= _MAX_CACHED_BYTES
        )
        if len(self._known) + should_cache.sum() > _MAX_CACHED_WORDS:
            self._known.clear()
        self._known.update(zip(new_words[should_cache], new_ids[should_cache]))
        return pc.replace_with_mask(
            ids, is_cache_miss, pa.array(new_ids, pa.large_binary())
        )

    def _split_and_merged(self, words: np.ndarray) -> list[bytes]:
        return [
            _pack_ids(self._tokenizer.encode(word, add_special_tokens=False).ids)
            for word in words
        ]

    def _merged(self, plain_words: np.ndarray) -> list[bytes]:
        """Apply BPE directly. Each word is a single pre-token, so pre-tokenization, the main cost, can be skipped."""
        pre_tokens = to_byte_alphabet("\n".join([*plain_words, ""])).split(
            to_byte_alphabet("\n")
        )[:-1]
        return [
            _pack_ids([token.id for token in tokens])
            for tokens in map(self._tokenizer.model.tokenize, pre_tokens)
        ]


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _get_word_tokenizer(definition: str) -> _WordTokenizer:
    """Return the Python worker's cached tokenizer, which is reused across tasks until the worker switches workloads."""
    return get_or_create_cached(_WordTokenizer, definition)
