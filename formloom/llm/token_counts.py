"""Exact token counts from a finite-state transducer, without materializing the tokens.

A transducer reads bytes sequentially. To count in parallel, the texts are split into short chunks, and each chunk is
reduced to a state map from its entry state to its exit state and the number of tokens emitted. These maps compose, so
a prefix scan finds every chunk's actual entry state in a logarithmic number of steps. See Mytkowicz, Musuvathi and
Schulte, "Data-parallel finite-state machines".
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from formloom.llm.batches import apply_text_udf, lengths_to_offsets
from formloom.llm.columns import isolate_input_columns
from formloom.llm.transducer import END, Transducer
from formloom.llm.vocabulary import broadcast_tokenizer

CHUNK_BYTES = 128
CHUNKS_PER_SCAN = 4096

_LOOKBACK = 24
_PLAIN_TURNS = 2
_STATE_BITS = 32


@isolate_input_columns("text")
def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add ``n_tokens``, matching the count from the ``tokenizers`` library with ``add_special_tokens=False``.

    Null and empty texts have zero tokens, and a special token such as ``<|endoftext|>`` counts as one. No shuffle is
    needed, and apart from the text itself, task memory doesn't grow with text length.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(
            count_tokens_per_text(
                _get_transducer(definition.value), texts.cast(pa.binary()).to_pylist()
            )
        )

    return docs.withColumn(
        "n_tokens", apply_text_udf(docs.sparkSession, count_batch_tokens, "BIGINT")
    )


@lru_cache(maxsize=1)
def _get_transducer(definition: str) -> Transducer:
    """Return the transducer, cached per Python worker for reuse across tasks."""
    return Transducer(definition)


def count_tokens_per_text(transducer: Transducer, texts: list[bytes]) -> np.ndarray:
    """Count tokens per text in one stream. Each text's last chunk is padded with ``END`` to reset the transducer."""
    streams = [transducer.symbols(text) for text in texts]
    chunks_per_text = [len(stream) // CHUNK_BYTES + 1 for stream in streams]
    padded = b"".join(
        stream.ljust(n * CHUNK_BYTES, bytes([END]))
        for stream, n in zip(streams, chunks_per_text)
    )
    chunks = np.frombuffer(padded, np.uint8).reshape(-1, CHUNK_BYTES)

    tokens_per_chunk = np.zeros(len(chunks), np.int64)
    state = transducer.idle
    for start in range(0, len(chunks), CHUNKS_PER_SCAN):
        scan_slice = slice(start, start + CHUNKS_PER_SCAN)
        maps = _StateMaps.of(
            transducer, chunks[scan_slice], transducer.make_room(state)
        )
        path = maps.scan()
        tokens_per_chunk[scan_slice], state = maps.counts[path], maps.exits.item(
            path[-1]
        )
    return np.diff(
        lengths_to_offsets(tokens_per_chunk)[
            lengths_to_offsets(np.array(chunks_per_text, np.int64))
        ]
    )


@dataclass(frozen=True)
class _StateMaps:
    """State maps for consecutive chunks. A key packs the chunk index (high bits) and an entry state (low bits)."""

    n_chunks: int
    keys: np.ndarray
    exits: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, transducer: Transducer, chunks: np.ndarray, initial_state: int
    ) -> _StateMaps:
        """Build the maps for only the needed entry states: one prediction per chunk, plus its predecessor's exits.

        In prose, a mispredicted state converges to the correct one within a chunk. In periodic input it never does, so
        later iterations map each new state for all identical chunks at once. The number of iterations then depends on
        the period of the input rather than its length.
        """
        maps = cls(len(chunks), *np.zeros((3, 0), np.int64))
        iteration = 0
        pending = np.arange(len(chunks)) << _STATE_BITS | np.append(
            initial_state, _predict_exit_states(transducer, chunks[:-1])
        )
        while len(pending):
            entries = (
                _entries if iteration < _PLAIN_TURNS else _entries_for_duplicate_chunks
            )(transducer, chunks, pending)
            maps = cls(
                len(chunks), *np.hstack([[maps.keys, maps.exits, maps.counts], entries])
            )
            iteration = iteration + 1
            next_keys = maps._next_keys()
            missing_keys = next_keys[maps.keys[maps._find(next_keys)] != next_keys]
            pending = np.unique(missing_keys[missing_keys >> _STATE_BITS < len(chunks)])
        return maps

    def scan(self) -> np.ndarray:
        """Return the index of the map entry each chunk actually uses. Each step composes twice as many chunks."""
        composed = self._find(self._next_keys())
        path = np.zeros(1, np.intp)
        while len(path) < self.n_chunks:
            path = np.concatenate([path, composed[path]])
            composed = composed[composed]
        return path[: self.n_chunks]

    def _next_keys(self) -> np.ndarray:
        return (self.keys >> _STATE_BITS) + 1 << _STATE_BITS | self.exits

    def _find(self, keys: np.ndarray) -> np.ndarray:
        order = np.argsort(self.keys, kind="stable")
        return order.take(np.searchsorted(self.keys[order], keys), mode="clip")


def _entries(
    transducer: Transducer, chunks: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Return a three-row array of the ``keys``, their exit states and their token counts."""
    return np.array(
        [keys, *transducer.run(keys % (1 << _STATE_BITS), chunks[keys >> _STATE_BITS])]
    )


def _entries_for_duplicate_chunks(
    transducer: Transducer, chunks: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Compute ``_entries`` once per distinct chunk and state, then replicate the results to all identical chunks."""
    _, first_idx, group_ids, group_sizes = np.unique_all(
        chunks.view(f"V{CHUNK_BYTES}").ravel()
    )
    group_keys = np.unique(
        group_ids[keys >> _STATE_BITS] << _STATE_BITS | keys % (1 << _STATE_BITS)
    )
    n_copies = group_sizes[group_keys >> _STATE_BITS]
    shifts = (
        lengths_to_offsets(group_sizes)[group_keys >> _STATE_BITS]
        - lengths_to_offsets(n_copies)[:-1]
    )
    duplicate_idx = np.argsort(group_ids)[
        np.arange(n_copies.sum()) + np.repeat(shifts, n_copies)
    ]
    entries = np.repeat(
        _entries(transducer, chunks[first_idx], group_keys), n_copies, axis=1
    )
    entries[0] = duplicate_idx << _STATE_BITS | entries[0] % (1 << _STATE_BITS)
    return entries


def _predict_exit_states(transducer: Transducer, chunks: np.ndarray) -> np.ndarray:
    """Predict exit states by running from each chunk's last space. In prose, only the current word affects state."""
    tails = chunks[:, -_LOOKBACK:]
    positions = np.arange(_LOOKBACK)
    last_space = np.where(tails == ord(" "), positions, -1).max(axis=1, keepdims=True)
    last_words = np.where(
        (positions >= last_space) & (last_space >= 0), tails, np.uint8(END)
    )
    return transducer.run(np.full(len(chunks), transducer.idle), last_words)[0]
