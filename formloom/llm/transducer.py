"""A byte-level BPE tokenizer compiled into a deterministic transducer whose transitions emit token counts.

A state holds the unresolved part of the input: the kind of piece (pre-token) being read, and the suffix of that piece
whose tokenization later bytes could still change. BPE has bounded lookahead, so there are finitely many states (Berglund
and van der Merwe, "Formalizing BPE tokenization"). There are too many to enumerate, though, so each transition is
compiled lazily on first use and is a table lookup from then on.
"""

from __future__ import annotations

import re
from enum import IntEnum
from functools import lru_cache
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
from tokenizers import Tokenizer

# Sentinel bytes, never valid in UTF-8, for the end of a text and for an added token such as ``<|endoftext|>``.
END, ADDED = 0xFF, 0xFE
MAX_STATES = 250_000

# Contraction suffixes that the byte-level pre-tokenizer splits into separate pieces.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_ROW_WIDTH = 16
_CACHE_SIZE = 1 << 15


class PieceKind(IntEnum):
    NONE, LETTERS, DIGITS, SIGNS, SPACE, APOSTROPHE = range(6)


class State(NamedTuple):
    """A transducer state.

    ``unsettled`` is the pending suffix, encoded in the vocabulary's byte alphabet. ``held`` buffers characters that are
    not yet assigned to a piece.
    """

    kind: PieceKind = PieceKind.NONE
    unsettled: str = ""
    held: str = ""
    partial_char: bytes = b""


_INITIAL_STATE = State()


class Transducer:
    """A lazily compiled, two-level transition table.

    A state's id is the offset of a row of sixteen entries, indexed by a byte's high nibble. Each entry is the offset of a
    second row, indexed by the low nibble, which holds the next states and emitted token counts. Zero means not yet compiled.
    """

    def __init__(self, definition: str, max_states: int = MAX_STATES) -> None:
        tokenizer = Tokenizer.from_str(definition)
        self._model = tokenizer.model
        self._splitter = tokenizer.pre_tokenizer
        self._max_states = max_states
        self._beginnings = {
            token[:end]
            for token in tokenizer.get_vocab(False)
            for end in range(len(token) + 1)
        }
        added_tokens = sorted(
            (
                token.content.encode()
                for token in tokenizer.get_added_tokens_decoder().values()
            ),
            key=len,
        )
        self._added = re.compile(
            b"|".join(map(re.escape, reversed(added_tokens))) or b"(?!)"
        )
        self._tokens = lru_cache(_CACHE_SIZE)(self._tokens)
        self._describe = lru_cache(_CACHE_SIZE)(self._describe)
        self._start_afresh()

    def symbols(self, text: bytes) -> bytes:
        """Convert UTF-8 text to input symbols by replacing added tokens with ``ADDED``. The caller must append ``END``."""
        return self._added.sub(bytes([ADDED]), text)

    def run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run all rows of ``chunks`` in lockstep, each from its own state. Return the final states and token counts."""
        counts = np.zeros(len(states), np.int64)
        for symbols in np.ascontiguousarray(chunks.T):
            slots = self._slots(states, symbols)
            next_states = self._targets.take(slots)
            if not next_states.all():
                uncompiled = next_states == 0
                for state, symbol in set(
                    zip(states[uncompiled].tolist(), symbols[uncompiled].tolist())
                ):
                    self._compile(state, symbol)
                slots = self._slots(states, symbols)
                next_states = self._targets.take(slots)
            counts += self._emitted.take(slots)
            states = next_states
        return states, counts

    def make_room(self, state_id: int) -> int:
        """Reset the table if it exceeds ``max_states``. Return the id to use in place of ``state_id`` from now on."""
        state = self._states[state_id]
        if len(self._states) > self._max_states:
            self._start_afresh()
        return self._number(state)

    def _start_afresh(self) -> None:
        self._targets, self._emitted, self._used = (
            np.zeros(_ROW_WIDTH, np.int32),
            np.zeros(_ROW_WIDTH, np.uint16),
            _ROW_WIDTH,
        )
        self._numbers: dict[State, int] = {}
        self._states: dict[int, State] = {}
        self.idle = self._number(_INITIAL_STATE)

    def _slots(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        return self._targets.take(states + (symbols >> 4)) + (symbols & 15)

    def _new_row(self) -> int:
        if self._used == len(self._targets):
            self._targets, self._emitted = (
                np.pad(table, (0, self._used))
                for table in (self._targets, self._emitted)
            )
        self._used += _ROW_WIDTH
        return self._used - _ROW_WIDTH

    def _number(self, state: State) -> int:
        if (state_id := self._numbers.get(state)) is None:
            state_id = self._numbers[state] = self._new_row()
            self._states[state_id] = state
        return state_id

    def _compile(self, state_id: int, symbol: int) -> None:
        count, next_state = self._after_byte(self._states[state_id], symbol)
        target_id = self._number(next_state)
        row = self._targets.item(state_id + (symbol >> 4)) or self._new_row()
        self._targets[state_id + (symbol >> 4)] = row
        self._targets[row + (symbol & 15)], self._emitted[row + (symbol & 15)] = (
            target_id,
            count,
        )

    def _after_byte(self, state: State, byte: int) -> tuple[int, State]:
        if byte in (END, ADDED):
            return self._count_at_end(state) + (byte == ADDED), _INITIAL_STATE
        if byte < 0x80:
            return self._after_char(state, chr(byte))
        if byte < 0xC0 and not state.partial_char:
            # Skip a stray continuation byte: only a speculative run from a mispredicted state starts mid-character.
            return 0, state
        char_bytes = state.partial_char + bytes([byte])
        if len(char_bytes) < 2 + (char_bytes[0] >= 0xE0) + (char_bytes[0] >= 0xF0):
            return 0, state._replace(partial_char=char_bytes)
        return self._after_char(state, char_bytes.decode())

    def _after_char(self, state: State, char: str) -> tuple[int, State]:
        kind, encoded_char = self._describe(char)
        if state.kind == PieceKind.APOSTROPHE:
            return self._after_apostrophe(state.held + char)
        if state.kind == PieceKind.SPACE:
            # The last character of a whitespace run is a separate piece or, if it is a space, prefixes the next piece.
            encoded_held = self._describe(state.held)[1]
            if kind == PieceKind.SPACE:
                return self._settled(kind, state.unsettled + encoded_held, held=char)
            if state.held == " ":
                count, next_state = self._settled(kind, encoded_held + encoded_char)
            else:
                count, next_state = self._after_char(
                    State(PieceKind.NONE, encoded_held), char
                )
        elif kind == state.kind:
            return self._settled(kind, state.unsettled + encoded_char)
        elif char == "'" or kind == PieceKind.SPACE:
            count = 0
            next_state = State(PieceKind.APOSTROPHE if char == "'" else kind, held=char)
        else:
            count, next_state = self._settled(kind, encoded_char)
        return len(self._tokens(state.unsettled)) + count, next_state

    def _after_apostrophe(self, held: str) -> tuple[int, State]:
        if held in _CONTRACTIONS:
            return len(self._tokens(held)), _INITIAL_STATE
        if any(contraction.startswith(held) for contraction in _CONTRACTIONS):
            return 0, State(PieceKind.APOSTROPHE, held=held)
        return self._as_plain_sign(held)

    def _as_plain_sign(self, held: str) -> tuple[int, State]:
        total, state = 0, State(PieceKind.SIGNS, held[0])
        for char in held[1:]:
            count, state = self._after_char(state, char)
            total += count
        return total, state

    def _count_at_end(self, state: State) -> int:
        count, state = (
            self._as_plain_sign(state.held)
            if state.kind == PieceKind.APOSTROPHE
            else (0, state)
        )
        return count + len(
            self._tokens(
                state.unsettled + (state.held and self._describe(state.held)[1])
            )
        )

    def _settled(
        self, kind: PieceKind, piece: str, held: str = ""
    ) -> tuple[int, State]:
        """Emit the tokens of an incomplete piece that no further input can change.

        For any continuation, a token boundary falls at a point where the remaining suffix is a prefix of some token, and BPE
        tokenizes the text before a boundary independently. The common prefix of those tokenizations is therefore final.
        """
        if piece in self._beginnings:
            return 0, State(kind, piece, held)
        boundaries = (
            boundary
            for boundary in range(1, len(piece) + 1)
            if piece[boundary:] in self._beginnings
        )
        final_lengths = commonprefix(
            [self._tokens(piece[:boundary]) for boundary in boundaries]
        )
        return len(final_lengths), State(kind, piece[sum(final_lengths) :], held)

    def _tokens(self, piece: str) -> tuple[int, ...]:
        """Return the lengths of the BPE tokens of a complete piece."""
        return tuple([len(token.value) for token in self._model.tokenize(piece)])

    def _describe(self, char: str) -> tuple[PieceKind, str]:
        """Return a character's kind, according to the tokenizer's own Unicode tables, and its byte-alphabet encoding."""
        pre_tokenize = self._splitter.pre_tokenize_str
        examples = {PieceKind.LETTERS: "a", PieceKind.DIGITS: "1", PieceKind.SIGNS: "!"}
        kind = next(
            (
                kind
                for kind, example in examples.items()
                if len(pre_tokenize(example + char)) == 1
            ),
            PieceKind.SPACE,
        )
        return kind, pre_tokenize(char)[0][0]
