"""Ordered signature rules: regex matching over a text's terms, with keyword prefiltering and overlap resolution."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import ahocorasick

_KEYWORD = re.compile(r"<([\w ©]+)>(?![?*{])")
_INNERMOST_GROUP = re.compile(r"\([^()]*\)")
_REPEATED_GROUP = re.compile(
    _INNERMOST_GROUP.pattern + r"(?:([*+]|\{\d*,\})|\{(?:\d*,)?(\d+)\})?"
)
_WITHIN_A_TERM = re.compile(r"\\[Swd]|\[(\w(-\w)?)+\]")
# Regex constructs that might match a space or that depend on the text boundaries.
_OF_UNKNOWN_REACH = re.compile(r"[\\.[^$]|\(\?[^:=!]")
# Keyword hits within this many characters of each other share one search window.
_NEARBY = 256


@dataclass(frozen=True)
class Signature:
    """A regular expression over whole, lowercase, single-space-separated terms, so ``GPL-2.0`` is ``gpl 2 0``.

    The ``pattern`` marks one keyword in angle brackets, as in ``(gnu )?<general public> licen[sc]e``. The pattern is
    only evaluated if the keyword occurs, so every match must contain it. A signature without a ``label`` only
    suppresses other matches, such as a licence name in a negated sentence.
    """

    label: str | None
    pattern: str
    priority: int = 0
    confidence: float = 0.5

    def __post_init__(self) -> None:
        top_level, n_replaced = self.pattern, 1
        while n_replaced:
            top_level, n_replaced = _INNERMOST_GROUP.subn("_", top_level)
        if (
            "|" in top_level
            or len(_KEYWORD.findall(top_level)) != 1
            or len(_KEYWORD.findall(self.pattern)) != 1
        ):
            raise ValueError(
                f"{self.pattern!r} must mark one keyword that every match contains"
            )
        if not 0 <= self.confidence <= 1:
            raise ValueError(f"the confidence of {self.pattern!r} must be from 0 to 1")

    @property
    def keyword(self) -> str:
        return _KEYWORD.search(self.pattern)[1]

    @property
    def reach(self) -> float:
        """Upper bound on the number of spaces in a match, including lookaheads. Infinite if no bound can be derived."""
        simplified = _WITHIN_A_TERM.sub("_", self.pattern)
        if _OF_UNKNOWN_REACH.search(simplified):
            return math.inf
        simplified = simplified.replace(" ", "( )")
        while group := _REPEATED_GROUP.search(simplified):
            n_spaces, (unbounded, max_reps) = group[0].count(" "), group.groups()
            if n_spaces and unbounded:
                return math.inf
            simplified = (
                simplified[: group.start()]
                + " " * n_spaces * int(max_reps or 1)
                + simplified[group.end() :]
            )
        return simplified.count(" ")

    def compile(self) -> re.Pattern:
        """Compile the pattern for space-padded terms. A match consumes the leading space but not the trailing one."""
        return re.compile(" (?:" + _KEYWORD.sub(r"\1", self.pattern) + ")(?= )")


class SignatureMatch(NamedTuple):
    """A match of the signature at index ``rule`` over the term range ``[first, stop)``."""

    first: int
    stop: int
    rule: int


class SignatureMatcher:
    """Finds all keywords in one Aho-Corasick pass, then evaluates each pattern only in windows around its keyword.

    Texts without a keyword skip regex matching entirely, and the cost of matching a notice does not depend on the
    length of the surrounding text.
    """

    def __init__(self, signatures: Sequence[Signature]) -> None:
        self._signatures = signatures
        self._patterns = [signature.compile() for signature in signatures]
        self._gated: dict[str, list[int]] = defaultdict(list)
        self._keywords = ahocorasick.Automaton()
        for rule, signature in enumerate(signatures):
            self._gated[signature.keyword].append(rule)
            self._keywords.add_word(signature.keyword, signature.keyword)
        self._keywords.make_automaton()
        self._reach = {
            keyword: max(signatures[rule].reach for rule in rules)
            for keyword, rules in self._gated.items()
        }

    def detect(self, terms: str) -> list[SignatureMatch]:
        """Return all matches in the single-space-separated ``terms``, sorted by position."""
        padded = f" {terms} "
        offsets_by_keyword: dict[str, list[int]] = defaultdict(list)
        for offset, keyword in self._keywords.iter(padded) if self._gated else ():
            offsets_by_keyword[keyword].append(offset)
        detections = []
        for keyword, offsets in offsets_by_keyword.items():
            windows = _stretches(padded, offsets, self._reach[keyword])
            detections += (
                match
                for rule in self._gated[keyword]
                for match in self._matches(rule, padded, windows)
            )
        return sorted(detections)

    def resolve(self, detections: Sequence[SignatureMatch]) -> set[SignatureMatch]:
        """Resolve overlaps and return a set of non-overlapping matches.

        A match contained in a longer one is suppressed, since the longer is more specific. Remaining overlaps are
        resolved by highest priority, then signature order, then earliest position.
        """
        outermost_spans, max_stop = set(), 0
        for first, stop in sorted(
            {match[:2] for match in detections}, key=lambda span: (span[0], -span[1])
        ):
            if stop > max_stop:
                outermost_spans.add((first, stop))
                max_stop = stop
        selected, covered = set(), bytearray(max_stop)
        for match in sorted(
            (match for match in detections if match[:2] in outermost_spans),
            key=self._precedence,
        ):
            if not any(covered[match.first : match.stop]):
                covered[match.first : match.stop] = b"\1" * (match.stop - match.first)
                selected.add(match)
        return selected

    def _precedence(self, match: SignatureMatch) -> tuple[int, int, int]:
        return -self._signatures[match.rule].priority, match.rule, match.first

    def _matches(
        self, rule: int, padded: str, windows: Sequence[Sequence[int]]
    ) -> Iterator[SignatureMatch]:
        term_idx, prev_start = 0, 0
        for match in (
            match
            for window in windows
            for match in self._patterns[rule].finditer(padded, *window)
        ):
            term_idx += padded.count(" ", prev_start, match.start())
            prev_start = match.start()
            yield SignatureMatch(term_idx, term_idx + match[0].count(" "), rule)


def _stretches(padded: str, places: Sequence[int], reach: float) -> list[list[int]]:
    """Return sorted, disjoint search windows extending over ``reach`` spaces either side of each of ``places``."""
    if reach == math.inf:
        return [[0, len(padded)]]

    def find_boundary(offset: int, step: int) -> int:
        while (
            0 < offset + step < len(padded)
            and padded.count(" ", *sorted((offset, offset + step))) <= reach + 1
        ):
            step *= 2
        return max(offset + step, 0)

    clusters = _merged(((offset, offset) for offset in places), _NEARBY)
    return _merged(
        sorted(
            (find_boundary(first, -_NEARBY), find_boundary(last, _NEARBY))
            for first, last in clusters
        )
    )


def _merged(spans: Iterable[tuple[int, int]], gap: int = 0) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in spans:
        if merged and start <= merged[-1][1] + gap:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
