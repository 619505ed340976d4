"""Find string pairs at edit distance one in sorted lists, using banded dynamic programming.

Each query string is compared with the candidates that follow it. A row of the edit distance matrix corresponds to a
prefix of the candidate, so the rows for its longest common prefix (LCP) with the previous candidate are reused. For a
single edit, only a band of three cells around the diagonal matters. Once all three exceed one, every candidate with
that prefix is pruned. The scan is vectorized: all queries advance together, one row at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from formloom.llm.batches import lengths_to_offsets

# Valid text never contains a lone surrogate, so it is a safe terminator. The band reads two cells past the end.
_END_SENTINEL = "\ud800"
_PADDING = 3


class SortedLists:
    """Concatenated lists of distinct, sorted strings. ``is_list_start`` is true for the first string of each list."""

    def __init__(self, strings: Sequence[str], is_list_start: np.ndarray) -> None:
        self.lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        self.rows_computed = 0
        self._starts = lengths_to_offsets(self.lengths + _PADDING)
        padded = (_END_SENTINEL * _PADDING).join([*strings, ""])
        self._codes = np.frombuffer(
            padded.encode("utf-32-le", "surrogatepass"), np.uint32
        )
        # An LCP of -1 at the start of each list, and after the last list, terminates any scan that reaches it.
        self._lcp = np.full(len(strings) + 1, -1)
        non_first_idx = np.flatnonzero(~is_list_start)
        self._lcp[non_first_idx] = self.common_prefix(non_first_idx - 1, non_first_idx)
        self._next_lower = _next_lower(self._lcp)

    def common_prefix(self, left_idx: np.ndarray, right_idx: np.ndarray) -> np.ndarray:
        """Return the common prefix length, in code points, of each pair of strings given by index."""
        prefix_len, active = np.zeros(len(left_idx), np.int64), np.arange(len(left_idx))
        while len(active):
            left, right = (
                self._codes[self._starts[idx[active]] + prefix_len[active]]
                for idx in (left_idx, right_idx)
            )
            active = active[(left == right) & (left != ord(_END_SENTINEL))]
            prefix_len[active] += 1
        return prefix_len

    def near_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of index pairs for strings in the same list at edit distance one. Each pair appears once."""
        # A query's DP row for each depth is stored at the offset of its own code point at that depth.
        dp_rows = np.zeros((3, len(self._codes)), np.uint8)
        dp_rows[:, self._starts[:-1]] = [[2], [0], [1]]
        queries = np.flatnonzero(self._lcp[1:] >= 0)
        candidates = queries + 1
        depth = np.zeros(len(queries), np.int64)
        while len(queries):
            code_points = self._codes[self._starts[candidates] + depth]
            band = self._next_row(dp_rows, self._starts[queries] + depth, code_points)
            depth += 1

            finished = np.flatnonzero(code_points == ord(_END_SENTINEL))
            length_diff = (
                self.lengths[queries[finished]] - self.lengths[candidates[finished]]
            )
            matched = finished[
                (np.abs(length_diff) <= 1)
                & (band[np.clip(length_diff + 1, 0, 2), finished] == 1)
            ]
            if len(matched):
                yield queries[matched], candidates[matched]

            to_advance = np.flatnonzero(
                (code_points == ord(_END_SENTINEL)) | (band.min(axis=0) > 1)
            )
            candidates[to_advance] = self._past_prefix(
                candidates[to_advance], depth[to_advance]
            )
            depth[to_advance] = self._lcp[candidates[to_advance]]
            is_active = depth >= 0
            queries = queries[is_active]
            candidates = candidates[is_active]
            depth = depth[is_active]

    def _next_row(
        self, dp_rows: np.ndarray, offsets: np.ndarray, code_points: np.ndarray
    ) -> np.ndarray:
        """Advance the DP rows at ``offsets`` by one candidate code point, storing the results at ``offsets + 1``."""
        left, middle, right = dp_rows.take(offsets, axis=1)
        left = np.minimum(left + (code_points != self._codes[offsets - 1]), middle + 1)
        middle = np.minimum(
            middle + (code_points != self._codes[offsets]), np.minimum(left, right) + 1
        )
        right = np.minimum(
            right + (code_points != self._codes[offsets + 1]), middle + 1
        )
        dp_rows[:, offsets + 1] = band = np.array([left, middle, right])
        self.rows_computed += len(offsets)
        return band

    def _past_prefix(self, candidates: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """For each candidate, return the index of the next string that doesn't share its prefix of length ``depth``."""
        next_idx = candidates + 1
        active = np.arange(len(candidates))
        while len(active := active[self._lcp[next_idx[active]] >= depth[active]]):
            next_idx[active] = self._next_lower[next_idx[active]]
        return next_idx


def _next_lower(values: np.ndarray) -> np.ndarray:
    """Return the index of the next smaller value for each element, or the last index if there is none."""
    value_list = values.tolist()
    next_smaller = [len(values) - 1] * len(values)
    stack = []
    for idx, value in enumerate(value_list):
        while stack and value_list[stack[-1]] > value:
            next_smaller[stack.pop()] = idx
        stack.append(idx)
    return np.array(next_smaller)
