"""Run-length encoded Burrows-Wheeler transform (BWT) index for streaming matching statistics.

The index follows Gagie, Navarro and Prezza, "Fully Functional Suffix Trees and Optimal Text
Searching in BWT-Runs Bounded Space" (JACM 2020): the suffix array is sampled only at the start and
end of each run. Matching follows Boucher et al., "PHONI: Streamed Matching Statistics with
Multi-Genome References" (DCC 2021). Each matching step is vectorized across patterns with NumPy.
"""

from __future__ import annotations

import numpy as np

from wattledger.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    find_sequence_indices,
    run_offsets,
)
from wattledger.llm.texts import sliding_uint64


class RunLengthIndex:
    """Run-length BWT index over a text, which must not contain zero bytes."""

    def __init__(self, text: np.ndarray) -> None:
        text = np.append(text, np.uint8(0))
        self._size = len(text)
        self._octets = sliding_uint64(text)
        suffix_array = build_suffix_array(text)
        bwt = text[suffix_array - 1]
        self._bounds = run_offsets(bwt)
        self._symbols = bwt[self._bounds[:-1]]
        self._first_samples = suffix_array[self._bounds[:-1]]
        self._last_samples = suffix_array[self._bounds[1:] - 1]

        symbol_order = np.argsort(self._symbols, kind="stable")
        self._runs_by_symbol = (
            self._symbols[symbol_order].astype(np.int64) << 32 | symbol_order
        )
        self._shifts = np.empty(self.n_runs, np.int64)
        self._shifts[symbol_order] = lengths_to_offsets(
            np.diff(self._bounds)[symbol_order]
        )[:-1]
        self._shifts -= self._bounds[:-1]

    @property
    def n_runs(self) -> int:
        return len(self._symbols)

    def matching_statistics(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match in the indexed text starting at each position of each pattern.

        Patterns are spans of ``data``, and their results are concatenated. Each pattern is scanned right to
        left while tracking a BWT row, that row's position in the text, and the current match length.
        """
        result_offsets = lengths_to_offsets(lengths)
        result = np.empty(result_offsets[-1], np.int32)
        longest_first = np.argsort(-lengths)
        pattern_ends = (starts + lengths)[longest_first]
        result_ends = result_offsets[1:][longest_first]
        rows = np.zeros(len(starts), np.int64)
        match_lengths = np.zeros(len(starts), np.int64)
        positions = np.full(len(starts), self._size - 1)
        active_counts = np.searchsorted(
            -lengths[longest_first], -np.arange(lengths.max(initial=0))
        )
        for step, n_active in enumerate(active_counts.tolist(), 1):
            rows = rows[:n_active]
            positions = positions[:n_active]
            match_lengths = match_lengths[:n_active]
            target_symbols = data[pattern_ends[:n_active] - step]
            runs = find_sequence_indices(self._bounds, rows)
            mismatches = np.flatnonzero(self._symbols[runs] != target_symbols)
            if len(mismatches):
                new_state = self._nearest(
                    target_symbols[mismatches],
                    runs[mismatches],
                    positions[mismatches],
                    match_lengths[mismatches],
                )
                (
                    runs[mismatches],
                    rows[mismatches],
                    positions[mismatches],
                    match_lengths[mismatches],
                ) = new_state
            rows += self._shifts[runs]
            positions = (positions - 1) % self._size
            match_lengths += 1
            result[result_ends[:n_active] - step] = match_lengths
        return result

    def _nearest(
        self,
        target_symbols: np.ndarray,
        runs: np.ndarray,
        positions: np.ndarray,
        match_lengths: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Find the previous or next BWT row with the target symbol, whichever preserves the longer match.

        These rows are at run boundaries, so their text positions are sampled. If the symbol isn't in
        the text, the match length is set to -1, which the caller then increments to 0.
        """
        indices = np.searchsorted(
            self._runs_by_symbol, target_symbols.astype(np.int64) << 32 | runs
        )
        prev_runs, next_runs = (
            self._runs_by_symbol.take(neighbours, mode="clip") & 0xFFFFFFFF
            for neighbours in (indices - 1, indices)
        )
        prev_positions = self._last_samples[prev_runs]
        next_positions = self._first_samples[next_runs]
        lcp = self._common_lengths(
            np.concatenate((prev_positions, next_positions)),
            np.tile(positions, 2),
            np.tile(match_lengths, 2),
        )
        prev_lcp = np.where(
            self._symbols[prev_runs] == target_symbols, lcp[: len(indices)], -1
        )
        next_lcp = np.where(
            self._symbols[next_runs] == target_symbols, lcp[len(indices) :], -1
        )
        use_prev = prev_lcp > next_lcp
        return (
            np.where(use_prev, prev_runs, next_runs),
            np.where(
                use_prev, self._bounds[prev_runs + 1] - 1, self._bounds[next_runs]
            ),
            np.where(use_prev, prev_positions, next_positions),
            np.maximum(prev_lcp, next_lcp),
        )

    def _common_lengths(
        self, left_starts: np.ndarray, right_starts: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length for each pair of suffixes, capped at ``limits``."""
        lcp = np.zeros(len(left_starts), np.int64)
        active, offset = np.flatnonzero(limits), 0
        while len(active):
            diff_bits = (
                self._octets[left_starts[active] + offset]
                ^ self._octets[right_starts[active] + offset]
            )
            lcp[active] = (
                offset
                + np.bitwise_count(~diff_bits & (diff_bits - 1)).astype(np.int64) // 8
            )
            offset += 8
            active = active[(diff_bits == 0) & (limits[active] > offset)]
        return np.minimum(lcp, limits)


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only tied suffixes.

    ``text`` must end with a zero sentinel and contain no other zero bytes.
    """
    keys = sliding_uint64(text)[:-1].byteswap()
    suffix_array = np.argsort(keys).astype(np.int32)
    keys = keys[suffix_array]
    suffixes = suffix_array
    indices = np.arange(len(text), dtype=np.int32)
    ranks = np.empty(len(text), np.int32)
    prefix_length = 8
    while len(indices):
        is_run_start = run_start_mask(keys)
        ranks[suffixes] = np.maximum.accumulate(indices * is_run_start)
        tied = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        indices, suffixes = indices[tied], suffixes[tied]
        keys = ranks[suffixes].astype(np.int64) << 32 | ranks[suffixes + prefix_length]
        sort_order = np.argsort(keys)
        keys = keys[sort_order]
        suffixes = suffixes[sort_order]
        suffix_array[indices] = suffixes
        prefix_length *= 2
    return suffix_array
