"""A lexicon mapping words to token ids, stored as a minimal acyclic transducer in one flat array.

It is built from sorted words as in Mihov and Maurel, "Direct Construction of Minimal Acyclic
Subsequential Transducers" (CIAA 2000). Ids are emitted as early as the input prefix allows, so
words share states for common suffixes as well as common prefixes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from wattledger.llm.arrays import lengths_to_offsets, concat_ranges
from wattledger.llm.texts import byte_lengths, unpack_binary

_END_OF_WORD_LABEL = 256
_N_LABELS = 257
_HEADER_LENGTH = 3


def compile_lexicon(entries: Mapping[bytes, Sequence[int]]) -> np.ndarray:
    """Build the array that ``Transducer`` reads: header, arc keys, arc targets, output offsets and outputs."""
    states: dict[tuple, int] = {(): 0}
    # Arcs (label, output, target) of the states on the previous word's path, which may still gain arcs.
    pending_states: list[list[tuple]] = [[]]

    def minimize_suffix(depth: int, word: bytes) -> None:
        while len(pending_states) > depth + 1:
            arcs = pending_states.pop()
            output_prefix = (
                commonprefix([output for _, output, _ in arcs])
                if len(arcs) > 1
                else arcs[0][1]
            )
            stripped_arcs = tuple(
                (label, output[len(output_prefix) :], target)
                for label, output, target in arcs
            )
            pending_states[-1].append(
                (
                    word[len(pending_states) - 1],
                    output_prefix,
                    states.setdefault(stripped_arcs, len(states)),
                )
            )

    previous_word = b""
    for word in sorted(entries):
        minimize_suffix(len(commonprefix([previous_word, word])), previous_word)
        pending_states += [[] for _ in range(len(word) + 1 - len(pending_states))]
        pending_states[-1].append((_END_OF_WORD_LABEL, tuple(entries[word]), 0))
        previous_word = word
    minimize_suffix(0, previous_word)
    start_state = states.setdefault(tuple(pending_states[0]), len(states))

    arcs = [
        (state * _N_LABELS + label, target, ids)
        for state_arcs, state in states.items()
        for label, ids, target in state_arcs
    ]
    keys, targets, outputs = zip(
        *sorted(arcs), (np.iinfo(np.int64).max, 0, ()), strict=True
    )
    parts = [
        [start_state, len(states), len(keys)],
        keys,
        targets,
        lengths_to_offsets([len(ids) for ids in outputs]),
        [token for ids in outputs for token in ids],
    ]
    return np.concatenate([np.array(part, np.int64) for part in parts])


class Transducer:
    """Zero-copy reader for a compiled lexicon, so the array may be a memory-mapped file."""

    def __init__(self, compiled: np.ndarray) -> None:
        self._start, self.n_states, n_arcs = compiled[:_HEADER_LENGTH].tolist()
        parts = np.split(
            np.asarray(compiled[_HEADER_LENGTH:]), [n_arcs, 2 * n_arcs, 3 * n_arcs + 1]
        )
        self._keys, self._targets, self._output_offsets, self._outputs = parts

    def look_up(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids, or null if it is not in the lexicon. Vectorized over words, one byte per step."""
        offsets = lengths_to_offsets(byte_lengths(words))
        labels = np.insert(
            unpack_binary(words, np.uint8).astype(np.int16),
            offsets[1:],
            _END_OF_WORD_LABEL,
        )
        active_words = np.arange(len(words))
        positions = offsets[:-1] + active_words
        states = np.full(len(words), self._start)
        visited_arcs = np.zeros(len(labels), np.int64)
        is_known = np.zeros(len(words), bool)
        while len(active_words):
            lookup_keys = states * _N_LABELS + labels[positions]
            visited_arcs[positions] = arcs = np.searchsorted(self._keys, lookup_keys)
            has_arc = self._keys[arcs] == lookup_keys
            is_word_end = labels[positions] == _END_OF_WORD_LABEL
            is_known[active_words[has_arc & is_word_end]] = True
            remaining = np.flatnonzero(has_arc & ~is_word_end)
            active_words = active_words[remaining]
            positions = positions[remaining] + 1
            states = self._targets[arcs[remaining]]

        output_starts = self._output_offsets[visited_arcs]
        n_ids = (self._output_offsets[visited_arcs + 1] - output_starts) * np.repeat(
            is_known, np.diff(offsets) + 1
        )
        list_offsets = lengths_to_offsets(n_ids)[offsets + np.arange(len(offsets))]
        ids = self._outputs[concat_ranges(output_starts, n_ids)].astype(np.int32)
        return pa.ListArray.from_arrays(list_offsets, ids, mask=pa.array(~is_known))
