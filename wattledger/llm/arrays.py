"""NumPy helpers for ragged arrays: many short sequences stored contiguously in one flat array."""

from __future__ import annotations

from itertools import pairwise

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_sequence_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the sequence containing each position."""
    return np.searchsorted(offsets, positions, "right") - 1


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of equal values."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def spans_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of the positions covered by any of the half-open spans."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def sliding_window_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def split_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split items into slices of about ``target_size``. Only a slice's last item can take it over the target."""
    bounds = run_offsets(lengths_to_offsets(sizes)[:-1] // target_size)
    return [slice(start, end) for start, end in pairwise(bounds.tolist())]
