"""Text batches stored as one contiguous byte array, with vectorized word splitting and hashing."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wattledger.llm.arrays import (
    lengths_to_offsets,
    find_sequence_indices,
    find_true_runs,
)

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG_SPAN = 64


class WordSpans(NamedTuple):
    """The byte spans of a batch's words. Text ``i`` has the words from ``offsets[i]`` up to ``offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class TextBatch:
    """Concatenated UTF-8 texts, each followed by one space. Null texts are treated as empty.

    Text ``i`` starts at ``data[offsets[i]]``.
    """

    def __init__(self, column: pa.Array | pa.ChunkedArray) -> None:
        binary_type = pa.large_binary()
        filled = pc.fill_null(to_contiguous_array(column).cast(binary_type), b"")
        padded = pc.binary_join_element_wise(
            filled, pa.scalar(b"", binary_type), pa.scalar(b" ", binary_type)
        )
        self.lengths = pc.binary_length(filled).to_numpy()
        self.offsets = lengths_to_offsets(self.lengths + 1)
        self.data = unpack_binary(padded, np.uint8)

    @cached_property
    def words(self) -> WordSpans:
        """Word spans, split on ASCII whitespace (space, and tab through carriage return)."""
        starts, ends = find_true_runs(
            (self.data != 0x20) & (self.data - np.uint8(0x09) > 0x0D - 0x09)
        )
        return WordSpans(starts, ends, np.searchsorted(starts, self.offsets))

    def word_hashes(self) -> np.ndarray:
        return hash_spans(
            self.data, self.words.starts, self.words.ends - self.words.starts
        )

    def without(self, remove_mask: np.ndarray) -> pa.Array:
        """Return each text as binary, with the masked bytes removed."""
        keep_mask = ~remove_mask
        keep_mask[self.offsets[1:] - 1] = False
        return pack_binary(
            self.data[keep_mask],
            lengths_to_offsets(
                np.add.reduceat(keep_mask, self.offsets[:-1], dtype=np.int32)
            ),
        )


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def byte_lengths(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.fill_null(pc.binary_length(column), 0).to_numpy()


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each numeric sequence into one binary value, which Spark transfers much faster than an array."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack all values of a binary column into one flat array of ``dtype``."""
    column = to_contiguous_array(column).cast(pa.large_binary())
    if not len(column):
        return np.empty(0, dtype)
    _, offsets, data = column.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [column.offset, column.offset + len(column)]
    ]
    return np.frombuffer(data[start:end], dtype)


def group_spans_by_text(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Group a batch's sorted spans into one list per text, relative to that text's start."""
    text_starts = offsets[find_sequence_indices(offsets, starts)]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return pa.ListArray.from_arrays(np.searchsorted(starts, offsets), spans)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function, so that each output bit depends on every input bit."""
    values = values * _HASH_MULTIPLIER
    values ^= values >> 32
    values *= _HASH_MULTIPLIER
    values ^= values >> 29
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span. Hashing of short spans is vectorized, eight bytes at a time."""
    chunks = sliding_uint64(data)
    hashes = mix64(
        (chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * _HASH_MULTIPLIER
    )
    active = np.flatnonzero((lengths > 8) & (lengths <= _LONG_SPAN))
    for offset in range(8, _LONG_SPAN, 8):
        remaining = lengths[active] - offset
        next_chunks = (
            chunks[starts[active] + offset] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[active] = mix64(hashes[active] ^ next_chunks)
        active = active[remaining > 8]
    for i in np.flatnonzero(lengths > _LONG_SPAN):
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes


def hash_windows(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash each complete sliding window, combining the items at the given ascending ``offsets`` from its start."""
    n_windows = max(len(hashes) - offsets[-1], 0)
    combined = np.zeros(n_windows, np.uint64)
    for offset in offsets:
        combined *= _HASH_MULTIPLIER
        combined += hashes[offset : offset + n_windows]
    return mix64(combined)
