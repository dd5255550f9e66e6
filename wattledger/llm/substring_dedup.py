"""Word-level substring deduplication using fixed-block anchors.

Each text is split into non-overlapping blocks of half a window, so every window contains a full
block regardless of alignment. The corpus blocks are probed with a block-length rolling window at
every word. The text around the hits is then co-located, and each hit is extended left and right
word by word. Hashes only generate candidates; matches are verified against the actual words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wattledger.llm.arrays import (
    spans_to_mask,
    lengths_to_offsets,
    find_sequence_indices,
    concat_ranges,
    run_offsets,
    find_true_runs,
    sliding_window_min,
)
from wattledger.llm.excerpts import (
    EXCERPTS_SCHEMA,
    Excerpts,
    WindowRuns,
    DuplicateSpans,
    WindowPartitioner,
    SourceShard,
    mark_duplicate_units,
    compute_segment_priorities,
)
from wattledger.llm.shards import (
    SHARD_BYTES,
    DuplicateKeyLookup,
    Shards,
    KeyStats,
    column_indices_except,
)
from wattledger.llm.texts import (
    SPANS_TYPE,
    TextBatch,
    mix64,
    pack_binary,
    group_spans_by_text,
    hash_windows,
)

_SEGMENT_WORDS = 2048
_FREQUENT_KEY_THRESHOLD = 64
_NO_HIT = np.iinfo(np.uint64).max


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 35,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = SHARD_BYTES,
    crowded: int = 256,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs elsewhere, in the same text or another.

    Words are split on ASCII whitespace and compared exactly. All occurrences of a passage are
    removed, including the first. Each row is returned with its deduplicated text, ``n_words``,
    ``n_removed`` and ``removed_spans`` (the maximal half-open ranges of removed words); these replace
    input columns of the same names. Whitespace following a removed span is also removed, and
    nothing else changes.

    Every row is a separate document regardless of its id (null included), so duplicate rows match
    each other. A null text has no words and stays null. Empty input produces empty output. Each text
    is processed whole by one task, however long it is. ``crowded`` is the occurrence count at which a
    block's excerpts are spread across tasks. Neither it nor ``shard_bytes`` affects the result.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    matcher = _AnchorMatcher(
        WindowPartitioner(
            window, min(_FREQUENT_KEY_THRESHOLD, crowded), crowded, spare_first=False
        )
    )
    passthrough_indices = column_indices_except(
        docs, text_column, "n_words", "n_removed", "removed_spans"
    )
    shards = Shards(docs, id_column, text_column, shard_bytes, passthrough_indices)
    duplicates_df = matcher.routing.repeats(
        shards.after_census(matcher.probes, matcher.excerpts, EXCERPTS_SCHEMA),
        matcher.match,
    )
    schema = f"`{text_column}` string, n_words bigint, n_removed bigint, removed_spans {SPANS_TYPE}"
    return shards.extended(duplicates_df, _remove_duplicate_spans, schema)


@dataclass(frozen=True)
class _AnchorMatcher:
    routing: WindowPartitioner

    @property
    def block(self) -> int:
        return (self.routing.window + 1) // 2

    def probes(self, shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and priority of every rolling probe.

        Only blocks get a nonzero priority, so probes that match no block never count as duplicates.
        """
        texts = TextBatch(shard["text"])
        offsets = texts.words.offsets
        positions, is_block = self._probe_places(offsets[:-1], np.diff(offsets))
        priorities = np.zeros(len(positions), np.uint16)
        priorities[is_block] = compute_segment_priorities(
            shard, offsets, positions[is_block], _SEGMENT_WORDS
        )
        return (
            hash_windows(texts.word_hashes(), range(self.block))[positions],
            priorities,
        )

    def excerpts(self, shard: pa.Table, duplicate_keys: DuplicateKeyLookup) -> pa.Table:
        """Extract the windows that contain a hit, each keyed by its rarest hit (leftmost on ties)."""
        texts = TextBatch(shard["text"])
        window = self.routing.window
        offsets = texts.words.offsets
        hashes = hash_windows(texts.word_hashes(), range(self.block))
        counts, winners = duplicate_keys.tally(hashes)
        sort_keys = np.where(
            counts > 0,
            counts.astype(np.uint64) << 32 | np.arange(len(counts), dtype=np.uint64),
            _NO_HIT,
        )
        rarest_hits = sliding_window_min(sort_keys, window - self.block + 1)
        window_starts = concat_ranges(
            offsets[:-1], np.maximum(np.diff(offsets) - window + 1, 0)
        )
        window_starts = window_starts[rarest_hits[window_starts] != _NO_HIT]
        run_bounds = run_offsets(rarest_hits[window_starts])
        run_starts = window_starts[run_bounds[:-1]]
        hits = rarest_hits[run_starts].astype(np.uint32)
        window_runs = WindowRuns(run_starts, np.diff(run_bounds), hashes[hits])
        key_stats = KeyStats(counts[hits], winners[hits])
        return self.routing.cut(
            SourceShard(shard, offsets, *_normalize_whitespace(texts)),
            window_runs,
            key_stats,
        )

    def match(self, excerpts: Excerpts) -> DuplicateSpans:
        """Probe the excerpts' blocks and extend the hits into duplicate spans.

        Only the probe side of a hit is marked, because the other side is marked by its own probes.
        Extension is capped at one window, since the next block continues any longer match.
        """
        word_ids, starts, n_words = _encode_words(excerpts.contents)
        positions, is_block = self._probe_places(starts, n_words)
        group_keys = np.repeat(excerpts.homes.view(np.uint64), n_words - self.block + 1)
        keys = (
            hash_windows(mix64(word_ids.astype(np.uint64)), range(self.block))[
                positions
            ]
            ^ group_keys
        )
        order = np.argsort(keys[is_block])
        block_positions = positions[is_block][order]
        block_keys = keys[is_block][order]
        candidates, candidate_ends = (
            np.searchsorted(block_keys, keys, side) for side in ("left", "right")
        )

        left_limit = self.routing.window - self.block
        best_left = np.full(len(positions), -1)
        best_right = np.full(len(positions), -1)
        active_probes = np.flatnonzero(candidates < candidate_ends)
        while len(active_probes):
            hits = active_probes[
                block_positions[candidates[active_probes]] != positions[active_probes]
            ]
            probe_starts = positions[hits]
            block_starts = block_positions[candidates[hits]]
            left = _compute_match_lengths(
                word_ids, probe_starts - 1, block_starts - 1, -1, left_limit
            )
            right = _compute_match_lengths(
                word_ids, probe_starts, block_starts, 1, self.routing.window
            )
            covers_window = left + right >= self.routing.window
            np.maximum.at(best_left, hits[covers_window], left[covers_window])
            np.maximum.at(best_right, hits[covers_window], right[covers_window])
            candidates[active_probes] += 1
            can_extend = (
                best_left[active_probes] + best_right[active_probes]
                < left_limit + self.routing.window
            )
            active_probes = active_probes[
                can_extend & (candidates[active_probes] < candidate_ends[active_probes])
            ]

        has_match = best_right > 0
        span_starts, span_ends = find_true_runs(
            spans_to_mask(
                len(word_ids),
                (positions - best_left)[has_match],
                (positions + best_right)[has_match],
            )
        )
        excerpt_indices = find_sequence_indices(starts, span_starts)
        return DuplicateSpans(
            excerpt_indices,
            span_starts - starts[excerpt_indices],
            span_ends - starts[excerpt_indices],
        )

    def _probe_places(
        self, starts: np.ndarray, n_words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return probe start positions and a mask of the block-aligned ones, skipping texts shorter than a window."""
        n_probes = np.where(n_words >= self.routing.window, n_words - self.block + 1, 0)
        positions = concat_ranges(starts, n_probes)
        return positions, (positions - np.repeat(starts, n_probes)) % self.block == 0


def _normalize_whitespace(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of all words, each followed by one space, and the words' byte offsets."""
    starts, ends, _ = texts.words
    data = texts.data.copy()
    data[ends] = ord(" ")
    return data[spans_to_mask(len(data), starts, ends + 1)], lengths_to_offsets(
        ends + 1 - starts
    )


def _encode_words(contents: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode the words and return their ids, plus each excerpt's start and length.

    Excerpts are delimited by unique negative sentinels, which stop every match extension.
    """
    texts = TextBatch(contents)
    offsets = texts.words.offsets
    word_ids = pc.dictionary_encode(
        pack_binary(*_normalize_whitespace(texts))
    ).indices.to_numpy()
    sentinels = np.arange(1, len(offsets) + 1)
    return (
        np.insert(word_ids, offsets, -sentinels),
        (offsets + sentinels)[:-1],
        np.diff(offsets),
    )


def _compute_match_lengths(
    word_ids: np.ndarray,
    starts_a: np.ndarray,
    starts_b: np.ndarray,
    step: int,
    limit: int,
) -> np.ndarray:
    """Count consecutive matching words from each pair of positions in direction ``step``, up to ``limit``."""
    lengths = np.zeros(len(starts_a), np.int64)
    active = np.arange(len(starts_a))
    for distance in range(0, step * limit, step):
        active = active[
            word_ids[starts_a[active] + distance]
            == word_ids[starts_b[active] + distance]
        ]
        if not len(active):
            break
        lengths[active] += 1
    return lengths


def _remove_duplicate_spans(shard: pa.Table, repeats: pa.Table) -> pa.Table:
    texts = TextBatch(shard["text"])
    word_starts, _, offsets = texts.words
    is_duplicate = mark_duplicate_units(repeats, len(word_starts))
    # Pad after each text so that a span cannot cross into the next one.
    padded_offsets = offsets + np.arange(len(offsets))
    span_starts, span_ends = find_true_runs(np.insert(is_duplicate, offsets[1:], False))
    text_indices = find_sequence_indices(padded_offsets, span_starts)
    next_word_starts = np.append(word_starts, len(texts.data))[span_ends - text_indices]
    remove_mask = spans_to_mask(
        len(texts.data),
        word_starts[span_starts - text_indices],
        np.minimum(next_word_starts, texts.offsets[text_indices + 1]),
    )
    return pa.table(
        {
            "text": pc.if_else(
                pc.is_null(shard["text"]),
                None,
                texts.without(remove_mask).view(pa.string()),
            ),
            "n_words": np.diff(offsets),
            "n_removed": np.diff(lengths_to_offsets(is_duplicate)[offsets]),
            "removed_spans": group_spans_by_text(
                span_starts, span_ends, padded_offsets
            ),
        }
    )
