"""Remove long byte substrings that occur in an earlier document, using run-length indexes.

A large corpus does not fit in one index, and querying many indexes with every text would be
quadratic. Instead, each minimum-length window selects a content-defined seed (a minimizer), and
windows with a duplicate seed are grouped by it. Each task then gets a small, highly repetitive
collection, which suits a run-length index: earlier texts are indexed, later texts are streamed
through the index, and bytes are removed wherever the matching statistic reaches the minimum length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattledger.llm.arrays import (
    run_start_mask,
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
from wattledger.llm.run_length_index import RunLengthIndex
from wattledger.llm.shards import (
    SHARD_BYTES,
    DuplicateKeyLookup,
    Shards,
    column_indices_except,
)
from wattledger.llm.texts import (
    SPANS_TYPE,
    TextBatch,
    mix64,
    sliding_uint64,
    hash_spans,
    group_spans_by_text,
)

_SEGMENT_BYTES = 16 << 10
_FREQUENT_KEY_THRESHOLD = 64
_SCAN_BYTES = 1 << 16
_WINDOWS_PER_PATTERN = 128
# UTF-8 never uses 0xFE or 0xFF, so adding 2 frees 0 for the index terminator and 1 for the text separator.
_SYMBOL_SHIFT, _BORDER = np.uint8(2), 1


def remove_earlier_matches(
    docs: DataFrame,
    min_bytes: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = SHARD_BYTES,
    crowded: int = 2048,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs in a document with a smaller id.

    Matching uses the UTF-8 bytes of the original texts and never crosses document boundaries. Each
    row is returned with ``kept_bytes`` in place of its text (binary, as a removal may split a
    character), ``n_bytes`` and ``removed_spans`` (the maximal half-open ranges of removed bytes).
    These replace input columns of the same names.

    Null texts are treated as empty, and null ids sort last. Rows with equal ids, including duplicate
    rows, do not match each other. Empty input produces empty output. Each text is processed whole by
    one task, however long it is. ``crowded`` is the occurrence count at which a seed's windows are
    spread across tasks. Neither it nor ``shard_bytes`` affects the result.
    """
    if min_bytes < 1:
        raise ValueError("A match has at least one byte.")
    matcher = _Matcher(
        WindowPartitioner(
            min_bytes, min(_FREQUENT_KEY_THRESHOLD, crowded), crowded, spare_first=True
        )
    )
    passthrough_indices = column_indices_except(
        docs, text_column, "kept_bytes", "n_bytes", "removed_spans"
    )
    shards = Shards(docs, id_column, text_column, shard_bytes, passthrough_indices)
    duplicates_df = matcher.routing.repeats(
        shards.after_census(matcher.seeds, matcher.excerpts, EXCERPTS_SCHEMA),
        matcher.match,
    )
    return shards.extended(
        duplicates_df,
        _remove_duplicate_spans,
        f"kept_bytes binary, n_bytes bigint, removed_spans {SPANS_TYPE}",
    )


@dataclass(frozen=True)
class _Matcher:
    routing: WindowPartitioner

    def seeds(self, shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        texts = TextBatch(shard["text"])
        window_runs = self._pieces(texts)
        return window_runs.keys, compute_segment_priorities(
            shard, texts.offsets, window_runs.firsts, _SEGMENT_BYTES
        )

    def excerpts(self, shard: pa.Table, duplicate_keys: DuplicateKeyLookup) -> pa.Table:
        texts = TextBatch(shard["text"])
        window_runs = self._pieces(texts)
        return self.routing.cut(
            SourceShard(shard, texts.offsets, texts.data, None),
            window_runs,
            duplicate_keys.tally(window_runs.keys),
        )

    def match(self, excerpts: Excerpts) -> DuplicateSpans:
        """Find the windows that occur in an earlier document of the same group (``excerpts.homes``).

        Documents are dense-ranked within each group, and the rank bits are processed from most to
        least significant. At each bit, unmatched windows with a 0 are indexed and those with a 1 are
        queried. The unmatched occurrences of a substring always agree in the bits already processed,
        so any match is guaranteed to come from an earlier document.
        """
        texts = TextBatch(excerpts.contents)
        window = self.routing.window
        symbols = texts.data + _SYMBOL_SHIFT
        is_group_start = run_start_mask(excerpts.homes)
        overall_ranks = np.cumsum(is_group_start | run_start_mask(excerpts.doc_ids))
        group_start_ranks = np.maximum.accumulate(overall_ranks * is_group_start)
        doc_ranks = overall_ranks - group_start_ranks

        is_window_start = self._window_starts(texts)
        unmatched = is_window_start.copy()
        for bit in reversed(range(int(doc_ranks.max(initial=0)).bit_length())):
            starts, ends = find_true_runs(unmatched)
            excerpt_indices = find_sequence_indices(texts.offsets, starts)
            is_later = doc_ranks[excerpt_indices] >> bit & 1 == 1
            prefix_keys = (group_start_ranks + (doc_ranks >> bit + 1))[excerpt_indices]
            is_earlier = ~is_later & np.isin(prefix_keys, prefix_keys[is_later])
            index = RunLengthIndex(
                _concat_with_separators(
                    symbols,
                    starts[is_earlier],
                    (ends - starts)[is_earlier] + window - 1,
                )
            )
            unmatched[self._found(index, symbols, starts[is_later], ends[is_later])] = (
                False
            )

        starts, ends = find_true_runs(is_window_start & ~unmatched)
        excerpt_indices = find_sequence_indices(texts.offsets, starts)
        return DuplicateSpans(
            excerpt_indices,
            starts - texts.offsets[excerpt_indices],
            ends + window - 1 - texts.offsets[excerpt_indices],
        )

    def _found(
        self,
        index: RunLengthIndex,
        symbols: np.ndarray,
        run_starts: np.ndarray,
        run_ends: np.ndarray,
    ) -> np.ndarray:
        """Return the start positions of the windows in the given runs that occur in ``index``.

        Long runs are split into short patterns and queried as one batch.
        """
        n_patterns = -((run_starts - run_ends) // _WINDOWS_PER_PATTERN)
        starts = (
            np.repeat(run_starts, n_patterns)
            + concat_ranges(np.zeros_like(run_starts), n_patterns)
            * _WINDOWS_PER_PATTERN
        )
        lengths = (
            np.minimum(np.repeat(run_ends, n_patterns) - starts, _WINDOWS_PER_PATTERN)
            + self.routing.window
            - 1
        )
        return concat_ranges(starts, lengths)[
            index.matching_statistics(symbols, starts, lengths) >= self.routing.window
        ]

    def _window_starts(self, texts: TextBatch) -> np.ndarray:
        starts = texts.offsets[:-1]
        return spans_to_mask(
            len(texts.data),
            starts,
            starts + np.maximum(texts.lengths - self.routing.window + 1, 0),
        )

    def _pieces(self, texts: TextBatch) -> WindowRuns:
        """Group consecutive windows by minimizer: the seed whose leading bytes hash lowest (leftmost on ties)."""
        window = self.routing.window
        seed_length = max(window * 2 // 3 - 1, 1)
        is_window_start = self._window_starts(texts)
        chunk_runs = []
        for chunk_start in range(0, len(texts.data), _SCAN_BYTES):
            chunk = texts.data[chunk_start : chunk_start + _SCAN_BYTES + window - 1]
            prefixes = sliding_uint64(chunk)[:-1] << 8 * max(8 - seed_length, 0)
            sort_keys = mix64(prefixes) << 32 | np.arange(len(chunk), dtype=np.uint64)
            window_starts = np.flatnonzero(
                is_window_start[chunk_start : chunk_start + _SCAN_BYTES]
            )
            seed_starts = sliding_window_min(
                sort_keys, window - seed_length + 1
            ).astype(np.uint32)[window_starts]
            run_bounds = run_offsets(seed_starts)
            keys = hash_spans(
                chunk,
                seed_starts[run_bounds[:-1]].astype(np.int64),
                np.full(len(run_bounds) - 1, seed_length),
            )
            chunk_runs.append(
                (
                    chunk_start + window_starts[run_bounds[:-1]],
                    np.diff(run_bounds),
                    keys,
                )
            )
        return WindowRuns(*map(np.concatenate, zip(*chunk_runs, strict=True)))


def _concat_with_separators(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Concatenate the given spans, appending a separator to each."""
    text = symbols[concat_ranges(starts, lengths + 1)]
    text[lengths_to_offsets(lengths + 1)[1:] - 1] = _BORDER
    return text


def _remove_duplicate_spans(shard: pa.Table, repeats: pa.Table) -> pa.Table:
    texts = TextBatch(shard["text"])
    is_duplicate = mark_duplicate_units(repeats, len(texts.data))
    spans = group_spans_by_text(*find_true_runs(is_duplicate), texts.offsets)
    return pa.table(
        {
            "kept_bytes": texts.without(is_duplicate),
            "n_bytes": texts.lengths,
            "removed_spans": spans,
        }
    )
