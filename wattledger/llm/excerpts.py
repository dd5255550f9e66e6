"""Shuffle all occurrences of a duplicate window to the same task, in groups of bounded size.

A window is a fixed number of consecutive units (words or bytes). An operator assigns each candidate
window a key that depends only on its content. That key determines the window's logical partition,
stored in the ``home`` column:

- A rare key is partitioned by the text segment selected for it, by priority, when keys are counted.
  Adjacent keys of a duplicated text select the same segment, so it is shuffled as a single *excerpt*.
- A frequent key is used directly as the partition key.
- The windows of a hot key are shuffled individually, each partitioned by its own content hash.

Identical windows therefore always share a logical partition, each of which holds a bounded amount of
distinct text. Excerpts are deduplicated map-side, so a shard shuffles each distinct excerpt only once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wattledger.llm.arrays import (
    run_start_mask,
    spans_to_mask,
    lengths_to_offsets,
    find_sequence_indices,
    split_by_size,
    concat_ranges,
)
from wattledger.llm.shards import KeyStats
from wattledger.llm.texts import (
    byte_lengths,
    to_contiguous_array,
    mix64,
    pack_binary,
    hash_spans,
    unpack_binary,
)

EXCERPTS_SCHEMA = "home bigint, doc_id bigint, content binary, length bigint, shard bigint, places binary"

_DUPLICATE_SPANS_SCHEMA = "shard bigint, places binary, start bigint, end bigint"
_MAX_DOC_ID = np.iinfo(np.int64).max
_WINDOWS_PER_BATCH = 1 << 18
_BATCH_BYTES = 2 << 20
_ROW_BYTES = 32


class WindowRuns(NamedTuple):
    """Runs of windows that share a key, sorted by position: each run's start position, window count and key."""

    firsts: np.ndarray
    sizes: np.ndarray
    keys: np.ndarray


class Excerpts(NamedTuple):
    """The distinct excerpts of complete logical partitions, sorted by partition key and lowest document id."""

    homes: np.ndarray
    doc_ids: np.ndarray
    contents: pa.Array


class DuplicateSpans(NamedTuple):
    """Duplicate spans: each span's excerpt index, in ascending order, and its bounds in that excerpt, in units."""

    excerpts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class SourceShard:
    """The shard that excerpts are extracted from.

    Text ``i`` starts at unit ``offsets[i]``, and unit ``u`` at ``data[byte_offsets[u]]``. If
    ``byte_offsets`` is None, the units are bytes.
    """

    def __init__(
        self,
        shard: pa.Table,
        offsets: np.ndarray,
        data: np.ndarray,
        byte_offsets: np.ndarray | None,
    ) -> None:
        self.shard = shard["shard"][0].as_py()
        self.doc_ids = pc.fill_null(shard["doc_id"], _MAX_DOC_ID).to_numpy()
        self.offsets = offsets
        self.data = data
        self.content = data.tobytes()
        self._bounds = byte_offsets

    def in_bytes(self, positions: np.ndarray) -> np.ndarray:
        return positions if self._bounds is None else self._bounds[positions]

    def rows(
        self,
        partition_keys: np.ndarray,
        doc_ids: np.ndarray,
        contents: pa.Array,
        lengths: np.ndarray,
        positions: pa.Array,
    ) -> pa.Table:
        columns = [
            partition_keys.view(np.int64),
            doc_ids,
            contents,
            lengths,
            np.full(len(partition_keys), self.shard),
            positions,
        ]
        return pa.table(
            columns, ["home", "doc_id", "content", "length", "shard", "places"]
        )


@dataclass(frozen=True)
class WindowPartitioner:
    """Skew-aware partitioning for windows of ``window`` units.

    A key is frequent at ``frequent`` or more occurrences, and hot at ``crowded`` or more. With
    ``spare_first``, occurrences in the first document are not marked as duplicates; otherwise all are.
    """

    window: int
    frequent: int
    crowded: int
    spare_first: bool

    def cut(
        self, source: SourceShard, runs: WindowRuns, key_stats: KeyStats
    ) -> pa.Table:
        """Extract a shard's excerpts. Duplicates resolved within the shard have null content."""
        partition_keys = np.where(
            key_stats.counts < self.frequent, key_stats.winners, runs.keys
        )
        is_hot = key_stats.counts >= self.crowded
        is_mergeable = (key_stats.counts > 0) & ~is_hot
        starts, sizes, partition_keys = _merge_adjacent_runs(
            runs.firsts[is_mergeable],
            runs.sizes[is_mergeable],
            partition_keys[is_mergeable],
        )
        tables = [self._rows(source, starts, sizes + self.window - 1, partition_keys)]
        starts = runs.firsts[is_hot]
        sizes = runs.sizes[is_hot]
        for batch_slice in split_by_size(sizes, _WINDOWS_PER_BATCH):
            positions = concat_ranges(starts[batch_slice], sizes[batch_slice])
            tables.append(
                self._rows(
                    source, positions, np.full(len(positions), self.window), None
                )
            )
        return pa.concat_tables(tables)

    def repeats(
        self, excerpts: DataFrame, match_fn: Callable[[Excerpts], DuplicateSpans]
    ) -> DataFrame:
        """Apply ``match_fn`` to every logical partition and return the duplicate spans with their source shards."""

        def match_partitions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for table in _rebatch_by_partition(batches):
                yield from self._matched(table, match_fn).to_batches()

        return (
            excerpts.repartition("home")
            .sortWithinPartitions("home", "doc_id")
            .mapInArrow(match_partitions, _DUPLICATE_SPANS_SCHEMA)
        )

    def _rows(
        self,
        source: SourceShard,
        positions: np.ndarray,
        lengths: np.ndarray,
        partition_keys: np.ndarray | None,
    ) -> pa.Table:
        starts = source.in_bytes(positions)
        ends = source.in_bytes(positions + lengths)
        contents = [
            source.content[start:end]
            for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
        ]
        doc_ids = source.doc_ids[find_sequence_indices(source.offsets, positions)]
        distinct, codes, first_rows, is_duplicate = self._collapsed(
            pa.array(contents, pa.binary()), doc_ids
        )
        use_content_hash = partition_keys is None
        partition_keys = (
            hash_spans(source.data, starts[first_rows], (ends - starts)[first_rows])
            if use_content_hash
            else partition_keys[first_rows]
        )
        unresolved_codes = codes[~is_duplicate]
        unresolved_positions = positions[~is_duplicate][
            np.argsort(unresolved_codes, kind="stable")
        ]
        excerpt_offsets = lengths_to_offsets(
            np.bincount(unresolved_codes, minlength=len(first_rows))
        )
        unresolved = source.rows(
            partition_keys,
            doc_ids[first_rows],
            distinct,
            lengths[first_rows],
            pack_binary(unresolved_positions, excerpt_offsets),
        )

        n_windows = lengths[is_duplicate] - self.window + 1
        duplicate_starts, n_windows, _ = _merge_adjacent_runs(
            positions[is_duplicate], n_windows, np.zeros(len(n_windows))
        )
        salted_keys = mix64(
            duplicate_starts.astype(np.uint64) + np.uint64(source.shard << 32)
        )
        resolved = source.rows(
            salted_keys,
            np.zeros_like(duplicate_starts),
            pa.nulls(len(duplicate_starts), pa.binary()),
            n_windows + self.window - 1,
            pack_binary(duplicate_starts, np.arange(len(duplicate_starts) + 1)),
        )
        return pa.concat_tables([unresolved, resolved])

    def _matched(
        self, table: pa.Table, match_fn: Callable[[Excerpts], DuplicateSpans]
    ) -> pa.Table:
        resolved = table.filter(pc.is_null(table["content"]))
        table = table.filter(pc.is_valid(table["content"]))
        doc_ids = table["doc_id"].to_numpy()
        distinct, codes, first_rows, is_duplicate = self._collapsed(
            to_contiguous_array(table["content"]), doc_ids
        )
        matches = match_fn(
            Excerpts(
                table["home"].to_numpy()[first_rows], doc_ids[first_rows], distinct
            )
        )

        excerpt_offsets = np.searchsorted(
            matches.excerpts, np.arange(len(first_rows) + 1)
        )
        n_spans = np.where(is_duplicate, 0, np.diff(excerpt_offsets)[codes])
        span_indices = concat_ranges(excerpt_offsets[codes], n_spans)
        locations = table.select(["shard", "places"]).take(
            np.repeat(np.arange(len(table)), n_spans)
        )
        duplicates = pa.concat_tables([resolved, table.filter(is_duplicate)])
        return pa.concat_tables(
            [
                _build_span_table(
                    locations, matches.starts[span_indices], matches.ends[span_indices]
                ),
                _build_span_table(
                    duplicates,
                    np.zeros(len(duplicates), np.int64),
                    duplicates["length"].to_numpy(),
                ),
            ]
        )

    def _collapsed(
        self, contents: pa.Array, doc_ids: np.ndarray
    ) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct contents, each row's dictionary code, each code's first row, and a duplicate mask."""
        encoded = pc.dictionary_encode(contents)
        codes = encoded.indices.to_numpy()
        first_rows = np.flatnonzero(run_start_mask(np.maximum.accumulate(codes)))
        is_duplicate = (
            doc_ids > doc_ids[first_rows][codes]
            if self.spare_first
            else np.bincount(codes)[codes] > 1
        )
        return encoded.dictionary, codes, first_rows, is_duplicate


def compute_segment_priorities(
    shard: pa.Table, offsets: np.ndarray, positions: np.ndarray, segment_size: int
) -> np.ndarray:
    """Return a positive pseudorandom priority per position, constant within each ``segment_size`` units of a text."""
    segment_starts = (
        positions
        - (positions - offsets[find_sequence_indices(offsets, positions)])
        % segment_size
    )
    return (
        mix64((segment_starts + (shard["shard"][0].as_py() << 32)).astype(np.uint64))
        % 0xFFFF
        + 1
    )


def mark_duplicate_units(duplicate_spans: pa.Table, n_units: int) -> np.ndarray:
    """Return a mask of the units in a shard that are covered by a duplicate span."""
    positions = unpack_binary(duplicate_spans["places"], np.int64)
    n_positions = byte_lengths(duplicate_spans["places"]) // 8
    starts, ends = (
        positions + np.repeat(duplicate_spans[bound].to_numpy(), n_positions)
        for bound in ("start", "end")
    )
    return spans_to_mask(n_units, starts, ends)


def _merge_adjacent_runs(
    starts: np.ndarray, sizes: np.ndarray, partition_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge contiguous runs of windows that share a partition key."""
    is_group_start = run_start_mask(partition_keys)
    is_group_start[1:] |= starts[1:] != (starts + sizes)[:-1]
    group_starts = np.flatnonzero(is_group_start)
    return (
        starts[group_starts],
        np.add.reduceat(sizes, group_starts),
        partition_keys[group_starts],
    )


def _build_span_table(
    locations: pa.Table, starts: np.ndarray, ends: np.ndarray
) -> pa.Table:
    return pa.table(
        {
            "shard": locations["shard"],
            "places": locations["places"],
            "start": starts,
            "end": ends,
        }
    )


def _rebatch_by_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows sorted by ``home`` into tables of a few megabytes, never splitting a logical partition."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        partition_starts = np.flatnonzero(run_start_mask(table["home"].to_numpy()))
        partition_bytes = np.add.reduceat(
            byte_lengths(table["content"]) + _ROW_BYTES,
            partition_starts,
            dtype=np.int64,
        )
        offset = 0
        for batch_slice in split_by_size(partition_bytes, _BATCH_BYTES)[:-1]:
            yield table[offset : partition_starts[batch_slice.stop]]
            offset = partition_starts[batch_slice.stop]
        pending = table[offset:].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)
