"""Hash-partition a corpus into small shards and find each shard's duplicate keys with a global count.

The deduplication operators generate a key for nearly every word. One row per key would shuffle many
times the corpus size, and a hot key would overload one task. Keys are therefore pre-aggregated per
shard and shuffled as packed binary, about four bytes each. A key bucket receives at most one entry
per key and shard, regardless of key frequency, and returns only the duplicate keys.

The texts are shuffled once: all passes within a query reuse the same exchange. A shard's content
and order depend only on its rows, so task retries are deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattledger.llm.arrays import run_offsets
from wattledger.llm.cluster import ship_library
from wattledger.llm.texts import byte_lengths, pack_binary, unpack_binary

SHARD_BYTES = 4 << 20

_ROW_BYTES = 64
_SHARD_COUNTS_SCHEMA = (
    "bucket bigint, shard bigint, keys binary, counts binary, bids binary"
)
_GLOBAL_COUNTS_SCHEMA = (
    "shard bigint, bucket bigint, keys binary, counts binary, winners binary"
)

KeyExtractor = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]


class KeyStats(NamedTuple):
    """Global count and winner (``priority << 32 | shard``) per key. Both are 0 for non-duplicate keys."""

    counts: np.ndarray
    winners: np.ndarray


class DuplicateKeyLookup:
    """Lookup table of global statistics for one shard's duplicate keys."""

    def __init__(self, global_counts: pa.Table, n_buckets: int) -> None:
        self._n_buckets = n_buckets
        buckets = _repeat_per_key(global_counts, "bucket")
        self._keys = pa.array(
            buckets << 32 | unpack_binary(global_counts["keys"], np.uint32)
        )
        self._counts = np.append(
            unpack_binary(global_counts["counts"], np.uint32), np.uint32(0)
        )
        self._winners = np.append(
            unpack_binary(global_counts["winners"], np.uint64), np.uint64(0)
        )

    def tally(self, hashes: np.ndarray) -> KeyStats:
        indices = pc.fill_null(
            pc.index_in(_to_bucketed_keys(hashes, self._n_buckets), self._keys), -1
        ).to_numpy()
        return KeyStats(self._counts[indices], self._winners[indices])


class Shards:
    """Documents hash-partitioned into shards of about ``shard_bytes``, spreading sources and duplicates evenly.

    Per-shard functions receive a table sorted by ``doc_id`` and ``text``, with null ids last.
    The input columns at ``passthrough_indices`` are passed through unchanged.
    """

    def __init__(
        self,
        docs: DataFrame,
        id_column: str,
        text_column: str,
        shard_bytes: int,
        passthrough_indices: list[int] | None = None,
    ) -> None:
        ship_library(docs.sparkSession)
        doc_id = docs[id_column].cast("bigint")
        text = docs[text_column].cast("string")
        n_bytes = (
            docs.agg(
                F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + _ROW_BYTES)
            ).first()[0]
            or 1
        )
        self.count = math.ceil(n_bytes / shard_bytes)
        self._names = {
            f"column_{position}": docs.columns[position]
            for position in passthrough_indices or []
        }
        sharded_df = docs.select(
            F.pmod(F.xxhash64(doc_id, text), F.lit(self.count)), doc_id, text, "*"
        ).toDF(
            "shard",
            "doc_id",
            "text",
            *[f"column_{position}" for position in range(len(docs.columns))],
        )
        self._rows = sharded_df.select("shard", "doc_id", "text", *self._names)

    def after_census(
        self,
        extract_keys: KeyExtractor,
        compute: Callable[[pa.Table, DuplicateKeyLookup], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Count keys across the corpus, then apply ``compute`` to each shard and its duplicate keys.

        ``extract_keys`` returns a 64-bit hash and a 16-bit priority (the ``bids`` column) per key
        occurrence. A key is a duplicate if it occurs at least twice and any of its priorities is
        above 0. Its winner encodes the highest priority and the shard it came from. Hashes are
        truncated for the shuffle, so about one key in several thousand collides with another,
        consistently across shards. There are no false negatives.
        """
        n_buckets = self.count

        def count_keys(shard: pa.Table) -> pa.Table:
            return _count_shard_keys(
                shard["shard"][0].as_py(), *extract_keys(_sort_shard(shard)), n_buckets
            )

        shard_counts_df = self._rows.groupBy("shard").applyInArrow(
            count_keys, _SHARD_COUNTS_SCHEMA
        )
        global_counts_df = shard_counts_df.groupBy("bucket").applyInArrow(
            _merge_key_counts, _GLOBAL_COUNTS_SCHEMA
        )
        return self._with(
            global_counts_df,
            lambda shard, counts: compute(shard, DuplicateKeyLookup(counts, n_buckets)),
            schema,
        )

    def extended(
        self,
        side_input_df: DataFrame,
        compute: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Return the passthrough columns plus those that ``compute`` derives from each shard and its side input."""
        passthrough_columns = list(self._names)
        added_schema = StructType.fromDDL(schema)
        output_schema = StructType(
            [self._rows.schema[name] for name in passthrough_columns]
        )
        for position, field in enumerate(added_schema):
            output_schema.add(f"added_{position}", field.dataType)
        names = output_schema.names

        def append_columns(shard: pa.Table, side_input: pa.Table) -> pa.Table:
            return pa.table(
                [
                    *shard.select(passthrough_columns).columns,
                    *compute(shard, side_input).columns,
                ],
                names,
            )

        return self._with(side_input_df, append_columns, output_schema).toDF(
            *self._names.values(), *added_schema.names
        )

    def _with(
        self,
        side_input_df: DataFrame,
        compute: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str | StructType,
    ) -> DataFrame:
        cogrouped = self._rows.groupBy("shard").cogroup(side_input_df.groupBy("shard"))
        return cogrouped.applyInArrow(
            lambda shard, side_input: compute(_sort_shard(shard), side_input), schema
        )


def column_indices_except(docs: DataFrame, *names: str) -> list[int]:
    """Return the indices of the columns not in ``names`` (case-insensitive)."""
    excluded = {name.lower() for name in names}
    return [
        position
        for position, name in enumerate(docs.columns)
        if name.lower() not in excluded
    ]


def _sort_shard(shard: pa.Table) -> pa.Table:
    return shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _to_bucketed_keys(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Pack each hash's bucket id into the upper 32 bits and its truncated value into the lower 32 bits."""
    return (hashes >> 32) * np.uint64(n_buckets) >> 32 << 32 | hashes & 0xFFFFFFFF


def _repeat_per_key(packed_counts: pa.Table, column: str) -> np.ndarray:
    return np.repeat(
        packed_counts[column].to_numpy().astype(np.uint64),
        byte_lengths(packed_counts["keys"]) // 4,
    )


def _count_shard_keys(
    shard_id: int, hashes: np.ndarray, priorities: np.ndarray, n_buckets: int
) -> pa.Table:
    bucketed_keys = _to_bucketed_keys(hashes, n_buckets)
    order = np.argsort(bucketed_keys)
    bucketed_keys = bucketed_keys[order]
    key_offsets = run_offsets(bucketed_keys)
    distinct_keys = bucketed_keys[key_offsets[:-1]]
    bucket_offsets = run_offsets(distinct_keys >> 32)
    return pa.table(
        {
            "bucket": (distinct_keys[bucket_offsets[:-1]] >> 32).astype(np.int64),
            "shard": np.full(len(bucket_offsets) - 1, shard_id),
            "keys": pack_binary(distinct_keys.astype(np.uint32), bucket_offsets),
            "counts": pack_binary(
                np.diff(key_offsets).astype(np.uint32), bucket_offsets
            ),
            "bids": pack_binary(
                np.maximum.reduceat(
                    priorities.astype(np.uint16)[order], key_offsets[:-1]
                ),
                bucket_offsets,
            ),
        }
    )


def _merge_key_counts(reports: pa.Table) -> pa.Table:
    keys = unpack_binary(reports["keys"], np.uint32)
    shard_ids = _repeat_per_key(reports, "shard")
    priorities = (
        unpack_binary(reports["bids"], np.uint16).astype(np.uint64) << 32 | shard_ids
    )
    order = np.argsort(keys)
    key_offsets = run_offsets(keys[order])
    totals = np.add.reduceat(
        unpack_binary(reports["counts"], np.uint32)[order],
        key_offsets[:-1],
        dtype=np.uint64,
    )
    winners = np.maximum.reduceat(priorities[order], key_offsets[:-1])
    key_ids = np.empty(len(keys), np.int64)
    key_ids[order] = np.repeat(np.arange(len(totals)), np.diff(key_offsets))
    duplicate_indices = np.flatnonzero(((totals > 1) & (winners >> 32 > 0))[key_ids])
    shard_offsets = run_offsets(shard_ids[duplicate_indices])
    return pa.table(
        {
            "shard": shard_ids[duplicate_indices[shard_offsets[:-1]]].astype(np.int64),
            "bucket": np.full(len(shard_offsets) - 1, reports["bucket"][0].as_py()),
            "keys": pack_binary(keys[duplicate_indices], shard_offsets),
            "counts": pack_binary(
                np.minimum(totals[key_ids[duplicate_indices]], 0xFFFFFFFF).astype(
                    np.uint32
                ),
                shard_offsets,
            ),
            "winners": pack_binary(winners[key_ids[duplicate_indices]], shard_offsets),
        }
    )
