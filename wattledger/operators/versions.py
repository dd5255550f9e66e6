"""Last-write-wins deduplication and upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the latest row per key according to ``order``, with any extra aggregates.

    Uses an aggregate rather than a window, so each map task emits one row per key regardless of
    the number of duplicates.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    latest_row = F.max(
        F.struct(*order, *(name for name in value_cols if name not in order))
    ).alias("_newest")
    grouped = rows.groupBy(*keys).agg(latest_row, *extra_aggs)
    return grouped.select(
        *keys,
        *(f"_newest.{name}" for name in value_cols),
        *grouped.columns[len(keys) + 1 :],
    )


def latest_of_few(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Apply ``latest_per_key`` to many keys with few versions each, where map-side aggregation saves little.

    Map-side aggregation sorts every row decompressed from a task's input files. Repartitioning first
    limits each task's sort to one shuffle partition, regardless of the compression ratio.
    """
    return latest_per_key(rows.repartition(*keys), keys, order)


def upsert(existing: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert incoming rows, replacing existing rows with the same key. Keys must be unique on each side."""
    return existing.join(incoming.select(*keys), list(keys), "left_anti").unionByName(
        incoming
    )
