"""Scalable join helpers: size-checked broadcasts, skew handling, and range and as-of joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.clock import HOUR_SECONDS
from wattledger.operators.series import with_next_row
from wattledger.operators.versions import latest_per_key
from wattledger.workspace import checkpoint_rows

MAX_BROADCAST_ROWS = 1_000_000

# Time bin widths for range joins, from an hour to about two thousand years.
CELL_SECONDS = tuple(HOUR_SECONDS * 64**level for level in range(5))

_MAX_TIMESTAMP = "TIMESTAMP '9999-12-31 23:59:59.999999Z'"


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Checkpoint a narrow DataFrame and add a broadcast hint if it has at most ``max_rows`` rows.

    Larger inputs fall back to a shuffle join, where adaptive query execution (AQE) splits skewed keys.
    """
    df = checkpoint_rows(df)
    return F.broadcast(df) if df.count() <= max_rows else df


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame with an aggregate that has one row per join key.

    AQE splits a skewed key only if both sides come directly from a shuffle. An aggregate on the
    join key would reuse its partitioning, leaving all of that key's rows in one task, so it is
    repartitioned first. This shuffles only the summary, by a different hash of the key. The hash
    is deterministic, so a recomputed row lands in the same partition.
    """
    return df.join(summary.repartition(F.xxhash64(*keys)), list(keys), how)


def with_validity_intervals(
    versions: DataFrame, keys: Sequence[str], start_col: str, tiebreak_col: str
) -> DataFrame:
    """Add the ``valid_from`` to ``valid_to`` interval during which each version is the latest for its key.

    Combine with ``lookup_intervals`` for an as-of join.
    """
    latest = latest_per_key(versions, [*keys, start_col], [tiebreak_col])
    valid_to = F.coalesce(F.col("following")[start_col], F.expr(_MAX_TIMESTAMP))
    intervals = with_next_row(latest, keys, [start_col]).withColumns(
        {"valid_from": F.col(start_col), "valid_to": valid_to}
    )
    return intervals.drop("following")


def lookup_intervals(
    points: DataFrame,
    ts_col: str,
    intervals: DataFrame,
    value_cols: Sequence[str],
    keys: Sequence[str] = (),
    priority: str = "valid_from",
) -> DataFrame:
    """Add to each distinct row of ``points`` the ``value_cols`` of the interval containing its timestamp.

    An interval matches if ``valid_from <= ts_col < valid_to`` and the ``keys`` are equal. If several
    match, the one with the lowest ``priority`` value is used; if none match, the values are null.

    The range join is rewritten as an equi-join on time bins. Each interval uses the largest bin
    width that doesn't exceed its duration, so it covers at most 65 bins whether it lasts a minute
    or is open-ended. Each point probes one bin for every width in use.
    """
    duration = F.unix_seconds("valid_to") - F.unix_seconds("valid_from")
    width = F.greatest(
        F.lit(CELL_SECONDS[0]), *[F.when(duration >= w, w) for w in CELL_SECONDS[1:]]
    )
    inclusive_end = F.timestamp_micros(F.unix_micros("valid_to") - 1)
    binned_intervals = (
        intervals.filter(F.col("valid_from") < F.col("valid_to"))
        .withColumn("_width", width)
        .select(
            *keys,
            "_width",
            F.explode(
                F.sequence(_cell(F.col("valid_from")), _cell(inclusive_end))
            ).alias("_cell"),
            "valid_from",
            "valid_to",
            F.col(priority).alias("_priority"),
            *value_cols,
        )
    )
    binned_intervals = broadcast_if_small(binned_intervals)
    widths = binned_intervals.agg(F.collect_set("_width")).first()[0] or [
        CELL_SECONDS[0]
    ]
    probes = points.withColumn("_width", F.explode(F.lit(widths))).withColumn(
        "_cell", _cell(F.col(ts_col))
    )
    in_interval = (F.col("valid_from") <= F.col(ts_col)) & (
        F.col(ts_col) < F.col("valid_to")
    )
    is_fallback_probe = F.col("_width") == max(widths)
    return (
        probes.join(binned_intervals, [*keys, "_width", "_cell"], "left")
        .filter(in_interval | is_fallback_probe)
        .groupBy(*points.columns)
        .agg(
            *[
                F.min_by(name, F.when(in_interval, F.col("_priority"))).alias(name)
                for name in value_cols
            ]
        )
    )


def _cell(timestamp: Column) -> Column:
    return F.floor(F.unix_seconds(timestamp) / F.col("_width"))
