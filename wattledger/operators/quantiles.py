"""Exact quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BINS_PER_DOUBLING = 64

# Offset that makes log2 of every positive double greater than zero.
_EXPONENT_SHIFT = 1075


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the count ``n_values`` and the named quantiles per key for a column of finite values.

    Quantile p is the value at position p * (n - 1), interpolated linearly between adjacent values.

    Spark's ``percentile`` buffers all of a group's values in one task's memory. To avoid that, this
    counts each distinct value and sums the counts into narrow ordered bins. Cumulative bin counts
    identify the bins containing the target positions, and only those few bins' values are sorted.
    """
    counts = (
        df.groupBy(*keys, value_col)
        .agg(F.count("*").alias("_n"))
        .withColumn("_bin", _bin(F.col(value_col)))
    )
    positions = {name: p * (F.col("n_values") - 1) for name, p in quantiles.items()}

    def contains(position: Column) -> Column:
        return (F.col("_before") <= position) & (
            position < F.col("_before") + F.col("_n")
        )

    def count_before(*partition_cols: str, order: str) -> Column:
        running_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("_n").over(running_window) - F.col("_n")

    target_bins = (
        counts.groupBy(*keys, "_bin")
        .agg(F.sum("_n").alias("_n"))
        .withColumns(
            {
                "_before": count_before(*keys, order="_bin"),
                "n_values": F.sum("_n").over(Window.partitionBy(*keys)),
            }
        )
        .filter(
            reduce(
                or_,
                (
                    contains(F.floor(pos)) | contains(F.ceil(pos))
                    for pos in positions.values()
                ),
            )
        )
        .select(F.struct(*keys, "_bin").alias("_wanted"), "_before", "n_values")
    )
    # A struct join key is never null, so Spark infers no null filter and both sides share one scan.
    candidates = counts.join(target_bins, F.struct(*keys, "_bin") == F.col("_wanted"))
    ranked = candidates.withColumn(
        "_before", F.col("_before") + count_before(*keys, "_bin", order=value_col)
    )

    def interpolate(pos: Column) -> Column:
        low, high = (
            F.max(F.when(contains(round_fn(pos)), F.col(value_col)))
            for round_fn in (F.floor, F.ceil)
        )
        return low + (high - low) * (pos - F.floor(pos))

    return ranked.groupBy(*keys, "n_values").agg(
        *[interpolate(pos).alias(name) for name, pos in positions.items()]
    )


def with_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the exact median of each row's group, and the group's size ``n_values``.

    Intended for many small groups. Uses a sort that can spill to disk, so no group has to fit in memory.
    """
    ordered_window = Window.partitionBy(*keys).orderBy(value_col)
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = df.withColumns(
        {
            "_place": F.row_number().over(ordered_window),
            "n_values": F.count("*").over(group_window),
        }
    )
    is_middle = F.abs(2 * F.col("_place") - F.col("n_values") - 1) <= 1
    return ranked.withColumn(
        output_col, F.avg(F.when(is_middle, F.col(value_col))).over(group_window)
    ).drop("_place")


def _bin(value: Column) -> Column:
    """Return a log-scale bin index that is non-decreasing in ``value``. Each bin is about 1% wide."""
    magnitude = F.ceil((F.log2(F.abs(value)) + _EXPONENT_SHIFT) * BINS_PER_DOUBLING)
    return F.when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)
