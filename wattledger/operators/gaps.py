"""Gap detection for missing hours in a meter's time series and for missed deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.clock import HOUR_MICROS, UTC, to_local_date, micros_between
from wattledger.operators.rollups import KWH
from wattledger.operators.series import with_next_row

_BLOCK_DAYS = 2


def find_gaps(hours: DataFrame) -> DataFrame:
    """Find pairs of consecutive rows of a meter that are more than one elapsed hour apart."""
    return _rows_before_gaps(hours).select(
        "meter_id",
        F.col("ts_utc").alias("last_before"),
        F.col("following.ts_utc").alias("first_after"),
        "missing_hours",
    )


def fill_gaps(hours: DataFrame, max_gap_hours: int) -> DataFrame:
    """Return the missing hours of short gaps, with linearly interpolated consumption."""
    short_gaps = _rows_before_gaps(hours, [KWH]).filter(
        _micros_to_next_row() <= max_gap_hours * HOUR_MICROS
    )
    steps = short_gaps.withColumn(
        "step", F.explode(F.sequence(F.lit(1), "missing_hours"))
    )
    elapsed = F.col("step") * HOUR_MICROS
    delta_kwh = F.col("following")[KWH] - F.col(KWH)
    return steps.select(
        "meter_id",
        F.timestamp_micros(F.unix_micros("ts_utc") + elapsed).alias("ts_utc"),
        (F.col(KWH) + delta_kwh * (elapsed / _micros_to_next_row())).alias(
            "estimated_kwh"
        ),
    )


def merge_delivery_sessions(sessions: DataFrame, max_gap_hours: float) -> DataFrame:
    """Merge a meter's delivery sessions (``first_at`` to ``last_at``) that are at most ``max_gap_hours`` apart.

    A single delivery also counts as a session. Sessions end at UTC month boundaries, so that months
    can be stored and updated independently. Merging is idempotent and independent of input order.

    Sessions that start in the same ``max_gap_hours``-wide time bucket can't exceed the allowed gap.
    They are merged map-side first, which leaves a few dozen rows per meter and month to sort.
    """
    max_gap_micros = _hours_to_micros(max_gap_hours)
    month = F.trunc(to_local_date("first_at", UTC), "month").alias("month")
    bounds = (F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
    buckets = sessions.groupBy(
        "meter_id", month, F.floor(F.unix_micros("first_at") / max(max_gap_micros, 1))
    ).agg(*bounds)

    month_window = Window.partitionBy("meter_id", "month").orderBy("first_at")
    previous_end = F.max("last_at").over(
        month_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = buckets.withColumn(
        "after_silence", micros_between(previous_end, "first_at") > max_gap_micros
    )
    sessionized = flagged.withColumn(
        "spell_no", F.count_if("after_silence").over(month_window)
    )
    return (
        sessionized.groupBy("meter_id", "month", "spell_no")
        .agg(*bounds)
        .drop("month", "spell_no")
    )


def silences(sessions: DataFrame, max_gap_hours: float) -> DataFrame:
    """Find delivery gaps between merged sessions, and ongoing gaps up to the latest delivery of any meter."""
    resumed_at = F.lead("first_at").over(
        Window.partitionBy("meter_id").orderBy("first_at")
    )
    gaps = sessions.select(
        "meter_id",
        F.col("last_at").alias("silent_from"),
        resumed_at.alias("resumed_at"),
    )
    gap_end = F.coalesce("resumed_at", sessions.agg(F.max("last_at")).scalar())
    return gaps.filter(
        micros_between("silent_from", gap_end) > _hours_to_micros(max_gap_hours)
    )


def _rows_before_gaps(hours: DataFrame, value_cols: Sequence[str] = ()) -> DataFrame:
    series = hours.select("meter_id", "ts_utc", *value_cols)
    rows = with_next_row(
        series,
        ["meter_id"],
        ["ts_utc"],
        value_cols,
        _micros_to_next_row() > HOUR_MICROS,
        _BLOCK_DAYS,
    )
    return rows.withColumn(
        "missing_hours",
        F.call_function("div", _micros_to_next_row() - 1, F.lit(HOUR_MICROS)),
    )


def _micros_to_next_row() -> Column:
    return micros_between("ts_utc", "following.ts_utc")


def _hours_to_micros(hours: float) -> int:
    return int(hours * HOUR_MICROS)
