"""Timestamp, time zone and calendar expressions.

An *instant* is a ``timestamp`` and a *local time* is a ``timestamp_ntz``. Spark uses the session
time zone to cast between the two and to extract date parts from an instant. These functions take
the zone as an explicit argument instead, so a job returns the same rows on every cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattledger.functions.columns import ColumnOrName, column

UTC = "UTC"
HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS
HOUR_MICROS = HOUR_SECONDS * 1_000_000

WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Abbreviations for Finnish standard and daylight saving time, keyed by UTC offset in hours.
ZONE_NAMES = {2: "EET", 3: "EEST"}

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def local_epoch_seconds(local_time: ColumnOrName) -> Column:
    """Return the whole seconds from 1970-01-01 00:00 to a local time."""
    return (column(local_time) - F.expr(_EPOCH)).cast("bigint")


def to_instant(local_time: ColumnOrName, zone: str) -> Column:
    """Convert a local time to an instant, using the pre-transition offset in a DST gap or overlap."""
    as_utc = F.timestamp_seconds(
        (column(local_time) - F.expr(_EPOCH)).cast("decimal(20,6)")
    )
    return F.to_utc_timestamp(as_utc, zone)


def to_local_time(instant: ColumnOrName, zone: str) -> Column:
    """Convert an instant to local time in the given zone."""
    micros = F.unix_micros(_shift_by_zone_offset(instant, zone))
    return F.expr(_EPOCH) + F.expr("INTERVAL '0.000001' SECOND") * micros


def possible_instants(local_time: ColumnOrName, zone: str) -> Column:
    """Return an array of the instants matching a local time: none in a DST gap, two in an overlap."""
    next_day_micros = F.unix_micros(
        to_instant(column(local_time) + F.expr("INTERVAL 1 DAY"), zone)
    )
    next_offset_instant = F.timestamp_micros(next_day_micros - 24 * HOUR_MICROS)
    candidates = F.array_distinct(
        F.array(to_instant(local_time, zone), next_offset_instant)
    )
    return F.filter(
        candidates, lambda instant: to_local_time(instant, zone) == column(local_time)
    )


def to_local_date(instant: ColumnOrName, zone: str) -> Column:
    epoch_days = F.floor(
        F.unix_seconds(_shift_by_zone_offset(instant, zone)) / DAY_SECONDS
    )
    return F.date_from_unix_date(epoch_days.cast("int"))


def to_local_hour(instant: ColumnOrName, zone: str) -> Column:
    return (
        F.pmod(F.unix_seconds(_shift_by_zone_offset(instant, zone)), DAY_SECONDS)
        / HOUR_SECONDS
    ).cast("int")


def zone_name(instant: ColumnOrName, zone: str) -> Column:
    """Return 'EET' or 'EEST' based on the zone's UTC offset at an instant, or null for other offsets."""
    offset_seconds = F.unix_seconds(
        _shift_by_zone_offset(instant, zone)
    ) - F.unix_seconds(instant)
    names_by_offset = F.create_map(
        *[F.lit(part) for entry in ZONE_NAMES.items() for part in entry]
    )
    return F.try_element_at(
        names_by_offset, F.ceil(offset_seconds / HOUR_SECONDS).cast("int")
    )


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed microseconds between two instants, unaffected by DST transitions."""
    return F.unix_micros(end) - F.unix_micros(start)


def to_epoch_hour(local_time: ColumnOrName) -> Column:
    """Return the wall-clock hours since 1970-01-01 00:00, or null if the time is not on the hour."""
    elapsed = column(local_time) - F.expr(_EPOCH)
    hours = elapsed.cast("interval hour")
    return F.when(hours == elapsed, hours.cast("bigint"))


def dst_skipped_hours(date: ColumnOrName, zone: str) -> Column:
    """Return an array of the whole hours in a date's DST gap; empty on most dates."""

    def is_skipped(hour: Column) -> Column:
        local_time = (
            column(date).cast("timestamp_ntz") + F.expr("INTERVAL 1 HOUR") * hour
        )
        return to_local_time(to_instant(local_time, zone), zone) != local_time

    skipped_hours = F.filter(F.sequence(F.lit(0), F.lit(23)), is_skipped)
    return F.when(count_local_hours(date, zone) < 24, skipped_hours).otherwise(
        F.array()
    )


def count_local_hours(date: ColumnOrName, zone: str) -> Column:
    """Count the distinct whole local hours in a date: 23 when DST starts, otherwise 24."""
    start, end = (
        to_instant(F.date_add(date, days).cast("timestamp_ntz"), zone)
        for days in (0, 1)
    )
    return F.least(F.floor(micros_between(start, end) / HOUR_MICROS), F.lit(24))


def month_start(date_or_local_time: ColumnOrName) -> Column:
    """Truncate to the first day of the month, a cheap grouping key to format after aggregation."""
    return F.trunc(column(date_or_local_time).cast("date"), "month")


def format_month(date: ColumnOrName) -> Column:
    return F.date_format(date, "yyyy-MM")


def hour_label(hour: ColumnOrName) -> Column:
    return F.concat(F.lpad(column(hour).cast("string"), 2, "0"), F.lit(":00"))


def weekday_name(weekday_no: ColumnOrName) -> Column:
    """Return the English name for a weekday number, where Monday is 0."""
    return F.lit(list(WEEKDAY_NAMES))[column(weekday_no)]


def _shift_by_zone_offset(instant: ColumnOrName, zone: str) -> Column:
    """Shift an instant by the zone's UTC offset, so that reading it as UTC gives the local time."""
    return column(instant) if zone == UTC else F.from_utc_timestamp(instant, zone)
