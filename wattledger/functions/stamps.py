"""Timestamp parsing and formatting.

* A *local timestamp* has the exact format ``2025-06-01T00:00:00`` and must be a valid date and time.
* An *offset timestamp* adds ``+hhmm`` or ``-hhmm``, up to 18 hours.
* A *UTC timestamp* adds up to six fractional digits and a ``Z``, both optional.

Spark's casts are much more permissive, so the format is validated first. Invalid strings parse to null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattledger.functions.clock import HOUR_SECONDS, local_epoch_seconds
from wattledger.functions.columns import ColumnOrName, column

_NON_LEAP_DAY_PATTERN = r"\d\d\d\d-(?!02-(?:29|30)|(?:0[2469]|11)-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])"
_MULTIPLE_OF_FOUR_PATTERN = r"(?:0[48]|[2468][048]|[13579][26])"
_LEAP_DAY_PATTERN = (
    rf"(?:\d\d{_MULTIPLE_OF_FOUR_PATTERN}|{_MULTIPLE_OF_FOUR_PATTERN}00)-02-29"
)

LOCAL_TIMESTAMP_PATTERN = rf"(?!0000)(?:{_NON_LEAP_DAY_PATTERN}|{_LEAP_DAY_PATTERN})T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
OFFSET_TIMESTAMP_PATTERN = (
    LOCAL_TIMESTAMP_PATTERN + r"[+-](?:(?:0\d|1[0-7])[0-5]\d|1800)"
)
UTC_TIMESTAMP_PATTERN = LOCAL_TIMESTAMP_PATTERN + r"(?:\.\d{1,6})?Z?"

_LOCAL_TIMESTAMP_LENGTH = len("2025-06-01T00:00:00")


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Return true if the entire string matches the pattern. A trailing newline is not allowed."""
    return column(text).rlike(rf"\A{pattern}\z")


def parse_local_stamp(text: ColumnOrName) -> Column:
    return F.when(
        is_full_match(text, LOCAL_TIMESTAMP_PATTERN),
        column(text).try_cast("timestamp_ntz"),
    )


def parse_utc_timestamp(text: ColumnOrName) -> Column:
    utc_text = F.concat(F.substring_index(text, "Z", 1), F.lit("Z"))
    return F.when(
        is_full_match(text, UTC_TIMESTAMP_PATTERN), utc_text.try_cast("timestamp")
    )


def strip_utc_offset(text: ColumnOrName) -> Column:
    """Return the local timestamp prefix of an offset timestamp string."""
    return F.substring(text, 1, _LOCAL_TIMESTAMP_LENGTH)


def parse_local_time(text: ColumnOrName) -> Column:
    """Parse the local time from a string starting with an offset timestamp. Return null if the time is invalid."""
    return strip_utc_offset(text).try_cast("timestamp_ntz")


def parse_utc_offset(text: ColumnOrName) -> Column:
    """Parse the UTC offset, as a signed hhmm integer, from a string starting with an offset timestamp."""
    return F.substring(text, _LOCAL_TIMESTAMP_LENGTH + 1, len("+hhmm")).try_cast("int")


def instant_at_offset(local_time: ColumnOrName, hhmm: ColumnOrName) -> Column:
    """Convert a local time and a signed hhmm UTC offset to an instant."""
    hhmm = column(hhmm)
    offset_seconds = (hhmm / 100).cast("int") * HOUR_SECONDS + hhmm % 100 * 60
    return F.timestamp_seconds(local_epoch_seconds(local_time) - offset_seconds)


def parse_offset_timestamp(text: ColumnOrName) -> Column:
    """Parse a string starting with an offset timestamp into an instant."""
    return instant_at_offset(parse_local_time(text), parse_utc_offset(text))


def format_local_timestamp(local_time: ColumnOrName) -> Column:
    return F.replace(column(local_time).cast("string"), F.lit(" "), F.lit("T"))


def format_offset_timestamp(local_time: ColumnOrName, instant: ColumnOrName) -> Column:
    """Format a local time as an offset timestamp, deriving the UTC offset from the corresponding instant."""
    offset_minutes = (
        (local_epoch_seconds(local_time) - F.unix_seconds(instant)) / 60
    ).cast("int")
    hhmm = (F.abs(offset_minutes) / 60).cast("int") * 100 + F.abs(offset_minutes) % 60
    sign = F.when(offset_minutes < 0, "-").otherwise("+")
    return F.concat(
        format_local_timestamp(local_time), sign, F.lpad(hhmm.cast("string"), 4, "0")
    )
