"""Parsing of combined files (CSVs of a meter's priced hourly consumption), read as one row per file.

Validation applies to a whole file and depends on line order, which a split CSV scan doesn't preserve.
Each file is therefore validated within its row, without a shuffle. Its lines are then exploded
into rows, and Spark parses only the fields that a job uses.

A file's *lines* are its non-empty lines, terminated by LF or CRLF and numbered from 0 as
``line_no``. All lines after the header are *data lines*.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions import stamps
from wattledger.functions.columns import (
    ColumnOrName,
    evaluate_once,
    with_column_no_pushdown,
)
from wattledger.functions.money import AMOUNTS
from wattledger.functions.numbers import NUMBER_PATTERN, is_finite

# The format of a combined file.
COMBINED_COLUMNS = {
    "timestamp": "string",
    "consumption_kWh": "double",
    "price_cents_per_kWh": "double",
    "cost_euros": "double",
}
HEADER = ",".join(COMBINED_COLUMNS)
SUFFIX = ".csv"

VALID_OUTCOME = "sound"

_STRICT_LINE_PATTERN = ",".join(
    [stamps.OFFSET_TIMESTAMP_PATTERN, *[NUMBER_PATTERN] * len(AMOUNTS)]
)

# Captures the timestamp and the leading number of each amount field; captures nothing on any other line.
_LENIENT_FIELD_PATTERN = rf",[ \t]*+({NUMBER_PATTERN})[^,]*+"
_LENIENT_LINE_PATTERN = rf"(?s)\A(?:({stamps.OFFSET_TIMESTAMP_PATTERN}){_LENIENT_FIELD_PATTERN * len(AMOUNTS)})?.*"


def split_lines(files: DataFrame) -> DataFrame:
    """Replace ``body`` with the ``lines`` array, which is empty for a null body."""
    text = F.replace(F.concat_ws("", "body", F.lit("\n")), F.lit("\r\n"), F.lit("\n"))
    return with_column_no_pushdown(
        files, "lines", F.array_remove(F.split(text, "\n"), "")
    ).drop("body")


def data_lines() -> Column:
    return F.slice("lines", 2, F.array_size("lines"))


def is_good_line(line: Column) -> Column:
    """Check that a line consists of exactly a timestamp with a UTC offset and three finite numbers.

    A number can only overflow if it has an exponent or hundreds of digits, so other lines skip parsing.
    """
    may_overflow = (
        line.contains("e")
        | line.contains("E")
        | (F.octet_length(line) > sys.float_info.max_10_exp)
    )
    return stamps.is_full_match(line, _STRICT_LINE_PATTERN) & (
        ~may_overflow | is_finite(*parse_line_amounts(line))
    )


def parse_line_amounts(line: ColumnOrName) -> list[Column]:
    """Parse the three amounts from a well-formed line."""
    fields = F.split(line, ",")
    types = list(COMBINED_COLUMNS.values())
    return [
        F.get(fields, index).try_cast(types[index]).alias(name)
        for index, name in enumerate(AMOUNTS, 1)
    ]


def classify_file(all_lines_valid: Column) -> Column:
    """Return the first matching outcome: 'skipped' (not *.csv), 'empty', 'bad_header', 'no_rows', 'bad_rows' or 'sound'."""
    n_lines = F.array_size("lines")
    return (
        F.when(~F.col("file_name").endswith(SUFFIX), "skipped")
        .when(n_lines == 0, "empty")
        .when(F.get("lines", 0) != HEADER, "bad_header")
        .when(n_lines == 1, "no_rows")
        .when(~all_lines_valid, "bad_rows")
        .otherwise(VALID_OUTCOME)
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Validate files strictly, replacing ``body`` with ``lines`` and the ``outcome`` from ``classify_file``."""
    return split_lines(files).withColumn(
        "outcome", classify_file(F.forall(data_lines(), is_good_line))
    )


def parse_files_leniently(files: DataFrame) -> DataFrame:
    """Replace ``body`` with ``lines``, repairing malformed lines where possible and setting the rest to null.

    If the header is valid, a line is kept when its first field is a timestamp with a UTC offset and
    its next three start with a number, regardless of the file's name and other lines.
    """

    def repair_line(line: Column) -> Column:
        cleaned = F.regexp_replace(line, _LENIENT_LINE_PATTERN, "$1,$2,$3,$4")
        cleaned_or_null = evaluate_once(
            cleaned, lambda text: F.when(is_good_line(text), text)
        )
        return F.when(is_good_line(line), line).otherwise(cleaned_or_null)

    repaired_lines = F.transform(
        "lines", lambda line: F.when(F.get("lines", 0) == HEADER, repair_line(line))
    )
    return split_lines(files).withColumn("lines", repaired_lines)


def parse_hourly_rows(files: DataFrame) -> DataFrame:
    """Explode files into one row per data line, keeping the file columns. Lines must be valid or null.

    ``ts_utc`` is the timestamp with its offset applied, and ``ts_local`` is the local time as written.
    """
    file_columns = [name for name in files.columns if name not in ("lines", "outcome")]
    lines = files.select(
        *file_columns, F.posexplode_outer("lines").alias("line_no", "line")
    )
    timestamps = (
        stamps.parse_offset_timestamp("line").alias("ts_utc"),
        stamps.parse_local_time("line").alias("ts_local"),
    )
    is_data_line = (F.col("line_no") > 0) & F.col("line").isNotNull()
    return lines.filter(is_data_line).select(
        *file_columns, "line_no", *timestamps, *parse_line_amounts("line")
    )


def parse_valid_hourly_rows(validated_files: DataFrame) -> DataFrame:
    """Parse the data lines of valid files. A single invalid line excludes its entire file."""
    return parse_hourly_rows(validated_files.filter(F.col("outcome") == VALID_OUTCOME))
