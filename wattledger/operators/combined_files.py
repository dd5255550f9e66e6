"""Validation, UTC offset checks and per-hour deduplication for combined files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions import clock, stamps
from wattledger.functions.columns import array_size_or_zero, with_column_no_pushdown
from wattledger.functions.money import AMOUNTS
from wattledger.operators.versions import latest_per_key
from wattledger.sources.combined_files import (
    data_lines,
    classify_file,
    is_good_line,
    split_lines,
)

FILE_ORDER = ("modified_at", "file_id")


def audit_files(files: DataFrame) -> DataFrame:
    """Validate each file, replacing ``body`` with its ``outcome``, line counts and a ``bad_lines`` array."""
    timestamps = F.transform(
        data_lines(),
        lambda line: F.when(is_good_line(line), stamps.parse_offset_timestamp(line)),
    )
    bad_line_numbers = F.array_compact(
        F.transform("instants", lambda ts, index: F.when(ts.isNull(), index + 1))
    )
    bad_lines = F.transform(
        bad_line_numbers,
        lambda line_no: F.struct(
            line_no.alias("line_no"), F.get("lines", line_no).alias("line_text")
        ),
    )
    n_data_lines = array_size_or_zero("instants")
    n_bad_lines = array_size_or_zero("bad_lines")
    parsed = (
        split_lines(files)
        .withColumn("instants", timestamps)
        .withColumn("bad_lines", bad_lines)
    )
    audited = parsed.withColumns(
        {
            "outcome": classify_file(n_bad_lines == 0),
            "n_data_lines": n_data_lines,
            "n_bad_lines": n_bad_lines,
            "first_bad_line": F.array_min("bad_lines.line_no"),
            "n_repeated": n_data_lines
            - n_bad_lines
            - array_size_or_zero(F.array_compact(F.array_distinct("instants"))),
        }
    )
    return audited.drop("lines", "instants")


def newest_lines(hourly: DataFrame) -> DataFrame:
    """Deduplicate by meter and UTC timestamp, keeping the last matching line of the latest file."""
    order_cols = [*FILE_ORDER, "line_no"]
    return latest_per_key(
        hourly.select("meter_id", "ts_utc", "customer_id", *AMOUNTS, *order_cols),
        ["meter_id", "ts_utc"],
        order_cols,
    )


def find_wrong_offsets(hourly: DataFrame, zone: str) -> DataFrame:
    """Return lines whose UTC offset is invalid for their local time in ``zone``, with corrected timestamps.

    In the ambiguous hour at the end of DST, both offsets round-trip to the local time, so both are valid.
    """
    repaired = with_column_no_pushdown(
        hourly, "repaired_ts", clock.to_instant("ts_local", zone)
    )
    is_valid_offset = (F.col("ts_utc") == F.col("repaired_ts")) | (
        clock.to_local_time("ts_utc", zone) == F.col("ts_local")
    )
    return repaired.filter(~is_valid_offset).select(
        "file_id",
        "line_no",
        "meter_id",
        F.col("ts_utc").alias("written_ts"),
        stamps.format_offset_timestamp("ts_local", "repaired_ts").alias(
            "repaired_text"
        ),
        "repaired_ts",
    )
