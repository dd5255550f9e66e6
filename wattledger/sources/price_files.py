"""The yearly price files: lines of ``timeStamp;value``, in c/kWh with VAT."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.numbers import leading_number_with_comma
from wattledger.functions.stamps import parse_local_stamp

# The format of a price file.
PRICE_COLUMNS = ("timeStamp", "value")
PRICE_SEPARATOR = ";"


def parse_price_lines(lines: DataFrame) -> DataFrame:
    """Parse each line leniently, as these files are edited by hand: '12,5 snt' is accepted as a price.

    A line ``is_valid`` if its first field is a local timestamp and its second starts with a number.
    """
    fields = F.split("line_text", PRICE_SEPARATOR)
    parsed = lines.select(
        "line_id",
        parse_local_stamp(F.get(fields, 0)).alias("ts_local"),
        leading_number_with_comma(F.get(fields, 1)).alias("price_cents_per_kwh"),
    )
    return parsed.withColumn(
        "is_valid",
        F.col("ts_local").isNotNull() & F.col("price_cents_per_kwh").isNotNull(),
    )
