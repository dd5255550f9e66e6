"""Readers for the prepared inputs shared by multiple jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.operators.costs import build_price_lookup
from wattledger.operators.prices import current_prices, last_line_prices
from wattledger.operators.rollups import valid_hours_with_calendar
from wattledger.settings import DEFAULTS, Settings
from wattledger.sources.combined_files import validate_files, parse_valid_hourly_rows
from wattledger.sources.price_files import parse_price_lines
from wattledger.sources.tables import read_table, read_table_years


def read_hours(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    """Read the keyed table's hourly rows with finite consumption, price and cost.

    Adds calendar columns in ``settings.zone`` and filters to ``settings.years`` if set.
    """
    if not settings.years:
        return valid_hours_with_calendar(
            read_table(spark, data_dir, "consumption_data"), settings.zone
        )
    hours = read_table_years(
        spark, data_dir, "consumption_data", "ts_utc", settings.years, settings.zone
    )
    return valid_hours_with_calendar(hours, settings.zone)


def read_valid_file_hours(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read the hourly rows of all valid combined files, filtered to ``settings.years`` if set."""
    hours = parse_valid_hourly_rows(
        validate_files(read_table(spark, data_dir, "combined_files"))
    )
    return (
        hours.filter(F.year("ts_local").isin(*settings.years))
        if settings.years
        else hours
    )


def read_years(
    spark: SparkSession, data_dir: str, table: str, settings: Settings
) -> DataFrame:
    """Read a table of yearly downloads, filtered to ``settings.years`` if set."""
    df = read_table(spark, data_dir, table)
    return df.filter(F.col("data_year").isin(*settings.years)) if settings.years else df


def read_file_prices(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Read the price files into a price lookup table keyed by local timestamp."""
    lines = parse_price_lines(read_table(spark, data_dir, "price_lines"))
    return build_price_lookup(last_line_prices(lines), settings.zone)


def read_feed_prices(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Read the price feed's current prices into a lookup table keyed by local timestamp."""
    return build_price_lookup(
        current_prices(read_table(spark, data_dir, "spot_prices")), settings.zone
    )
