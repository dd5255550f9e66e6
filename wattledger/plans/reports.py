"""Annual and monthly reports on combined files, and the current spot price shown above them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.operators import costs, prices
from wattledger.plans.inputs import read_valid_file_hours
from wattledger.settings import DEFAULTS, Settings
from wattledger.sources.documents import parse_interval_documents
from wattledger.sources.tables import read_table

_FILE = ("file_id", "meter_id")
_FILE_MONTH = ("file_id", "cal_month", "meter_id")


def annual_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate each valid combined file, and report whether spot or fixed pricing was cheaper."""
    return costs.compare_with_fixed(
        read_valid_file_hours(spark, data_dir, settings), _FILE, settings.fixed_price
    )


def annual_report_text(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Format each file's annual report as customer-facing text with units."""
    return costs.format_comparison(annual_report(spark, data_dir, settings), _FILE)


def monthly_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report monthly consumption, cost, savings and a trend indicator for each valid combined file."""
    return _monthly_comparison(spark, data_dir, settings).select(
        *_FILE_MONTH,
        "n_hours",
        "consumption_kwh",
        "spot_cost_euros",
        "effective_price",
        "fixed_cost_euros",
        "savings_euros",
        F.col("effective_trend").alias("trend"),
    )


def monthly_report_extended(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report mean daily consumption, mean price and cost at the annual mean price, by file and month."""
    return _monthly_comparison(spark, data_dir, settings).select(
        *_FILE_MONTH,
        "n_days",
        "consumption_kwh",
        "spot_cost_euros",
        "mean_daily_kwh",
        "mean_price",
        "year_mean_price",
        "cost_at_year_mean",
        F.col("mean_trend").alias("trend"),
    )


def monthly_report_text(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Format both monthly reports for each file as customer-facing text with trend indicators and units."""
    return costs.format_monthly_comparison(
        _monthly_comparison(spark, data_dir, settings), _FILE_MONTH
    )


def current_price_lookup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Look up the spot price for each request, using the latest price list as of the request time."""
    price_lists = parse_interval_documents(
        read_table(spark, data_dir, "interval_documents")
    )
    return prices.price_at_request(
        read_table(spark, data_dir, "price_requests"), price_lists, settings.zone
    )


def _monthly_comparison(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return costs.compare_by_month(
        read_valid_file_hours(spark, data_dir, settings), _FILE, settings.fixed_price
    )
