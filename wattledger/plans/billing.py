"""Billing jobs: cost reconciliation, year-over-year cost analysis and battery savings."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.operators import battery, billing, feed, prices
from wattledger.operators.metering_points import CONSUMPTION
from wattledger.plans.inputs import read_hours
from wattledger.settings import DEFAULTS, Settings
from wattledger.sources.documents import parse_interval_documents
from wattledger.sources.tables import read_table


def battery_savings(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    capacity_kwh: float = 10.0,
    power_kwh: float = 5.0,
) -> DataFrame:
    """Compute the maximum savings from a lossless home battery per meter and month."""
    return battery.monthly_savings(
        read_hours(spark, data_dir, settings), capacity_kwh, power_kwh
    )


def interval_price_costs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile stored costs per meter and month against prices for variable-length intervals."""
    price_lists = parse_interval_documents(
        read_table(spark, data_dir, "interval_documents")
    )
    return billing.costs_at_interval_prices(
        read_hours(spark, data_dir, settings), prices.price_intervals(price_lists)
    )


def month_close_settlement(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    close_day: int = 2,
) -> DataFrame:
    """Bill each month as of ``close_day`` of the next month, with adjustments for late-arriving readings and prices."""
    readings = read_table(spark, data_dir, "meter_readings").filter(
        F.col("data_type") == CONSUMPTION
    )
    price_feed = prices.usable_prices(read_table(spark, data_dir, "spot_prices"))
    return billing.settle_months(
        readings.filter(feed.is_usable()), price_feed, close_day, settings.spot_margin
    )


def year_cost_change(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, year: int = 2026
) -> DataFrame:
    """Decompose each meter's year-over-year cost change into consumption and price effects.

    If ``settings.years`` is set, its latest year overrides ``year``.
    """
    year = max(settings.years, default=year)
    hours = read_hours(spark, data_dir, replace(settings, years=(year - 1, year)))
    return billing.year_over_year_cost_change(hours, year, settings.zone)
