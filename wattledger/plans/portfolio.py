"""Customer-level and fleet-wide analytics jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.operators import costs, feed, metering_points, portfolio, sketches
from wattledger.plans.inputs import read_feed_prices, read_hours
from wattledger.settings import DEFAULTS, Settings
from wattledger.sources.documents import parse_customer_documents
from wattledger.sources.tables import read_table

# Fixed prices from 5 to 12 c/kWh, in half-cent steps.
OFFERS = tuple(half_cents / 2 for half_cents in range(10, 25))


def customer_contract_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare spot with fixed pricing by customer and month, using the contract terms in effect at each hour.

    Terms that a customer hasn't saved default to the margin and fixed price in ``settings``.
    """
    terms = read_table(spark, data_dir, "customer_settings")
    return portfolio.compare_contracts(
        read_hours(spark, data_dir, settings), terms, settings
    )


def margin_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check that stored costs include the agreed seller margin, by customer and month."""
    terms = read_table(spark, data_dir, "customer_settings")
    return portfolio.audit_margins(
        read_hours(spark, data_dir, settings), terms, settings
    )


def fixed_price_sweep(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    offers: Sequence[float] = OFFERS,
) -> DataFrame:
    """For each fixed-price offer, count the meters for which spot pricing was cheaper and sum their savings."""
    return portfolio.sweep_fixed_prices(read_hours(spark, data_dir, settings), offers)


def savings_ranking(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, count: int = 10
) -> DataFrame:
    """Rank the meters with the largest gains and losses from spot pricing in each month."""
    return portfolio.rank_savings(
        read_hours(spark, data_dir, settings), settings.fixed_price, count
    )


def customer_peak_hour(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each customer's monthly coincident peak across their meters, and the sum of per-meter peaks."""
    return portfolio.customer_peaks(
        read_hours(spark, data_dir, settings), settings.zone
    )


def customer_load_percentiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute exact hourly load percentiles by customer and year: base load (p2), median and robust peak (p98)."""
    return portfolio.load_percentiles(read_hours(spark, data_dir, settings))


def fleet_hourly_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate all meters by hour, and rank each year's hours to form the load duration curve."""
    return portfolio.fleet_load(read_hours(spark, data_dir, settings), settings.zone)


def net_metering_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net each producer's hourly production against consumption to get monthly self-consumption, import and export."""
    return feed.net_balance(read_table(spark, data_dir, "meter_readings"))


def production_value(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the value of each meter's monthly production at hourly spot prices."""
    production = read_table(spark, data_dir, "meter_readings").filter(
        F.col("data_type") == metering_points.PRODUCTION
    )
    return costs.value_production(
        feed.current_readings(production), read_feed_prices(spark, data_dir, settings)
    )


def approx_heatmap_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the fleet's low, median and high consumption quantiles by weekday and hour, as a household benchmark."""
    return sketches.week_quantiles(read_hours(spark, data_dir, settings))


def scatter_sample(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    size: int = 500,
    seed: int = 0,
) -> DataFrame:
    """Draw a small, uniform, reproducible sample of each customer's price and consumption pairs for plotting."""
    return portfolio.sample_per_customer(
        read_hours(spark, data_dir, settings), size, seed
    )


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of customers who share a login or metering point, to avoid double counting."""
    return metering_points.customer_groups(
        parse_customer_documents(read_table(spark, data_dir, "customer_documents"))
    )
