"""Hourly pricing of meter readings and comparison of spot and fixed prices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions import clock, display, money, stamps
from wattledger.functions.columns import ColumnOrName, sum_where
from wattledger.functions.numbers import is_finite
from wattledger.operators.joins import broadcast_if_small
from wattledger.operators.prices import PRICE

# The web service uses this UTC offset all year, regardless of DST.
SERVICE_OFFSET = "+0200"


def build_price_lookup(prices: DataFrame, zone: str) -> DataFrame:
    """Build a reusable lookup table from a series with one price per local time.

    A year has under 9,000 hours, so the lookup is broadcast to avoid shuffling the readings. Each hour's
    ``ts_utc`` and formatted ``ts_text`` are precomputed here rather than for every reading.
    """
    with_utc = prices.select(
        "ts_local", clock.to_instant("ts_local", zone).alias("ts_utc"), PRICE
    )
    return broadcast_if_small(
        with_utc.withColumn(
            "ts_text", stamps.format_offset_timestamp("ts_local", "ts_utc")
        )
    )


def find_utc_collisions(prices: DataFrame) -> DataFrame:
    """Return local times in ``build_price_lookup`` output that share a UTC timestamp, e.g. at the start of DST."""
    with_counts = prices.select(
        "ts_local", F.count("*").over(Window.partitionBy("ts_utc")).alias("n_times")
    )
    return with_counts.filter(F.col("n_times") > 1).select("ts_local")


def price_readings(
    readings: DataFrame, prices: DataFrame, margin: float, how: str = "inner"
) -> DataFrame:
    """Add kWh and cost to ``wh`` readings using ``build_price_lookup`` output. A 'left' join keeps unpriced rows."""
    kwh = money.to_kwh("wh")
    amounts = {
        "consumption_kwh": kwh,
        "cost_euros": money.spot_cost(kwh, PRICE, margin),
    }
    return readings.join(prices, "ts_local", how).withColumns(amounts)


def price_service_entries(
    entries: DataFrame, prices: DataFrame, margin: float
) -> DataFrame:
    """Price entries in the web service format (rounded amounts, fixed UTC offset). ``ts_text`` is null if unmatched."""
    ts_text = F.concat(stamps.strip_utc_offset("ts_text"), F.lit(SERVICE_OFFSET))
    amounts = money.rounded_amounts("wh", PRICE, margin)
    return entries.join(prices, "ts_local", "left").withColumns(
        {"ts_text": ts_text, **amounts}
    )


def compare_with_fixed(
    hourly: DataFrame,
    keys: Sequence[ColumnOrName],
    fixed_price: float,
    *extra_aggs: Column,
) -> DataFrame:
    """Aggregate priced hours by key, including any ``extra_aggs``, and compare spot and fixed-price costs."""
    totals = hourly.groupBy(*keys).agg(
        F.count("*").alias("n_hours"),
        F.sum("consumption_kwh").alias("consumption_kwh"),
        F.sum("cost_euros").alias("spot_cost_euros"),
        F.avg(PRICE).alias("mean_price"),
        *extra_aggs,
    )
    fixed_cost = money.energy_cost("consumption_kwh", fixed_price)
    savings = fixed_cost - F.col("spot_cost_euros")
    return totals.withColumns(
        {
            "effective_price": money.effective_price(
                "spot_cost_euros", "consumption_kwh"
            ),
            "cost_at_mean_price": money.energy_cost("consumption_kwh", "mean_price"),
            "fixed_cost_euros": fixed_cost,
            "savings_euros": savings,
            "savings_percent": F.try_divide(100 * savings, fixed_cost),
            "verdict": money.verdict(savings),
        }
    )


def compare_by_month(
    hourly: DataFrame, keys: Sequence[str], fixed_price: float
) -> DataFrame:
    """Apply ``compare_with_fixed`` per month of ``ts_local``, partitioned by key and sorted by month within each key.

    Adds mean daily consumption, the cost at the key's overall mean hourly price, and trend indicators
    for the effective and mean prices.
    """
    day_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.dayofmonth("ts_local")
    )
    n_days = F.bit_count(F.bit_or(day_bit)).cast("bigint").alias("n_days")
    monthly = compare_with_fixed(
        hourly,
        [*keys, clock.month_start("ts_local").alias("month")],
        fixed_price,
        n_days,
    )

    key_window = Window.partitionBy(*keys)
    year_mean = F.sum(F.col("mean_price") * F.col("n_hours")).over(key_window) / F.sum(
        "n_hours"
    ).over(key_window)
    ordered = (
        monthly.repartition(*keys)
        .withColumn("year_mean_price", year_mean)
        .sortWithinPartitions(*keys, "month")
    )
    return ordered.withColumns(
        {
            "cal_month": clock.format_month("month"),
            "mean_daily_kwh": F.col("consumption_kwh") / F.col("n_days"),
            "cost_at_year_mean": money.energy_cost(
                "consumption_kwh", "year_mean_price"
            ),
            "effective_trend": money.trend("effective_price", fixed_price),
            "mean_trend": money.trend("mean_price", fixed_price),
        }
    )


def format_monthly_comparison(monthly: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Format ``compare_by_month`` output as display text for a customer's monthly table."""
    return monthly.select(
        *keys,
        display.price_text("effective_trend", "effective_price").alias(
            "effective_price_text"
        ),
        display.price_text("mean_trend", "mean_price").alias("mean_price_text"),
        display.format_amount("consumption_kwh", display.ENERGY_UNIT).alias(
            "consumption_text"
        ),
        display.format_amount("spot_cost_euros", display.MONEY_UNIT).alias(
            "spot_cost_text"
        ),
        display.format_amount("cost_at_year_mean", display.MONEY_UNIT).alias(
            "cost_at_year_mean_text"
        ),
        display.savings_text("savings_euros").alias("savings_text"),
    )


def format_comparison(comparison: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Format ``compare_with_fixed`` output as display text for a customer's summary."""
    is_spot = F.col("verdict") == "spot"
    direction = F.when(is_spot, " decrease").otherwise(" increase")
    return comparison.select(
        *keys,
        display.format_amount("consumption_kwh", display.ENERGY_UNIT).alias(
            "consumption_text"
        ),
        display.format_amount("spot_cost_euros", display.MONEY_UNIT).alias(
            "spot_cost_text"
        ),
        display.format_amount("fixed_cost_euros", display.MONEY_UNIT).alias(
            "fixed_cost_text"
        ),
        display.format_amount("cost_at_mean_price", display.MONEY_UNIT).alias(
            "cost_at_mean_price_text"
        ),
        display.format_amount("mean_price", display.PRICE_UNIT).alias(
            "mean_price_text"
        ),
        display.format_amount("effective_price", display.PRICE_UNIT).alias(
            "effective_price_text"
        ),
        display.savings_text("savings_euros").alias("savings_text"),
        F.concat(display.format_amount(F.abs("savings_percent"), "%"), direction).alias(
            "change_text"
        ),
        "verdict",
    )


def value_production(readings: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute energy production and its spot market value per meter and month.

    ``capture_rate`` is the production-weighted price divided by the unweighted mean over the same hours.
    It falls below 1 when production peaks in the cheapest hours, as with solar panels at noon.
    """
    hourly = readings.join(prices, "ts_local", "left")
    is_priced = F.col(PRICE).isNotNull()
    spot_value = sum_where(is_priced, money.energy_cost(money.to_kwh("wh"), PRICE))
    captured_price = money.effective_price(
        spot_value, money.to_kwh(sum_where(is_priced, "wh"))
    )
    monthly = hourly.groupBy(
        "meter_id", clock.month_start("ts_local").alias("cal_month")
    ).agg(
        money.to_kwh(F.sum("wh")).alias("production_kwh"),
        money.to_kwh(sum_where(~is_priced, "wh")).alias("unpriced_kwh"),
        spot_value.alias("value_euros"),
        captured_price.alias("captured_price"),
        F.try_divide(captured_price, F.avg(PRICE)).alias("capture_rate"),
    )
    return monthly.withColumn("cal_month", clock.format_month("cal_month"))


def find_late_prices(prices: DataFrame, zone: str) -> DataFrame:
    """Return a ``ts_utc`` to ``new_price`` lookup of prices published after their hour started.

    The ambiguous local hour at the end of DST maps to two UTC timestamps with the same price.
    """
    with_utc = prices.withColumn(
        "ts_utc", F.explode(clock.possible_instants("ts_local", zone))
    )
    late_prices = with_utc.filter(F.col("published_at") > F.col("ts_utc"))
    return broadcast_if_small(
        late_prices.select("ts_utc", F.col(PRICE).alias("new_price"))
    )


def reprice(hourly: DataFrame, new_prices: DataFrame) -> DataFrame:
    """Apply new prices, keeping all rows and adding ``old_price``, ``old_cost_euros`` and ``is_repriced``.

    The cost is adjusted only by the price difference, which preserves each hour's original margin.
    """
    new_price = F.col("new_price")
    old_price = F.col(PRICE)
    old_cost = F.col("cost_euros")
    is_repriced = (
        new_price.isNotNull() & (new_price != old_price) & is_finite(*money.AMOUNTS)
    )
    new_cost = old_cost + money.energy_cost("consumption_kwh", new_price - old_price)
    return hourly.join(new_prices, "ts_utc", "left").withColumns(
        {
            "is_repriced": is_repriced,
            "old_price": old_price,
            "old_cost_euros": old_cost,
            PRICE: F.when(is_repriced, new_price).otherwise(old_price),
            "cost_euros": F.when(is_repriced, new_cost).otherwise(old_cost),
        }
    )
