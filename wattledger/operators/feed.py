"""Operators for the flat feed of hourly readings, which contains duplicates, late arrivals and corrections.

A row is *usable* if it has a timestamp and a finite value. The *current reading* for a meter, data
type and local timestamp is the most recently received usable row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions import clock
from wattledger.functions.columns import array_size_or_zero, sum_where
from wattledger.functions.money import to_kwh
from wattledger.functions.numbers import is_finite
from wattledger.operators.metering_points import CONSUMPTION, PRODUCTION
from wattledger.operators.prices import usable_prices
from wattledger.operators.series import top_rows
from wattledger.operators.versions import latest_per_key

SERIES = ("meter_id", "data_type")
READING_KEY = (*SERIES, "ts_local")
DELIVERY_ORDER = ("received_at", "reading_id")


def is_usable() -> Column:
    return F.col("ts_local").isNotNull() & is_finite("wh")


def current_readings(feed: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the current readings with ``wh``, the delivery order columns and any ``extra_cols``."""
    return latest_per_key(
        _usable_reading_versions(feed, *extra_cols), READING_KEY, DELIVERY_ORDER
    )


def deduplicate(feed: DataFrame, zone: str) -> DataFrame:
    """Return the current readings with their UTC timestamps and version counts."""
    current = latest_per_key(
        _usable_reading_versions(feed).distinct(),
        READING_KEY,
        DELIVERY_ORDER,
        F.count("*").alias("n_versions"),
    )
    ts_utc = clock.to_instant("ts_local", zone).alias("ts_utc")
    return current.select(
        *READING_KEY,
        ts_utc,
        "reading_id",
        to_kwh("wh").alias("energy_kwh"),
        "n_versions",
    )


def newest_readings(feed: DataFrame, count: int) -> DataFrame:
    """Return the latest ``count`` current readings of each series, ranked by ``recency``."""
    latest = top_rows(
        current_readings(feed), SERIES, [F.desc("ts_local")], count, rank="recency"
    )
    return latest.select(
        *SERIES, "recency", "ts_local", to_kwh("wh").alias("energy_kwh")
    )


def time_span_aggs(suffix: str) -> list[Column]:
    """Build the ``n_<suffix>s``, ``first_<suffix>`` and ``last_<suffix>`` aggregates over ``ts_local``."""
    return [
        F.count("ts_local").alias(f"n_{suffix}s"),
        F.min("ts_local").alias(f"first_{suffix}"),
        F.max("ts_local").alias(f"last_{suffix}"),
    ]


def profile_sources(feed: DataFrame, price_feed: DataFrame) -> DataFrame:
    """Return each series' time range, with the price feed's time range added by a scalar subquery."""
    series = (
        _distinct_times(feed)
        .groupBy(*SERIES)
        .agg(
            F.sum(F.coalesce(F.bit_count("hour_bits"), F.lit(1))).alias("n_readings"),
            F.min("first").alias("first_reading"),
            F.max("last").alias("last_reading"),
        )
    )
    prices = _priced_times(price_feed).agg(F.struct(*time_span_aggs("price")))
    return series.withColumn("prices", prices.scalar()).select(
        *series.columns, "prices.*"
    )


def unpriced_by_month(feed: DataFrame, price_feed: DataFrame) -> DataFrame:
    """Aggregate current readings into total and unpriced consumption per meter and month."""
    readings = current_readings(feed.filter(F.col("data_type") == CONSUMPTION))
    flagged = readings.join(
        _priced_times(price_feed).withColumn("is_priced", F.lit(True)),
        "ts_local",
        "left",
    )
    is_unpriced = F.col("is_priced").isNull()
    months = flagged.groupBy(
        "meter_id", clock.month_start("ts_local").alias("cal_month")
    ).agg(
        F.count("*").alias("n_readings"),
        to_kwh(F.sum("wh")).alias("consumption_kwh"),
        F.count_if(is_unpriced).alias("n_unpriced"),
        to_kwh(sum_where(is_unpriced, "wh")).alias("unpriced_kwh"),
        F.min(F.when(is_unpriced, F.col("ts_local"))).alias("first_unpriced"),
    )
    return months.withColumn("cal_month", clock.format_month("cal_month"))


def completeness_by_day(feed: DataFrame, zone: str) -> DataFrame:
    """Compare delivered and expected hour counts for every date in each series' date range."""
    # Extend each date with data up to the next one, so that exploding the range fills in missing dates.
    range_end = F.date_sub(
        F.lead("day").over(Window.partitionBy(*SERIES).orderBy("day")), 1
    )
    date_ranges = _delivered_days(feed, zone).withColumn(
        "until", F.coalesce(range_end, "day")
    )
    dates = date_ranges.withColumn(
        "cal_date", F.explode(F.sequence(F.unix_date("day"), F.unix_date("until")))
    )
    dates = dates.withColumn("cal_date", F.date_from_unix_date("cal_date"))

    has_rows = F.col("cal_date") == F.col("day")
    expected = clock.count_local_hours("cal_date", zone)
    present = F.when(has_rows, F.col("n_hours")).otherwise(0)
    return dates.select(
        *SERIES,
        "cal_date",
        expected.alias("expected_hours"),
        present.alias("present_hours"),
        F.greatest(expected - present, F.lit(0)).alias("missing_hours"),
        F.when(has_rows, F.col("n_strays")).otherwise(0).alias("stray_times"),
    )


def net_balance(feed: DataFrame) -> DataFrame:
    """Compute monthly self-consumption, import and export per producing customer, netted hourly."""
    readings = current_readings(
        feed.filter(F.col("data_type").isin(CONSUMPTION, PRODUCTION)), "customer_id"
    )
    is_production = F.col("data_type") == PRODUCTION
    hours = readings.groupBy("customer_id", "ts_local").agg(
        to_kwh(sum_where(~is_production, "wh")).alias("used"),
        to_kwh(sum_where(is_production, "wh")).alias("made"),
        F.max(is_production).alias("produces"),
    )
    consumed, produced = F.col("used"), F.col("made")
    months = hours.groupBy(
        "customer_id", clock.month_start("ts_local").alias("cal_month")
    ).agg(
        F.sum(consumed).alias("consumption_kwh"),
        F.sum(produced).alias("production_kwh"),
        F.sum(F.least(consumed, produced)).alias("self_used_kwh"),
        sum_where(consumed > produced, consumed - produced).alias("imported_kwh"),
        sum_where(produced > consumed, produced - consumed).alias("exported_kwh"),
        F.max("produces").alias("produces"),
    )
    flagged = months.withColumn(
        "produces", F.max("produces").over(Window.partitionBy("customer_id"))
    )
    return (
        flagged.filter("produces")
        .drop("produces")
        .withColumn("cal_month", clock.format_month("cal_month"))
    )


def daily_energy(readings: DataFrame) -> DataFrame:
    """Compute the count, total and peak of current readings per series and date."""
    return readings.groupBy(
        *SERIES, F.col("ts_local").cast("date").alias("cal_date")
    ).agg(
        F.count("*").alias("n_readings"),
        to_kwh(F.sum("wh")).alias("energy_kwh"),
        to_kwh(F.max("wh")).alias("peak_kwh"),
    )


def delivery_metrics(readings: DataFrame, late_hours: float, zone: str) -> DataFrame:
    """Compute total, unusable and late reading counts and the maximum delay per UTC arrival date."""
    delay_micros = clock.micros_between(
        clock.to_instant("ts_local", zone), "received_at"
    )
    delays = readings.withColumn(
        "delay", F.when(is_usable(), delay_micros / clock.HOUR_MICROS)
    )
    return delays.groupBy(
        clock.to_local_date("received_at", clock.UTC).alias("received_date")
    ).agg(
        F.count("*").alias("n_readings"),
        F.count_if(F.col("delay").isNull()).alias("n_unusable"),
        F.count_if(F.col("delay") > late_hours).alias("n_late"),
        F.max("delay").alias("max_delay_hours"),
    )


def _distinct_times(feed: DataFrame) -> DataFrame:
    """Group the timestamps of usable readings by series and ``day``, with each group's ``first`` and ``last``.

    A day's whole hours are encoded in the ``hour_bits`` bitmask, which is aggregated map-side,
    whereas a distinct count would shuffle every reading. Only the rare ``off_hour`` timestamps
    get separate rows.
    """
    hour_no = F.col("hour_no")
    ts_local = F.col("ts_local")
    day = F.coalesce(
        F.date_from_unix_date(F.floor(hour_no / 24).cast("int")), ts_local.cast("date")
    )
    hour_bit = F.call_function("shiftleft", F.lit(1), F.pmod(hour_no, 24).cast("int"))
    return (
        feed.filter(is_usable())
        .withColumn("hour_no", clock.to_epoch_hour(ts_local))
        .groupBy(
            *SERIES,
            day.alias("day"),
            F.when(hour_no.isNull(), ts_local).alias("off_hour"),
        )
        .agg(
            F.bit_or(hour_bit).alias("hour_bits"),
            F.min(ts_local).alias("first"),
            F.max(ts_local).alias("last"),
        )
    )


def _delivered_days(feed: DataFrame, zone: str) -> DataFrame:
    """Count valid local hours (``n_hours``) and off-hour or DST-skipped times (``n_strays``) per series and day."""
    days = _distinct_times(feed).groupBy(*SERIES, "day")
    counts = days.agg(
        F.coalesce(F.bit_or("hour_bits"), F.lit(0)).alias("bits"),
        F.count("off_hour").alias("n_off"),
    )
    skipped = F.filter(
        clock.dst_skipped_hours("day", zone), lambda hour: F.bit_get("bits", hour) == 1
    )
    return counts.withColumn("n_skipped", array_size_or_zero(skipped)).withColumns(
        {
            "n_hours": F.bit_count("bits") - F.col("n_skipped"),
            "n_strays": F.col("n_off") + F.col("n_skipped"),
        }
    )


def _usable_reading_versions(feed: DataFrame, *extra_cols: str) -> DataFrame:
    return feed.filter(is_usable()).select(
        *READING_KEY, *DELIVERY_ORDER, "wh", *extra_cols
    )


def _priced_times(price_feed: DataFrame) -> DataFrame:
    return usable_prices(price_feed).select("ts_local").distinct()
