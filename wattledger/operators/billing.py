"""Bill reconciliation and variance analysis against interval prices, the billing close and the previous year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions import clock, money
from wattledger.functions.clock import HOUR_MICROS
from wattledger.functions.columns import sum_where
from wattledger.functions.numbers import TOLERANCE, is_finite
from wattledger.operators.feed import DELIVERY_ORDER
from wattledger.operators.joins import broadcast_if_small, lookup_intervals
from wattledger.operators.prices import PRICE
from wattledger.operators.rollups import COST, KWH, label_months, sum_aggs
from wattledger.workspace import checkpoint_rows

_BILLING_SNAPSHOTS = ("closed", "final")


def hourly_interval_prices(timestamps: DataFrame, intervals: DataFrame) -> DataFrame:
    """Compute the time-weighted ``interval_price`` of each fully priced hour starting at ``ts_utc``.

    Where intervals overlap, the latest price list takes precedence, then its first entry. The timeline is split
    at interval and hour boundaries, so each segment has one price and each hour joins only to nearby segments.
    """
    hour_start = F.unix_micros("ts_utc")
    segment_start = F.col("at")
    buckets = F.array_distinct(
        F.array(
            _floor_to_hour(hour_start), _floor_to_hour(hour_start + HOUR_MICROS - 1)
        )
    )
    hours = checkpoint_rows(
        timestamps.select("ts_utc").distinct().withColumn("cell", F.explode(buckets))
    )
    precedence = F.struct(
        F.bitwise_not(F.unix_micros("fetched_at")), F.bitwise_not("doc_id"), "entry_pos"
    )
    quotes = intervals.filter(is_finite(PRICE)).select(
        "start_ts", "end_ts", precedence, PRICE
    )
    quotes = checkpoint_rows(quotes.toDF("valid_from", "valid_to", "precedence", PRICE))

    bounds = quotes.select(
        F.explode(
            F.array(F.unix_micros("valid_from"), F.unix_micros("valid_to"))
        ).alias("at")
    )
    split_points = (
        bounds.union(hours.select("cell"))
        .distinct()
        .withColumn("cell", _floor_to_hour(segment_start))
    )
    segment_end = F.coalesce(
        F.lead(segment_start).over(Window.partitionBy("cell").orderBy(segment_start)),
        F.col("cell") + HOUR_MICROS,
    )
    segments = split_points.withColumns(
        {"until": segment_end, "moment": F.timestamp_micros(segment_start)}
    )
    priced_segments = lookup_intervals(
        segments, "moment", quotes, [PRICE], priority="precedence"
    ).dropna(subset=[PRICE])

    overlap = F.least("until", hour_start + HOUR_MICROS) - F.greatest(
        segment_start, hour_start
    )
    means = hours.join(priced_segments, "cell").filter(overlap > 0).groupBy("ts_utc")
    means = means.agg(
        F.sum(overlap).alias("micros"),
        F.sum(overlap / HOUR_MICROS * F.col(PRICE)).alias("mean"),
    )
    return means.filter(F.col("micros") == HOUR_MICROS).select(
        "ts_utc", F.col("mean").alias("interval_price")
    )


def costs_at_interval_prices(hourly: DataFrame, intervals: DataFrame) -> DataFrame:
    """Compare the stored and interval-priced costs of covered hours per meter and month, preserving the margin."""
    is_covered = F.col("interval_price").isNotNull()
    repriced_cost = F.col(COST) + money.energy_cost(
        KWH, F.col("interval_price") - F.col(PRICE)
    )
    joined = hourly.join(
        broadcast_if_small(hourly_interval_prices(hourly, intervals)), "ts_utc", "left"
    )
    monthly = joined.groupBy("meter_id", "month_start").agg(
        F.count("*").alias("n_hours"),
        F.count_if(is_covered).alias("n_covered"),
        sum_where(is_covered, KWH).alias("covered_kwh"),
        sum_where(is_covered, COST).alias("stored_cost_euros"),
        sum_where(is_covered, repriced_cost).alias("interval_cost_euros"),
    )
    return label_months(monthly)


def settle_months(
    readings: DataFrame, prices: DataFrame, close_day: int, margin: float
) -> DataFrame:
    """Compute each meter's monthly bill both as of the billing close and from the latest data.

    Both inputs must contain only valid rows. A single aggregation selects each hour's version for both snapshots.
    """
    consumption = readings.groupBy("meter_id", "ts_local").agg(
        *_latest_per_snapshot("wh", DELIVERY_ORDER, close_day)
    )
    rates = prices.groupBy("ts_local").agg(
        *_latest_per_snapshot(PRICE, ("published_at", "price_id"), close_day)
    )
    aggs = []
    for snapshot in _BILLING_SNAPSHOTS:
        kwh = money.to_kwh(f"{snapshot}_wh")
        cost = money.spot_cost(kwh, f"{snapshot}_{PRICE}", margin)
        aggs += [
            F.count(cost).alias(f"{snapshot}_hours"),
            sum_where(cost.isNotNull(), kwh).alias(f"{snapshot}_kwh"),
            sum_where(cost.isNotNull(), cost).alias(f"{snapshot}_cost_euros"),
        ]
    hourly = consumption.join(broadcast_if_small(rates), "ts_local")
    monthly = hourly.groupBy(
        "meter_id", clock.month_start("ts_local").alias("month_start")
    ).agg(*aggs)
    adjustment = F.round(F.col("final_cost_euros") - F.col("closed_cost_euros"), 8)
    return label_months(monthly.withColumn("adjustment_euros", adjustment))


def year_over_year_cost_change(hourly: DataFrame, year: int, zone: str) -> DataFrame:
    """Decompose the year-over-year cost change per meter and month into consumption and price effects.

    Only local times for which the meter has data in both years are included.
    """
    is_current_year = F.col("cal_year") == year
    is_previous_year = F.col("cal_year") == year - 1
    time_of_day = clock.to_local_time("ts_utc", zone) - F.col("cal_date").cast(
        "timestamp_ntz"
    )
    by_local_time = hourly.groupBy(
        "meter_id",
        F.month("cal_date").alias("month_no"),
        F.day("cal_date"),
        time_of_day,
    ).agg(
        F.count_if(is_current_year).alias("n_hours"),
        sum_where(is_current_year, KWH).alias(KWH),
        sum_where(is_current_year, COST).alias(COST),
        sum_where(is_previous_year, KWH).alias("previous_kwh"),
        sum_where(is_previous_year, COST).alias("previous_cost_euros"),
        (F.bool_or(is_current_year) & F.bool_or(is_previous_year)).alias("is_matched"),
    )
    totals = sum_aggs("n_hours", KWH, COST, "previous_kwh", "previous_cost_euros")
    previous_kwh = F.when(F.abs("previous_kwh") > TOLERANCE, F.col("previous_kwh"))
    effects = {
        "use_effect_euros": (F.col(KWH) - previous_kwh)
        * F.col("previous_cost_euros")
        / previous_kwh,
        "price_effect_euros": F.col(COST)
        - F.col(KWH) * F.col("previous_cost_euros") / previous_kwh,
    }
    return (
        by_local_time.filter("is_matched")
        .groupBy("meter_id", "month_no")
        .agg(*totals)
        .withColumns(effects)
    )


def _floor_to_hour(micros: Column) -> Column:
    return micros - F.pmod(micros, HOUR_MICROS)


def _latest_per_snapshot(
    value_col: str, order_cols: tuple[str, str], close_day: int
) -> list[Column]:
    """Build aggregates for the latest value as of the billing close and the latest value overall.

    The close is 00:00 UTC on day ``close_day`` of the following month.
    """
    close_date = F.date_add(F.last_day(F.col("ts_local").cast("date")), close_day)
    close_ts = F.timestamp_seconds(
        F.unix_date(close_date).cast("bigint") * clock.DAY_SECONDS
    )
    version = F.struct(*order_cols, value_col)
    candidates = (F.when(F.col(order_cols[0]) <= close_ts, version), version)
    return [
        F.max(candidate)[value_col].alias(f"{snapshot}_{value_col}")
        for snapshot, candidate in zip(_BILLING_SNAPSHOTS, candidates, strict=True)
    ]
