"""Approximate aggregates using mergeable sketches, with a single scan and a shuffle size independent of row count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions import clock
from wattledger.operators.feed import is_usable
from wattledger.operators.portfolio import LOAD_QUANTILES
from wattledger.operators.rollups import KWH, label_months, sum_aggs

# 2^14 registers give a standard error of 0.8%, so a 5% error is about six standard errors.
HLL_LOG_REGISTERS = 14

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 500

PERIOD_FORMATS = ("yyyy-MM-dd", "yyyy-MM", "yyyy")


def week_quantiles(hours: DataFrame) -> DataFrame:
    """Estimate low, median and high consumption quantiles across all meters per weekday and hour."""
    estimates = F.percentile_approx(
        KWH, list(LOAD_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return hours.groupBy("weekday_no", "hour_of_day").agg(
        F.count("*").alias("n_hours"),
        *[estimates[index].alias(name) for index, name in enumerate(LOAD_QUANTILES)],
    )


def reporting_meters(feed: DataFrame) -> DataFrame:
    """Estimate distinct meters and customers per date, month and year by merging daily HyperLogLog sketches."""
    daily_sketches = (
        feed.filter(is_usable())
        .groupBy(F.col("ts_local").cast("date").alias("day"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("meter_id", HLL_LOG_REGISTERS).alias("meters"),
            F.hll_sketch_agg("customer_id", HLL_LOG_REGISTERS).alias("customers"),
        )
    )
    labels = F.array(*[F.date_format("day", pattern) for pattern in PERIOD_FORMATS])
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
        for name in ("meters", "customers")
    ]
    return (
        daily_sketches.withColumn("period_label", F.explode(labels))
        .groupBy("period_label")
        .agg(*sum_aggs("n_rows"), *estimates)
    )


def duplicate_share(lake: DataFrame) -> DataFrame:
    """Compute the lake's row count, approximate distinct meter-hours and duplicate rate per UTC month."""
    n_rows = F.count("*")
    n_keys = F.least(_approx_count_distinct("meter_id", "ts_time"), n_rows)
    months = (
        lake.filter(F.col("ts_time").isNotNull())
        .groupBy(
            clock.month_start(clock.to_local_date("ts_time", clock.UTC)).alias(
                "month_start"
            )
        )
        .agg(
            n_rows.alias("n_rows"),
            n_keys.alias("approx_keys"),
            (1 - n_keys / n_rows).alias("duplicate_share"),
        )
    )
    return label_months(months)


def _approx_count_distinct(*columns: str) -> Column:
    return F.hll_sketch_estimate(
        F.hll_sketch_agg(F.xxhash64(*columns), HLL_LOG_REGISTERS)
    )
