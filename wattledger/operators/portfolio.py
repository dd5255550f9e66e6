"""Customer-level and fleet-level aggregates across meters.

The data can be skewed, as one customer may own a large share of all meters. Hourly rows are therefore
always pre-aggregated map-side, on keys that include the time or the meter, before grouping by customer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions import clock, money
from wattledger.functions.columns import sum_where
from wattledger.functions.numbers import TOLERANCE, finite_or
from wattledger.operators.joins import (
    with_validity_intervals,
    join_summary,
    lookup_intervals,
)
from wattledger.operators.prices import PRICE
from wattledger.operators.quantiles import exact_quantiles
from wattledger.operators.rollups import COST, KWH, label_months, peak_aggs, sum_aggs
from wattledger.operators.series import top_rows, with_rank
from wattledger.settings import Settings

CUSTOMER_MONTH = ["customer_id", "month_start"]

# Base load, typical hour and robust peak.
LOAD_QUANTILES = {"p02_kwh": 0.02, "p50_kwh": 0.5, "p98_kwh": 0.98}

_SAMPLE_SALTS = 256


def costs_by_contract_terms(
    hours: DataFrame, saved_terms: DataFrame, defaults: Settings
) -> DataFrame:
    """Aggregate each customer's hours and compute spot and fixed costs under the contract terms in effect.

    Both costs are linear in consumption, so hours with the same terms can be summed before the
    as-of join. Rows are summed per customer and day, or per timestamp on days when new terms were saved.
    """
    # Use a separate join key: if the aggregation could reuse the join's partitioning, Spark wouldn't split a skewed day.
    saved_day = F.unix_date(clock.to_local_date("saved_at", defaults.zone)).alias(
        "day_no"
    )
    change_days = saved_terms.select(
        "customer_id", saved_day, F.lit(True).alias("terms_change")
    ).distinct()
    hourly_costs = hours.withColumns(
        {
            "day_no": F.unix_date("cal_date"),
            "market_cost": money.energy_cost(KWH, PRICE),
        }
    )
    totals = (
        join_summary(hourly_costs, change_days, ["customer_id", "day_no"], "left")
        .groupBy(
            "customer_id",
            "cal_date",
            F.when(F.col("terms_change"), F.col("ts_utc")).alias("instant"),
        )
        .agg(F.min("ts_utc").alias("ts_utc"), *sum_aggs(KWH, COST, "market_cost"))
        .drop("instant")
    )
    terms = with_validity_intervals(
        saved_terms, ["customer_id"], "saved_at", "setting_id"
    )
    margin = finite_or("spot_margin", defaults.spot_margin)
    fixed_price = finite_or("fixed_price", defaults.fixed_price)
    return lookup_intervals(
        totals, "ts_utc", terms, ["spot_margin", "fixed_price"], keys=["customer_id"]
    ).withColumns(
        {
            "month_start": clock.month_start("cal_date"),
            "spot_cost_euros": F.col("market_cost") + money.energy_cost(KWH, margin),
            "fixed_cost_euros": money.energy_cost(KWH, fixed_price),
        }
    )


def compare_contracts(
    hours: DataFrame, saved_terms: DataFrame, defaults: Settings
) -> DataFrame:
    """Compare spot and fixed pricing per customer and month, using the terms in effect for each hour."""
    meters = hours.select(*CUSTOMER_MONTH, "meter_id").distinct()
    months = (
        costs_by_contract_terms(hours, saved_terms, defaults)
        .unionByName(meters, allowMissingColumns=True)
        .groupBy(*CUSTOMER_MONTH)
        .agg(
            F.count("meter_id").alias("n_meters"),
            *sum_aggs(KWH, "spot_cost_euros", "fixed_cost_euros"),
        )
    )
    savings = F.col("fixed_cost_euros") - F.col("spot_cost_euros")
    return label_months(
        months.withColumns(
            {"savings_euros": savings, "verdict": money.verdict(savings)}
        )
    )


def audit_margins(
    hours: DataFrame, saved_terms: DataFrame, defaults: Settings
) -> DataFrame:
    """Compare the stored cost and its implied margin with the agreed terms, per customer and month."""
    months = costs_by_contract_terms(hours, saved_terms, defaults).groupBy(
        *CUSTOMER_MONTH
    )
    kwh, market_cost, stored_cost, agreed_cost = map(
        F.sum, (KWH, "market_cost", COST, "spot_cost_euros")
    )
    audit = months.agg(
        kwh.alias(KWH),
        stored_cost.alias("stored_cost_euros"),
        agreed_cost.alias("agreed_cost_euros"),
        (stored_cost - agreed_cost).alias("excess_euros"),
        money.effective_price(stored_cost - market_cost, kwh).alias("stored_margin"),
        money.effective_price(agreed_cost - market_cost, kwh).alias("agreed_margin"),
    )
    return label_months(audit)


def sweep_fixed_prices(hours: DataFrame, offers: Sequence[float]) -> DataFrame:
    """Count the meters for which spot was cheaper and sum the savings, per year and fixed-price offer."""
    years = hours.groupBy("meter_id", "cal_year").agg(*sum_aggs(KWH, COST))
    with_offers = years.withColumn(
        "fixed_price", F.explode(F.lit(sorted({float(offer) for offer in offers})))
    )
    savings = money.energy_cost(KWH, "fixed_price") - F.col(COST)
    return with_offers.groupBy("cal_year", "fixed_price").agg(
        F.count("*").alias("n_meters"),
        F.count_if(savings > TOLERANCE).alias("n_spot_cheaper"),
        sum_where(savings > TOLERANCE, savings).alias("winners_savings_euros"),
        F.sum(savings).alias("net_savings_euros"),
    )


def rank_savings(hours: DataFrame, fixed_price: float, count: int) -> DataFrame:
    """Return each month's top ``count`` meters by gain and by loss from spot pricing."""
    savings = F.round(money.energy_cost(F.sum(KWH), fixed_price) - F.sum(COST), 8)
    months = hours.groupBy("month_start", "meter_id").agg(
        savings.alias("savings_euros")
    )
    classified = months.filter(F.col("savings_euros") != 0).withColumn(
        "side", F.when(F.col("savings_euros") > 0, "gain").otherwise("loss")
    )
    ranked = top_rows(
        classified,
        ["month_start", "side"],
        [F.abs("savings_euros").desc(), "meter_id"],
        count,
    )
    return label_months(
        ranked.select("month_start", "side", "rank_no", "meter_id", "savings_euros")
    )


def customer_peaks(hours: DataFrame, zone: str) -> DataFrame:
    """Compute the coincident peak and the sum of individual meter peaks per customer and month."""
    loads = hours.groupBy("customer_id", "ts_utc").agg(
        F.round(F.sum(KWH), 6).alias("load")
    )
    customer_loads = loads.withColumn(
        "month_start", clock.month_start(clock.to_local_date("ts_utc", zone))
    )
    meter_peaks = hours.groupBy(*CUSTOMER_MONTH, "meter_id").agg(
        F.max(KWH).alias("meter_peaks_kwh")
    )
    months = customer_loads.unionByName(meter_peaks, allowMissingColumns=True).groupBy(
        *CUSTOMER_MONTH
    )
    return label_months(
        months.agg(
            F.count("meter_id").alias("n_meters"),
            *peak_aggs("load"),
            *sum_aggs("meter_peaks_kwh"),
        )
    )


def load_percentiles(hours: DataFrame) -> DataFrame:
    """Compute exact low, median and high percentiles of hourly consumption per customer and year."""
    quantiles = exact_quantiles(hours, ["customer_id", "cal_year"], KWH, LOAD_QUANTILES)
    return quantiles.withColumnRenamed("n_values", "n_hours")


def fleet_load(hours: DataFrame, zone: str) -> DataFrame:
    """Compute fleet-wide load and cost per timestamp, ranked by load within each year.

    Each meter has one row per timestamp, so the row count equals the meter count.
    """
    totals = (
        hours.groupBy("ts_utc", "customer_id")
        .agg(F.count("*").alias("n_meters"), *sum_aggs(KWH, COST))
        .groupBy("ts_utc")
        .agg(
            *sum_aggs("n_meters"),
            F.count("*").alias("n_customers"),
            *sum_aggs(KWH, COST),
        )
    )
    priced = totals.withColumns(
        {
            "effective_price": money.effective_price(COST, KWH),
            "cal_year": F.year(clock.to_local_date("ts_utc", zone)),
            "load": F.round(KWH, 6),
        }
    )
    ranked = with_rank(priced, ["cal_year"], [F.desc("load"), "ts_utc"], "load_rank")
    return ranked.withColumn("load_rank", F.col("load_rank").cast("int")).drop(
        "cal_year", "load"
    )


def sample_per_customer(hours: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample each customer's hours uniformly by keeping the ``size`` rows with the lowest seeded key hash."""
    points = hours.select("meter_id", "ts_utc", "customer_id", PRICE, KWH)
    hashed = points.withColumn("lot", F.xxhash64(F.lit(seed), "meter_id", "ts_utc"))
    salt = F.pmod(F.xxhash64("meter_id"), _SAMPLE_SALTS)
    return top_rows(
        hashed, ["customer_id"], ["lot", "meter_id", "ts_utc"], size, salt=salt
    ).select(*points.columns)
