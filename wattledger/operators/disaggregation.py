"""Disaggregate hourly consumption into base load, heating load and movable load.

* *Movable* load is a consumption burst, such as car charging or a sauna. It is the hour's entire
  excess over the daily median, if that excess is more than household appliances can explain.
* *Heating* load is modelled on a daily cold index: the part of the fleet-wide daily factor that is
  explained by heating degrees. Without temperature data, the index is inferred from the fleet as
  the factor's excess over its level on the mildest dates. A meter's heating is estimated from the
  regression slope of its daily consumption on the index. Until the meter has enough weather
  variation, the slope is shrunk towards the fleet's, scaled to the meter's size.
* *Base* load is the remainder, so the three components always sum to the hourly total.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattledger.operators.quantiles import with_median
from wattledger.operators.rollups import COST, KWH
from wattledger.operators.seasonal import daily_use, fit_seasons, lookup_by_day
from wattledger.operators.weather import heating_degrees
from wattledger.workspace import checkpoint_rows

# Fraction of dates assumed to need no heating.
MILD_SHARE = 0.1

# Weight of the fleet slope prior, as a sum of squared deviations of the cold index: about a month of weather.
FLEET_WEIGHT = 0.25

FIT_PASSES = 5


def disaggregate_load(
    hours: DataFrame, temperatures: DataFrame, min_burst_kwh: float
) -> DataFrame:
    """Split each hour's consumption and cost into base, heating and movable components."""
    meter_day_keys = ["meter_id", "cal_date"]
    excess = F.col(KWH) - F.greatest("median_kwh", F.lit(0.0))
    with_movable = (
        with_median(hours, meter_day_keys, KWH, "median_kwh")
        .withColumn(
            "movable_kwh", F.when(excess >= min_burst_kwh, excess).otherwise(0.0)
        )
        .withColumn("steady_kwh", F.col(KWH) - F.col("movable_kwh"))
    )

    days = checkpoint_rows(daily_use(with_movable, "steady_kwh"))
    factors = fit_seasons(days, FIT_PASSES).factors
    factor = lookup_by_day(F.unix_date("cal_date"), factors)
    degrees = dict(
        heating_degrees(days, temperatures)
        .select(F.unix_date("cal_date"), "degrees")
        .collect()
    )
    cold_index = lookup_by_day(
        F.unix_date("cal_date"), _daily_cold_index(factors, degrees)
    )

    meter_window = Window.partitionBy("meter_id")
    fleet_slope = F.try_divide(
        F.sum("use").over(meter_window), F.sum(factor).over(meter_window)
    )
    regularized_sxy = (
        F.regr_sxy("use", cold_index).over(meter_window) + FLEET_WEIGHT * fleet_slope
    )
    slope = regularized_sxy / (
        F.regr_sxx("use", cold_index).over(meter_window) + FLEET_WEIGHT
    )
    heating = days.select(
        *meter_day_keys, (slope * cold_index / 24).alias("expected_kwh")
    )

    # Computing the median already sorted the hours by meter and date, so this join doesn't reshuffle them.
    expected = F.coalesce("expected_kwh", F.lit(0.0))
    components = with_movable.join(heating, meter_day_keys, "left").withColumn(
        "heating_kwh", F.greatest(F.least(expected, "steady_kwh"), F.lit(0.0))
    )
    unit_cost = F.coalesce(F.try_divide(COST, KWH), F.lit(0.0))
    heating_cost = F.col("heating_kwh") * unit_cost
    movable_cost = F.col("movable_kwh") * unit_cost
    return components.select(
        "meter_id",
        "ts_utc",
        KWH,
        (F.col("steady_kwh") - F.col("heating_kwh")).alias("base_kwh"),
        "heating_kwh",
        "movable_kwh",
        COST,
        (F.col(COST) - heating_cost - movable_cost).alias("base_cost_euros"),
        heating_cost.alias("heating_cost_euros"),
        movable_cost.alias("movable_cost_euros"),
    )


def _daily_cold_index(
    factors: dict[int, float], degrees: dict[int, float]
) -> dict[int, float]:
    """Return each day's cold index, on the same scale as the fleet's daily factor."""
    factor_values = np.array(list(factors.values()))
    degree_values = np.array([degrees[day] for day in factors])
    if len(set(degree_values)) > 1:
        cold_index = (
            degree_values
            * np.cov(degree_values, factor_values)[0, 1]
            / degree_values.var(ddof=1)
        )
    else:
        cold_index = factor_values - np.quantile(
            factor_values if factors else [0.0], MILD_SHARE
        )
    return dict(zip(factors, np.fmax(cold_index, 0.0).tolist(), strict=True))
