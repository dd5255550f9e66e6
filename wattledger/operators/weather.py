"""Compute heating degree days from outdoor temperatures and regress each meter's consumption on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.numbers import is_finite
from wattledger.operators.joins import broadcast_if_small
from wattledger.operators.rollups import KWH
from wattledger.operators.versions import latest_per_key
from wattledger.workspace import checkpoint_rows

# Daily mean temperature, in degrees Celsius, below which a building is assumed to need heating.
HEATING_BASE_TEMPERATURE = 17.0


def heating_degrees(dates: DataFrame, observations: DataFrame) -> DataFrame:
    """Compute the ``degrees`` below the heating base temperature for each distinct ``cal_date``.

    Missing temperatures are forward-filled; dates before the first observation get 0 heating degrees.
    The window is unpartitioned, but its size is bounded at one row per date.
    """
    valid_observations = observations.filter(
        F.col("cal_date").isNotNull() & is_finite("temperature_c")
    )
    latest_observations = latest_per_key(
        valid_observations, ["cal_date"], ["published_at", "observation_id"]
    )
    requested_dates = dates.select(
        "cal_date", F.lit(True).alias("is_wanted")
    ).distinct()
    temperature = F.last("temperature_c", ignorenulls=True).over(
        Window.orderBy("cal_date")
    )
    degrees = F.greatest(HEATING_BASE_TEMPERATURE - temperature, F.lit(0.0))
    calendar = requested_dates.join(latest_observations, "cal_date", "full").withColumn(
        "degrees", degrees
    )
    return calendar.filter("is_wanted").select("cal_date", "degrees")


def heating_signatures(hours: DataFrame, observations: DataFrame) -> DataFrame:
    """Fit a least-squares regression of daily consumption on heating degrees per meter.

    The coefficients are null if the heating degrees are constant. Daily consumption is 24 times
    the hourly mean, so a day with missing readings isn't mistaken for a mild one.
    """
    days = checkpoint_rows(
        hours.groupBy("meter_id", "cal_date").agg((24 * F.avg(KWH)).alias("use"))
    )
    days_with_degrees = days.join(
        broadcast_if_small(heating_degrees(days, observations)), "cal_date"
    )
    degrees_vary = F.min("degrees") < F.max("degrees")
    return days_with_degrees.groupBy("meter_id").agg(
        F.count("*").alias("n_days"),
        F.sum("degrees").alias("degree_days"),
        F.when(degrees_vary, F.regr_intercept("use", "degrees")).alias(
            "base_daily_kwh"
        ),
        F.when(degrees_vary, F.regr_slope("use", "degrees")).alias(
            "kwh_per_degree_day"
        ),
    )
