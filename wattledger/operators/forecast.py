"""Day-ahead forecasts of hourly consumption per meter.

Each forecast is a weighted sum of lag features: the meter's recent consumption at the same time of
day, lagged by at least 24 hours. Features are computed per meter, but the weights are fitted on
the whole fleet, so a week of data is enough for a new meter.

Hourly rows are aggregated map-side into one row per meter and day, and only those rows are shuffled
and sorted to compute the lags. Days are in UTC, so a one-day lag is always exactly 24 hours.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.clock import HOUR_MICROS, UTC, to_local_date
from wattledger.functions.numbers import finite_or
from wattledger.operators.joins import join_summary
from wattledger.operators.patterns import HOURS
from wattledger.operators.rollups import KWH

# Each feature averages consumption at the same hour over these lags, in days; the last is the most stable.
FEATURES = {
    "same_weekday": (7, 14, 21),
    "yesterday": (1,),
    "last_week": (1, 2, 3, 4, 5, 6, 7),
}
DAYS_BACK = sorted(set().union(*FEATURES.values()))

MIN_TRAINING_HOURS = 168

# Minimum scale in kWh, so that hours with near-zero consumption don't get unbounded weight in the fit.
_LEAST_SCALE = 0.1


@dataclass(frozen=True)
class ForecastModel:
    """Fitted feature ``weights``, and ``meters`` with the ``baseline_kwh`` of each known meter."""

    weights: dict[str, float]
    meters: DataFrame


def train(hours: DataFrame, cutoff: datetime) -> ForecastModel:
    """Fit the model by least squares on the hours before the cutoff.

    The normal equations need a dozen sums, computed in one pass. Each example is first normalized
    by its own magnitude, so that large meters and spikes don't dominate the fit.
    """
    history = hours.filter(F.col("ts_utc") < cutoff)
    hourly_lags = _daily_use_with_lags(history).select(
        "*", F.posexplode("use").alias("hour", KWH)
    )
    # A missing feature makes the scale null, which excludes the hour from all sums.
    scale = finite_or(
        sum((F.abs(name) for name in (KWH, *FEATURES)), F.lit(_LEAST_SCALE))
    )
    examples = hourly_lags.withColumns(_features()).withColumn("scale", scale)
    scaled = examples.select(
        *[(F.col(name) / F.col("scale")).alias(name) for name in (*FEATURES, KWH)]
    )
    products = [F.sum(F.col(a) * F.col(b)) for a in FEATURES for b in scaled.columns]
    moments = np.array(
        [value or 0.0 for value in scaled.agg(*products).first()]
    ).reshape(len(FEATURES), -1)

    # Solve for an offset from uniform weights, so they remain the default where the fit is underdetermined.
    gram, target = moments[:, :-1], moments[:, -1]
    uniform_weights = np.full(len(FEATURES), 1 / len(FEATURES))
    weights = (
        uniform_weights
        + np.linalg.lstsq(gram, target - gram @ uniform_weights, rcond=1e-9)[0]
    )

    meters = history.groupBy("meter_id").agg(
        F.count("*").alias("n_hours"), F.avg(KWH).alias("baseline_kwh")
    )
    eligible_meters = meters.filter(F.col("n_hours") >= MIN_TRAINING_HOURS).drop(
        "n_hours"
    )
    return ForecastModel(
        dict(zip(FEATURES, weights.tolist(), strict=True)), eligible_meters
    )


def predict(model: ForecastModel, hours: DataFrame, start: datetime) -> DataFrame:
    """Return predicted, actual and baseline hourly consumption for known meters from ``start`` onwards.

    Future hours may be passed with null consumption. A meter without recent history falls back
    to its baseline.
    """
    targets = _with_utc_day_and_hour(hours.filter(F.col("ts_utc") >= start), F.floor)
    recent = hours.filter(F.col("ts_utc") >= start - timedelta(days=DAYS_BACK[-1] + 1))
    days = join_summary(_daily_use_with_lags(recent), model.meters, ["meter_id"])

    fallback = F.coalesce(*reversed(FEATURES), "baseline_kwh")
    forecast = sum(
        weight * F.coalesce(name, fallback) for name, weight in model.weights.items()
    )
    predicted = F.coalesce(finite_or(forecast), "baseline_kwh").alias("predicted_kwh")
    with_features = targets.join(days, ["meter_id", "day"]).withColumns(_features())
    return with_features.select(
        "meter_id", "ts_utc", F.col(KWH).alias("actual_kwh"), "baseline_kwh", predicted
    )


def mean_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of the model and of the baseline."""
    return forecasts.agg(
        F.count("*").alias("n_hours"),
        F.avg(F.abs(F.col("predicted_kwh") - F.col("actual_kwh"))).alias(
            "model_error_kwh"
        ),
        F.avg(F.abs(F.col("baseline_kwh") - F.col("actual_kwh"))).alias(
            "baseline_error_kwh"
        ),
    )


def _with_utc_day_and_hour(
    hours: DataFrame, round_fn: Callable[[Column], Column]
) -> DataFrame:
    """Add the UTC epoch ``day`` and the ``hour`` of day, rounded with ``round_fn``."""
    micros = F.unix_micros("ts_utc")
    hour = round_fn(F.pmod(micros, len(HOURS) * HOUR_MICROS) / HOUR_MICROS).cast("int")
    day = F.unix_date(to_local_date("ts_utc", UTC)) + (hour == len(HOURS)).cast("int")
    return hours.withColumns({"day": day, "hour": hour % len(HOURS)})


def _daily_use_with_lags(hours: DataFrame) -> DataFrame:
    """Return one row per meter and day, with an hourly ``use`` array and its n-day lags as ``back_<n>``.

    Off-hour timestamps are rounded up to the next hour to avoid look-ahead leakage.
    """
    by_hour = F.array(
        *[F.avg(F.when(F.col("hour") == hour, F.col(KWH))) for hour in HOURS]
    )
    days = (
        _with_utc_day_and_hour(hours, F.ceil)
        .groupBy("meter_id", "day")
        .agg(by_hour.alias("use"))
    )
    meter_window = Window.partitionBy("meter_id").orderBy("day")
    return days.withColumns(
        {
            f"back_{n}": F.first("use").over(meter_window.rangeBetween(-n, -n))
            for n in DAYS_BACK
        }
    )


def _features() -> dict[str, Column]:
    """Build the feature columns for a row's ``hour``; a feature is null if all its lags are missing."""

    def average_lags(lag_days: tuple[int, ...]) -> Column:
        lag_values = [F.get(f"back_{n}", "hour") for n in lag_days]
        total = sum(F.coalesce(value, F.lit(0.0)) for value in lag_values)
        return F.try_divide(
            total, sum(value.isNotNull().cast("double") for value in lag_values)
        )

    return {name: average_lags(lag_days) for name, lag_days in FEATURES.items()}
