"""Consumption modelling jobs: seasonality, clustering, forecasting, price sensitivity and anomaly detection."""

from __future__ import annotations

import json
from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from wattledger.operators import (
    clustering,
    disaggregation,
    forecast,
    seasonal,
    statistics,
    weather,
)
from wattledger.plans.inputs import read_hours
from wattledger.settings import DEFAULTS, Settings
from wattledger.sources.tables import read_table, read_table_or_empty
from wattledger.workspace import Output

CUTOFF = datetime(2026, 2, 1, tzinfo=ZoneInfo("Europe/Helsinki"))

_MODEL_WEIGHTS = "forecast_model/weights.json"
_MODEL_METERS = "forecast_model/meters"


def seasonal_usage_levels(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, passes: int = 10
) -> DataFrame:
    """Estimate each meter's seasonally adjusted annual consumption, even from only summer or winter data."""
    return seasonal.annual_estimates(read_hours(spark, data_dir, settings), passes)


def load_profile_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    clusters: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Cluster meters by daily load profile, and write the centroids to ``cluster_centres``."""
    profiles = clustering.build_load_profiles(read_hours(spark, data_dir, settings))
    assignments = clustering.assign_clusters(profiles, clusters, seed)
    centres = Output(spark, output_dir).save(
        "cluster_centres", clustering.cluster_centres(assignments)
    )
    return clustering.distances_to_centres(assignments, centres)


def consumption_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Train a day-ahead forecast model on the hours before ``cutoff``, and evaluate it on the remaining hours.

    The model is saved to ``forecast_model`` for ``forecast_with_saved_model``.
    """
    output = Output(spark, output_dir)
    model = forecast.train(read_hours(spark, data_dir, settings), cutoff)
    output.save(_MODEL_METERS, model.meters)
    (output / _MODEL_WEIGHTS).write_text(json.dumps(model.weights))
    return forecast_with_saved_model(spark, data_dir, output.uri, settings, cutoff)


def forecast_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    settings: Settings = DEFAULTS,
    start: datetime = CUTOFF,
) -> DataFrame:
    """Forecast from ``start`` onwards with the saved model, and report the model and baseline errors."""
    output = Output(spark, output_dir)
    if not (weights_json := (output / _MODEL_WEIGHTS).read_text()):
        raise FileNotFoundError(f"No forecast model has been saved in {output_dir}.")
    model = forecast.ForecastModel(
        json.loads(weights_json), spark.read.parquet((output / _MODEL_METERS).uri)
    )
    hourly_df = read_hours(spark, data_dir, settings)
    forecasts = output.save("forecasts", forecast.predict(model, hourly_df, start))
    output.report("forecast", forecast.mean_errors(forecasts))
    return forecasts


def price_sensitivity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Regress each meter's consumption on price, to show which meters consume less when prices are high."""
    return statistics.price_response(read_hours(spark, data_dir, settings))


def usage_anomalies(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    min_rows: int = 14,
    max_spreads: float = 6.0,
) -> DataFrame:
    """Flag hours that are outliers relative to the meter's typical consumption at that hour of day."""
    return statistics.detect_anomalies(
        read_hours(spark, data_dir, settings), min_rows, max_spreads
    )


def load_disaggregation(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    min_burst_kwh: float = 1.5,
) -> DataFrame:
    """Disaggregate hourly consumption and cost into base load, heating and flexible load such as EV charging."""
    temperatures = read_table_or_empty(spark, data_dir, "outdoor_temperatures")
    return disaggregation.disaggregate_load(
        read_hours(spark, data_dir, settings), temperatures, min_burst_kwh
    )


def heating_signature(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Regress each meter's daily consumption on heating degree days to get base load and kWh per degree day."""
    temperatures = read_table(spark, data_dir, "outdoor_temperatures")
    return weather.heating_signatures(
        read_hours(spark, data_dir, settings), temperatures
    )
