"""Verify that the models recover known patterns from synthetic meter data and generalize to held-out hours."""

from __future__ import annotations

import math
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import instant, read_report, collect_sorted_rows
from tests.comparing import assert_same_rows, run_sql
from wattledger import Settings
from wattledger.operators import forecast
from wattledger.plans import models
from wattledger.plans.models_sql import SEASONAL_USAGE_LEVELS
from wattledger.plans.shared_sql import HOURS
from wattledger.sources.tables import read_table

UTC_SETTINGS = Settings(zone="UTC")


def make_consumption_rows(
    meter_id: int, days: range, usage_fn, start: str = "2025-01-01"
) -> list[tuple]:
    """Build hourly consumption_data rows with ``usage_fn(day, hour)`` kWh, priced at 10 cents per kWh."""
    hourly_slots = [
        (day, hour, instant(start) + timedelta(days=day, hours=hour))
        for day in days
        for hour in range(24)
    ]
    return [
        (meter_id, 1, ts, float(usage_fn(day, hour)), 10.0, usage_fn(day, hour) / 10)
        for day, hour, ts in hourly_slots
    ]


def seasonal_heating_factor(day: int) -> float:
    return max(math.cos(2 * math.pi * day / 365), 0)


def test_winter_only_and_summer_only_meters_get_same_annual_estimate(spark, tables):
    def compute_usage(day, _):
        return 1 + 2 * seasonal_heating_factor(day)

    rows = (
        make_consumption_rows(1, range(365), compute_usage)
        + make_consumption_rows(2, range(30), compute_usage)
        + make_consumption_rows(3, range(170, 200), compute_usage)
    )
    levels_df = models.seasonal_usage_levels(
        spark, tables(consumption_data=rows), UTC_SETTINGS
    )
    estimates = collect_sorted_rows(levels_df, "estimated_annual_kwh")
    np.testing.assert_allclose(
        estimates, sum(24 * compute_usage(day, 0) for day in range(365)), rtol=0.01
    )


def test_seasonal_fit_handles_outlier_dates(spark, tables):
    rows = make_consumption_rows(
        1, range(3), lambda day, _: 1 + day
    ) + make_consumption_rows(2, range(2), lambda *_: 5)
    rows += make_consumption_rows(
        1, range(1), lambda *_: 2, start="1930-01-01"
    ) + make_consumption_rows(2, range(1), lambda *_: 3, start="9999-01-01")
    data_dir = tables(consumption_data=rows)
    assert_same_rows(
        models.seasonal_usage_levels(spark, data_dir),
        run_sql(SEASONAL_USAGE_LEVELS, data_dir),
    )


def test_clusters_are_compact_and_centroid_distances_are_correct(
    spark, sample_dir, output_dir
):
    means = run_sql(
        f"WITH {HOURS} SELECT meter_id, hour_of_day, avg(kwh) AS kwh FROM hours GROUP BY ALL",
        sample_dir,
    )
    means_by_hour = means.to_pandas().pivot(
        index="meter_id", columns="hour_of_day", values="kwh"
    )
    profiles = means_by_hour.div(means_by_hour.abs().sum(axis=1), axis=0).dropna()

    assignments = collect_sorted_rows(
        models.load_profile_clusters(spark, sample_dir, output_dir)
    )
    meter_ids, clusters, distances = zip(*assignments, strict=True)
    assert list(meter_ids) == list(profiles.index)
    assert set(clusters) == set(range(5))
    centroids = profiles.groupby(np.array(clusters)).mean().to_numpy()
    centroid_distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids, axis=2
    )
    np.testing.assert_allclose(
        distances, centroid_distances[range(len(clusters)), clusters], atol=1e-12
    )
    assert (centroid_distances.argmin(axis=1) == clusters).mean() >= 0.95
    assert (
        np.square(distances).sum()
        <= 0.6 * np.square(profiles - profiles.mean()).to_numpy().sum()
    )
    saved_centroids = collect_sorted_rows(
        spark.read.parquet(str(output_dir / "cluster_centres")), "cluster_no", "centre"
    )
    np.testing.assert_allclose([centroid for _, centroid in saved_centroids], centroids)


def test_clusters_do_not_depend_on_the_row_order(spark, sample_dir, tmp_path):
    consumption_df = read_table(spark, sample_dir, "consumption_data")
    consumption_df.repartition(5).write.parquet(
        str(tmp_path / "consumption_data.parquet")
    )
    assert_same_rows(
        models.load_profile_clusters(spark, tmp_path),
        models.load_profile_clusters(spark, sample_dir),
    )


@pytest.mark.parametrize("n_shapes", [0, 1, 3])
def test_few_distinct_profiles_get_one_cluster_each_and_invalid_profiles_are_excluded(
    spark, tables, n_shapes
):
    rows = (
        make_consumption_rows(100, range(1), lambda *_: 0)
        + make_consumption_rows(101, range(1), lambda *_: 1)[1:]
    )
    for n in range(3 * n_shapes):
        rows += make_consumption_rows(
            n, range(2), lambda _, hour, n=n: (n + 1) * (0.1 + (hour == n // 3))
        )
    assignments = collect_sorted_rows(
        models.load_profile_clusters(spark, tables(consumption_data=rows))
    )
    assert [meter_id for meter_id, *_ in assignments] == list(range(3 * n_shapes))
    assert {cluster for _, cluster, _ in assignments} == set(range(n_shapes))
    assert all(distance < 1e-12 for *_, distance in assignments)


def test_forecasts_cover_the_held_out_hours_and_beat_the_baseline(
    spark, data_dir, output_dir
):
    forecast_df = models.consumption_forecast(spark, data_dir, output_dir)
    expected = run_sql(
        f"""WITH {HOURS}
        SELECT meter_id, ts_utc, kwh AS actual_kwh, avg(kwh) FILTER (cal_month < '2026-02') OVER own AS baseline_kwh
        FROM hours WINDOW own AS (PARTITION BY meter_id)
        QUALIFY cal_month >= '2026-02' AND count(*) FILTER (cal_month < '2026-02') OVER own >= 168""",
        data_dir,
    )
    assert_same_rows(forecast_df.drop("predicted_kwh"), expected)
    if expected.num_rows:
        actual, baseline, predicted = np.array(
            collect_sorted_rows(
                forecast_df, "actual_kwh", "baseline_kwh", "predicted_kwh"
            )
        ).T
        assert (
            np.abs(predicted - actual).mean() <= 0.85 * np.abs(baseline - actual).mean()
        )
        assert read_report(output_dir, "forecast")["model_error_kwh"] == pytest.approx(
            np.abs(predicted - actual).mean()
        )


def test_forecast_has_no_data_leakage_from_last_24_hours(spark, sample_dir, tmp_path):
    change_point = instant("2026-02-05 10:00")
    consumption_df = read_table(spark, sample_dir, "consumption_data")
    unaligned_df = consumption_df.where(F.col("ts_utc") == change_point).withColumn(
        "ts_utc", F.lit(change_point + timedelta(minutes=30))
    )
    perturbed_kwh = F.col("consumption_kwh") + F.when(
        F.col("ts_utc") > change_point, 100
    ).otherwise(0)
    perturbed_input_df = consumption_df.union(unaligned_df).withColumn(
        "consumption_kwh", perturbed_kwh
    )
    perturbed_input_df.write.parquet(str(tmp_path / "consumption_data.parquet"))

    original_df, perturbed_df = (
        models.consumption_forecast(spark, input_dir).drop("actual_kwh")
        for input_dir in (sample_dir, tmp_path)
    )
    within_horizon = (F.col("ts_utc") <= change_point + timedelta(hours=24)) & (
        F.minute("ts_utc") == 0
    )
    assert_same_rows(
        perturbed_df.where(within_horizon), original_df.where(within_horizon)
    )
    assert (
        perturbed_df.agg(F.avg("predicted_kwh")).first()[0]
        > original_df.agg(F.avg("predicted_kwh")).first()[0] + 1
    )


def test_saved_model_forecasts_without_retraining_after_long_gap(
    spark, tables, output_dir, monkeypatch
):
    data_dir = tables(
        consumption_data=make_consumption_rows(1, range(7), lambda _, hour: hour)
    )
    assert models.consumption_forecast(spark, data_dir, output_dir).isEmpty()

    monkeypatch.delattr(forecast, "train")
    tables(
        consumption_data=make_consumption_rows(
            1, range(2), lambda _, hour: hour, start="2026-02-02"
        )
    )
    forecasts = collect_sorted_rows(
        models.forecast_with_saved_model(spark, data_dir, output_dir),
        "ts_utc",
        "predicted_kwh",
    )
    assert [kwh for _, kwh in forecasts] == pytest.approx([11.5] * 24 + list(range(24)))


def test_unaligned_late_evening_reading_is_bucketed_to_next_midnight(spark, tables):
    rows = make_consumption_rows(1, range(7), lambda *_: 1.0)
    rows += [
        (1, 5, instant(ts), 9.0, 1.0, 1.0)
        for ts in ("2026-02-02 23:30", "2026-02-04 00:00")
    ]
    forecast_df = models.consumption_forecast(spark, tables(consumption_data=rows))
    assert collect_sorted_rows(forecast_df, "ts_utc", "predicted_kwh")[-1][
        1
    ] == pytest.approx(9.0)


def test_disaggregated_loads_sum_to_hourly_totals(spark, data_dir):
    loads_df = models.load_disaggregation(spark, data_dir)
    assert loads_df.where("heating_kwh < 0 OR movable_kwh < 0").isEmpty()
    totals_df = loads_df.selectExpr(
        "meter_id",
        "ts_utc",
        "base_kwh + heating_kwh + movable_kwh AS kwh",
        "base_cost_euros + heating_cost_euros + movable_cost_euros AS cost",
    )
    assert_same_rows(
        totals_df,
        run_sql(
            f"WITH {HOURS} SELECT meter_id, ts_utc, kwh, cost FROM hours", data_dir
        ),
    )


def test_disaggregation_recovers_synthetic_heating_and_charging_loads(spark, tables):
    sampled_days = range(0, 365, 3)
    rows = (
        make_consumption_rows(
            1, sampled_days, lambda day, _: 0.5 + 2 * seasonal_heating_factor(day)
        )
        + make_consumption_rows(
            2,
            sampled_days,
            lambda day, hour: 0.3 + 7 * (hour in (1, 2) and day % 2 == 0),
        )
        + make_consumption_rows(
            3, range(0, 80, 3), lambda day, _: 0.4 + seasonal_heating_factor(day)
        )
    )
    loads_df = models.load_disaggregation(
        spark, tables(consumption_data=rows), UTC_SETTINGS
    )
    means = collect_sorted_rows(
        loads_df.groupBy("meter_id").avg("base_kwh", "heating_kwh", "movable_kwh")
    )
    expected = [
        (
            1,
            0.5,
            2 * np.mean([seasonal_heating_factor(day) for day in sampled_days]),
            0,
        ),
        (2, 0.3, 0, 7 / 24),
        (3, 0.4, np.mean([seasonal_heating_factor(day) for day in range(0, 80, 3)]), 0),
    ]
    np.testing.assert_allclose(means, expected, atol=0.1)


def test_meter_with_short_history_uses_fleet_heating_estimate(spark, tables):
    def compute_usage(day, _):
        return 0.5 + 2 * seasonal_heating_factor(day)

    rows = (
        make_consumption_rows(1, range(0, 365, 3), compute_usage)
        + make_consumption_rows(2, range(0, 4, 3), compute_usage)
        + make_consumption_rows(3, range(180, 184, 3), compute_usage)
    )
    loads_df = models.load_disaggregation(
        spark, tables(consumption_data=rows), UTC_SETTINGS
    ).where("meter_id > 1")
    np.testing.assert_allclose(
        collect_sorted_rows(loads_df.groupBy("meter_id").avg("heating_kwh")),
        [(2, 2), (3, 0)],
        atol=0.1,
    )


def test_temperature_data_separates_continuous_heating_from_base_load(spark, tables):
    heating_degrees = [10 + day % 5 for day in range(60)]
    start_ts = instant("2025-01-01")
    data_dir = tables(
        consumption_data=make_consumption_rows(
            1,
            range(60),
            lambda day, _: 0.5 + 0.1 * heating_degrees[day],
            start="2025-01-01",
        ),
        outdoor_temperatures=[
            (n, start_ts.date() + timedelta(n), 17.0 - heating_degrees[n], start_ts)
            for n in range(60)
        ],
    )
    loads_df = models.load_disaggregation(spark, data_dir, UTC_SETTINGS)
    np.testing.assert_allclose(
        collect_sorted_rows(loads_df.groupBy().avg("base_kwh", "heating_kwh")),
        [(0.5, 1.2)],
        atol=0.01,
    )
    np.testing.assert_allclose(
        collect_sorted_rows(models.heating_signature(spark, data_dir, UTC_SETTINGS)),
        [(1, 60, 720, 12, 2.4)],
    )
