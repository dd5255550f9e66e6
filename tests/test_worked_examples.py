"""Small cases with hand-calculated results: ties, DST transitions, division by zero and boundaries."""

from __future__ import annotations

import json
import math
from datetime import date, timedelta

import pytest

from tests.building import (
    clock,
    make_combined_csv,
    instant,
    month,
    make_reading_document,
    collect_sorted_rows,
)
from wattledger.plans import (
    charts,
    combine,
    dashboard,
    lake,
    models,
    portfolio,
    quality,
)

UPLOADED = instant("2026-02-10")


def hour(
    ts: str,
    kwh: float,
    price: float = 1.0,
    cost: float = 1.0,
    meter: int = 1,
    customer: int = 5,
) -> tuple:
    return (meter, customer, instant(ts), kwh, price, cost)


def reading(
    reading_id: int,
    local_time: str,
    wh: float | None,
    meter: int = 1,
    kind: str = "consumption",
) -> tuple:
    return (reading_id, meter, 5, kind, clock(local_time), wh, UPLOADED)


def about(*rows: tuple) -> list[tuple]:
    return [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in rows
    ]


@pytest.fixture
def recent_lake(tables) -> str:
    """Lake rows around a chart window that starts on Friday, 16 January."""
    usage = [
        ("2026-01-15 23:00", 99.0),
        ("2026-01-16 00:00", 1.0),
        ("2026-01-16 00:00", 1.0),
        ("2026-01-23 00:00", 4.0),
        ("2026-01-23 05:00", 12.0),
        ("2026-01-24 07:00", math.nan),
    ]
    return tables(
        consumption_lake=[
            (1, instant(ts), kwh, -2.0, None, UPLOADED) for ts, kwh in usage
        ]
    )


def test_daily_chart_counts_duplicates_and_sums_finite_consumption(spark, recent_lake):
    expected = [
        (1, date(2026, 1, 16), 2, 2.0),
        (1, date(2026, 1, 23), 2, 16.0),
        (1, date(2026, 1, 24), 1, 0.0),
    ]
    assert (
        collect_sorted_rows(charts.chart_daily_consumption(spark, recent_lake))
        == expected
    )


def test_hourly_chart_mean_is_null_without_finite_consumption(spark, recent_lake):
    expected = [(1, 0, 3, 2.0), (1, 5, 1, 12.0), (1, 7, 0, None)]
    assert (
        collect_sorted_rows(charts.chart_hourly_pattern(spark, recent_lake)) == expected
    )


def test_price_chart_keeps_duplicate_points(spark, recent_lake):
    assert collect_sorted_rows(
        charts.chart_price_vs_consumption(spark, recent_lake)
    ) == [(1, -2.0, kwh) for kwh in (1, 1, 4, 12)]


def test_week_pivot_leaves_empty_cells_null(spark, recent_lake):
    pivot_rows = collect_sorted_rows(
        charts.chart_week_pivot(spark, recent_lake), "weekday_no", "h00", "h05", "h07"
    )
    assert pivot_rows == [
        (4, 2.0, 12.0, None) if day == 4 else (day, None, None, None)
        for day in range(7)
    ]


def test_colour_bounds_interpolate_between_non_null_cells(spark, recent_lake):
    assert collect_sorted_rows(
        charts.heatmap_colour_bounds(spark, recent_lake)
    ) == about((1, 2, 2.2, 11.8))


@pytest.fixture
def month_end(tables) -> str:
    """Hourly rows across a month boundary: 22:00 UTC on 31 January is February in Helsinki."""
    hours = [
        ("01-30 10:00", 1, 2),
        ("01-30 11:00", 9, 6),
        ("01-31 21:00", 5, -1),
        ("01-31 22:00", 2, 3),
    ]
    return tables(
        consumption_data=[hour(f"2025-{ts}", kwh, price) for ts, kwh, price in hours]
    )


def test_daily_price_means_are_unweighted_and_reset_each_month(spark, month_end):
    expected = [
        (1, date(2025, 1, 30), 4.0, 4.0),
        (1, date(2025, 1, 31), -1.0, 3.0),
        (1, date(2025, 2, 1), 3.0, 3.0),
    ]
    assert collect_sorted_rows(dashboard.dashboard_prices(spark, month_end)) == expected


def test_axis_bounds_use_maximum_running_total(spark, month_end):
    assert collect_sorted_rows(dashboard.chart_axis_bounds(spark, month_end)) == about(
        (1, 2025, 11.0, 15.75, 4.4, 4.2)
    )


def test_trend_uses_30_day_window_and_364_day_lag(spark, tables):
    kwh_by_day = {0: 2.0, 29: 4.0, 30: 9.0, 364: 1.0, 365: 1.0}
    data_dir = tables(
        consumption_data=[
            hour(str(date(2025, 1, 5) + timedelta(n)), kwh)
            for n, kwh in kwh_by_day.items()
        ]
    )
    trend = [
        row[3:]
        for row in collect_sorted_rows(dashboard.rolling_usage_trend(spark, data_dir))
    ]
    assert trend == [
        (1, 2.0, None),
        (2, 3.0, None),
        (2, 6.5, None),
        (1, 1.0, 2.0),
        (2, 1.0, None),
    ]


def test_cheap_hour_usage_breaks_ties_by_earliest_hour(spark, tables):
    rows = [
        hour("2025-01-05 01:00", 1, 2),
        hour("2025-01-05 02:00", 3, 2),
        hour("2025-01-05 03:00", 0, 8),
    ]
    usage = dashboard.cheap_hour_usage(
        spark, tables(consumption_data=[*rows, hour("2025-02-05", 0)]), cheap_hours=1
    )
    assert collect_sorted_rows(usage) == about(
        (1, "2025-01", 4.0, 1.0, 0.25, 0.08), (1, "2025-02", 0.0, 0.0, None, 0.0)
    )


@pytest.fixture
def spring_feed(tables) -> str:
    """Readings and prices around the spring DST transition, which skips 03:00 on 30 March."""
    readings = [
        *[reading(1, "2025-03-30 03:00", 9000)] * 2,
        reading(2, "2025-03-30 03:00", 1000),
        reading(3, "2025-03-30 03:00", math.nan),
        reading(4, "2025-03-30 04:00", 2000),
        reading(5, "2025-04-01 00:30", 500),
    ]
    prices = [(1, "03:00", 99.0), (2, "03:00", 0.0), (3, "04:00", None)]
    price_rows = [
        (price_id, clock(f"2025-03-30 {time}"), price, UPLOADED)
        for price_id, time, price in prices
    ]
    return tables(meter_readings=readings, spot_prices=price_rows)


def test_deduplication_ignores_later_nan_and_maps_dst_gap_to_next_hour(
    spark, spring_feed
):
    deduplicated = collect_sorted_rows(
        quality.readings_deduplicate(spark, spring_feed),
        "reading_id",
        "ts_utc",
        "n_versions",
    )
    shared_ts = instant("2025-03-30 01:00")
    assert deduplicated == [
        (2, shared_ts, 2),
        (4, shared_ts, 1),
        (5, instant("2025-03-31 21:30"), 1),
    ]


def test_margin_applies_when_spot_price_is_zero(spark, spring_feed):
    costs = combine.feed_hourly_costs(spark, spring_feed)
    assert collect_sorted_rows(
        costs, "consumption_kwh", "price_cents_per_kwh", "cost_euros"
    ) == about((1.0, 0.0, 0.006))


def test_source_profile_counts_distinct_timestamps(spark, spring_feed):
    first = clock("2025-03-30 03:00")
    last = clock("2025-04-01 00:30")
    assert collect_sorted_rows(quality.source_profile(spark, spring_feed)) == [
        (1, "consumption", 3, first, last, 1, first, first)
    ]


def test_completeness_expects_23_hours_at_dst_start_and_includes_empty_days(
    spark, spring_feed
):
    days = [
        row[3:]
        for row in collect_sorted_rows(quality.daily_completeness(spark, spring_feed))
    ]
    assert days == [(23, 1, 22, 1), (24, 0, 24, 0), (24, 0, 24, 1)]


def test_reading_with_null_price_is_unpriced(spark, spring_feed):
    assert collect_sorted_rows(quality.unpriced_readings(spark, spring_feed)) == [
        (1, "2025-03", 2, 3.0, 1, 2.0, clock("2025-03-30 04:00")),
        (1, "2025-04", 1, 0.5, 1, 0.5, clock("2025-04-01 00:30")),
    ]


def test_revisions_skip_malformed_documents(spark, tables):
    ts0, ts1, ts2, ts3 = (
        f"2025-06-01T0{hour_of_day}:00:00" for hour_of_day in range(4)
    )
    documents = [
        make_reading_document(9, month(6, (ts0, 1), (ts1, 2), (ts2, 3))),
        make_reading_document(8, day=2, body="{"),
        make_reading_document(7, month(6, (ts3, 4), (ts1, 5), (ts0, 1)), day=3),
    ]
    changes = [
        row[3:]
        for row in collect_sorted_rows(
            quality.reading_revisions(spark, tables(reading_documents=documents))
        )
    ]
    assert changes == [
        (9, "changed", 2.0, 5.0),
        (9, "removed", 3.0, None),
        (9, "added", None, 4.0),
    ]


def test_offset_repair_accepts_both_offsets_in_dst_overlap_but_one_in_dst_gap(
    spark, tables
):
    timestamps = (
        "10-26T03:00:00+0300",
        "10-26T03:00:00+0200",
        "03-30T03:00:00+0200",
        "03-30T03:00:00+0300",
    )
    body = make_combined_csv(
        *(f"2025-{ts},1,1,1" for ts in (*timestamps, "06-01T00:00:00+0200"))
    )
    repairs = quality.fixed_offset_repair(
        spark, tables(combined_files=[(1, 1, 5, "a.csv", UPLOADED, body)])
    )
    assert collect_sorted_rows(repairs, "line_no", "repaired_text", "repaired_ts") == [
        (4, "2025-03-30T03:00:00+0200", instant("2025-03-30 01:00")),
        (5, "2025-06-01T00:00:00+0300", instant("2025-05-31 21:00")),
    ]


def test_netting_requires_both_series_and_ignores_timestamps(spark, tables):
    months = (
        month(5, (None, 1), netted=[]),
        month(None, ("noon", 500), (None, None), netted=[(None, 750)] * 2),
    )
    effect = quality.netting_effect(
        spark, tables(reading_documents=[make_reading_document(1, *months)])
    )
    assert collect_sorted_rows(effect) == [(1, 2025, 1, None, 1, 2, 0.5, 1.5, -1.0)]


@pytest.fixture
def four_meters(tables) -> str:
    """Four meters: against a fixed 8.5 c/kWh, two save 1 EUR each, one breaks even and one loses 2 EUR."""
    costs = {4: 7.5, 3: 7.5, 2: 8.5, 1: 10.5}
    return tables(
        consumption_data=[
            hour("2025-01-05", 100, cost=cost, meter=meter)
            for meter, cost in costs.items()
        ]
    )


def test_price_sweep_does_not_count_break_even_as_savings(spark, four_meters):
    sweep = portfolio.fixed_price_sweep(spark, four_meters, offers=[5.0, 8.5])
    assert collect_sorted_rows(sweep) == [
        (2025, 5.0, 4, 0, 0.0, -14.0),
        (2025, 8.5, 4, 2, 2.0, 0.0),
    ]


def test_savings_ranking_breaks_ties_by_meter_and_excludes_zero(spark, four_meters):
    ranking = [
        row[1:]
        for row in collect_sorted_rows(portfolio.savings_ranking(spark, four_meters))
    ]
    assert ranking == [("gain", 1, 3, 1.0), ("gain", 2, 4, 1.0), ("loss", 1, 1, -2.0)]


@pytest.fixture
def two_meters(tables) -> str:
    """Two meters with a combined hourly consumption of 4, 4 and 0 kWh."""
    usage = [(1, 1, 3), (1, 2, 0), (1, 3, 1), (2, 1, 1), (2, 2, 4), (2, 3, -1)]
    return tables(
        consumption_data=[
            hour(f"2025-01-05 0{hr}:00", kwh, meter=meter) for meter, hr, kwh in usage
        ]
    )


def test_customer_peak_is_earliest_hour_with_maximum_total_load(spark, two_meters):
    peaks = portfolio.customer_peak_hour(spark, two_meters)
    assert collect_sorted_rows(peaks) == [
        (5, "2025-01", 2, 4.0, instant("2025-01-05 01:00"), 7.0)
    ]


def test_customer_percentiles_are_computed_across_meters(spark, two_meters):
    assert collect_sorted_rows(
        portfolio.customer_load_percentiles(spark, two_meters)
    ) == about((5, 2025, 6, -0.9, 1.0, 3.9))


def test_fleet_load_breaks_ties_by_time_and_has_null_price_for_zero_load(
    spark, two_meters
):
    load = [
        row[1:]
        for row in collect_sorted_rows(portfolio.fleet_hourly_load(spark, two_meters))
    ]
    assert load == [
        (2, 1, 4.0, 2.0, 50.0, 1),
        (2, 1, 4.0, 2.0, 50.0, 2),
        (2, 1, 0.0, 2.0, None, 3),
    ]


def test_production_is_netted_hourly(spark, tables):
    readings = [
        reading(1, "2025-06-01 12:00", 1000),
        reading(2, "2025-06-01 12:00", 4000, meter=2, kind="production"),
        reading(3, "2025-06-01 23:00", 2000),
    ]
    balance = portfolio.net_metering_balance(spark, tables(meter_readings=readings))
    assert collect_sorted_rows(balance) == [(5, "2025-06", 3.0, 4.0, 1.0, 2.0, 3.0)]


def test_customers_are_linked_by_shared_login_or_non_empty_gsrn(spark, tables):
    def make_login(doc_id: int, **gsrn_by_customer: str) -> tuple:
        customers = {
            key: {"meteringpoints": [{"gsrn": gsrn}]}
            for key, gsrn in gsrn_by_customer.items()
        }
        return (doc_id, UPLOADED, json.dumps({"customer_datas": customers}))

    logins = [make_login(1, a="", b="1"), make_login(2, Z="1"), make_login(3, c="")]
    groups = portfolio.linked_customer_groups(spark, tables(customer_documents=logins))
    assert collect_sorted_rows(groups) == [
        ("Z", "Z", 3),
        ("a", "Z", 3),
        ("b", "Z", 3),
        ("c", "c", 1),
    ]


def test_price_regression_handles_falling_usage_constant_usage_and_constant_price(
    spark, tables
):
    points = {1: [(5, 1), (3, 2)], 2: [(4, 1), (4, 2)], 3: [(5, 1), (3, 1)]}
    rows = [
        hour(f"2025-01-0{5 + n}", *point, meter=meter)
        for meter in points
        for n, point in enumerate(points[meter])
    ]
    regressions = [
        row[3:]
        for row in collect_sorted_rows(
            models.price_sensitivity(spark, tables(consumption_data=rows))
        )
    ]
    assert regressions == about((-2.0, 7.0, -1.0), (0.0, 4.0, None), (None, None, None))


def test_anomalies_exclude_values_at_threshold_and_groups_of_13_rows(spark, tables):
    usage = [3, 16, *[9, 11] * 6]
    rows = [
        hour(f"2025-01-{n + 1:02d}", kwh, meter=meter)
        for meter in (1, 2)
        for n, kwh in enumerate(usage)
    ][:-1]
    anomalies = models.usage_anomalies(spark, tables(consumption_data=rows))
    assert collect_sorted_rows(anomalies) == [
        (1, instant("2025-01-01"), 3.0, 10.0, 1.0, "low")
    ]


def test_reconciliation_compares_all_rows_of_latest_upload_per_key(spark, tables):
    uploads = [
        (1, 9.0, 1),
        (1, 1.0, 2),
        (2, 1.0, 2),
        (2, 2.0, 2),
        (3, math.inf, 1),
        (5, 1.0, 1),
    ]
    lake_rows = [
        (
            1,
            instant(f"2025-01-0{day}"),
            kwh,
            1.0,
            1.0,
            instant(f"2025-02-0{upload_day}"),
        )
        for day, kwh, upload_day in uploads
    ]
    store_rows = [
        hour(f"2025-01-0{day}", kwh)
        for day, kwh in ((1, 1), (2, 1), (3, math.inf), (4, 1))
    ]
    result = lake.store_lake_reconciliation(
        spark, tables(consumption_data=store_rows, consumption_lake=lake_rows)
    )
    assert collect_sorted_rows(result) == [(1, "2025-01", 1, 2, 1, 1, 2)]
