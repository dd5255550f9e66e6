"""Test reports, dashboard views and charts: hand-calculated results, row ordering and reconciliation of totals."""

from __future__ import annotations

import json
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.building import (
    clock,
    make_combined_csv,
    list_data_files,
    instant,
    collect_sorted_rows,
)
from tests.comparing import assert_same_rows
from wattledger import Settings
from wattledger.plans import charts, dashboard, portfolio, quality, reports, store


def hour(timestamp: str, kwh: float, cost: float = 1.0) -> tuple:
    return (1, 5, instant(timestamp), kwh, 10.0, cost)


@pytest.fixture
def one_file(tables) -> str:
    body = make_combined_csv(
        "2025-01-31T23:00:00+0200,60,4,3", "2025-02-01T00:00:00+0200,40,8,4"
    )
    return tables(combined_files=[(1, 2, 5, "a.csv", instant("2025-07-01"), body)])


def test_annual_report_text_formatting(spark, one_file):
    assert reports.annual_report_text(spark, one_file).first().asDict() == {
        "file_id": 1,
        "meter_id": 2,
        "consumption_text": "100.00 kWh",
        "spot_cost_text": "7.00 EUR",
        "fixed_cost_text": "8.50 EUR",
        "cost_at_mean_price_text": "6.00 EUR",
        "mean_price_text": "6.00 snt/kWh",
        "effective_price_text": "7.00 snt/kWh",
        "savings_text": "saved 1.50 EUR",
        "change_text": "17.65 % decrease",
        "verdict": "spot",
    }


def test_monthly_report_text_formatting(spark, one_file):
    assert collect_sorted_rows(
        reports.monthly_report_text(spark, one_file).drop("file_id", "meter_id")
    ) == [
        (
            "2025-01",
            "▼ 5.00 snt/kWh",
            "▼ 4.00 snt/kWh",
            "60.00 kWh",
            "3.00 EUR",
            "3.60 EUR",
            "saved 2.10 EUR",
        ),
        (
            "2025-02",
            "▲ 10.00 snt/kWh",
            "▼ 8.00 snt/kWh",
            "40.00 kWh",
            "4.00 EUR",
            "2.40 EUR",
            "spent more 0.60 EUR",
        ),
    ]


def test_monthly_report_text_matches_numeric_report(spark, data_dir):
    key_columns = ("file_id", "cal_month")
    text_rows = collect_sorted_rows(
        reports.monthly_report_text(spark, data_dir), *key_columns, "mean_price_text"
    )
    numeric_rows = collect_sorted_rows(
        reports.monthly_report_extended(spark, data_dir),
        *key_columns,
        "trend",
        "mean_price",
    )
    for (*_, text), (*_, trend, price) in zip(text_rows, numeric_rows, strict=True):
        trend_symbol, price_text, _ = text.split()
        assert (trend_symbol, float(price_text)) == (
            trend,
            pytest.approx(price, abs=0.00501),
        )


def test_annual_report_text_matches_numeric_report(spark, data_dir):
    text_rows = collect_sorted_rows(
        reports.annual_report_text(spark, data_dir),
        "file_id",
        "savings_text",
        "effective_price_text",
    )
    numeric_rows = collect_sorted_rows(
        reports.annual_report(spark, data_dir),
        "file_id",
        "savings_euros",
        "effective_price",
        "verdict",
    )
    for (_, savings_text, price_text), (_, savings, price, verdict) in zip(
        text_rows, numeric_rows, strict=True
    ):
        assert savings_text.startswith("saved" if verdict == "spot" else "spent more")
        assert float(savings_text.split()[-2]) == pytest.approx(
            abs(savings), abs=0.00501
        )
        assert (price_text and float(price_text.split()[0])) == pytest.approx(
            price, abs=0.00501
        )


def test_zero_fixed_price_is_preserved(spark, one_file):
    report_df = reports.annual_report(spark, one_file, Settings(fixed_price=0))
    assert collect_sorted_rows(
        report_df, "fixed_cost_euros", "savings_percent", "verdict"
    ) == [(0.0, None, "fixed")]


@pytest.mark.parametrize(
    ("job", "key", "order"),
    [
        (reports.monthly_report, "file_id", "cal_month"),
        (reports.monthly_report_extended, "file_id", "cal_month"),
        (charts.recent_hours_scan, "meter_id", "ts_time"),
    ],
)
def test_rows_are_sorted_by_time_within_each_key(spark, odd_dir, job, key, order):
    assert (
        job(spark, odd_dir)
        .toArrow()
        .to_pandas()
        .groupby(key)[order]
        .is_monotonic_increasing.all()
    )


def test_price_lookup_uses_first_matching_interval_of_latest_document(spark, tables):
    def make_interval_document(doc_id: int, fetch_time: str, *entries: tuple) -> tuple:
        prices = [
            {
                "price": price,
                "startDate": f"2025-06-01T{start}:00Z",
                "endDate": f"2025-06-01T{end}:00Z",
            }
            for start, end, price in entries
        ]
        return (
            doc_id,
            instant(f"2025-06-01 {fetch_time}"),
            json.dumps({"prices": prices}),
        )

    documents = [
        make_interval_document(
            1, "00:30", ("00:00", "02:00", 4), ("01:00", "09:00", 9)
        ),
        make_interval_document(2, "05:00"),
    ]
    requests = [
        (n, 5, instant(f"2025-06-01 {time}"))
        for n, time in enumerate(["00:00", "01:30", "02:00", "05:00"])
    ]
    result_df = reports.current_price_lookup(
        spark, tables(interval_documents=documents, price_requests=requests)
    )
    expected = [(0, None, None), (1, 1, 4.0), (2, 1, 9.0), (3, 2, None)]
    assert (
        collect_sorted_rows(result_df, "request_id", "doc_id", "price_cents_per_kwh")
        == expected
    )


def test_cumulative_sums_reset_per_month_or_year(spark, tables):
    data_dir = tables(
        consumption_data=[
            hour("2025-01-30", 1),
            hour("2025-01-31", 2),
            hour("2025-01-31 22:00", 4),
        ]
    )
    local_df = dashboard.dashboard_consumption(spark, data_dir)
    assert collect_sorted_rows(local_df, "month_cumulative_kwh") == [(1,), (3,), (4,)]
    utc_df = dashboard.dashboard_consumption(spark, data_dir, Settings(zone="UTC"))
    assert collect_sorted_rows(utc_df, "month_cumulative_kwh") == [(1,), (7,)]
    assert collect_sorted_rows(
        store.cumulative_table_build(spark, data_dir), "cumulative_consumption_kwh"
    ) == [(1,), (3,), (7,)]


def test_peak_ties_resolve_to_earliest_timestamp(spark, tables):
    hourly_rows = [
        hour("2025-06-01 02:00", 5),
        hour("2025-06-01 01:00", 5),
        hour("2025-06-01", 4),
    ]
    data_dir = tables(consumption_data=hourly_rows)
    assert collect_sorted_rows(
        dashboard.dashboard_overview(spark, data_dir), "peak_ts"
    ) == [(instant("2025-06-01 01:00"),)]


def test_short_gaps_are_linearly_interpolated(spark, tables):
    data_dir = tables(
        consumption_data=[
            hour("2025-03-30", 1),
            hour("2025-03-30 03:00", 4),
            hour("2025-04-30", 9),
        ]
    )
    assert collect_sorted_rows(
        quality.reading_gap_fill(spark, data_dir), "estimated_kwh"
    ) == [(2.0,), (3.0,)]
    assert collect_sorted_rows(
        quality.reading_gaps(spark, data_dir), "missing_hours"
    ) == [(2,), (740,)]


def test_contract_terms_take_effect_from_saved_timestamp(spark, tables):
    data_dir = tables(
        consumption_data=[hour(f"2025-06-01 0{n}:00", 100) for n in range(3)],
        customer_settings=[
            (1, 5, instant("2025-06-01 01:00"), 0.0, 20.0),
            (2, 5, instant("2025-06-01 01:30"), 2.0, None),
        ],
    )
    monthly_df = portfolio.customer_contract_comparison(spark, data_dir)
    assert collect_sorted_rows(monthly_df, "spot_cost_euros", "fixed_cost_euros") == [
        pytest.approx((10.6 + 10 + 12, 8.5 + 20 + 8.5))
    ]


def test_margin_audit_reports_excess_cost_for_incorrect_margin(spark, tables):
    data_dir = tables(
        consumption_data=[hour("2025-06-01", 100, cost=11.0)],
        customer_settings=[(1, 5, instant("2025-01-01"), 0.25, None)],
    )
    audit_rows = collect_sorted_rows(
        portfolio.margin_audit(spark, data_dir),
        "excess_euros",
        "stored_margin",
        "agreed_margin",
    )
    assert audit_rows == [(0.75, 1.0, 0.25)]


def test_production_in_low_price_hours_has_capture_price_below_mean(spark, tables):
    timestamps = [clock(f"2025-06-01 {n}:00") for n in (12, 13, 14)]
    received_at = instant("2025-06-02")
    data_dir = tables(
        meter_readings=[
            (n, 1, 5, "production", timestamps[n], wh, received_at)
            for n, wh in enumerate((3000, 1000, 500))
        ],
        spot_prices=[
            (1, timestamps[0], 0.0, received_at),
            (2, timestamps[1], 25.0, received_at),
        ],
    )
    assert collect_sorted_rows(portfolio.production_value(spark, data_dir)) == [
        (1, "2025-06", 4.5, 0.5, 0.25, 6.25, 0.5)
    ]


@pytest.mark.parametrize(
    ("job", "use"),
    [
        (dashboard.dashboard_consumption, "consumption_kwh"),
        (dashboard.dashboard_monthly_cost, "consumption_kwh"),
        (dashboard.dashboard_patterns, "total_kwh"),
        (dashboard.calendar_basis_totals, "utc_kwh"),
    ],
)
def test_dashboard_totals_reconcile_with_overview(spark, sample_dir, job, use):
    def sum_by_meter(df, column):
        return df.groupBy("meter_id").agg(F.sum(column).alias("kwh"))

    overview_df = dashboard.dashboard_overview(spark, sample_dir)
    assert_same_rows(
        sum_by_meter(job(spark, sample_dir), use),
        sum_by_meter(overview_df, "consumption_kwh"),
    )


def test_writes_only_selected_charts_and_heatmap_starts_on_monday(
    spark, tables, output_dir
):
    timestamps = ("2025-06-07 23:59", "2025-06-08 00:00", "2025-07-01 00:00")
    data_dir = tables(
        consumption_lake=[
            (1, instant(ts), 1.0, 1.0, 1.0, instant("2025-07-02")) for ts in timestamps
        ]
    )
    run_time = datetime.fromisoformat("2025-06-11T01:00+03:00")
    chart_dfs = charts.write_charts(
        spark, data_dir, output_dir, ["daily", "heatmap"], run_time, days=2
    )

    assert [
        str(day) for (day,) in collect_sorted_rows(chart_dfs["daily"], "cal_date")
    ] == ["2025-06-08", "2025-07-01"]
    assert sorted(folder.name for folder in (output_dir / "charts").iterdir()) == [
        "daily",
        "heatmap",
    ]
    heatmap = pq.read_table(sorted(list_data_files(output_dir / "charts/heatmap")))
    assert heatmap["weekday_no"].to_pylist() == list(range(7))
    with pytest.raises(ValueError, match="pie"):
        charts.write_charts(spark, data_dir, output_dir, ["pie"])
