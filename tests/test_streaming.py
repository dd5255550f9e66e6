"""Streaming results must depend only on the input rows, regardless of order, batching or restarts."""

from __future__ import annotations

import random
from datetime import timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import (
    clock,
    list_data_files,
    instant,
    month,
    make_reading_document,
    collect_sorted_rows,
)
from tests.comparing import assert_same_rows, run_sql
from tests.odd_tables import generate_edge_case_tables
from wattledger import Settings
from wattledger.plans import store
from wattledger.plans.dashboard import dashboard_overview
from wattledger.sinks.table import PartitionedTable
from wattledger.sources.tables import read_table
from wattledger.streaming import (
    feed_monitors,
    feed_monitors_sql,
    priced_hours,
    priced_hours_sql,
)

STREAMS = pytest.mark.parametrize(
    ("job", "definition"),
    [
        pytest.param(job, definition, id=job.__name__)
        for job, definition in (
            (priced_hours.daily_refresh_stream, priced_hours_sql.REFRESHED_HOURS),
            (priced_hours.hourly_costs_stream, priced_hours_sql.HOURLY_COSTS),
            (feed_monitors.daily_totals_stream, feed_monitors_sql.DAILY_TOTALS),
            (feed_monitors.delivery_delay_stream, feed_monitors_sql.DELIVERY_DELAYS),
            (feed_monitors.silent_meters_stream, feed_monitors_sql.SILENT_METERS),
        )
    ],
)

EDGE_CASE_TABLES = generate_edge_case_tables()
FEEDS = ("reading_documents", "meter_readings", "spot_prices")
NOON = clock("2025-06-01 12:00")


def make_micro_batches(n_batches: int) -> list[dict[str, list[tuple]]]:
    """Shuffle the edge-case feeds and split them into micro-batches."""
    shuffled = {
        name: random.Random(3).sample(
            EDGE_CASE_TABLES[name], len(EDGE_CASE_TABLES[name])
        )
        for name in FEEDS
    }
    return [
        {name: rows[i::n_batches] for name, rows in shuffled.items()}
        for i in range(n_batches)
    ]


def reading(
    reading_id: int, wh: float | None, arrival_hours: float, meter_id: int = 1, at=NOON
) -> tuple:
    return (
        reading_id,
        meter_id,
        5,
        "consumption",
        at,
        wh,
        instant("2025-06-02") + timedelta(hours=arrival_hours),
    )


@STREAMS
def test_out_of_order_batches_match_reference_sql_across_runs(
    spark, tables, output_dir, job, definition
):
    first_batch, *later_batches = make_micro_batches(3)
    data_dir = tables(price_lines=EDGE_CASE_TABLES["price_lines"], **first_batch)
    assert_same_rows(job(spark, data_dir, output_dir), run_sql(definition, data_dir))
    for batch in later_batches:
        tables(**batch)
    tables(meter_readings=first_batch["meter_readings"])
    assert_same_rows(
        job(spark, data_dir, output_dir, files_per_batch=1),
        run_sql(definition, data_dir),
    )

    files = list_data_files(output_dir)
    job(spark, data_dir, output_dir)
    assert list_data_files(output_dir) == files


@STREAMS
def test_recovers_from_failure_after_each_commit(
    spark, tables, output_dir, monkeypatch, job, definition
):
    first_batch, second_batch = make_micro_batches(2)
    data_dir = tables(price_lines=EDGE_CASE_TABLES["price_lines"], **first_batch)
    job(spark, data_dir, output_dir)
    tables(**second_batch)
    original_commit = PartitionedTable._commit

    def make_failing_commit(n_commits: int):
        commit_counter = count(1)

        def commit_then_fail(*args, **kwargs):
            original_commit(*args, **kwargs)
            if next(commit_counter) == n_commits:
                raise InterruptedError("stopped by the test")

        return commit_then_fail

    for n_commits in count(1):
        monkeypatch.setattr(PartitionedTable, "_commit", make_failing_commit(n_commits))
        try:
            result = job(spark, data_dir, output_dir)
            break
        except (InterruptedError, StreamingQueryException) as error:
            assert "stopped by the test" in str(error)
    assert n_commits > 1
    assert_same_rows(result, run_sql(definition, data_dir))


def test_late_price_and_price_correction_apply_to_all_meters(spark, tables, output_dir):
    def run_hourly_costs(**table_rows) -> list[tuple]:
        result = priced_hours.hourly_costs_stream(
            spark, tables(**table_rows), output_dir
        )
        return collect_sorted_rows(result, "meter_id", "cost_euros")

    assert (
        run_hourly_costs(
            meter_readings=[reading(1, 1000, 0), reading(2, 2000, 0, meter_id=2)],
            spot_prices=[],
        )
        == []
    )
    assert run_hourly_costs(spot_prices=[(1, NOON, 9.4, instant("2025-06-03"))]) == [
        (1, 0.1),
        (2, 0.2),
    ]
    assert run_hourly_costs(spot_prices=[(2, NOON, 19.4, instant("2026-06-03"))]) == [
        (1, 0.2),
        (2, 0.4),
    ]


def test_corrected_reading_lowers_peak_and_month_to_date_totals(
    spark, tables, output_dir
):
    def run_totals(*rows) -> list[tuple]:
        result = feed_monitors.daily_totals_stream(
            spark, tables(meter_readings=rows), output_dir
        )
        return [
            row[1:]
            for row in collect_sorted_rows(
                result, "cal_date", "peak_kwh", "month_to_date_kwh"
            )
        ]

    assert run_totals(
        reading(1, 9000, 0), reading(2, 2000, 0, at=clock("2025-06-20"))
    ) == [(9.0, 9.0), (2.0, 11.0)]
    assert run_totals(reading(3, 1000, 5), reading(4, None, 6)) == [
        (1.0, 1.0),
        (2.0, 3.0),
    ]


def test_reporting_gap_is_opened_closed_shortened_and_removed(
    spark, tables, output_dir
):
    def run_silent_meters(*rows) -> list[tuple]:
        result = feed_monitors.silent_meters_stream(
            spark, tables(meter_readings=rows), output_dir
        )
        gaps = collect_sorted_rows(
            result.filter("meter_id = 1"), "silent_from", "resumed_at"
        )
        return [
            tuple(
                ts and (ts - instant("2025-06-02")) / timedelta(hours=1) for ts in gap
            )
            for gap in gaps
        ]

    assert run_silent_meters(reading(1, 1, -40), reading(2, 1, -4, meter_id=2)) == []
    assert run_silent_meters(reading(3, 1, -3, meter_id=2)) == [(-40, None)]
    assert run_silent_meters(reading(4, None, 20)) == [(-40, 20)]
    assert run_silent_meters(reading(5, 1, -30)) == [(-30, 20)]
    assert run_silent_meters(reading(6, 1, -16)) == []


def test_closes_old_reporting_gap_without_rewriting_unaffected_partitions(
    spark, tables, output_dir
):
    def run_and_list_files(*rows):
        data_dir = tables(meter_readings=rows)
        result = feed_monitors.silent_meters_stream(spark, data_dir, output_dir)
        assert_same_rows(result, run_sql(feed_monitors_sql.SILENT_METERS, data_dir))
        return set(output_dir.rglob("silences/period=2025-06-01/*.parquet"))

    june_files = run_and_list_files(
        reading(1, 1, 0), reading(2, 1, 1000), reading(3, 1, 2900, meter_id=2)
    )
    assert (
        june_files
        == run_and_list_files(reading(4, 1, 5000, meter_id=3))
        == run_and_list_files(reading(5, 1, 5001))
        != set()
    )


def test_dashboard_includes_ingested_readings_when_prices_arrive_late(
    spark, tables, output_dir
):
    def refresh_overview(**table_rows) -> list[tuple]:
        data_dir = tables(**table_rows)
        result = priced_hours.daily_refresh_stream(spark, data_dir, output_dir)
        assert_same_rows(result, run_sql(priced_hours_sql.REFRESHED_HOURS, data_dir))
        return collect_sorted_rows(
            dashboard_overview(spark, output_dir / "store.db"), "n_hours", "cost_euros"
        )

    first_ts = "2025-06-01T12:00:00"
    second_ts = "2025-06-09T12:00:00"
    document = make_reading_document(
        1, month(6, (first_ts, 100_000), (second_ts, 100_000))
    )
    assert refresh_overview(
        reading_documents=[document], price_lines=[(1, "p.csv", f"{first_ts};9.4")]
    ) == [(1, 10.0)]
    assert refresh_overview(price_lines=[(2, "p.csv", f"{second_ts};19.4")]) == [
        (2, 30.0)
    ]
    assert refresh_overview(price_lines=[(3, "p.csv", f"{first_ts};4.4")]) == [
        (2, 25.0)
    ]


def test_only_dst_transition_day_is_shuffled_by_instant(
    spark, tables, output_dir, monkeypatch
):
    timestamps = [
        f"2025-03-{day}T{hour:02d}:00:00" for day in (29, 30, 31) for hour in range(24)
    ]
    data_dir = tables(
        reading_documents=[
            make_reading_document(1, month(3, *[(ts, 1000) for ts in timestamps]))
        ],
        price_lines=[
            (line_id, "p.csv", f"{ts};5") for line_id, ts in enumerate(timestamps)
        ],
    )
    deduplicate = store.latest_of_few
    shuffled_counts = []

    def count_and_deduplicate(df, *args):
        shuffled_counts.append(df.count())
        return deduplicate(df, *args)

    monkeypatch.setattr(store, "latest_of_few", count_and_deduplicate)
    assert priced_hours.daily_refresh_stream(spark, data_dir, output_dir).count() == 72
    assert read_table(spark, output_dir / "store.db", "consumption_data").count() == 71
    assert shuffled_counts == [24]


@pytest.mark.parametrize(
    ("zone", "skipped", "after"),
    [
        ("Europe/Helsinki", "2025-03-30T03:00:00", "2025-03-30T04:00:00"),
        ("America/Nuuk", "2025-03-29T23:00:00", "2025-03-30T00:00:00"),
    ],
)
def test_dst_collision_keeps_latest_priced_local_time(
    spark, tables, output_dir, zone, skipped, after
):
    def refresh_store(**table_rows) -> list[tuple]:
        priced_hours.daily_refresh_stream(
            spark, tables(**table_rows), output_dir, Settings(zone=zone)
        )
        return collect_sorted_rows(
            read_table(spark, output_dir / "store.db", "consumption_data"),
            "meter_id",
            "consumption_kwh",
        )

    regular_ts = "2025-03-01T12:00:00"
    march = month(
        3,
        (after, 2000),
        (skipped, 9000),
        (regular_ts, 7000),
        (regular_ts, 1000),
        (regular_ts, None),
    )
    documents = [
        make_reading_document(1, march),
        make_reading_document(2, march, meter_id=None),
        make_reading_document(3, body=None),
    ]
    lines = [
        (1, "p.csv", f"{skipped};5"),
        (2, "p.csv", f"{regular_ts};5"),
        (3, "p.csv", None),
    ]
    initial_rows = refresh_store(reading_documents=documents * 2, price_lines=lines * 2)
    assert initial_rows == [(None, 1.0), (None, 9.0), (1, 1.0), (1, 9.0)]
    assert refresh_store(price_lines=[(4, "p.csv", f"{after};5")]) == [
        (None, 1.0),
        (None, 2.0),
        (1, 1.0),
        (1, 2.0),
    ]
