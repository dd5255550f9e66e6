"""Test the pipeline from downloads to combined files and reports against hand-calculated results.

The truncated and malformed downloads are synthetic test data.
"""

from __future__ import annotations

import json

import pyarrow as pa
import pytest

from tests.building import (
    HEADER,
    clock,
    list_data_files,
    instant,
    month,
    make_reading_document,
    read_report,
    collect_sorted_rows,
)
from tests.comparing import assert_same_rows
from wattledger import Settings, workspace
from wattledger.functions.money import AMOUNTS
from wattledger.operators.prices import last_listed_prices
from wattledger.plans import combine, dashboard, landing, quality, reports
from wattledger.plans.importing import import_folder
from wattledger.sinks import exports
from wattledger.workspace import Output

JUNE_TIMESTAMPS = [f"2025-06-01T{hour:02d}:00:00" for hour in range(4)]
PRICE_LINES = [
    (1, "p.csv", "timeStamp;value"),
    (2, "p.csv", f"{JUNE_TIMESTAMPS[0]};10,0"),
    (3, "p.csv", f"{JUNE_TIMESTAMPS[1]};-1 snt"),
]


def make_login_document(doc_id: int, *metering_points: dict) -> tuple:
    """Build a login response row with a fake token."""
    body = {
        "token": "made-up-token",
        "customer_datas": {"9": {"meteringpoints": metering_points}, "1": {}},
    }
    return (doc_id, instant("2025-12-01"), json.dumps(body))


def make_price_document(doc_id: int, year: int, *entries: tuple) -> tuple:
    body = json.dumps([{"timeStamp": ts, "value": value} for ts, value in entries])
    return (doc_id, year, instant("2025-12-01"), body)


def test_selects_last_matching_metering_point_of_first_customer(spark, tables):
    metering_points = (
        {
            "type": "kulutus",
            "gsrn": "A",
            "additional_information": "Liittymällä tuotannon käyttöpaikka.",
        },
        {"type": "kulutus", "gsrn": "B"},
        {
            "type": "Kulutus",
            "gsrn": "C",
            "device": {"name": "Tuotannon virtuaalilaite"},
        },
    )
    selection_df = landing.metering_point_selection(
        spark, tables(customer_documents=[make_login_document(1, *metering_points)])
    )
    assert collect_sorted_rows(selection_df) == [(1, "ok", "9", "B", "A", "C")]


def test_flatten_prefers_nonempty_netted_values_and_infers_missing_timestamps_from_position(
    spark, tables, output_dir
):
    months = (
        month(6, (JUNE_TIMESTAMPS[0], 900), netted=[(JUNE_TIMESTAMPS[0], 100)]),
        month(6, (JUNE_TIMESTAMPS[1], 900), netted=[]),
        {"month": 3},
        month(2, (None, 5), (None, 5)),
    )
    documents = [
        make_reading_document(1, *months),
        make_reading_document(2, body="{"),
        make_reading_document(3),
    ]
    data_dir = tables(reading_documents=documents)
    assert collect_sorted_rows(
        landing.reading_entries_flatten(spark, data_dir, output_dir),
        "ts_local",
        "energy_kwh",
    ) == [
        (clock("2025-02-01 00:00"), 0.005),
        (clock("2025-02-01 01:00"), 0.005),
        (clock(JUNE_TIMESTAMPS[0]), 0.1),
        (clock(JUNE_TIMESTAMPS[1]), 0.9),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(output_dir / "unreadable_documents")), "doc_id"
    ) == [(2,)]


def test_validation_accounts_for_every_entry(spark, tables):
    entries = [
        (JUNE_TIMESTAMPS[0], 100),
        (JUNE_TIMESTAMPS[0], 300),
        (JUNE_TIMESTAMPS[0], None),
        ("2024-06-01T00:00:00", 1),
        ("noon", None),
    ]
    data_dir = tables(reading_documents=[make_reading_document(1, month(6, *entries))])
    assert collect_sorted_rows(
        quality.reading_document_validation(spark, data_dir)
    ) == [(1, True, 5, 2, 1, 1, 1)]


def test_landing_partitions_by_data_type_and_rerun_overwrites_affected_partitions(
    spark, tables, output_dir
):
    dual_role_point = {
        "type": "kulutus",
        "gsrn": "point-1",
        "device": {"name": "Tuotannon virtuaalilaite"},
    }
    june = month(6, (JUNE_TIMESTAMPS[0], 1))
    documents = [
        make_reading_document(1, june),
        make_reading_document(2, june, data_type="production"),
    ]
    data_dir = tables(
        customer_documents=[make_login_document(1, dual_role_point)],
        reading_documents=documents,
    )
    landing.reading_landing(spark, data_dir, output_dir)
    other_meter_document = make_reading_document(5, june, meter_id=2)
    new_documents = [
        make_reading_document(3, june, day=2),
        make_reading_document(4, day=3, body=""),
        other_meter_document,
    ]
    landing.reading_landing(spark, tables(reading_documents=new_documents), output_dir)

    def read_landed_doc_ids(data_type: str) -> list[int]:
        files = list_data_files(
            output_dir / "landed" / f"data_type={data_type}", ".json"
        )
        return [
            json.loads(line)["doc_id"]
            for file in files
            for line in file.read_text().splitlines()
        ]

    assert (read_landed_doc_ids("consumption"), read_landed_doc_ids("production")) == (
        [3],
        [2],
    )
    assert not any(
        b"made-up-token" in file.read_bytes()
        for file in list_data_files(output_dir, "")
    )


@pytest.mark.parametrize(
    ("select_by_note", "gsrn"), [(False, "point-1"), (True, "point-2")]
)
def test_landing_selects_consumption_point_by_type_or_note(
    spark, tables, select_by_note, gsrn
):
    point_with_note = {
        "additional_information": "Liittymällä tuotannon käyttöpaikka.",
        "gsrn": "point-2",
    }
    data_dir = tables(
        customer_documents=[
            make_login_document(
                1, {"type": "kulutus", "gsrn": "point-1"}, point_with_note
            )
        ],
        reading_documents=[
            make_reading_document(n, month(6, (JUNE_TIMESTAMPS[0], 1)), meter_id=n)
            for n in (1, 2)
        ],
    )
    log_df = landing.reading_landing(
        spark, data_dir, settings=Settings(select_by_note=select_by_note)
    )
    assert collect_sorted_rows(log_df, "gsrn") == [(gsrn,)]


def test_backfill_loads_each_missing_year_once(spark, tables, output_dir):
    def run_backfill(**table_rows) -> list[tuple]:
        return collect_sorted_rows(
            combine.missing_year_backfill(spark, tables(**table_rows), output_dir),
            "meter_id",
        )

    first_doc, second_doc, third_doc = (
        make_reading_document(n, month(6, (JUNE_TIMESTAMPS[0], 1)), meter_id=n)
        for n in (1, 2, 3)
    )
    year_boundary_rows = [
        (n, 5, instant(f"2024-12-31 {24 - n}:00"), 0.0, 0.0, 0.0) for n in (2, 3)
    ]
    assert run_backfill(
        reading_documents=[first_doc],
        price_lines=PRICE_LINES,
        consumption_data=year_boundary_rows,
    ) == [(1,)]
    files_before = list_data_files(output_dir / "store.db")
    assert run_backfill(reading_documents=[second_doc, third_doc]) == [(3,)]
    assert run_backfill() == []
    assert files_before < list_data_files(output_dir / "store.db")
    overview_df = dashboard.dashboard_overview(spark, output_dir / "store.db")
    assert collect_sorted_rows(overview_df, "meter_id", "cal_year") == [
        (1, 2025),
        (2, 2025),
        (3, 2024),
        (3, 2025),
    ]


def test_combine_writes_sorted_files_and_reports_dropped_records(
    spark, tables, output_dir
):
    entries = [
        (JUNE_TIMESTAMPS[1], 2000),
        (JUNE_TIMESTAMPS[0], 100),
        (JUNE_TIMESTAMPS[0], 1500),
        (JUNE_TIMESTAMPS[2], 7),
        (JUNE_TIMESTAMPS[3], None),
    ]
    documents = [
        make_reading_document(1, month(6, *entries)),
        make_reading_document(2, day=2, body=None),
        make_reading_document(3, meter_id=2, body="<html>"),
    ]
    combine.combine_hourly_costs(
        spark, tables(reading_documents=documents, price_lines=PRICE_LINES), output_dir
    )

    (file,) = list_data_files(output_dir / "combined", ".csv")
    assert file.match(
        "combined/data_year=2025/*/customer_id=50,meter_id=1,combined.csv"
    )
    assert file.read_text().splitlines() == [
        HEADER,
        f"{JUNE_TIMESTAMPS[0]}+0300,1.5,10.0,0.15899999999999997",
        f"{JUNE_TIMESTAMPS[1]}+0300,2.0,-1.0,-0.008",
    ]
    assert read_report(output_dir, "combine") == {
        "unreadable_documents": 2,
        "dropped_entries": 2,
        "unpriced_hours": 1,
        "n_readings": 3,
        "first_reading": "2025-06-01 00:00:00",
        "last_reading": "2025-06-01 02:00:00",
        "n_prices": 2,
        "first_price": "2025-06-01 00:00:00",
        "last_price": "2025-06-01 01:00:00",
    }


def test_year_zero_download_is_reported_as_unpriced(spark, tables, output_dir):
    documents = [make_reading_document(1, month(1, (None, 5)), data_year=0)]
    combine.combine_hourly_costs(
        spark, tables(reading_documents=documents, price_lines=PRICE_LINES), output_dir
    )
    assert read_report(output_dir, "combine")["unpriced_hours"] == 1


def test_service_export_keeps_duplicates_and_uses_standard_time_offset(
    spark, tables, output_dir
):
    months = (
        month(
            6,
            (JUNE_TIMESTAMPS[1], 0.5),
            (JUNE_TIMESTAMPS[0], 1234.5),
            (JUNE_TIMESTAMPS[0], 1000),
        ),
        month(6, (JUNE_TIMESTAMPS[0], 1), netted=[]),
    )
    data_dir = tables(
        reading_documents=[make_reading_document(1, *months)], price_lines=PRICE_LINES
    )
    combine.combine_service_export(spark, data_dir, output_dir)

    (file,) = list_data_files(output_dir / "service_combined", ".csv")
    csv_rows = [line.split(",") for line in file.read_text().splitlines()[1:]]
    assert [(ts, *map(float, amounts)) for ts, *amounts in csv_rows] == [
        (f"{JUNE_TIMESTAMPS[0]}+0200", 1.235, 10.0, 0.130857),
        (f"{JUNE_TIMESTAMPS[0]}+0200", 1.0, 10.0, 0.106),
        (f"{JUNE_TIMESTAMPS[1]}+0200", 0.001, -1.0, -0.000002),
    ]


def test_combine_rerun_removes_stale_files(spark, tables, output_dir):
    data_dir = tables(
        reading_documents=[make_reading_document(1, month(6, (JUNE_TIMESTAMPS[0], 1)))],
        price_lines=PRICE_LINES,
    )
    combine.combine_hourly_costs(spark, data_dir, output_dir)
    tables(
        reading_documents=[
            make_reading_document(2, day=2),
            make_reading_document(3, month(6, (JUNE_TIMESTAMPS[0], 1)), meter_id=2),
        ]
    )
    combine.combine_hourly_costs(spark, data_dir, output_dir)
    assert [
        file.name.split(",")[1]
        for file in list_data_files(output_dir / "combined", ".csv")
    ] == ["meter_id=2"]


def test_output_directory_count_is_bounded_for_many_meters(spark, tables, output_dir):
    documents = [
        make_reading_document(n, month(6, (JUNE_TIMESTAMPS[0], 1)), meter_id=n)
        for n in range(300)
    ]
    combine.combine_hourly_costs(
        spark, tables(reading_documents=documents, price_lines=PRICE_LINES), output_dir
    )
    files = list_data_files(output_dir / "combined", "")
    assert len(files) == 300
    assert len({file.parent for file in files}) <= 64


def test_task_retry_overwrites_complete_file_and_returns_only_rows_of_partial_files(
    tmp_path,
):
    common_fields = {"data_year": 2025, "customer_id": 5, "shelf": 0}
    for line in ("first attempt", "second"):
        complete_file_row, partial_file_row = (
            {**common_fields, "meter_id": n, "file": n, "n_rows": n, "line": line}
            for n in (1, 2)
        )
        remaining_batches = exports._write_complete_files(
            tmp_path.as_uri(),
            [pa.RecordBatch.from_pylist([complete_file_row, partial_file_row])],
        )
        assert pa.Table.from_batches(remaining_batches).to_pylist() == [
            partial_file_row
        ]
    assert [file.read_text() for file in list_data_files(tmp_path, "")] == [
        f"{HEADER}\nsecond\n"
    ]


@pytest.mark.parametrize("n_tasks", [1, 2, 7])
def test_combined_files_are_independent_of_input_partitioning(
    spark, output_dir, spark_conf, n_tasks
):
    spark_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    metadata_exprs = [
        "2025 AS data_year",
        "id DIV 4 AS meter_id",
        "5 AS customer_id",
        "4 AS n_rows",
        "-id AS place",
    ]
    value_exprs = [
        "string(nullif(id % 4, 2)) AS ts_text",
        *(f"1.5D AS {column}" for column in AMOUNTS),
    ]
    hourly_df = spark.range(12, numPartitions=n_tasks).selectExpr(
        *metadata_exprs, *value_exprs
    )
    exports.write_combined_files(hourly_df, Output(spark, output_dir), ["place"], ())
    with pytest.raises(ValueError, match="fewer rows"):
        exports.write_combined_files(
            hourly_df.filter("id > 0"), Output(spark, output_dir), ["place"], ()
        )
    expected = [HEADER, *(f"{ts},1.5,1.5,1.5" for ts in (3, 1, 0))]
    assert [
        file.read_text().splitlines()
        for file in list_data_files(output_dir / "combined", "")
    ] == [expected] * 3


def test_single_year_refresh_updates_views_and_preserves_other_years(
    spark, tables, output_dir
):
    dst_gap_ts = "2025-03-30T03:00:00"
    after_gap_ts = "2025-03-30T04:00:00"
    next_year_ts = "2026-01-05T00:00:00"
    data_dir = tables(
        customer_documents=[
            make_login_document(1, {"type": "kulutus", "gsrn": "point-1"})
        ],
        reading_documents=[
            make_reading_document(
                1, month(3, (after_gap_ts, 2000), (dst_gap_ts, 9000))
            ),
            make_reading_document(2, month(1, (next_year_ts, 500)), data_year=2026),
        ],
        price_documents=[
            make_price_document(1, 2025, (dst_gap_ts, 8), (after_gap_ts, 8)),
            make_price_document(2, 2026, (next_year_ts, 8)),
        ],
        consumption_data=[
            (1, 5, instant(f"2025-03-30 0{hour}:00"), 7.0, 1.0, 1.0) for hour in (0, 1)
        ],
    )
    combine.refresh_to_dashboard(spark, data_dir, output_dir, year=2026)
    files_2026 = set(output_dir.rglob("data_year=2026/**/*.*"))
    for _ in range(2):
        overview_df = combine.refresh_to_dashboard(spark, data_dir, output_dir)
        metrics = collect_sorted_rows(
            overview_df,
            "cal_year",
            "n_hours",
            "n_refreshed",
            "n_customers",
            "consumption_kwh",
        )
        assert metrics == [(2025, 2, 1, 2, 9.0), (2026, 1, 0, 1, 0.5)]
    assert {file.relative_to(output_dir).parts[0] for file in files_2026} == {
        "landed",
        "prices",
        "combined",
    }
    assert all(file.exists() for file in files_2026)
    assert {view.name for view in (output_dir / "views/2025").iterdir()} == set(
        dashboard.VIEWS
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(output_dir / "views/2025/overview")), "consumption_kwh"
    ) == [(9.0,)]
    assert [
        entry["price_cents_per_kwh"]
        for entry in read_report(output_dir, "first_prices")["prices"]
    ] == [10.04] * 2


def test_refresh_scans_stored_year_twice_for_five_views(
    spark, tables, output_dir, monkeypatch
):
    data_dir = tables(
        customer_documents=[
            make_login_document(1, {"type": "kulutus", "gsrn": "point-1"})
        ],
        reading_documents=[
            make_reading_document(1, month(6, (JUNE_TIMESTAMPS[0], 1000)))
        ],
        price_documents=[make_price_document(1, 2025, (JUNE_TIMESTAMPS[0], 8))],
    )
    original_write = workspace._write_parquet
    scanned_files = []

    def record_scans_and_write(df, target) -> None:
        scanned_files.extend(file for file in df.inputFiles() if "/store.db/" in file)
        original_write(df, target)

    monkeypatch.setattr(workspace, "_write_parquet", record_scans_and_write)
    combine.refresh_to_dashboard(spark, data_dir, output_dir)
    assert len(scanned_files) == 2


def assert_stored_views_match_queries(spark, data_dir, output_dir) -> None:
    settings = Settings(years=(2025,))
    dashboard.write_views(Output(spark, output_dir), "views", data_dir, settings)
    for name, build_view in dashboard.VIEWS.items():
        assert_same_rows(
            spark.read.parquet(str(output_dir / "views" / name)),
            build_view(spark, data_dir, settings),
        )


def test_materialized_views_match_individual_queries(spark, data_dir, output_dir):
    assert_stored_views_match_queries(spark, data_dir, output_dir)


def test_materialized_views_handle_nulls_duplicates_tied_peaks_and_overflow(
    spark, tables, output_dir
):
    days = [instant(f"2025-06-{day:02d} 12:00") for day in range(1, 12)]
    tied_rows = [
        (meter_id, 5, day, 2.0, 4.0, 0.5)
        for meter_id in (None, 1)
        for day in (None, *days, days[0])
    ]
    invalid_rows = [
        (1, 5, days[1], None, 1.0, 1.0),
        (1, 5, days[2], 9.0, float("nan"), 1.0),
    ]
    value_overflow_rows = [
        (2, 5, days[0], 1e18, 1.0, 1.0),
        (2, 5, days[1], 1.0, 3.0, 1.0),
        (2, None, days[1], 1.0, 8.0, 1.0),
    ]
    sum_overflow_rows = [(3, 5, day, 1.0, 1.0, 9e17) for day in days]
    data_dir = tables(
        consumption_data=[
            *tied_rows,
            *invalid_rows,
            *value_overflow_rows,
            *sum_overflow_rows,
        ]
    )
    assert_stored_views_match_queries(spark, data_dir, output_dir)


def test_price_export_rerun_overwrites_only_selected_years(spark, tables, output_dir):
    first_doc = make_price_document(
        1,
        2025,
        (JUNE_TIMESTAMPS[1], 8),
        (JUNE_TIMESTAMPS[0], 1),
        ("soon", 1),
        (JUNE_TIMESTAMPS[2], None),
    )
    truncated_doc = (3, 2025, instant("2025-12-02"), "[")
    data_dir = tables(
        price_documents=[
            first_doc,
            make_price_document(2, 2026, ("2026-01-01T00:00:00", 1)),
            truncated_doc,
        ]
    )
    landing.price_vat_export(spark, data_dir, output_dir)
    report = read_report(output_dir, "price_export")
    assert report == {
        "unreadable_documents": 1,
        "dropped_entries": 2,
        "written_prices": 3,
    }

    landing.price_vat_export(
        spark, data_dir, output_dir, Settings(vat_rate=0.1, years=(2026,))
    )
    assert [
        file.read_text().splitlines()
        for file in sorted(list_data_files(output_dir / "prices", ".csv"))
    ] == [
        [
            "timeStamp;value",
            f"{JUNE_TIMESTAMPS[1]};10.04",
            f"{JUNE_TIMESTAMPS[0]};1.26",
        ],
        ["timeStamp;value", "2026-01-01T00:00:00;1.1"],
    ]


def test_price_files_round_trip(spark, sample_dir, output_dir, tmp_path):
    exported_df = landing.price_vat_export(spark, sample_dir, output_dir)
    import_folder(spark, output_dir / "prices", "price_lines", tmp_path / "again")
    reimported_df = landing.price_csv_read(spark, tmp_path / "again", output_dir)
    assert_same_rows(
        reimported_df.select("ts_local", "price_cents_per_kwh"),
        last_listed_prices(exported_df),
    )
    report = read_report(output_dir, "price_lines")
    assert report["lines"] - report["invalid_lines"] == exported_df.count()


def test_annual_report_from_exported_files_matches_refresh(
    spark, sample_dir, output_dir, tmp_path
):
    refreshed_df = combine.refresh_end_to_end(spark, sample_dir, output_dir).drop(
        "data_year"
    )
    import_folder(spark, output_dir / "combined", "combined_files", tmp_path / "again")
    assert_same_rows(
        reports.annual_report(spark, tmp_path / "again").select(*refreshed_df.columns),
        refreshed_df,
    )


def test_refresh_stops_at_failed_stage_and_completes_on_rerun(
    spark, tables, output_dir
):
    data_dir = tables(
        customer_documents=[
            make_login_document(1, {"type": "kulutus", "gsrn": "point-1"})
        ],
        reading_documents=[
            make_reading_document(1, month(6, (JUNE_TIMESTAMPS[0], 100_000)))
        ],
    )
    settings = Settings(spot_margin=1.0, fixed_price=10.0, vat_rate=0.2, years=(2025,))
    with pytest.raises(FileNotFoundError, match="price_documents"):
        combine.refresh_end_to_end(spark, data_dir, output_dir, settings)
    assert (output_dir / "landed").exists()
    assert not (output_dir / "combined").exists()

    tables(
        price_documents=[
            make_price_document(
                1, 2025, (JUNE_TIMESTAMPS[0], 99), (JUNE_TIMESTAMPS[0], 5)
            )
        ]
    )
    report_df = combine.refresh_end_to_end(spark, data_dir, output_dir, settings)
    assert collect_sorted_rows(report_df) == [
        (1, 2025, 1, 100.0, 7.0, 6.0, 7.0, 10.0, 3.0, "spot")
    ]


def test_price_intervals_report_unreadable_documents_and_dropped_entries(
    spark, tables, output_dir
):
    entries = [
        {
            "price": 1,
            "startDate": JUNE_TIMESTAMPS[0],
            "endDate": f"{JUNE_TIMESTAMPS[1]}.000Z",
        },
        {"price": 2, "startDate": JUNE_TIMESTAMPS[1]},
    ]
    documents = [
        (1, instant("2025-06-01"), json.dumps({"prices": entries})),
        (2, instant("2025-06-02"), "{}"),
    ]
    intervals_df = landing.price_intervals_read(
        spark, tables(interval_documents=documents), output_dir
    )
    assert collect_sorted_rows(intervals_df) == [
        (1, 0, instant(JUNE_TIMESTAMPS[0]), instant(JUNE_TIMESTAMPS[1]), 1.0, False)
    ]
    assert read_report(output_dir, "price_intervals") == {
        "unreadable_documents": 1,
        "dropped_entries": 1,
    }
