"""End-to-end CLI tests that turn one household's downloaded files into tables, charts and reports."""

from __future__ import annotations

import json
import sqlite3
from contextlib import closing

import pytest

from tests.building import (
    make_combined_csv,
    list_data_files,
    month,
    collect_sorted_rows,
)
from wattledger.cli import main

HOUSEHOLD_LABEL_ARGS = "--label meter_id=1 --label customer_id=5"


@pytest.fixture
def run(spark, capsys):
    """Provide a helper that runs a command in the test Spark session, checks its exit status and returns its output."""

    def run_command(command: str, *extra_args: str, status: int = 0) -> str:
        assert main([*command.split(), *extra_args]) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_command


@pytest.fixture
def download(tmp_path):
    def write_file(folder: str, name: str, text: str):
        (tmp_path / folder).mkdir(exist_ok=True)
        (tmp_path / folder / name).write_text(text)
        return tmp_path / folder

    return write_file


def test_builds_tables_and_charts_from_downloaded_files(
    spark, run, download, tmp_path, output_dir
):
    data_arg = f"--data {tmp_path / 'data'}"
    payload = {"months": [month(6, ("2025-06-01T12:00:00", 2000))]}
    readings_dir = download("readings", "year.json", json.dumps(payload, indent=2))
    prices_dir = download(
        "prices", "2025.csv", "timeStamp;value\r\n2025-06-01T12:00:00;9,0\r\n"
    )
    label_args = f"{HOUSEHOLD_LABEL_ARGS} --label gsrn=point-1 --label data_type=consumption --label data_year=2025"
    for _ in range(2):
        run(f"import {readings_dir} --table reading_documents {data_arg} {label_args}")
    run(f"import {prices_dir} --table price_lines {data_arg}")
    assert "|1 " in run(f"sql {data_arg}", "SELECT count(*) FROM reading_documents")

    assert "|0.2 " in run(
        f"run combine_hourly_costs {data_arg} --output {output_dir} --spot-margin 1"
    )
    run(f"import {output_dir / 'combined'} --table combined_files {data_arg}")
    assert "saved 0.10 EUR" in run(
        f"run annual_report_text {data_arg} --fixed-price 15"
    )

    run(f"load {output_dir / 'combined'} --output {output_dir}")
    assert "2.00 kWh" in run(f"run dashboard_annual --data {output_dir / 'store.db'}")

    run(
        f"run cumulative_table_build --data {output_dir / 'store.db'} --output {output_dir}"
    )
    assert "2025-06-01" in run(f"cumulative --output {output_dir} --year 2025")
    assert "2025-06-01" not in run(f"cumulative --output {output_dir} --year 2026")

    run(f"lake {data_arg} --output {output_dir} --drop-table --upload")
    run(
        f"charts --data {output_dir / 'lakehouse.db'} --output {output_dir} --run-time 2025-06-02 --days 1 --hourly"
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(output_dir / "charts/hourly"))
    ) == [(1, 9, 1, 2.0)]


def test_run_accepts_job_parameters_and_saves_result(spark, run, odd_dir, output_dir):
    run(f"run last_readings --data {odd_dir} --output {output_dir} --set count=2")
    assert set(
        collect_sorted_rows(
            spark.read.parquet(str(output_dir / "results/last_readings")), "recency"
        )
    ) == {(1,), (2,)}


def test_where_option_filters_result_by_meter(spark, run, odd_dir, output_dir):
    run(
        f"run dashboard_overview --data {odd_dir} --output {output_dir} --where meter_id=10"
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(output_dir / "results/dashboard_overview")), "meter_id"
    ) == [(10,)]


def test_sync_reads_dsn_from_environment(
    run, download, tmp_path, output_dir, monkeypatch
):
    folder = download(
        "drop", "a.csv", make_combined_csv("2025-06-01T00:00:00+0300,1,2,3")
    )
    command = (
        f"sync {folder} --output {output_dir} --module sqlite3 {HOUSEHOLD_LABEL_ARGS}"
    )
    monkeypatch.delenv("DATABASE_DSN", raising=False)
    assert "DATABASE_DSN" in run(command, status=1)
    monkeypatch.setenv("DATABASE_DSN", str(tmp_path / "outside.sqlite"))
    assert "sound" in run(command)
    assert not list_data_files(folder, ".csv")

    download("drop", "b.csv", make_combined_csv("2025-06-01T01:00:00+0300,1,2,3"))
    run(f"{command} --drop-table")
    assert list_data_files(folder, ".csv")
    with closing(sqlite3.connect(tmp_path / "outside.sqlite")) as connection:
        assert connection.execute("SELECT name FROM sqlite_master").fetchall() == []


def test_errors_are_reported_with_nonzero_exit_status(run, download, odd_dir, tmp_path):
    assert "PARSE_SYNTAX_ERROR" in run(f"sql --data {odd_dir}", "SELEC 1", status=1)
    assert "combined_files is absent" in run(
        f"run annual_report --data {tmp_path}", status=1
    )
    assert "['count']" in run(
        f"run last_readings --data {odd_dir} --set limit=2", status=1
    )
    assert "--upload" in run(f"lake --data {odd_dir} --output {tmp_path}", status=1)
    folder = download("readings", "year.json", "{}")
    assert "gsrn" in run(
        f"import {folder} --table reading_documents --data {tmp_path} {HOUSEHOLD_LABEL_ARGS}",
        status=1,
    )


def test_list_command_describes_each_job(run):
    assert all(len(line.split()) > 5 for line in run("list").splitlines())
