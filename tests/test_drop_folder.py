"""Tests for loading combined files from an on-disk drop folder: batch, streaming and external database sync.

The malformed files are synthetic test data.
"""

from __future__ import annotations

import json
import os
import sqlite3
from contextlib import closing, contextmanager
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import (
    make_combined_csv,
    list_data_files,
    instant,
    read_report,
    collect_sorted_rows,
)
from wattledger.plans import drop_folder
from wattledger.plans.dashboard import dashboard_overview, dashboard_valid_rows
from wattledger.plans.drop_folder import (
    folder_load_audit,
    load_drop_folder,
    sync_drop_folder,
)
from wattledger.sinks import relational
from wattledger.sinks.relational import HOUR_FIELDS, STATEMENT_ROWS, RelationalTable
from wattledger.sinks.table import PartitionedTable
from wattledger.streaming.priced_hours import watch_drop_folder

LOADERS = pytest.mark.parametrize("load", [load_drop_folder, watch_drop_folder])
INTERRUPTION_ERRORS = (InterruptedError, StreamingQueryException)


def line(hour: int, kwh: object, offset: str = "+0000") -> str:
    return f"2025-06-01T{hour:02d}:00:00{offset},{kwh},10,0.5"


@pytest.fixture
def folder(tmp_path) -> Path:
    (tmp_path / "drop ä").mkdir()
    return tmp_path / "drop ä"


@pytest.fixture
def drop(folder):
    """Provide a helper that writes a file to the drop folder and sets its mtime to the given day of July 2025."""

    def write_file(
        name: str, body: str, day: int = 1, labels: str = "customer_id=5/meter_id=1"
    ) -> Path:
        file = folder / labels / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(body.encode())
        os.utime(file, (0, instant(f"2025-07-{day:02d}").timestamp()))
        return file

    return write_file


@pytest.fixture
def odd_names(drop) -> list[str]:
    """Write valid files with edge-case names, each for a distinct hour, and return those names.

    Also write an invalid file and a _SUCCESS marker.
    """
    names = [
        "_a.csv",
        ".a.csv",
        "2025-01-01T02:00.csv",
        "n" * 251 + ".csv",
        "[*]?{a}\n.csv",
        "_hidden/a.csv",
    ]
    for hour, name in enumerate(names):
        drop(name, make_combined_csv(line(hour, 1)))
    drop("_bad.csv", "nonsense")
    drop("_SUCCESS", "")
    return names


def list_file_names(folder: Path) -> list[str]:
    return sorted(file.name for file in list_data_files(folder, ""))


def read_failures(output_dir: Path) -> dict[str, str]:
    files = list_data_files(output_dir / "failed_files", ".json")
    lines = [line for file in files for line in file.read_text().splitlines()]
    return {
        Path(entry["path"]).name: entry["outcome"] for entry in map(json.loads, lines)
    }


def get_consumption_by_hour(df) -> dict[int, float]:
    return {
        time.hour: kwh
        for time, kwh in collect_sorted_rows(df, "ts_utc", "consumption_kwh")
    }


def stop(*_, **__):
    raise InterruptedError


@LOADERS
def test_loads_and_archives_valid_files_and_leaves_others_in_place(
    spark, folder, drop, output_dir, load
):
    drop("older.csv", make_combined_csv(line(0, 1), line(1, 1)), day=1)
    drop(
        "mökki 100%.csv",
        make_combined_csv(line(1, 2), line(4, 3, "+0300"), end="\r\n"),
        day=2,
    )
    drop("half.csv", make_combined_csv(line(0, 9), line(2, "n/a")), day=3)
    drop("notes.txt", make_combined_csv(line(0, 9)), day=3)
    drop("nothing.csv", "")
    drop("nobodys.csv", make_combined_csv(line(0, 9)), labels=".")

    assert get_consumption_by_hour(load(spark, folder, output_dir)) == {0: 1.0, 1: 3.0}
    assert list_file_names(output_dir / "archive") == ["mökki 100%.csv", "older.csv"]
    expected = {
        "half.csv": "bad_rows",
        "notes.txt": "skipped",
        "nothing.csv": "empty",
        "nobodys.csv": "unlabelled",
    }
    assert read_failures(output_dir) == expected
    assert list_file_names(folder) == sorted(expected)


@LOADERS
def test_late_arriving_older_file_only_fills_gaps(
    spark, folder, drop, output_dir, load
):
    drop("newer.csv", make_combined_csv(line(0, 2)), day=30)
    load(spark, folder, output_dir)
    drop("older.csv", make_combined_csv(line(0, 1), line(1, 1)), day=1)
    assert get_consumption_by_hour(load(spark, folder, output_dir)) == {0: 2.0, 1: 1.0}
    assert get_consumption_by_hour(load(spark, folder, output_dir)) == {0: 2.0, 1: 1.0}


@LOADERS
def test_files_are_not_archived_until_upsert_succeeds(
    spark, folder, drop, output_dir, monkeypatch, load
):
    drop("a.csv", make_combined_csv(line(0, 1)))
    with monkeypatch.context() as patch, pytest.raises(INTERRUPTION_ERRORS):
        patch.setattr(PartitionedTable, "upsert", stop)
        load(spark, folder, output_dir)
    assert list_file_names(folder) == ["a.csv"]
    assert get_consumption_by_hour(load(spark, folder, output_dir)) == {0: 1.0}


@LOADERS
def test_retry_after_partial_archiving_does_not_overwrite_newer_rows(
    spark, folder, drop, output_dir, monkeypatch, load
):
    drop("older.csv", make_combined_csv(line(0, 1)), day=1)
    drop("newer.csv", make_combined_csv(line(0, 2)), day=2)
    archive_files = drop_folder.archive_files

    def archive_newer_then_fail(files_df, *folders):
        archive_files(files_df.filter("path LIKE '%newer.csv'"), *folders)
        stop()

    with monkeypatch.context() as patch, pytest.raises(INTERRUPTION_ERRORS):
        patch.setattr(drop_folder, "archive_files", archive_newer_then_fail)
        load(spark, folder, output_dir)
    assert get_consumption_by_hour(load(spark, folder, output_dir)) == {0: 2.0}
    assert list_file_names(output_dir / "archive") == ["newer.csv", "older.csv"]


@LOADERS
def test_file_with_reused_name_is_reprocessed(spark, folder, drop, output_dir, load):
    drop("combined.csv", make_combined_csv(line(0, 1)))
    load(spark, folder, output_dir)
    drop("combined.csv", make_combined_csv(line(0, "n/a")), day=2)
    load(spark, folder, output_dir)
    assert read_failures(output_dir) == {"combined.csv": "bad_rows"}
    drop("combined.csv", make_combined_csv(line(0, 2), line(1, 3)), day=3)
    assert get_consumption_by_hour(load(spark, folder, output_dir)) == {0: 2.0, 1: 3.0}


@LOADERS
def test_files_with_edge_case_names_are_loaded_or_reported(
    spark, folder, odd_names, output_dir, load
):
    assert get_consumption_by_hour(load(spark, folder, output_dir)) == dict.fromkeys(
        range(len(odd_names)), 1.0
    )
    assert read_failures(output_dir) == {"_bad.csv": "bad_header"}
    assert sorted(file.name for file in folder.rglob("*") if file.is_file()) == [
        "_SUCCESS",
        "_bad.csv",
    ]


def test_file_replaced_during_load_is_processed_on_next_run(
    spark, folder, drop, output_dir, monkeypatch
):
    drop("a.csv", make_combined_csv(line(0, 1)))
    archive_files = drop_folder.archive_files

    def replace_then_archive(*args):
        drop("a.csv", make_combined_csv(line(0, 2)), day=2)
        archive_files(*args)

    with monkeypatch.context() as patch:
        patch.setattr(drop_folder, "archive_files", replace_then_archive)
        assert get_consumption_by_hour(load_drop_folder(spark, folder, output_dir)) == {
            0: 1.0
        }
    assert get_consumption_by_hour(load_drop_folder(spark, folder, output_dir)) == {
        0: 2.0
    }


def test_labels_come_from_file_name_or_caller_defaults(spark, folder, drop, output_dir):
    drop("customer_id=3,meter_id=-7,a.csv", make_combined_csv(line(0, 1)), labels=".")
    drop("b.csv", make_combined_csv(line(0, 1)), labels=".")
    loaded_df = load_drop_folder(
        spark, folder, output_dir, labels={"meter_id": "8", "customer_id": 4}
    )
    assert collect_sorted_rows(loaded_df, "meter_id", "customer_id") == [
        (-7, 3),
        (8, 4),
    ]


def test_initial_load_writes_each_row_once_even_after_interruption(
    spark, folder, drop, output_dir, tables, monkeypatch
):
    data_dir = tables(
        consumption_data=[
            (1, 4, instant(f"2025-06-01 0{hour}:00"), 9.0, 1.0, 1.0) for hour in (0, 1)
        ]
    )
    drop("newer.csv", make_combined_csv(line(1, 2), line(2, 2)), day=2)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "_write", stop)
        load_drop_folder(spark, folder, output_dir, data_dir)
    assert get_consumption_by_hour(
        load_drop_folder(spark, folder, output_dir, data_dir)
    ) == {0: 9.0, 1: 2.0, 2: 2.0}
    assert not list(output_dir.rglob("_replaced"))
    drop("older.csv", make_combined_csv(line(0, 1), line(1, 1)), day=1)
    assert get_consumption_by_hour(
        load_drop_folder(spark, folder, output_dir, data_dir)
    ) == {0: 1.0, 1: 2.0, 2: 2.0}


def test_loaded_table_is_seeded_from_input_and_readable_by_downstream_jobs(
    spark, folder, drop, output_dir, tables
):
    existing_rows = [
        (1, 4, instant(f"2025-06-01 0{hour}:00"), 10.0, 1.0, 1.0) for hour in (0, 1)
    ]
    drop("a.csv", make_combined_csv(line(1, 2), line(2, 3)))
    loaded_df = load_drop_folder(
        spark, folder, output_dir, tables(consumption_data=existing_rows)
    )
    assert collect_sorted_rows(loaded_df, "consumption_kwh", "customer_id") == [
        (2.0, 5),
        (3.0, 5),
        (10.0, 4),
    ]
    assert collect_sorted_rows(
        dashboard_overview(spark, output_dir / "store.db"), "n_hours", "consumption_kwh"
    ) == [(3, 15.0)]


@LOADERS
def test_missing_folder_raises_and_empty_folder_loads_no_rows(
    spark, folder, output_dir, load
):
    with pytest.raises(FileNotFoundError):
        load(spark, folder / "absent", output_dir)
    assert load(spark, folder, output_dir).isEmpty()


@pytest.fixture
def outside(tmp_path) -> RelationalTable:
    return RelationalTable(
        "sqlite3", str(tmp_path / "outside.sqlite"), options={"timeout": 60}
    )


def execute(table: RelationalTable, statement: str) -> list[tuple]:
    with closing(sqlite3.connect(table.dsn)) as connection:
        return connection.execute(statement).fetchall()


def test_sync_upserts_latest_record_per_hour(
    spark, folder, drop, output_dir, outside, tables
):
    existing_rows = [
        (1, 4, instant(f"2025-06-01 0{hour}:00"), 10.0, 1.0, 1.0) for hour in (0, 3)
    ]
    drop("newer.csv", make_combined_csv(line(0, 7), line(3, 2, "+0300")), day=2)
    sync_drop_folder(
        spark, folder, output_dir, outside, tables(consumption_data=existing_rows)
    )
    drop("older.csv", make_combined_csv(line(0, 1), line(1, 1)), day=1)
    sync_drop_folder(spark, folder, output_dir, outside)

    assert execute(
        outside, "SELECT ts_utc, consumption_kwh FROM consumption_data ORDER BY 1"
    ) == [
        ("2025-06-01 00:00:00+00:00", 2.0),
        ("2025-06-01 01:00:00+00:00", 1.0),
        ("2025-06-01 03:00:00+00:00", 10.0),
    ]
    sync_drop_folder(spark, folder, output_dir, outside, drop_table=True)
    assert execute(outside, "SELECT * FROM consumption_data") == []


def test_sync_fully_loads_file_spanning_multiple_statements(
    spark, folder, drop, output_dir, outside
):
    times = [
        instant("2025-01-01") + timedelta(hours=n)
        for n in range(2 * STATEMENT_ROWS + 1)
    ]
    drop(
        "year.csv",
        make_combined_csv(
            *(
                f"{time:%Y-%m-%dT%H:%M:%S%z},{kwh},10,0.5"
                for kwh in (9, 1)
                for time in times
            )
        ),
    )
    sync_drop_folder(spark, folder, output_dir, outside)
    assert execute(
        outside, "SELECT count(*), max(consumption_kwh) FROM consumption_data"
    ) == [(len(times), 1.0)]


def test_sync_handles_edge_case_and_reused_file_names(
    spark, folder, drop, odd_names, output_dir, outside
):
    sync_drop_folder(spark, folder, output_dir, outside)
    drop(odd_names[0], make_combined_csv(line(0, 11)), day=2)
    sync_drop_folder(spark, folder, output_dir, outside)
    totals = execute(
        outside, "SELECT count(*), sum(consumption_kwh) FROM consumption_data"
    )
    assert (totals, read_failures(output_dir)) == (
        [(len(odd_names), len(odd_names) + 10)],
        {"_bad.csv": "bad_header"},
    )


def test_sync_reports_zero_byte_file_as_empty(spark, folder, drop, output_dir, outside):
    drop("nothing.csv", "")
    outcomes_df = sync_drop_folder(spark, folder, output_dir, outside)
    assert collect_sorted_rows(
        outcomes_df, "meter_id", "outcome", "n_loaded_lines"
    ) == [(1, "empty", 0)]


def test_file_rejected_by_database_is_rolled_back_and_not_archived(
    spark, folder, drop, output_dir, outside
):
    outside.create()
    execute(
        outside,
        """CREATE TRIGGER plausible BEFORE INSERT ON consumption_data WHEN new.consumption_kwh > 100
        BEGIN SELECT raise(ABORT, 'implausible'); END""",
    )
    drop("refused.csv", make_combined_csv(line(0, 1), line(1, 500)))
    drop("fine.csv", make_combined_csv(line(2, 2)))

    outcomes = collect_sorted_rows(
        sync_drop_folder(spark, folder, output_dir, outside),
        "outcome",
        "n_loaded_lines",
        "error",
    )
    assert outcomes == [("refused", 0, "implausible"), ("sound", 1, None)]
    assert execute(outside, "SELECT consumption_kwh FROM consumption_data") == [(2.0,)]
    assert (list_file_names(folder), read_failures(output_dir)) == (
        ["refused.csv"],
        {"refused.csv": "refused"},
    )


def test_sync_writes_in_meter_order_and_skips_superseded_rows(
    spark, folder, drop, output_dir, outside
):
    outside.create()
    execute(outside, "CREATE TABLE writes (meter_id, consumption_kwh)")
    for operation in ("INSERT", "UPDATE"):
        execute(
            outside,
            f"""CREATE TRIGGER on_{operation} AFTER {operation} ON consumption_data
            BEGIN INSERT INTO writes VALUES (new.meter_id, new.consumption_kwh); END""",
        )
    for meter_id in range(6):
        for day in (1, 2, 3):
            drop(
                f"{day}.csv",
                make_combined_csv(line(0, day)),
                day,
                f"customer_id=5/meter_id={meter_id}",
            )

    assert (
        collect_sorted_rows(
            sync_drop_folder(spark, folder, output_dir, outside), "n_loaded_lines"
        )
        == [(1,)] * 18
    )
    assert execute(outside, "SELECT * FROM writes ORDER BY rowid") == [
        (meter_id, 3.0) for meter_id in range(6)
    ]


def test_sync_isolates_file_failures_across_range_partitions_and_transactions(
    spark, folder, drop, output_dir, outside, monkeypatch
):
    monkeypatch.setattr(relational, "RANGE_ROWS", 15)
    monkeypatch.setattr(relational, "TURN_ROWS", 3)
    outside.create()
    execute(outside, "PRAGMA journal_mode = WAL")
    execute(
        outside,
        """CREATE TRIGGER plausible BEFORE INSERT ON consumption_data WHEN new.consumption_kwh > 100
        BEGIN SELECT raise(ABORT, 'implausible'); END""",
    )
    days = range(1, 13)
    label_template = "customer_id=5/meter_id=1/file_id={}"
    for day in days:
        drop(
            "a.csv",
            make_combined_csv(line(0, day), line(day, day if day % 3 else 500)),
            day,
            label_template.format(day),
        )

    outcomes = collect_sorted_rows(
        sync_drop_folder(spark, folder, output_dir, outside), "file_id", "outcome"
    )
    assert outcomes == [(day, "sound" if day % 3 else "refused") for day in days]
    stored_rows = execute(
        outside, "SELECT consumption_kwh FROM consumption_data ORDER BY ts_utc"
    )
    assert stored_rows == [(11,), *((day,) for day in days if day % 3)]


def commit_large_transaction(
    table: RelationalTable, connection: sqlite3.Connection
) -> None:
    """Write about 7 MB, enough to exceed SQLite's WAL auto-checkpoint threshold."""
    connection.execute("PRAGMA journal_mode = WAL")
    batches = (
        [(meter_id, f"hour {n:020d}", 5, 0.1, 0.2, 0.3) for n in range(1000)]
        for meter_id in range(100)
    )
    assert (
        list(table.commit_each(connection, HOUR_FIELDS, batches, "DO NOTHING"))
        == [None] * 100
    )


def test_wal_checkpoint_does_not_block_writers(outside, monkeypatch):
    db_sizes = []

    @contextmanager
    def fake_write_lock(connection):
        db_sizes.append(os.path.getsize(outside.dsn))
        yield
        db_sizes.append(os.path.getsize(outside.dsn))

    monkeypatch.setattr(relational, "_turn", fake_write_lock)
    outside.create()
    with outside.connect() as connection:
        commit_large_transaction(outside, connection)
        size_at_acquire, size_at_release = db_sizes
        assert size_at_acquire == size_at_release < os.path.getsize(outside.dsn)


def test_wal_resets_at_size_limit(outside, monkeypatch):
    monkeypatch.setattr(relational, "LOG_BYTES", 1 << 20)
    outside.create()
    with outside.connect() as connection:
        commit_large_transaction(outside, connection)
        assert os.path.getsize(f"{outside.dsn}-wal") < 2 << 20


def test_malformed_file_fails_audit_but_dashboard_keeps_parseable_lines(
    spark, tables, output_dir
):
    malformed_csv = make_combined_csv(
        line(0, 1), "", line(1, " 1.2 kWh"), line(3, 1, "+0300"), line(2, "NaN")
    )
    files = [
        (1, 1, 5, "a.csv", instant("2025-07-01"), malformed_csv),
        (2, 1, 5, "b.csv", instant("2025-07-01"), None),
    ]
    data_dir = tables(combined_files=files)

    audit_df = folder_load_audit(spark, data_dir, output_dir)
    assert collect_sorted_rows(audit_df) == [
        (1, "bad_rows", 4, 2, 2, 1),
        (2, "empty", 0, 0, None, 0),
    ]
    bad_lines_df = spark.read.parquet(str(output_dir / "bad_lines"))
    assert collect_sorted_rows(bad_lines_df) == [
        (1, "a.csv", 2, line(1, " 1.2 kWh")),
        (1, "a.csv", 4, line(2, "NaN")),
    ]

    valid_df = dashboard_valid_rows(spark, data_dir, output_dir)
    assert collect_sorted_rows(valid_df, "line_no", "consumption_kwh") == [
        (1, 1.0),
        (2, 1.2),
        (3, 1.0),
    ]
    assert read_report(output_dir, "valid_rows") == {
        "valid_lines": 3,
        "dropped_lines": 1,
        "files_without_valid_lines": 1,
    }
    assert collect_sorted_rows(
        spark.read.parquet(str(output_dir / "useless_files")), "file_id"
    ) == [(2,)]
