"""Test partitioned tables: upserts, partition pruning, compaction and crash recovery."""

from __future__ import annotations

import re
from dataclasses import replace
from datetime import date, timedelta
from itertools import count, permutations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.building import list_data_files, instant, collect_sorted_rows
from wattledger.filesystem import HadoopPath
from wattledger.sinks import maintenance
from wattledger.sinks.table import PartitionedTable, TableSpec, build_upserted_rows

SPEC = TableSpec(
    "meter_id bigint, at timestamp, version int, value string",
    ("meter_id", "at"),
    "at",
    ("version",),
)
JANUARY = instant("2025-01-31 23:00")
FEBRUARY = instant("2025-02-01 00:00")


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "table"


@pytest.fixture
def open_table(spark, folder):
    return lambda initial_df=None, **spec_overrides: PartitionedTable(
        HadoopPath(spark, folder), replace(SPEC, **spec_overrides), initial_df
    )


@pytest.fixture
def rows(spark):
    return lambda *records: spark.createDataFrame(list(records), SPEC.schema)


@pytest.mark.parametrize("grain", ["day", "month", "year"])
def test_upsert_updates_matches_inserts_new_keys_and_preserves_other_rows(
    open_table, rows, grain
):
    table = open_table(
        rows(
            (1, JANUARY, None, "old"), (2, JANUARY, 1, "kept"), (3, None, 1, "undated")
        ),
        grain=grain,
    )
    updates_df = rows(
        (1, JANUARY, 1, "new"),
        (1, FEBRUARY, 1, "added"),
        (3, None, 1, "tie goes to the incoming"),
    )
    for _ in range(2):
        table.upsert(updates_df)
        assert collect_sorted_rows(table.read(), "value") == [
            ("added",),
            ("kept",),
            ("new",),
            ("tie goes to the incoming",),
        ]


@pytest.mark.parametrize("versions", list(permutations([1, 2, 3]))[1::2])
def test_upsert_keeps_latest_version_regardless_of_arrival_order(
    open_table, rows, versions
):
    for version in versions:
        open_table().upsert(rows((1, JANUARY, version, f"version {version}")))
    assert collect_sorted_rows(open_table().read(), "value") == [("version 3",)]


def test_single_row_update_rewrites_one_file_in_one_partition(open_table, rows, folder):
    days = (FEBRUARY, instant("2025-02-02"))
    table = open_table(
        rows(*[(n, ts, 1, "old") for n in range(20) for ts in days]), file_rows=5
    )
    files_before = list_data_files(folder)
    table.upsert(rows((7, FEBRUARY, 2, "new")))
    assert len(files_before) == 8
    assert (
        len(files_before - list_data_files(folder))
        == len(list_data_files(folder) - files_before)
        == 1
    )
    assert not list(folder.glob("_journal*"))


def test_upsert_join_shuffles_only_rows_in_updated_key_range(
    open_table, rows, spark_conf, monkeypatch, capsys
):
    spark_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table = open_table(
        rows(
            *[
                (n, FEBRUARY + timedelta(hours=h), 1, "old")
                for n in range(20)
                for h in range(24)
            ]
        )
    )
    max_shuffle_rows = []

    def record_max_shuffle_rows(df, *_) -> None:
        df.collect()
        df.explain("formatted")
        row_counts = re.findall(
            r"ShuffleQueryStage .*rowCount=([\d.E+]+)", capsys.readouterr().out
        )
        max_shuffle_rows.append(max(map(float, row_counts)))

    changes_df = table._changes(rows((7, FEBRUARY, 2, "new")), None)
    record_max_shuffle_rows(changes_df)
    monkeypatch.setattr(table, "_commit", record_max_shuffle_rows)
    table._apply(changes_df)
    assert max_shuffle_rows == [1, 1]


@pytest.mark.parametrize("n_ranges", [1, 1000])
def test_upsert_matches_null_keys_and_preserves_unmatched_rows_in_key_range(
    open_table, rows, monkeypatch, n_ranges
):
    monkeypatch.setattr("wattledger.sinks.table.MAX_KEY_RANGES", n_ranges)
    later_ts = instant("2025-02-01 05:00")
    keys = [
        (meter_id, ts)
        for meter_id in (None, 1, 2, 3)
        for ts in (None, JANUARY, FEBRUARY, later_ts)
    ]
    updated_keys = [(None, FEBRUARY), (1, JANUARY), (1, later_ts), (2, None)]
    table = open_table(rows(*[(*key, 1, "old") for key in keys]))
    table.upsert(rows(*[(*key, 2, "new") for key in updated_keys]))
    assert collect_sorted_rows(table.read()) == [
        (*key, 2, "new") if key in updated_keys else (*key, 1, "old") for key in keys
    ]


@pytest.mark.parametrize("version", [("version",), ()])
def test_merge_before_initial_write_matches_table_upsert(open_table, rows, version):
    keys = [
        (meter_id, ts) for meter_id in (None, 1, 2) for ts in (None, JANUARY, FEBRUARY)
    ]
    duplicate_rows = [(3, JANUARY, None, "copy"), (3, FEBRUARY, None, "copy")] * 2
    initial_df = rows(*[(*key, 1, "old") for key in keys], *duplicate_rows)
    updates_df = rows(
        (None, FEBRUARY, 2, "no meter"),
        (1, None, 2, "undated"),
        (1, JANUARY, 0, "stale"),
        (1, FEBRUARY, None, "no version"),
        (2, JANUARY, 1, "tie"),
        (2, FEBRUARY, 2, None),
        (3, JANUARY, None, "both copies"),
        (4, JANUARY, None, "added"),
    )
    table = open_table(initial_df, version=version)
    table.upsert(updates_df)
    assert collect_sorted_rows(
        build_upserted_rows(initial_df, updates_df, table.spec)
    ) == collect_sorted_rows(table.read())
    assert collect_sorted_rows(
        build_upserted_rows(initial_df, rows(), table.spec)
    ) == collect_sorted_rows(initial_df)
    assert collect_sorted_rows(
        build_upserted_rows(rows(), updates_df, table.spec)
    ) == collect_sorted_rows(updates_df)


def test_upsert_of_new_stale_and_unchanged_rows_only_appends_files(
    open_table, rows, folder
):
    table = open_table(file_rows=5)
    table.upsert(rows((1, JANUARY, 2, "kept"), (2, JANUARY, 1, "same")))
    files_before = list_data_files(folder)
    new_rows = [
        (n, ts, 1, "added") for n in range(10, 20) for ts in (JANUARY, FEBRUARY)
    ]
    table.upsert(rows((1, JANUARY, 1, "stale"), (2, JANUARY, 1, "same"), *new_rows))
    assert files_before < list_data_files(folder)
    assert len(list_data_files(folder / "period=2025-01-31")) == 3
    assert collect_sorted_rows(table.read(), "value") == [("added",)] * 20 + [
        ("kept",),
        ("same",),
    ]


def test_reopening_table_skips_initial_load_and_rejects_layout_mismatch(
    open_table, rows
):
    open_table(rows((1, JANUARY, 1, "first")))
    assert collect_sorted_rows(
        open_table(rows((1, JANUARY, 1, "second"))).read(), "value"
    ) == [("first",)]
    with pytest.raises(ValueError, match="layout"):
        open_table(grain="year")


@pytest.mark.parametrize("change", ["upsert", "overwrite"])
def test_recovers_from_crash_after_any_file_move_without_data_loss_or_duplicates(
    open_table, rows, monkeypatch, change
):
    open_table(
        rows((1, JANUARY, 0, "a"), (2, JANUARY, 0, "bystander"), (1, FEBRUARY, 0, "b"))
    )
    original_move = HadoopPath.move

    def make_failing_move(n_moves: int):
        move_counter = count(1)

        def move_then_fail(*args):
            original_move(*args)
            if next(move_counter) == n_moves:
                raise InterruptedError

        return move_then_fail

    for version in range(1, 6):
        source_df = rows(
            (1, JANUARY, version, "a"),
            (2, JANUARY, 0, "bystander"),
            (1, FEBRUARY, version, "b"),
        )
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(HadoopPath, "move", make_failing_move(version))
            getattr(open_table(), change)(source_df)
        assert collect_sorted_rows(open_table().read()) == collect_sorted_rows(
            source_df
        )


def test_failure_before_journal_is_complete_leaves_table_unchanged(
    open_table, rows, folder
):
    table = open_table(initial_df=rows((1, JANUARY, 1, "old")))
    with pytest.raises(Exception, match="stopped"):
        table.overwrite(
            table.read().withColumn("value", F.raise_error("stopped").cast("string"))
        )
    assert collect_sorted_rows(open_table().read(), "value") == [("old",)]
    assert not list(folder.glob("_journal*"))


def test_append_ignores_uncommitted_files_from_killed_run(open_table, rows, folder):
    open_table().append(rows((1, JANUARY, 1, "first")))
    # Simulate the output of a completed task whose application died before the job commit.
    task_output_dir = (
        folder
        / "_journal-of-killed-run/_temporary/0/task_202501010000000000_0001_m_000000"
    )
    (file,) = list_data_files(folder)
    uncommitted_file = task_output_dir / file.relative_to(folder).with_name(
        "part-of-killed-run.parquet"
    )
    uncommitted_file.parent.mkdir(parents=True)
    uncommitted_file.write_bytes(file.read_bytes())

    open_table().append(rows((1, JANUARY, 1, "second")))
    assert collect_sorted_rows(open_table().read(), "value") == [
        ("first",),
        ("second",),
    ]


def test_read_dates_prunes_other_partitions(open_table, rows, folder):
    table = open_table(
        initial_df=rows(
            (1, JANUARY, 1, "a"),
            (1, FEBRUARY, 1, "b"),
            (1, instant("2025-02-20"), 1, "c"),
        )
    )
    for file in list_data_files(folder / "period=2025-01-31"):
        file.write_text("made unreadable for the test")
    assert collect_sorted_rows(table.read_dates(date(2025, 2, 2)), "value") == [("c",)]


def test_parquet_files_include_timestamp_statistics(open_table, rows, folder):
    open_table(initial_df=rows((1, JANUARY, 1, "a")))
    assert (
        pq.read_metadata(list_data_files(folder).pop())
        .row_group(0)
        .column(1)
        .statistics.max
        == JANUARY
    )


def test_overwrite_also_clears_partitions_without_new_rows(open_table, rows):
    open_table(rows((1, JANUARY, 1, "old"))).overwrite(rows((1, FEBRUARY, 1, "new")))
    assert collect_sorted_rows(open_table().read(), "value") == [("new",)]


def test_compaction_merges_small_files_and_preserves_all_rows(open_table, rows, folder):
    table = open_table(initial_df=rows((1, FEBRUARY, 1, "alone")))
    initial_files = list_data_files(folder)
    for _ in range(3):
        table.append(rows((1, JANUARY, 1, "copy"), (1, None, 1, "undated")))
    expected = collect_sorted_rows(table.read())

    maintenance.compact_partitions(table, target_bytes=10**6)
    assert collect_sorted_rows(table.read()) == expected
    assert len(list_data_files(folder)) == 3
    assert initial_files <= list_data_files(folder)


def test_compaction_splits_large_file(open_table, rows, folder):
    table = open_table(
        initial_df=rows(*[(n, JANUARY, n, str(n**5)) for n in range(5000)])
    )
    maintenance.compact_partitions(
        table, target_bytes=list_data_files(folder).pop().stat().st_size // 4
    )
    assert len(list_data_files(folder)) == 4
    assert table.read().count() == 5000
