"""Test writes to the keyed, cumulative and lakehouse tables, including rerun behavior."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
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
from wattledger.plans import charts, dashboard, lake, store
from wattledger.sinks.catalog import Database
from wattledger.sources.tables import read_table
from wattledger.workspace import Output

LOADED_AT = instant("2026-02-10")


@pytest.fixture
def small_lake(tables) -> str:
    return tables(
        consumption_lake=[
            (1, instant("2025-01-01"), 9.0, 1.0, 1.0, LOADED_AT),
            (1, None, None, None, None, LOADED_AT),
        ],
        combined_files=[
            (
                1,
                2,
                5,
                "a.csv",
                LOADED_AT,
                make_combined_csv("2026-02-01T02:00:00+0200,1.5,10,0.25"),
            )
        ],
    )


def test_late_price_correction_is_idempotent_and_preserves_margin(
    spark, tables, output_dir
):
    timestamps = [instant(f"2025-10-26 0{hour}:00") for hour in range(3)]
    data_dir = tables(
        consumption_data=[(1, 5, ts, 50.0, 10.0, 5.25) for ts in timestamps],
        spot_prices=[
            (1, clock("2025-10-26 03:00"), 12.0, instant("2025-10-26 00:30")),
            (2, clock("2025-10-26 04:00"), 10.0, instant("2025-10-27")),
        ],
    )
    assert collect_sorted_rows(
        store.merge_price_corrections(spark, data_dir, output_dir)
    ) == [(1, timestamps[0], 10.0, 12.0, 5.25, 6.25)]
    assert store.merge_price_corrections(spark, data_dir, output_dir).isEmpty()
    stored_df = read_table(spark, output_dir / "store.db", "consumption_data")
    expected = [
        (timestamps[0], 12.0, 6.25),
        (timestamps[1], 10.0, 5.25),
        (timestamps[2], 10.0, 5.25),
    ]
    assert (
        collect_sorted_rows(stored_df, "ts_utc", "price_cents_per_kwh", "cost_euros")
        == expected
    )


def test_incremental_cumulative_update_matches_full_rebuild(spark, odd_dir, output_dir):
    for _ in range(2):
        store.update_cumulative_table(spark, odd_dir, output_dir)
        rebuilt_df = store.cumulative_table_build(spark, output_dir / "store.db")
        assert_same_rows(
            spark.read.parquet(str(output_dir / "cumulative")).select(
                *rebuilt_df.columns
            ),
            rebuilt_df,
        )


def test_initial_update_writes_keyed_table_once_and_later_update_upserts(
    spark, tables, output_dir
):
    def run_update(file_id: int, kwh: float, **table_rows) -> list[tuple]:
        file_row = (
            file_id,
            1,
            5,
            "a.csv",
            LOADED_AT,
            make_combined_csv(f"2025-06-02T15:00:00+0300,{kwh},10,0.25"),
        )
        result_df = store.update_cumulative_table(
            spark, tables(combined_files=[file_row], **table_rows), output_dir
        )
        return collect_sorted_rows(result_df, "cumulative_consumption_kwh")

    replaced_dir = output_dir / "store.db/consumption_data/_replaced"
    hourly_rows = [
        (meter_id, 5, instant(f"2025-06-0{day} 12:00"), 1.0, 1.0, 1.0)
        for meter_id in (1, None)
        for day in (1, 2, 2, 3)
    ]
    assert run_update(1, 10.0, consumption_data=hourly_rows) == [(21.0,), (22.0,)]
    assert not replaced_dir.exists()
    assert run_update(2, 20.0) == [(41.0,), (42.0,)]
    assert len(list(replaced_dir.rglob("*.parquet"))) == 1


def test_loads_record_in_max_supported_year(spark, tables):
    file_rows = [
        (
            1,
            2,
            5,
            "a.csv",
            LOADED_AT,
            make_combined_csv("9999-12-30T12:00:00+0200,1.5,10,0.25"),
        )
    ]
    updated_df = store.update_cumulative_table(spark, tables(combined_files=file_rows))
    assert collect_sorted_rows(updated_df, "cumulative_consumption_kwh") == [(1.5,)]


def test_read_cumulative_year_prunes_other_years(spark, odd_dir, output_dir):
    expected = (
        store.cumulative_table_build(spark, odd_dir, output_dir)
        .filter(F.year("cal_date") == 2026)
        .toArrow()
    )
    for file in output_dir.glob("cumulative/period=2025-*/*.parquet"):
        file.write_text("made unreadable for the test")
    assert_same_rows(store.read_cumulative_year(spark, output_dir, 2026), expected)


def test_repeated_upload_appends_without_rewriting_existing_files(
    spark, small_lake, output_dir
):
    assert lake.lake_append_upload(spark, small_lake, output_dir).count() == 3
    files_before = list_data_files(output_dir)
    assert lake.lake_append_upload(spark, small_lake, output_dir).count() == 4
    assert files_before < list_data_files(output_dir)
    assert all(file.name.endswith(".snappy.parquet") for file in files_before)


def test_recent_hours_scan_prunes_old_lake_partitions(spark, small_lake, output_dir):
    lake.lake_append_upload(spark, small_lake, output_dir)
    for file in list_data_files(
        output_dir / "lakehouse.db/consumption_lake/period=2025-01-01"
    ):
        file.write_text("made unreadable for the test")
    recent_df = charts.recent_hours_scan(spark, output_dir / "lakehouse.db")
    assert collect_sorted_rows(recent_df) == [
        (2, instant("2026-02-01"), 1.5, 10.0, 0.25)
    ]


@pytest.mark.parametrize("drop", ["drop_table", "drop_database"])
def test_drop_removes_all_rows_and_is_idempotent(spark, small_lake, output_dir, drop):
    lake.lake_append_upload(spark, small_lake, output_dir)
    assert lake.manage_lake(spark, small_lake, output_dir, **{drop: True}) is None
    assert not list_data_files(output_dir)
    assert lake.lake_database(spark, output_dir).exists() == (drop == "drop_table")
    assert collect_sorted_rows(
        lake.manage_lake(spark, small_lake, output_dir, upload=True, **{drop: True}),
        "meter_id",
    ) == [(2,)]


def test_lake_rebuild_preserves_keyed_table(spark, small_lake, tables, output_dir):
    tables(consumption_data=[(1, 5, LOADED_AT, 1.0, 1.0, 1.0)])
    store_db = Database(Output(spark, output_dir))
    store.open_store(store_db, small_lake)
    february = instant("2026-02-01")
    for _ in range(2):
        rebuilt_df = lake.rebuild_lake(spark, small_lake, output_dir)
        assert collect_sorted_rows(rebuilt_df) == [
            (2, 2026, 1, february, february, 1.5, 0.25)
        ]
    assert store.read_stored_hours(store_db).count() == 1


def test_rebuild_with_missing_input_fails_before_dropping_data(
    spark, small_lake, output_dir, tmp_path
):
    lake.lake_append_upload(spark, small_lake, output_dir)
    with pytest.raises(FileNotFoundError, match="combined_files"):
        lake.rebuild_lake(spark, tmp_path / "absent", output_dir)
    assert lake.lake_database(spark, output_dir).read_table(lake.LAKE_NAME).count() == 3


@pytest.mark.parametrize("is_attached", [False, True])
@pytest.mark.parametrize("drop", ["drop_table", "drop_database"])
def test_drop_archives_table_files_after_catalog_loss(
    spark, small_lake, output_dir, drop, is_attached
):
    lake.lake_append_upload(spark, small_lake, output_dir.with_name("earlier"))
    output_dir.with_name("earlier").rename(output_dir)
    if is_attached:
        assert lake.lake_append_upload(spark, small_lake, output_dir).count() == 4
    old_files = {file.name for file in list_data_files(output_dir)}
    assert collect_sorted_rows(
        lake.manage_lake(spark, small_lake, output_dir, upload=True, **{drop: True}),
        "meter_id",
    ) == [(2,)]
    assert {file.name for file in list_data_files(output_dir / "dropped")} == old_files


@pytest.mark.parametrize("drop", ["drop_table", "drop_database"])
def test_drop_rejects_unowned_directory(spark, small_lake, output_dir, drop):
    (Output(spark, output_dir) / "lakehouse.db/consumption_lake/thesis.txt").write_text(
        "not ours"
    )
    with pytest.raises(PermissionError):
        lake.manage_lake(spark, small_lake, output_dir, **{drop: True})
    assert (output_dir / "lakehouse.db/consumption_lake/thesis.txt").exists()


def test_catalog_table_reflects_every_upload(spark, small_lake, output_dir):
    table_name = lake.lake_database(spark, output_dir).full_name(lake.LAKE_NAME)
    for _ in range(2):
        uploaded_df = lake.lake_append_upload(spark, small_lake, output_dir)
        assert_same_rows(spark.table(table_name).drop("period"), uploaded_df)


def test_year_filter_restricts_views_and_prunes_partitions(spark, tables, output_dir):
    timestamps = (
        "2025-06-01",
        "2025-12-31 21:00",
        "2025-12-31 22:00",
        "2026-12-31 22:00",
        "2027-06-01",
    )
    data_dir = tables(
        consumption_data=[(1, 5, instant(ts), 1.0, 1.0, 1.0) for ts in timestamps]
    )
    store.open_store(Database(Output(spark, output_dir)), data_dir)
    for file in output_dir.rglob("period=*-06-01/*.parquet"):
        file.write_text("made unreadable for the test")
    overview_df = dashboard.dashboard_overview(
        spark, output_dir / "store.db", Settings(years=(2026,))
    )
    assert collect_sorted_rows(overview_df, "cal_year", "n_hours") == [(2026, 1)]


def test_rejects_existing_database_at_different_location(spark, output_dir, tmp_path):
    database_name = lake.lake_database(spark, output_dir).name
    spark.sql(f"CREATE DATABASE {database_name} LOCATION '{tmp_path / 'elsewhere'}'")
    with pytest.raises(ValueError, match="outside"):
        lake.lake_database(spark, output_dir)


def test_compacts_small_files_from_repeated_uploads(spark, small_lake, output_dir):
    for _ in range(3):
        lake_data = lake.lake_append_upload(spark, small_lake, output_dir)
    lake_data = lake_data.toArrow()

    report_df = lake.repack_lake(spark, small_lake, output_dir)
    expected = [(1, 1, 1, False), (1, 1, 1, False), (3, 3, 1, True)]
    assert (
        collect_sorted_rows(
            report_df, "n_rows", "n_files_before", "n_files", "is_repacked"
        )
        == expected
    )
    assert_same_rows(
        lake.lake_database(spark, output_dir).read_table(lake.LAKE_NAME), lake_data
    )


def test_compaction_accounts_for_every_row_and_is_idempotent(
    spark, odd_dir, output_dir, tmp_path
):
    compacted_df = lake.lake_compaction(spark, odd_dir, output_dir)
    n_quarantined = spark.read.parquet(str(output_dir / "quarantine")).count()
    n_rows = read_table(spark, odd_dir, "consumption_lake").count()
    assert compacted_df.agg(F.sum("n_copies")).first()[0] + n_quarantined == n_rows

    compacted_df.write.parquet(str(tmp_path / "again/consumption_lake.parquet"))
    expected_df = compacted_df.withColumn("n_copies", F.lit(1).cast("bigint"))
    assert_same_rows(lake.lake_compaction(spark, tmp_path / "again"), expected_df)


def test_adhoc_sql_runs_valid_query_and_raises_on_invalid_query(spark, small_lake):
    assert collect_sorted_rows(
        lake.adhoc_sql(spark, small_lake, "SELECT file_name FROM combined_files")
    ) == [("a.csv",)]
    with pytest.raises(AnalysisException, match="no_such_column"):
        lake.adhoc_sql(spark, small_lake, "SELECT no_such_column FROM consumption_lake")
