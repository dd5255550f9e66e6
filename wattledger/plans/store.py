"""Jobs that maintain the hourly consumption table and the cumulative table derived from it.

Input tables are never modified. The stored tables live in the output directory. They are seeded from
``consumption_data`` and updated incrementally by later runs that use the same directory.
"""

from __future__ import annotations

from contextlib import nullcontext
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattledger.functions.clock import DAY_SECONDS
from wattledger.functions.money import AMOUNTS
from wattledger.operators import costs, prices, rollups
from wattledger.operators.combined_files import FILE_ORDER, newest_lines
from wattledger.operators.versions import latest_of_few, upsert
from wattledger.plans.inputs import read_valid_file_hours
from wattledger.settings import DEFAULTS, Settings
from wattledger.sinks.catalog import Database
from wattledger.sinks.table import PartitionedTable, TableSpec, build_upserted_rows
from wattledger.sources.tables import AMOUNT_COLUMNS, read_table, read_table_or_empty
from wattledger.workspace import Output, checkpoint_rows, generate_run_name, staged

STORE_NAME = "consumption_data"

# Rows are versioned by source file or download, so a partial reload cannot overwrite newer data with older.
STORE = TableSpec(
    schema=f"meter_id bigint, ts_utc timestamp, customer_id bigint, file_id bigint, {AMOUNT_COLUMNS}, "
    "modified_at timestamp",
    keys=("meter_id", "ts_utc"),
    time_column="ts_utc",
    version=FILE_ORDER,
)

CUMULATIVE = TableSpec(
    schema="meter_id bigint, cal_date date, daily_consumption_kwh double, avg_price_cents_per_kwh double, "
    "total_daily_cost_euros double, cumulative_consumption_kwh double, cumulative_cost_euros double",
    keys=("meter_id", "cal_date"),
    time_column="cal_date",
    grain="month",
)


def open_store(database: Database, data_dir: str | None) -> PartitionedTable:
    """Open the consumption table. A new table is seeded from ``consumption_data`` in ``data_dir``, if given."""
    return database.open_table(
        STORE_NAME,
        STORE,
        _read_initial_hours(database.spark, data_dir) if data_dir else None,
    )


def store_hours(
    database: Database, data_dir: str | None, hours: DataFrame, is_stored: bool = False
) -> None:
    """Upsert hourly rows into the consumption table. A new table is seeded and loaded in a single write."""
    if not data_dir or database.has_table(STORE_NAME):
        open_store(database, None).upsert(hours, is_stored)
        return
    with nullcontext(hours) if is_stored else staged(hours) as incoming_df:
        # Seed rows have no version, so incoming rows always take precedence.
        seed_df = _read_initial_hours(database.spark, data_dir)
        database.open_table(
            STORE_NAME,
            STORE,
            upsert(seed_df, incoming_df.select(*seed_df.columns), STORE.keys),
        )


def as_stored_hours(hours: DataFrame, may_share_instants: bool = True) -> DataFrame:
    """Convert priced readings from downloads to consumption table rows.

    If two local timestamps map to the same UTC instant, keep the later one. Deduplication requires a
    shuffle, so it is skipped when ``may_share_instants`` is false.
    """
    versioned_df = hours.withColumnsRenamed(
        {"fetched_at": "modified_at", "doc_id": "file_id"}
    )
    projected_df = versioned_df.select(
        *StructType.fromDDL(STORE.schema).names, "ts_local"
    )
    return (
        latest_of_few(projected_df, STORE.keys, ["ts_local"])
        if may_share_instants
        else projected_df
    )


def merge_price_corrections(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Apply late-arriving prices to the consumption table and return the cost changes.

    Price and cost are updated together, and only where the price differs, so reruns are
    idempotent. Each run writes its own change log under ``price_corrections``.
    """
    output = Output(spark, output_dir)
    database = Database(output)
    table = open_store(database, data_dir)
    late_df = costs.find_late_prices(
        prices.current_prices(read_table(spark, data_dir, "spot_prices")), settings.zone
    )
    columns = ("meter_id", "ts_utc", "old_price", "new_price", "old_cost_euros")
    with staged(
        costs.reprice(table.read(table.partitions_of(late_df)), late_df).filter(
            "is_repriced"
        )
    ) as repriced_df:
        changes_df = repriced_df.select(
            *columns, F.col("cost_euros").alias("new_cost_euros")
        )
        saved_changes_df = output.save(
            f"price_corrections/{generate_run_name('run')}", changes_df
        )
        table.upsert(repriced_df, is_stored=True)
    database.refresh(STORE_NAME)
    return saved_changes_df


def cumulative_table_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the ``cumulative`` table of year-to-date consumption and cost per meter and day."""
    table = PartitionedTable(Output(spark, output_dir) / "cumulative", CUMULATIVE)
    table.overwrite(
        _compute_year_to_date(read_table(spark, data_dir, STORE_NAME), settings)
    )
    return table.read()


def update_cumulative_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the combined files, then recompute the cumulative table from each meter's first loaded day.

    Only the affected years are read, and only the affected meters are aggregated. A new consumption
    table is seeded and loaded in a single write. Returns the recomputed rows.
    """
    output = Output(spark, output_dir)
    database = Database(output)
    has_store = database.has_table(STORE_NAME)
    existing_df = (
        open_store(database, data_dir).read()
        if has_store
        else _read_initial_hours(spark, data_dir)
    )
    cumulative = PartitionedTable(
        output / "cumulative", CUMULATIVE, _compute_year_to_date(existing_df, settings)
    )

    with staged(newest_lines(read_valid_file_hours(spark, data_dir))) as incoming_df:
        if has_store:
            open_store(database, data_dir).upsert(incoming_df, is_stored=True)
        else:
            database.open_table(
                STORE_NAME, STORE, build_upserted_rows(existing_df, incoming_df, STORE)
            )
        dated_df = rollups.with_calendar(incoming_df, "ts_utc", settings.zone)
        first_days_df = checkpoint_rows(
            dated_df.groupBy("meter_id", "cal_year").agg(
                F.min("cal_date").alias("cal_date")
            )
        )

    store = open_store(database, data_dir)
    hourly_df = store.read(
        store.partitions_of(_daily_timestamps_for_years(first_days_df))
    )
    updates_df = rollups.changed_year_to_date(
        rollups.valid_hours_with_calendar(hourly_df, settings.zone), first_days_df
    )
    updates_df = output.save("last_cumulative_update", updates_df)
    cumulative.upsert(updates_df, is_stored=True)
    database.refresh(STORE_NAME)
    return updates_df


def read_cumulative_year(spark: SparkSession, output_dir: str, year: int) -> DataFrame:
    """Read one year of an existing cumulative table for the charts, scanning only that year's partitions."""
    location = Output(spark, output_dir) / "cumulative"
    if not location.exists():
        raise FileNotFoundError(f"No cumulative table has been built in {output_dir}.")
    return PartitionedTable(location, CUMULATIVE).read_dates(
        date(year, 1, 1), date(year, 12, 31)
    )


def read_stored_hours(database: Database) -> DataFrame:
    """Read the consumption table without its internal version columns."""
    return database.read_table(STORE_NAME).select(
        "meter_id", "ts_utc", "customer_id", *AMOUNTS
    )


def _read_initial_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    null_version_columns = {
        "file_id": F.lit(None).cast("bigint"),
        "modified_at": F.lit(None).cast("timestamp"),
    }
    return read_table_or_empty(spark, data_dir, STORE_NAME).withColumns(
        null_version_columns
    )


def _compute_year_to_date(hours: DataFrame, settings: Settings) -> DataFrame:
    return rollups.year_to_date(rollups.valid_hours_with_calendar(hours, settings.zone))


def _daily_timestamps_for_years(days: DataFrame) -> DataFrame:
    """Return a timestamp for every UTC day that may overlap the local calendar years in ``days``."""
    year_start = F.unix_date(F.make_date("cal_year", F.lit(1), F.lit(1))).cast("bigint")
    epoch_days_df = (
        days.select("cal_year")
        .distinct()
        .select(F.explode(F.sequence(year_start - 1, year_start + 366)))
    )
    return epoch_days_df.select(
        F.timestamp_seconds(F.col("col") * DAY_SECONDS).alias("ts_utc")
    )
