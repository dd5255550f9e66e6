"""Jobs for the append-only lakehouse table: uploads, rebuilds, maintenance and ad hoc SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.functions.clock import UTC, to_local_date
from wattledger.operators import lake, sketches
from wattledger.operators.rollups import COST, KWH, sum_aggs
from wattledger.plans.inputs import read_valid_file_hours
from wattledger.sinks import maintenance
from wattledger.sinks.catalog import Database
from wattledger.sinks.table import PartitionedTable, TableSpec, partition_name
from wattledger.sources.tables import (
    SCHEMAS,
    read_table,
    read_table_or_empty,
    register_views,
)
from wattledger.workspace import Output

LAKE_NAME = "consumption_lake"
LAKE = TableSpec(
    SCHEMAS[LAKE_NAME],
    keys=("meter_id", "ts_time"),
    time_column="ts_time",
    file_rows=100_000_000,
)
COMPACTED = TableSpec(
    f"{LAKE.schema}, n_copies bigint",
    LAKE.keys,
    LAKE.time_column,
    file_rows=LAKE.file_rows,
)

# The table's target file size (512 MiB), stored under Apache Iceberg's property name.
TARGET_FILE_SIZE = "write.target-file-size-bytes"
LAKE_PROPERTIES = {TARGET_FILE_SIZE: 536870912}

# Derive the date from epoch seconds so that it does not depend on the session time zone.
UPLOAD_SUMMARY = """
SELECT date_from_unix_date(CAST(floor(unix_seconds(loaded_at) / 86400) AS INT)) AS load_date,
       count(*) AS n_rows,
       count(DISTINCT meter_id) AS n_meters,
       min(ts_time) AS first_ts,
       max(ts_time) AS last_ts
FROM consumption_lake
GROUP BY 1
"""


def open_lake(
    database: Database, data_dir: str, empty: bool = False
) -> PartitionedTable:
    """Open the lakehouse table, seeding a new one from the ``consumption_lake`` input unless ``empty`` is set."""
    initial_df = (
        None if empty else read_table_or_empty(database.spark, data_dir, LAKE_NAME)
    )
    return database.open_table(LAKE_NAME, LAKE, initial_df, LAKE_PROPERTIES)


def manage_lake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    drop_table: bool = False,
    drop_database: bool = False,
    upload: bool = False,
) -> DataFrame | None:
    """Drop the lakehouse table, drop its database and upload the combined files, in that order.

    Each step runs only if its flag is set. After a drop the table starts empty. Uploads append
    without deduplicating, so uploading twice stores every row twice. Returns the table after an
    upload, otherwise ``None``.
    """
    # Read first so that missing input fails before anything is dropped.
    new_rows = (
        lake.to_lake_rows(read_valid_file_hours(spark, data_dir)) if upload else None
    )
    database = lake_database(spark, output_dir)
    if drop_table:
        database.drop_table(LAKE_NAME)
    if drop_database:
        database.drop()
    if new_rows is None:
        return None
    table = open_lake(database, data_dir, empty=drop_table or drop_database)
    table.append(new_rows)
    return database.read_table(LAKE_NAME)


def lake_append_upload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append all valid combined files to the lakehouse table with UTC timestamps, and return the table."""
    return manage_lake(spark, data_dir, output_dir, upload=True)


def rebuild_lake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop and reload the lakehouse from the combined files, and return a summary by meter and UTC year."""
    lake_df = manage_lake(
        spark, data_dir, output_dir, drop_table=True, drop_database=True, upload=True
    )
    return lake_df.groupBy(
        "meter_id", F.year(to_local_date("ts_time", UTC)).alias("cal_year")
    ).agg(
        F.count("*").alias("n_rows"),
        F.min("ts_time").alias("first_ts"),
        F.max("ts_time").alias("last_ts"),
        *sum_aggs(KWH, COST),
    )


def repack_lake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the lakehouse table's files to its target file size.

    Every upload creates small files. Daily partitions whose files are far from the target size are
    rewritten without changing any rows. Returns each partition's row count and its file counts
    before and after.
    """
    database = lake_database(spark, output_dir)
    table = open_lake(database, data_dir)
    stats = maintenance.compact_partitions(
        table, int(database.table_properties(LAKE_NAME)[TARGET_FILE_SIZE])
    )
    database.refresh(LAKE_NAME)

    before = stats.select(
        partition_name().alias("name"),
        F.col("n_files").alias("n_files_before"),
        "is_repacked",
    )
    return (
        maintenance.get_partition_stats(table)
        .join(before, partition_name() == F.col("name"))
        .drop("name", "n_bytes")
    )


def lake_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated lake to ``compacted`` and its incomplete rows to ``quarantine``.

    The source table is not modified, so an interrupted run loses no data.
    """
    output = Output(spark, output_dir)
    lake_df = read_table(spark, data_dir, LAKE_NAME)
    output.save("quarantine", lake_df.filter(~lake.is_complete()))
    table = PartitionedTable(output / "compacted", COMPACTED)
    table.overwrite(lake.compact(lake_df))
    return table.read()


def store_lake_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the hours and amounts in the keyed table against the lake, by meter and month."""
    return lake.reconcile(
        read_table(spark, data_dir, "consumption_data"),
        read_table(spark, data_dir, LAKE_NAME),
    )


def approx_lake_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lake's duplicate rate per month, to show where compaction is worthwhile."""
    return sketches.duplicate_share(read_table(spark, data_dir, LAKE_NAME))


def adhoc_sql(
    spark: SparkSession, data_dir: str, statement: str = UPLOAD_SUMMARY
) -> DataFrame:
    """Register the input tables as views and run a SQL statement, by default a summary of lake uploads.

    An invalid statement raises Spark's original error, which identifies the problem.
    """
    register_views(spark, data_dir)
    return spark.sql(statement)


def lake_database(spark: SparkSession, output_dir: str | None) -> Database:
    """Return the lake's database, which is separate so that dropping it does not affect the keyed table."""
    return Database(Output(spark, output_dir), "lakehouse")
