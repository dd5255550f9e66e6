"""Schemas and readers for the input tables.

Each table is read from ``<data_dir>/<name>.parquet`` (a Parquet file or directory), falling back to
``<data_dir>/<name>``. A database directory maintained by the load jobs can therefore also serve as a ``data_dir``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce
from operator import or_
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.filesystem import HadoopPath
from wattledger.session import configured, get_listing_settings

AMOUNT_COLUMNS = "consumption_kwh double, price_cents_per_kwh double, cost_euros double"

SCHEMAS = {
    "customer_documents": "doc_id bigint, fetched_at timestamp, body string",
    "customer_settings": (
        "setting_id bigint, customer_id bigint, saved_at timestamp, spot_margin double, fixed_price double"
    ),
    "reading_documents": (
        "doc_id bigint, meter_id bigint, customer_id bigint, gsrn string, data_type string, "
        "data_year int, fetched_at timestamp, body string"
    ),
    "meter_readings": (
        "reading_id bigint, meter_id bigint, customer_id bigint, data_type string, "
        "ts_local timestamp_ntz, wh double, received_at timestamp"
    ),
    "combined_files": (
        "file_id bigint, meter_id bigint, customer_id bigint, file_name string, "
        "modified_at timestamp, body string"
    ),
    "consumption_data": f"meter_id bigint, customer_id bigint, ts_utc timestamp, {AMOUNT_COLUMNS}",
    "consumption_lake": f"meter_id bigint, ts_time timestamp, {AMOUNT_COLUMNS}, loaded_at timestamp",
    "price_requests": "request_id bigint, customer_id bigint, asked_at timestamp",
    "price_documents": "doc_id bigint, data_year int, fetched_at timestamp, body string",
    "price_lines": "line_id bigint, file_name string, line_text string",
    "spot_prices": "price_id bigint, ts_local timestamp_ntz, price_cents_per_kwh double, published_at timestamp",
    "interval_documents": "doc_id bigint, fetched_at timestamp, body string",
    "outdoor_temperatures": "observation_id bigint, cal_date date, temperature_c double, published_at timestamp",
}

# The partition column of stored tables.
PERIOD = "period"

# These tables' bodies compress so well that a single input split can hold enough work for many cores.
_LARGE_ROW_TABLES = ("reading_documents", "combined_files")
_LARGE_ROW_BYTES_PER_TASK = 128 << 10
_MIN_SPLIT_BYTES = 4 << 20

# By default, a file stream ignores files more than a week older than the latest file it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def resolve_table_location(spark: SparkSession, data_dir: str, name: str) -> HadoopPath:
    parquet_path = HadoopPath(spark, f"{data_dir}/{name}.parquet")
    return (
        parquet_path
        if parquet_path.exists()
        else HadoopPath(spark, f"{data_dir}/{name}")
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Raises ``FileNotFoundError`` if it doesn't exist."""
    df = _scan_table(spark, data_dir, name)
    return (
        _repartition_if_small(df, df) if name in _LARGE_ROW_TABLES else df.drop(PERIOD)
    )


def read_table_since(
    spark: SparkSession, data_dir: str, name: str, time_column: str, start: datetime
) -> DataFrame:
    """Read the rows at or after ``start``, pruning earlier months if the table is partitioned."""
    df = _scan_table(spark, data_dir, name)
    return df.filter(_is_at_or_after(df, time_column, start)).drop(PERIOD)


def read_table_years(
    spark: SparkSession,
    data_dir: str,
    name: str,
    time_column: str,
    years: Sequence[int],
    time_zone: str,
) -> DataFrame:
    """Read the rows for the given years in a time zone, pruning other months if the table is partitioned."""
    df = _scan_table(spark, data_dir, name)

    def is_in_year(year: int) -> Column:
        start, end = (
            datetime(y, 1, 1, tzinfo=ZoneInfo(time_zone)) for y in (year, year + 1)
        )
        in_range = _is_at_or_after(df, time_column, start) & (F.col(time_column) < end)
        return (
            in_range & (F.col(PERIOD) <= end.astimezone(UTC).date())
            if PERIOD in df.columns
            else in_range
        )

    return df.filter(reduce(or_, map(is_in_year, years))).drop(PERIOD)


def read_table_or_empty(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, or return an empty DataFrame if it doesn't exist yet, as in a new installation."""
    if resolve_table_location(spark, data_dir, name).exists():
        return read_table(spark, data_dir, name)
    return spark.createDataFrame([], SCHEMAS[name]).limit(0)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream of the Parquet files that are added to it."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source accepts a single file only through a glob pattern.
    parent_uri, _, basename = _require_table_uri(spark, data_dir, name).rpartition("/")
    df = reader.options(**UNLIMITED_FILE_AGE_OPTIONS).parquet(
        f"{parent_uri}/{{{basename}}}"
    )
    return (
        _repartition_if_small(df, _scan_table(spark, data_dir, name))
        if name in _LARGE_ROW_TABLES
        else df
    )


def register_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Register each existing table as a temporary view of the same name, and return the names."""
    names = [
        name
        for name in SCHEMAS
        if resolve_table_location(spark, data_dir, name).exists()
    ]
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return names


def _scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    with configured(spark, get_listing_settings(spark)):
        return spark.read.schema(SCHEMAS[name]).parquet(
            _require_table_uri(spark, data_dir, name)
        )


def _is_at_or_after(df: DataFrame, time_column: str, start: datetime) -> Column:
    time_filter = F.col(time_column) >= start
    first_month = start.astimezone(UTC).date().replace(day=1)
    return (
        time_filter & (F.col(PERIOD) >= first_month)
        if PERIOD in df.columns
        else time_filter
    )


def _repartition_if_small(df: DataFrame, scan: DataFrame) -> DataFrame:
    """Repartition a table by its id column if its scan would leave cores idle. Large tables aren't shuffled."""
    n_bytes = int(scan._jdf.queryExecution().analyzed().stats().sizeInBytes())
    n_tasks = min(
        n_bytes // _LARGE_ROW_BYTES_PER_TASK,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    n_splits = n_bytes // _MIN_SPLIT_BYTES + 1
    return df.repartition(n_tasks, df.columns[0]) if n_tasks >= 2 * n_splits else df


def _require_table_uri(spark: SparkSession, data_dir: str, name: str) -> str:
    location = resolve_table_location(spark, data_dir, name)
    if not location.exists():
        raise FileNotFoundError(f"The input table {name} is absent from {data_dir}.")
    return location.uri
