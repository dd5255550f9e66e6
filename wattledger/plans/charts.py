"""Chart datasets over a lookback window of the lakehouse table, using the UTC calendar."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.functions import clock
from wattledger.operators import patterns
from wattledger.operators.rollups import with_calendar
from wattledger.sources.tables import read_table_since
from wattledger.workspace import Output

# The run time is passed in rather than read from the system clock, so runs are reproducible.
RUN_TIME = datetime(2026, 2, 15, 12, tzinfo=UTC)
DAYS = 30

# Maps each chart name to its transform and output sort columns.
CHARTS = {
    "daily": (patterns.daily_series, ("meter_id", "cal_date")),
    "hourly": (patterns.hourly_pattern, ("meter_id", "hour_of_day")),
    "price": (patterns.price_points, ("meter_id",)),
    "heatmap": (patterns.week_pivot, ("meter_id", "weekday_no")),
}


def recent_hours_scan(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME, days: int = DAYS
) -> DataFrame:
    """Read the lakehouse rows in the lookback window, sorted by meter and timestamp."""
    # The extra sort key lets range partitioning split a skewed hour with many duplicate uploads.
    df = _read_recent_hours(spark, data_dir, run_time, days).withColumn(
        "origin", F.monotonically_increasing_id()
    )
    return df.orderBy("meter_id", "ts_time", "origin").drop("loaded_at", "origin")


def write_charts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    charts: Sequence[str] = tuple(CHARTS),
    run_time: datetime = RUN_TIME,
    days: int = DAYS,
) -> dict[str, DataFrame]:
    """Write the selected chart datasets (daily, hourly, price, heatmap) to ``charts/<name>``."""
    if unknown := set(charts) - set(CHARTS):
        raise ValueError(
            f"Unknown charts {sorted(unknown)}; choose from {list(CHARTS)}."
        )
    output = Output(spark, output_dir)
    recent_hours = with_calendar(
        _read_recent_hours(spark, data_dir, run_time, days), "ts_time", clock.UTC
    )
    chart_dfs = {}
    for name in charts:
        transform, sort_columns = CHARTS[name]
        chart_dfs[name] = output.save(
            f"charts/{name}",
            transform(recent_hours).sortWithinPartitions(*sort_columns),
        )
    return chart_dfs


def chart_daily_consumption(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return each meter's daily consumption over the lookback window."""
    return write_charts(spark, data_dir, output_dir, ["daily"])["daily"]


def chart_hourly_pattern(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return each meter's mean consumption by hour of day over the lookback window."""
    return write_charts(spark, data_dir, output_dir, ["hourly"])["hourly"]


def chart_price_vs_consumption(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return each meter's price vs. consumption points over the lookback window."""
    return write_charts(spark, data_dir, output_dir, ["price"])["price"]


def chart_week_pivot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return each meter's weekday-by-hour pivot of mean consumption over the lookback window."""
    return write_charts(spark, data_dir, output_dir, ["heatmap"])["heatmap"]


def heatmap_colour_bounds(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME, days: int = DAYS
) -> DataFrame:
    """Compute each meter's heatmap colour bounds as the 2nd and 98th percentiles of its cell values."""
    return patterns.colour_bounds(
        with_calendar(
            _read_recent_hours(spark, data_dir, run_time, days), "ts_time", clock.UTC
        )
    )


def _read_recent_hours(
    spark: SparkSession, data_dir: str, run_time: datetime, days: int
) -> DataFrame:
    """Read rows since UTC midnight ``days`` days before ``run_time``, pushing the filter down to the scan."""
    if run_time.tzinfo is None:
        raise ValueError("The run time needs a time zone.")
    start = datetime.combine(
        run_time.astimezone(UTC).date() - timedelta(days=days), time.min, UTC
    )
    return read_table_since(spark, data_dir, "consumption_lake", "ts_time", start)
