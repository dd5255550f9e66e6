"""Metrics for the dashboard pages, computed for all meters at once.

Pass the result of ``rollups.daily_summary`` as ``summary`` to avoid rescanning the hourly data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.functions.columns import array_size_or_zero
from wattledger.functions.money import AMOUNTS
from wattledger.operators import patterns, rollups
from wattledger.operators.rollups import COST, KWH
from wattledger.plans.inputs import read_hours
from wattledger.settings import DEFAULTS, Settings
from wattledger.sources.combined_files import (
    data_lines,
    parse_hourly_rows,
    parse_files_leniently,
)
from wattledger.sources.tables import read_table
from wattledger.workspace import Output, checkpoint_rows, staged


def dashboard_valid_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all valid rows from the combined files, including partially malformed files.

    Reports valid and dropped line counts, and lists files with no valid rows in ``useless_files``.
    """
    output = Output(spark, output_dir)
    parsed_files = parse_files_leniently(read_table(spark, data_dir, "combined_files"))
    count_columns = (
        array_size_or_zero(data_lines()).alias("n_data_lines"),
        array_size_or_zero(F.array_compact("lines")).alias("n_valid"),
    )
    file_stats = checkpoint_rows(
        parsed_files.select("file_id", "meter_id", "file_name", *count_columns)
    )

    has_no_valid_rows = F.col("n_valid") == 0
    output.save("useless_files", file_stats.filter(has_no_valid_rows).drop("n_valid"))
    output.report(
        "valid_rows",
        file_stats.agg(
            F.sum("n_valid").alias("valid_lines"),
            F.sum(F.col("n_data_lines") - F.col("n_valid")).alias("dropped_lines"),
            F.count_if(has_no_valid_rows).alias("files_without_valid_lines"),
        ),
    )
    return parse_hourly_rows(parsed_files).select(
        "file_id", "line_no", "meter_id", "ts_utc", "ts_local", *AMOUNTS
    )


def dashboard_overview(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Compute total consumption, total cost, mean price and peak hour per meter and year."""
    if summary is None:
        return rollups.yearly_overview(read_hours(spark, data_dir, settings))
    return rollups.yearly_overview(summary, by_day=True)


def dashboard_consumption(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Compute each meter's daily consumption and cost, with month-to-date consumption."""
    daily_df = (
        rollups.month_to_date(read_hours(spark, data_dir, settings))
        if summary is None
        else summary
    )
    return daily_df.select("meter_id", "cal_date", KWH, COST, "month_cumulative_kwh")


def dashboard_monthly_cost(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the cost, effective price and consumption chart marker per meter and month."""
    return rollups.monthly_costs(read_hours(spark, data_dir, settings))


def dashboard_prices(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Compute each meter's daily mean price and its running sum within the month."""
    daily_df = (
        rollups.month_to_date(read_hours(spark, data_dir, settings))
        if summary is None
        else summary
    )
    return daily_df.select(
        "meter_id", "cal_date", "mean_price", "month_cumulative_price"
    )


def dashboard_patterns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a dense weekday-by-hour consumption grid per meter and year."""
    return patterns.week_grid(
        read_hours(spark, data_dir, settings), ["meter_id", "cal_year"]
    )


def dashboard_annual(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Format monthly and yearly price, consumption, cost and savings as text for the annual page."""
    if summary is None:
        return rollups.annual_page(
            read_hours(spark, data_dir, settings), settings.fixed_price
        )
    return rollups.annual_page(summary, settings.fixed_price, by_day=True)


def chart_axis_bounds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the upper axis limits of the consumption and price charts per meter and year."""
    return rollups.axis_limits(read_hours(spark, data_dir, settings))


def calendar_basis_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare monthly totals in local time with those in UTC, the time zone of the lakehouse charts."""
    return rollups.local_and_utc_totals(read_hours(spark, data_dir, settings))


def rolling_usage_trend(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    window_days: int = 30,
) -> DataFrame:
    """Compare each meter's daily consumption with its rolling mean and the same weekday a year earlier."""
    return rollups.rolling_trend(read_hours(spark, data_dir, settings), window_days)


def cheap_hour_usage(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    cheap_hours: int = 6,
) -> DataFrame:
    """Compute each meter's consumption share in the day's cheapest hours, and its savings vs. the daily mean price."""
    return rollups.cheap_hours(read_hours(spark, data_dir, settings), cheap_hours)


VIEWS = {
    "overview": dashboard_overview,
    "consumption": dashboard_consumption,
    "prices": dashboard_prices,
    "patterns": dashboard_patterns,
    "annual": dashboard_annual,
}


def write_views(output: Output, folder: str, data_dir: str, settings: Settings) -> None:
    """Write all ``VIEWS`` to a folder. The patterns view needs hourly rows; the others share one daily summary."""
    spark = output.spark
    with staged(
        rollups.daily_summary(read_hours(spark, data_dir, settings))
    ) as summary:
        for name, build_view in VIEWS.items():
            view_kwargs = {} if name == "patterns" else {"summary": summary}
            output.save(
                f"{folder}/{name}", build_view(spark, data_dir, settings, **view_kwargs)
            )
