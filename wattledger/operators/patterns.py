"""Daily and weekly consumption profiles per meter.

The functions expect the columns from ``rollups.with_calendar``. Non-finite values are treated
as missing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions import clock
from wattledger.functions.numbers import finite_or, is_finite
from wattledger.operators.prices import PRICE
from wattledger.operators.rollups import KWH

HOURS = range(24)
WEEKDAYS = range(7)

# Quantiles of the cell values used as the lower and upper bounds of a heatmap's colour scale.
COLOUR_QUANTILES = (0.02, 0.98)


def daily_series(rows: DataFrame) -> DataFrame:
    """Compute the row count and total consumption per meter and date."""
    total_kwh = F.sum(finite_or(KWH, 0.0)).alias(KWH)
    return rows.groupBy("meter_id", "cal_date").agg(
        F.count("*").alias("n_rows"), total_kwh
    )


def hourly_pattern(rows: DataFrame) -> DataFrame:
    """Compute the mean consumption per meter and hour of day."""
    kwh = finite_or(KWH)
    return rows.groupBy("meter_id", "hour_of_day").agg(
        F.count(kwh).alias("n_values"), F.avg(kwh).alias("mean_kwh")
    )


def price_points(rows: DataFrame) -> DataFrame:
    """Select the points for the price vs. consumption scatter plot."""
    return rows.filter(is_finite(PRICE, KWH)).select("meter_id", PRICE, KWH)


def week_grid(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the count, total and mean for all 168 weekday-hour cells per key; empty cells are 0."""
    grid = _weekdays(rows, keys).withColumn(
        "hour_of_day", F.explode(F.lit(list(HOURS)))
    )
    cells = grid.withColumn("cell", _cell(F.col("hour_of_day")))
    return cells.select(
        *keys,
        "weekday_no",
        "hour_of_day",
        "weekday_name",
        clock.hour_label("hour_of_day").alias("hour_label"),
        *[
            F.coalesce(f"cell.{name}", F.lit(0)).alias(name)
            for name in ("n_hours", "total_kwh", "mean_kwh")
        ],
    )


def week_pivot(rows: DataFrame) -> DataFrame:
    """Pivot mean consumption into columns ``h00`` to ``h23``, with seven rows per meter; empty cells are null."""
    means = [_cell(hour)["mean_kwh"].alias(f"h{hour:02d}") for hour in HOURS]
    return _weekdays(rows, ["meter_id"]).select(
        "meter_id", "weekday_no", "weekday_name", *means
    )


def colour_bounds(rows: DataFrame) -> DataFrame:
    """Compute outlier-resistant colour scale bounds for each meter's heatmap."""
    bounds = F.percentile("mean_kwh", list(COLOUR_QUANTILES))
    return (
        _week_cells(rows.filter(is_finite(KWH)), ["meter_id"])
        .groupBy("meter_id")
        .agg(
            F.count("*").alias("n_cells"),
            bounds[0].alias("low_kwh"),
            bounds[1].alias("high_kwh"),
        )
    )


def _week_cells(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate by weekday and hour into at most 168 rows per key, so a later ``collect_list`` is safe."""
    kwh = finite_or(KWH)
    return rows.groupBy(*keys, "weekday_no", "hour_of_day").agg(
        F.count(kwh).alias("n_hours"),
        F.sum(kwh).alias("total_kwh"),
        F.avg(kwh).alias("mean_kwh"),
    )


def _weekdays(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key and weekday, with the key's ``cells`` in a map indexed by hour of week."""
    entry = F.struct(
        _hour_of_week(F.col("hour_of_day")),
        F.struct("n_hours", "total_kwh", "mean_kwh"),
    )
    weeks = (
        _week_cells(rows, keys)
        .groupBy(*keys)
        .agg(F.map_from_entries(F.collect_list(entry)).alias("cells"))
    )
    days = weeks.withColumn("weekday_no", F.explode(F.lit(list(WEEKDAYS))))
    return days.withColumn("weekday_name", clock.weekday_name("weekday_no"))


def _cell(hour: Column | int) -> Column:
    return F.try_element_at("cells", _hour_of_week(hour))


def _hour_of_week(hour: Column | int) -> Column:
    return F.col("weekday_no") * len(HOURS) + hour
