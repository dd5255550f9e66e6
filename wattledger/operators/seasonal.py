"""Model daily consumption as a per-meter level times a per-date seasonal factor shared by all meters."""

from __future__ import annotations

import json
from collections import defaultdict
from dataclasses import dataclass
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.numbers import TOLERANCE
from wattledger.operators.rollups import KWH
from wattledger.workspace import checkpoint_rows

DAYS_A_YEAR = 365

_LOOKUP_BLOCK_DAYS = 1024


@dataclass(frozen=True)
class SeasonalFit:
    """A fitted seasonal model. ``levels`` has one row per meter; ``factors`` is keyed by days since the Unix epoch."""

    levels: DataFrame
    factors: dict[int, float]


def daily_use(hours: DataFrame, value_col: str = KWH) -> DataFrame:
    """Compute ``use`` per meter and date, scaled to 24 hours. Dates without positive consumption are dropped."""
    days = hours.groupBy("meter_id", "cal_date").agg(
        (24 * F.avg(value_col)).alias("use")
    )
    return days.filter(F.col("use") > TOLERANCE)


def fit_seasons(days: DataFrame, n_iterations: int) -> SeasonalFit:
    """Fit levels and factors by alternating updates, with factors initialized to 1.

    Both the factors and each meter's array of days are bounded by the number of calendar dates. The
    days are therefore collected into one row per meter once, and each iteration scans those rows with
    the factors as a literal, shuffling only one partial sum per date and task.
    """
    if n_iterations < 1:
        raise ValueError("The fit needs at least one pass.")
    meter_days = F.collect_list(F.struct(F.unix_date("cal_date").alias("day"), "use"))
    meters = checkpoint_rows(
        days.groupBy("meter_id").agg(
            F.sum("use").alias("total"), meter_days.alias("days")
        )
    )
    consumption_by_day = _sum_by_day(meters.select(F.inline("days")), "use")

    factors = dict.fromkeys(consumption_by_day, 1.0)
    for _ in range(n_iterations):
        levels = meters.withColumn("level", F.col("total") / _sum_over_days(factors))
        level_by_day = _sum_by_day(
            levels.select("level", F.explode("days.day").alias("day")), "level"
        )
        factors = {
            day: consumption / level_by_day[day]
            for day, consumption in consumption_by_day.items()
        }
    n_days = F.array_size("days").cast("bigint").alias("n_days")
    return SeasonalFit(levels.select("meter_id", n_days, "total", "level"), factors)


def annual_estimates(hours: DataFrame, n_iterations: int) -> DataFrame:
    """Estimate each meter's annual consumption, adjusted for the seasonality of its observed dates."""
    fit = fit_seasons(daily_use(hours), n_iterations)
    recent_factors = [fit.factors[day] for day in sorted(fit.factors)[-DAYS_A_YEAR:]]
    return fit.levels.select(
        "meter_id",
        "n_days",
        (F.col("total") / F.col("n_days")).alias("mean_daily_kwh"),
        (DAYS_A_YEAR * F.col("level") * fmean(recent_factors or [1.0])).alias(
            "estimated_annual_kwh"
        ),
    )


def lookup_by_day(day: Column, values: dict[int, float]) -> Column:
    """Look up ``day`` in a literal table built from ``values``, defaulting to 0.

    Spark map lookups are linear scans, and one outlier date could make a single array span centuries.
    The table is therefore a sparse map of fixed-size blocks of days, each stored as an array.
    """
    blocks: dict[int, list[float]] = defaultdict(lambda: [0] * _LOOKUP_BLOCK_DAYS)
    for day_no, value in values.items():
        blocks[day_no // _LOOKUP_BLOCK_DAYS][day_no % _LOOKUP_BLOCK_DAYS] = value
    # A single JSON literal takes one JVM call, and Spark constant-folds it into a map during planning.
    table = F.from_json(F.lit(json.dumps(blocks)), "map<string, array<double>>").cast(
        "map<bigint, array<double>>"
    )
    block = F.try_element_at(table, F.floor(day / _LOOKUP_BLOCK_DAYS))
    return F.coalesce(F.get(block, F.pmod(day, _LOOKUP_BLOCK_DAYS)), F.lit(0.0))


def _sum_over_days(values: dict[int, float]) -> Column:
    return F.aggregate(
        "days.day", F.lit(0.0), lambda acc, day: acc + lookup_by_day(day, values)
    )


def _sum_by_day(df: DataFrame, value_col: str) -> dict[int, float]:
    return dict(df.groupBy("day").agg(F.sum(value_col)).collect())
