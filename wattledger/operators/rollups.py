"""Daily, monthly and yearly rollups of each meter's priced hourly readings.

The rollups take the output of ``valid_hours_with_calendar``. They aggregate first, so most of the
work happens map-side and windows see one row per meter and day, regardless of the hourly row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions import clock, display, money
from wattledger.functions.columns import sum_where
from wattledger.functions.numbers import is_finite
from wattledger.operators.joins import broadcast_if_small
from wattledger.operators.prices import PRICE

KWH = "consumption_kwh"
COST = "cost_euros"

# Chart axis headroom above the maximum daily and cumulative values.
DAILY_HEADROOM = 1.1
CUMULATIVE_HEADROOM = 1.05

# A lag of exactly 52 weeks keeps weekdays aligned.
YEAR_OVER_YEAR_LAG_DAYS = 364


def valid_hours_with_calendar(hours: DataFrame, zone: str) -> DataFrame:
    """Keep hours where all three amounts are finite and add calendar columns in the given time zone.

    Adds ``cal_date``, ``month_start``, ``cal_year``, ``weekday_no`` and ``hour_of_day``; Spark
    prunes any that are unused.
    """
    return with_calendar(hours.filter(is_finite(*money.AMOUNTS)), "ts_utc", zone)


def with_calendar(df: DataFrame, ts_col: str, zone: str) -> DataFrame:
    return df.withColumn("cal_date", clock.to_local_date(ts_col, zone)).withColumns(
        {
            "month_start": clock.month_start("cal_date"),
            "cal_year": F.year("cal_date"),
            "weekday_no": F.weekday("cal_date"),
            "hour_of_day": clock.to_local_hour(ts_col, zone),
        }
    )


def label_months(df: DataFrame) -> DataFrame:
    """Replace the grouping key ``month_start`` with the label ``cal_month``, preserving column order."""
    labelled = df.withColumn("month_start", clock.format_month("month_start"))
    return labelled.withColumnRenamed("month_start", "cal_month")


def sum_aggs(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def running_sum(
    value_col: str, period_col: str, keys: Sequence[str] = ("meter_id",)
) -> Column:
    """Return the cumulative sum of a daily value per key and ``period_col``, ordered by ``cal_date``."""
    period_window = Window.partitionBy(*keys, period_col).orderBy("cal_date")
    return F.sum(value_col).over(
        period_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def daily_totals(hours: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute consumption, cost, unweighted mean price and any extra aggregates per meter and date."""
    return hours.groupBy("meter_id", "cal_date").agg(
        *sum_aggs(KWH, COST), F.avg(PRICE).alias("mean_price"), *extra_aggs
    )


def month_to_date(hours: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return ``daily_totals`` with month-to-date sums of consumption and mean price."""
    days = daily_totals(hours, *extra_aggs).withColumn(
        "month_start", clock.month_start("cal_date")
    )
    return days.withColumns(
        {
            "month_cumulative_kwh": running_sum(KWH, "month_start"),
            "month_cumulative_price": running_sum("mean_price", "month_start"),
        }
    )


def daily_summary(hours: DataFrame) -> DataFrame:
    """Return ``month_to_date`` with the daily aggregates that ``yearly_overview`` and ``annual_page`` need."""
    exact_sums = [money.exact_sum(name).alias(f"exact_{name}") for name in (KWH, COST)]
    days = month_to_date(
        hours,
        F.count("*").alias("n_hours"),
        F.sum(PRICE).alias("price_sum"),
        *peak_aggs(KWH),
        *exact_sums,
    )
    return days.withColumn("cal_year", F.year("cal_date"))


def year_to_date(hours: DataFrame) -> DataFrame:
    """Build the cumulative table: daily values with year-to-date consumption and cost."""
    return (
        daily_totals(hours)
        .withColumn("cal_year", F.year("cal_date"))
        .select(
            "meter_id",
            "cal_date",
            F.col(KWH).alias("daily_consumption_kwh"),
            F.col("mean_price").alias("avg_price_cents_per_kwh"),
            F.col(COST).alias("total_daily_cost_euros"),
            running_sum(KWH, "cal_year").alias("cumulative_consumption_kwh"),
            running_sum(COST, "cal_year").alias("cumulative_cost_euros"),
        )
    )


def changed_year_to_date(hours: DataFrame, loaded_hours: DataFrame) -> DataFrame:
    """Recompute the ``year_to_date`` rows that an incremental load may have changed.

    For each meter and year, these run from the earliest loaded date to the end of that year.
    """
    join_keys = ["meter_id", "cal_year"]
    affected_years = broadcast_if_small(
        loaded_hours.groupBy(*join_keys).agg(F.min("cal_date").alias("first_touched"))
    )
    days = year_to_date(hours.join(affected_years, join_keys, "left_semi"))
    joined = days.withColumn("cal_year", F.year("cal_date")).join(
        affected_years, join_keys
    )
    return joined.filter(F.col("cal_date") >= F.col("first_touched")).select(
        *days.columns
    )


def peak_aggs(value_col: str, ts_col: str = "ts_utc") -> list[Column]:
    """Return aggregates for the maximum value, ``peak_kwh``, and its earliest timestamp, ``peak_ts``."""
    peak_ts = F.max_by(ts_col, F.struct(value_col, -F.unix_micros(ts_col)))
    return [F.max(value_col).alias("peak_kwh"), peak_ts.alias("peak_ts")]


def yearly_overview(
    hours: DataFrame, *extra_aggs: Column, by_day: bool = False
) -> DataFrame:
    """Compute totals, unweighted mean price, peak hour and any extra aggregates per meter and year.

    Set ``by_day`` if the input is already aggregated by ``daily_summary``.
    """
    if by_day:
        n_hours = F.sum("n_hours")
        peak_hour = peak_aggs("peak_kwh", "peak_ts")
        mean_price = F.sum("price_sum") / n_hours
    else:
        n_hours = F.count("*")
        peak_hour = peak_aggs(KWH)
        mean_price = F.avg(PRICE)
    return hours.groupBy("meter_id", "cal_year").agg(
        n_hours.alias("n_hours"),
        *sum_aggs(KWH, COST),
        mean_price.alias("mean_price"),
        *peak_hour,
        *extra_aggs,
    )


def monthly_costs(hours: DataFrame) -> DataFrame:
    """Compute totals, effective price and chart marker position per meter and month."""
    months = (
        month_to_date(hours)
        .groupBy("meter_id", "month_start")
        .agg(
            *sum_aggs(KWH, COST),
            money.effective_price(F.sum(COST), F.sum(KWH)).alias("effective_price"),
            F.min("cal_date").alias("first_date"),
            F.max("month_cumulative_kwh").alias("max_cumulative_kwh"),
        )
    )
    return label_months(months)


def axis_limits(hours: DataFrame) -> DataFrame:
    """Compute upper axis limits for the daily and cumulative series per meter and year."""
    return (
        month_to_date(hours)
        .groupBy("meter_id", F.year("cal_date").alias("cal_year"))
        .agg(
            (F.max(KWH) * DAILY_HEADROOM).alias("daily_kwh_limit"),
            (F.max("month_cumulative_kwh") * CUMULATIVE_HEADROOM).alias(
                "cumulative_kwh_limit"
            ),
            (F.max("mean_price") * DAILY_HEADROOM).alias("daily_price_limit"),
            (F.max("month_cumulative_price") * CUMULATIVE_HEADROOM).alias(
                "cumulative_price_limit"
            ),
        )
    )


def annual_page(
    hours: DataFrame, fixed_price: float, by_day: bool = False
) -> DataFrame:
    """Format each meter's monthly and yearly price, consumption, cost and savings as display text.

    Amounts are summed as decimals, so the output doesn't depend on row order. An hourly amount
    of 1e18 or more overflows, and figures derived from it are shown as 'out of range'.
    Set ``by_day`` if the input is already aggregated by ``daily_summary``.
    """

    def mark_overflow(text: Column, total: Column) -> Column:
        return F.when(total.isNull(), display.OUT_OF_RANGE).otherwise(text)

    def exact_total(name: str) -> Column:
        return (
            money.merge_exact_sums(f"exact_{name}") if by_day else money.exact_sum(name)
        )

    months = hours.groupBy("meter_id", "month_start").agg(
        *[exact_total(name).alias(name) for name in (KWH, COST)]
    )
    labels = F.array(
        clock.format_month("month_start"), F.date_format("month_start", "yyyy")
    )
    periods = months.withColumn("period_label", F.explode(labels)).groupBy(
        "meter_id", "period_label"
    )

    kwh, cost = (
        F.when(F.count(name) == F.count("*"), F.sum(name).cast("decimal(30,9)"))
        for name in (KWH, COST)
    )
    savings = (
        kwh * (money.decimal_literal(fixed_price) * money.decimal_literal(0.01)) - cost
    )
    symbol = F.when(
        F.signum(savings) * F.signum(kwh) < 0, money.PRICE_UP_SYMBOL
    ).otherwise(money.PRICE_DOWN_SYMBOL)
    return periods.agg(
        mark_overflow(
            display.price_text(symbol, display.exact_effective_price(cost, kwh)),
            savings,
        ).alias("price_text"),
        mark_overflow(display.format_amount(kwh, display.ENERGY_UNIT), kwh).alias(
            "consumption_text"
        ),
        mark_overflow(display.format_amount(cost, display.MONEY_UNIT), cost).alias(
            "cost_text"
        ),
        mark_overflow(display.savings_text(savings), savings).alias("savings_text"),
    )


def local_and_utc_totals(hours: DataFrame) -> DataFrame:
    """Compute hour count, consumption and cost per meter and month, using both local and UTC month boundaries."""
    utc_month = clock.month_start(clock.to_local_date("ts_utc", clock.UTC))
    subtotals = hours.groupBy(
        "meter_id", F.col("month_start").alias("local"), utc_month.alias("utc")
    ).agg(F.count("*").alias("hours"), F.sum(KWH).alias("kwh"), *sum_aggs(COST))
    totals = [
        sum_where(F.col(basis) == F.col("month_start"), metric).alias(
            f"{basis}_{metric}"
        )
        for basis in ("local", "utc")
        for metric in ("hours", "kwh", COST)
    ]
    exploded = subtotals.withColumn(
        "month_start", F.explode(F.array_distinct(F.array("local", "utc")))
    )
    return label_months(exploded.groupBy("meter_id", "month_start").agg(*totals))


def rolling_trend(hours: DataFrame, window_days: int) -> DataFrame:
    """Return daily consumption with its trailing mean and the value for the same weekday a year earlier."""
    days = daily_totals(hours).withColumn("day_no", F.unix_date("cal_date"))
    meter_window = Window.partitionBy("meter_id").orderBy("day_no")
    trailing_window = meter_window.rangeBetween(1 - window_days, 0)
    year_ago_window = meter_window.rangeBetween(
        -YEAR_OVER_YEAR_LAG_DAYS, -YEAR_OVER_YEAR_LAG_DAYS
    )
    return days.select(
        "meter_id",
        "cal_date",
        KWH,
        F.count("*").over(trailing_window).alias("window_days"),
        F.avg(KWH).over(trailing_window).alias("window_mean_kwh"),
        F.max(KWH).over(year_ago_window).alias("year_ago_kwh"),
    )


def cheap_hours(hours: DataFrame, hours_per_day: int) -> DataFrame:
    """Sum consumption in each day's cheapest hours, and savings against the daily mean price, per meter and month."""
    price_window = Window.partitionBy("meter_id", "cal_date").orderBy(PRICE, "ts_utc")
    ranked = hours.withColumn(
        "is_cheap", F.row_number().over(price_window) <= hours_per_day
    )
    days = ranked.groupBy("meter_id", "cal_date").agg(
        *sum_aggs(KWH),
        sum_where(F.col("is_cheap"), KWH).alias("cheap_kwh"),
        (
            money.energy_cost(F.sum(KWH), F.avg(PRICE))
            - F.sum(money.energy_cost(KWH, PRICE))
        ).alias("timing_gain_euros"),
    )
    months = days.groupBy(
        "meter_id", clock.month_start("cal_date").alias("month_start")
    ).agg(
        *sum_aggs(KWH, "cheap_kwh"),
        F.try_divide(F.sum("cheap_kwh"), F.sum(KWH)).alias("cheap_share"),
        *sum_aggs("timing_gain_euros"),
    )
    return label_months(months)
