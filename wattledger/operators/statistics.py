"""Per-meter price response regression and hourly anomaly detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.numbers import TOLERANCE
from wattledger.operators.prices import PRICE
from wattledger.operators.quantiles import with_median
from wattledger.operators.rollups import KWH


def price_response(hours: DataFrame) -> DataFrame:
    """Compute the least-squares regression of consumption on price, and their correlation, per meter and year.

    Constant columns are detected by comparing min and max, since variance is subject to floating-point error.
    """
    price_varies, consumption_varies = (
        F.min(name) < F.max(name) for name in (PRICE, KWH)
    )
    covariance = F.covar_pop(PRICE, KWH)
    slope = F.when(
        consumption_varies, F.try_divide(covariance, F.var_pop(PRICE))
    ).otherwise(0.0)
    intercept = F.when(consumption_varies, F.avg(KWH) - slope * F.avg(PRICE)).otherwise(
        F.min(KWH)
    )
    correlation = F.try_divide(
        covariance, F.sqrt(F.var_pop(PRICE)) * F.sqrt(F.var_pop(KWH))
    )
    return hours.groupBy("meter_id", "cal_year").agg(
        F.count("*").alias("n_hours"),
        F.when(price_varies, slope).alias("slope"),
        F.when(price_varies, intercept).alias("intercept"),
        F.when(price_varies & consumption_varies, correlation).alias("correlation"),
    )


def detect_anomalies(
    hours: DataFrame, min_rows: int, mad_threshold: float
) -> DataFrame:
    """Return hours whose consumption is far from the median for their meter, month and hour of day.

    Distance is measured in median absolute deviations (MAD), a scale that is robust to outliers.
    Both medians use the same partitioning, so the data is shuffled only once.
    """
    group_keys = ["meter_id", "month_start", "hour_of_day"]
    with_baseline = with_median(hours, group_keys, KWH, "typical_kwh").filter(
        F.col("n_values") >= min_rows
    )
    deviations = with_baseline.withColumn(
        "deviation", F.abs(F.col(KWH) - F.col("typical_kwh"))
    )
    mad = F.col("spread_kwh")
    direction = F.when(F.col(KWH) > F.col("typical_kwh"), "high").otherwise("low")
    return (
        with_median(deviations, group_keys, "deviation", "spread_kwh")
        .filter(
            (mad > TOLERANCE) & (F.col("deviation") - mad_threshold * mad > TOLERANCE)
        )
        .select(
            "meter_id",
            "ts_utc",
            KWH,
            "typical_kwh",
            "spread_kwh",
            direction.alias("direction"),
        )
    )
