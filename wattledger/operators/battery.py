"""Maximum savings from home battery arbitrage: charging in cheap hours to cover expensive ones.

The minimum cost of ending an hour at a given state of charge is a convex, piecewise linear function
of that charge. Its segments are stored as *lots* of energy that could have been bought, sorted by price.
Each hour inserts a lot, serves demand from the cheapest lots, and discards the most expensive energy
in excess of capacity. This gives the exact monthly optimum in a single pass over the hours.
"""

from __future__ import annotations

import sys
from bisect import insort
from collections.abc import Iterable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.operators.prices import PRICE
from wattledger.operators.rollups import COST, KWH, label_months, sum_aggs

# Pickle this module's functions by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def monthly_savings(
    hourly: DataFrame, capacity_kwh: float, power_kwh: float
) -> DataFrame:
    """Compute totals and optimal savings per meter and month, with the battery starting and ending empty."""
    if min(capacity_kwh, power_kwh) < 0:
        raise ValueError("A battery's capacity and power can't be negative.")

    def compute_savings(consumption: pa.Array, prices: pa.Array) -> pa.Array:
        months = (
            zip(_to_float_list(month_kwh), _to_float_list(month_prices), strict=True)
            for month_kwh, month_prices in zip(consumption, prices, strict=True)
        )
        return pa.array(
            [max_savings(month, capacity_kwh, power_kwh) for month in months],
            pa.float64(),
        )

    sorted_hours = F.sort_array(F.collect_list(F.struct("ts_utc", KWH, PRICE))).alias(
        "hours"
    )
    monthly = hourly.groupBy("meter_id", "month_start").agg(
        F.count("*").alias("n_hours"), *sum_aggs(KWH, COST), sorted_hours
    )
    savings = F.arrow_udf(compute_savings, "double")(
        F.col("hours")[KWH], F.col("hours")[PRICE]
    )
    return label_months(
        monthly.withColumn("savings_euros", F.round(savings, 8)).drop("hours")
    )


def max_savings(
    hours: Iterable[tuple[float, float]], capacity_kwh: float, power_kwh: float
) -> float:
    """Return the maximum savings in euros for hourly (consumption, price) pairs.

    The battery charges or discharges at most ``power_kwh`` per hour and never exports to the grid.
    """
    lots: list[list[float]] = []
    stored_kwh = savings_cents = 0.0
    for consumption, price in hours:
        demand = min(max(consumption, 0.0), power_kwh)
        insort(lots, [price, power_kwh + demand])
        savings_cents += sum(
            kwh * (price - purchase_price)
            for purchase_price, kwh in _withdraw_energy(lots, 0, demand)
        )
        _withdraw_energy(lots, -1, stored_kwh + power_kwh - capacity_kwh)
        stored_kwh = min(stored_kwh + power_kwh, capacity_kwh)
    return savings_cents / 100


def _withdraw_energy(
    lots: list[list[float]], index: int, kwh: float
) -> list[tuple[float, float]]:
    """Remove energy from the cheapest (index 0) or most expensive (-1) lots and return it as (price, kWh) pairs."""
    withdrawn = []
    while kwh > 0 and lots:
        price, available = lots[index]
        withdrawn.append((price, min(kwh, available)))
        if available > kwh:
            lots[index][1] -= kwh
        else:
            del lots[index]
        kwh -= available
    return withdrawn


def _to_float_list(values: pa.ListScalar) -> list[float]:
    return values.values.to_numpy().tolist()
