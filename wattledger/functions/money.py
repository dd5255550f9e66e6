"""Electricity cost calculations. Energy is in kWh, prices in cents per kWh and costs in euros."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattledger.functions.columns import ColumnOrName, column
from wattledger.functions.numbers import TOLERANCE

# Amount columns of a priced hourly record.
AMOUNTS = ("consumption_kwh", "price_cents_per_kwh", "cost_euros")

# Trend symbols for prices above and below the fixed price.
PRICE_UP_SYMBOL = "▲"
PRICE_DOWN_SYMBOL = "▼"


def to_kwh(wh: ColumnOrName) -> Column:
    return column(wh) / 1000


def energy_cost(kwh: ColumnOrName, price: ColumnOrName | float) -> Column:
    """Return the energy cost at the given price."""
    return column(kwh) * column(price) / 100


def spot_cost(kwh: ColumnOrName, price: ColumnOrName, margin: float) -> Column:
    """Return the energy cost at the spot price plus the seller's margin."""
    return energy_cost(kwh, column(price) + margin)


def effective_price(cost: ColumnOrName, kwh: ColumnOrName) -> Column:
    """Return the consumption-weighted average price, or null if consumption is zero."""
    return F.try_divide(100 * column(cost), column(kwh))


def verdict(savings: ColumnOrName) -> Column:
    """Return the cheaper pricing model, given the savings from spot pricing. Ties resolve to 'fixed'."""
    return F.when(column(savings) > TOLERANCE, "spot").otherwise("fixed")


def trend(price: ColumnOrName, fixed_price: float) -> Column:
    """Return the trend symbol relative to the fixed price. Ties count as more expensive, and nulls propagate."""
    is_below = fixed_price - column(price) > TOLERANCE
    return F.when(is_below, PRICE_DOWN_SYMBOL).when(~is_below, PRICE_UP_SYMBOL)


def decimal_literal(value: float) -> Column:
    """Build a decimal literal from a float's string form to avoid binary representation error."""
    return F.lit(Decimal(str(value)))


def exact_sum(amount: ColumnOrName) -> Column:
    """Aggregate amounts into an exact decimal sum, rounding each to nine places. Return null if any is too large.

    Spark casts doubles to decimals via strings, which is slow. The cast is used only for the few amounts
    that, scaled by 1e9, are too large or too close to a rounding tie for floating-point arithmetic.
    """
    scaled = column(amount) * 1e9
    use_fast_path = (F.abs(scaled) < 1e13) & (F.abs(scaled - F.rint(scaled)) < 0.49)
    as_decimal = column(amount).try_cast("decimal(27,9)")
    units = F.when(use_fast_path, 0).otherwise(as_decimal.cast("bigint"))
    nanos = F.when(use_fast_path, F.rint(scaled).cast("bigint")).otherwise(
        (as_decimal % 1 * 10**9).cast("bigint")
    )
    return F.when(
        F.max(F.abs(amount)) < 1e18,
        F.try_sum(units) + F.try_sum(nanos) * decimal_literal(1e-9),
    )


def merge_exact_sums(partial_sum: ColumnOrName) -> Column:
    """Aggregate partial ``exact_sum`` results. Return null if any partial sum or the total overflows."""
    total = F.sum(partial_sum)
    return F.when(
        (F.count(partial_sum) == F.count("*")) & total.try_cast("bigint").isNotNull(),
        total,
    )


def with_vat(net_price: ColumnOrName, rate: float) -> Column:
    """Add VAT and round to two places using decimal arithmetic: 1 gives 1.26, where floating point gives 1.25."""
    return _round_with_fallback(
        _to_decimal_price(net_price) * (decimal_literal(rate) + 1),
        column(net_price) * (1 + rate),
        2,
    )


def rounded_amounts(
    wh: ColumnOrName, price: ColumnOrName, margin: float
) -> dict[str, Column]:
    """Return hourly consumption, price and cost rounded to 3, 2 and 6 places, each computed from unrounded inputs."""
    exact_wh = column(wh).try_cast("decimal(27,15)")
    exact_cost = (
        exact_wh
        * (_to_decimal_price(price) + decimal_literal(margin))
        * decimal_literal(0.00001)
    )
    return {
        "consumption_kwh": _round_with_fallback(
            exact_wh * decimal_literal(0.001), to_kwh(wh), 3
        ),
        "price_cents_per_kwh": _round_with_fallback(
            _to_decimal_price(price), column(price), 2
        ),
        "cost_euros": _round_with_fallback(
            exact_cost, spot_cost(to_kwh(wh), price, margin), 6
        ),
    }


def _to_decimal_price(price: ColumnOrName) -> Column:
    return column(price).try_cast("decimal(26,16)")


def _round_with_fallback(decimal: Column, fallback: Column, places: int) -> Column:
    """Round half away from zero, using the floating-point fallback if the value overflows the decimal type."""
    return F.coalesce(
        F.round(decimal, places).cast("double"), F.round(fallback, places)
    )
