"""Number formatting for reports and dashboard pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattledger.functions.columns import ColumnOrName, column
from wattledger.functions.money import decimal_literal

# Display units.
ENERGY_UNIT = "kWh"
MONEY_UNIT = "EUR"
PRICE_UNIT = "snt/kWh"

OUT_OF_RANGE = "out of range"


def format_amount(amount: ColumnOrName, unit: str) -> Column:
    """Format with two decimals and a unit: '1234.50 kWh'. Ties round away from zero, and zero is unsigned."""
    return F.concat(
        column(amount).try_cast("decimal(38,2)").cast("string"), F.lit(f" {unit}")
    )


def price_text(trend_symbol: ColumnOrName, price: ColumnOrName) -> Column:
    """Format a price prefixed with its trend symbol: '▲ 9.12 snt/kWh'."""
    return F.concat(column(trend_symbol), F.lit(" "), format_amount(price, PRICE_UNIT))


def savings_text(savings: ColumnOrName) -> Column:
    """'saved 1.50 EUR' or 'spent more 1.50 EUR'."""
    prefix = F.when(column(savings) > 0, "saved ").otherwise("spent more ")
    return F.concat(prefix, format_amount(F.abs(savings), MONEY_UNIT))


def exact_effective_price(cost: ColumnOrName, kwh: ColumnOrName) -> Column:
    """Compute the effective price from decimal totals, truncated to three decimals; null for zero consumption.

    Decimal division rounds at its last digit, which could round a quotient up to an exact tie.
    Truncation never does, so rounding to two decimals for display is always correct.
    """
    scaled_cost = column(cost) * 100_000
    thousandths = F.try_divide(
        scaled_cost - F.try_mod(scaled_cost, column(kwh)), column(kwh)
    )
    return thousandths.cast("decimal(32,0)") * decimal_literal(0.001)
