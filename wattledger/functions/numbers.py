"""Numeric parsing and finite-value checks."""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattledger.functions.columns import ColumnOrName, column

NUMBER_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"

# Differences below this are treated as floating-point summation error and ignored in comparisons.
TOLERANCE = 1e-9


def is_finite(*values: ColumnOrName) -> Column:
    """Return true if no value is null, NaN or infinite. Uses plain comparisons to allow predicate pushdown."""
    checks = [
        v.isNotNull() & (v > -math.inf) & (v < math.inf) for v in map(column, values)
    ]
    return reduce(and_, checks)


def finite_or(value: ColumnOrName, default: float | None = None) -> Column:
    """Return the value if it is finite, otherwise the default."""
    return F.when(F.abs(value) < math.inf, column(value)).otherwise(default)


def parse_leading_number(text: ColumnOrName) -> Column:
    """Parse a finite number from the start of a string, skipping spaces and tabs: ' 1.2 kWh' gives 1.2."""
    return finite_or(
        F.regexp_extract(text, rf"\A[ \t]*({NUMBER_PATTERN})", 1).try_cast("double")
    )


def leading_number_with_comma(text: ColumnOrName) -> Column:
    """Like ``parse_leading_number``, but also accept a decimal comma: '12,5c' gives 12.5."""
    return parse_leading_number(F.replace(text, F.lit(","), F.lit(".")))
