"""Helpers for building column expressions that compute an expensive value only once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once per row however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column, blocking predicate pushdown so downstream filters don't recompute it.

    Spark pushes a filter below a projection by inlining the projected expression, which would
    parse every document twice. A filter on a generator's output is never pushed below the generator.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def array_size_or_zero(array: ColumnOrName) -> Column:
    """Return the array size as a bigint, or 0 for a null array."""
    return F.coalesce(F.array_size(array), F.lit(0)).cast("bigint")


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return F.sum(F.when(condition, column(value)).otherwise(0))
