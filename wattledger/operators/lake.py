"""Deduplicate the append-only lakehouse table and reconcile it with the store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions import clock
from wattledger.functions.money import AMOUNTS
from wattledger.functions.numbers import is_finite
from wattledger.operators.rollups import label_months
from wattledger.operators.versions import latest_per_key


def to_lake_rows(hours: DataFrame) -> DataFrame:
    """Map data rows from combined files to the lake schema."""
    renamed = hours.withColumnsRenamed(
        {"ts_utc": "ts_time", "modified_at": "loaded_at"}
    )
    return renamed.select("meter_id", "ts_time", *AMOUNTS, "loaded_at")


def is_complete() -> Column:
    return F.col("ts_time").isNotNull() & is_finite(*AMOUNTS)


def compact(lake: DataFrame) -> DataFrame:
    """Return the latest complete row per meter and hour, with that hour's count of complete rows."""
    complete = lake.filter(is_complete()).select(
        "meter_id", "ts_time", *AMOUNTS, "loaded_at"
    )
    return latest_per_key(
        complete,
        ["meter_id", "ts_time"],
        ["loaded_at", *AMOUNTS],
        F.count("*").alias("n_copies"),
    )


def reconcile(store: DataFrame, lake: DataFrame) -> DataFrame:
    """Count the hours that match, differ or exist in only one table, per meter and UTC month.

    All rows in an hour's latest upload equal the stored row if and only if their minimum and
    maximum do, so duplicates are reduced to those two values before the shuffle.
    """
    amounts = F.struct(*AMOUNTS).alias("amounts")
    lake_hours = (
        lake.filter(F.col("ts_time").isNotNull())
        .groupBy("meter_id", F.col("ts_time").alias("ts_utc"))
        .agg(
            F.count("*").alias("n_copies"),
            F.min(F.struct(-F.unix_micros("loaded_at"), amounts))["amounts"].alias(
                "least"
            ),
            F.max(F.struct("loaded_at", amounts))["amounts"].alias("greatest"),
        )
    )
    store_hours = store.select(
        "meter_id", "ts_utc", amounts, is_finite(*AMOUNTS).alias("is_finite")
    )
    in_store = F.col("amounts").isNotNull()
    in_lake = F.col("n_copies").isNotNull()
    is_match = (
        F.col("is_finite")
        & (F.col("amounts") == F.col("least"))
        & (F.col("amounts") == F.col("greatest"))
    )
    months = (
        store_hours.join(lake_hours, ["meter_id", "ts_utc"], "full")
        .groupBy(
            "meter_id",
            clock.month_start(clock.to_local_date("ts_utc", clock.UTC)).alias(
                "month_start"
            ),
        )
        .agg(
            F.count_if(in_store & in_lake & is_match).alias("n_equal"),
            F.count_if(in_store & in_lake & ~is_match).alias("n_different"),
            F.count_if(~in_lake).alias("n_only_store"),
            F.count_if(~in_store).alias("n_only_lake"),
            F.coalesce(F.sum(F.col("n_copies") - 1), F.lit(0)).alias("n_extra_copies"),
        )
    )
    return label_months(months)
