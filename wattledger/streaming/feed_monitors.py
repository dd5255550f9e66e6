"""Streaming jobs that monitor the reading feed: daily totals, delivery delays and silent meters."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.functions.clock import UTC, to_local_date, month_start
from wattledger.operators import feed, gaps
from wattledger.operators.rollups import running_sum
from wattledger.operators.versions import upsert
from wattledger.settings import DEFAULTS, Settings
from wattledger.sinks.table import PartitionedTable, TableSpec
from wattledger.sources.tables import PERIOD, stream_table
from wattledger.streaming.runner import process_available_batches
from wattledger.workspace import Output, staged

CURRENT_READINGS = TableSpec(
    schema="meter_id bigint, data_type string, ts_local timestamp_ntz, wh double, "
    "received_at timestamp, reading_id bigint",
    keys=feed.READING_KEY,
    time_column="ts_local",
    version=feed.DELIVERY_ORDER,
)

DAILY_TOTALS = TableSpec(
    schema="meter_id bigint, data_type string, cal_date date, n_readings bigint, energy_kwh double, "
    "peak_kwh double, month_to_date_kwh double",
    keys=(*feed.SERIES, "cal_date"),
    time_column="cal_date",
    grain="month",
)

# Rows with the same reading_id are duplicates, so they have the same arrival time and partition.
RECEIVED_READINGS = TableSpec(
    schema="reading_id bigint, ts_local timestamp_ntz, wh double, received_at timestamp",
    keys=("reading_id",),
    time_column="received_at",
)

DELIVERY_FIGURES = TableSpec(
    schema="received_date date, n_readings bigint, n_unusable bigint, n_late bigint, max_delay_hours double",
    keys=("received_date",),
    time_column="received_date",
    grain="year",
)

SPELLS = TableSpec(
    schema="meter_id bigint, first_at timestamp, last_at timestamp",
    keys=("meter_id", "first_at"),
    time_column="first_at",
    grain="month",
)

SILENCES = TableSpec(
    schema="meter_id bigint, silent_from timestamp, resumed_at timestamp",
    keys=("meter_id", "silent_from"),
    time_column="silent_from",
    grain="month",
)


def daily_totals_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each meter's daily total, daily peak and month-to-date energy.

    A correction can lower a peak, which a running maximum cannot reflect. The latest readings are
    therefore stored, and the days affected by each batch are re-aggregated from them.
    """
    state_dir = Output(spark, output_dir) / "daily_totals"
    readings_table = PartitionedTable(state_dir / "readings", CURRENT_READINGS)
    totals_table = PartitionedTable(state_dir / "totals", DAILY_TOTALS)

    def merge_daily_totals(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        daily_df = upsert(
            existing_df.select(*updates_df.columns), updates_df, DAILY_TOTALS.keys
        )
        with_month_df = daily_df.withColumn("month", month_start("cal_date"))
        return with_month_df.withColumn(
            "month_to_date_kwh", running_sum("energy_kwh", "month", feed.SERIES)
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        affected_partitions = readings_table.upsert(feed.current_readings(batch_df))
        totals_table.merge(
            feed.daily_energy(readings_table.read(affected_partitions)),
            merge_daily_totals,
        )

    stream_df = stream_table(spark, data_dir, "meter_readings", files_per_batch)
    process_available_batches(
        stream_df.filter(feed.is_usable()).drop("customer_id"), state_dir, process_batch
    )
    return totals_table.read()


def delivery_delay_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    late_hours: float = 48.0,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track feed metrics by arrival date: volume, unusable and late readings, and maximum delay.

    Readings are deduplicated by ID, so a redelivered reading is never counted twice.
    """
    state_dir = Output(spark, output_dir) / "delivery_delay"
    received_table = PartitionedTable(state_dir / "received", RECEIVED_READINGS)
    metrics_table = PartitionedTable(state_dir / "figures", DELIVERY_FIGURES)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        affected_partitions = received_table.upsert(batch_df.distinct())
        metrics_table.upsert(
            feed.delivery_metrics(
                received_table.read(affected_partitions), late_hours, settings.zone
            )
        )

    stream_df = stream_table(spark, data_dir, "meter_readings", files_per_batch)
    process_available_batches(
        stream_df.select(*received_table.schema.names), state_dir, process_batch
    )
    return metrics_table.read()


def silent_meters_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_quiet_hours: float = 36.0,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track meters that missed their nightly delivery, and when their deliveries resumed.

    The state is each meter's delivery sessions: one row per month for a healthy meter.
    An out-of-order delivery merges or extends sessions, and feed gaps are the intervals between
    sessions. Each value of ``max_quiet_hours`` has its own state.
    """
    state_dir = Output(spark, output_dir) / f"silent_meters/{max_quiet_hours:g}_hours"
    sessions_table = PartitionedTable(state_dir / "spells", SPELLS)
    gaps_table = PartitionedTable(state_dir / "silences", SILENCES)

    def merge_sessions(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return gaps.merge_delivery_sessions(
            existing_df.unionByName(new_df), max_quiet_hours
        )

    def process_batch(deliveries_df: DataFrame, _: int) -> None:
        with staged(
            gaps.merge_delivery_sessions(deliveries_df, max_quiet_hours)
        ) as new_df:
            # Refresh the gaps first: the lookback depends on the sessions stored before this batch.
            _refresh_feed_gaps(gaps_table, sessions_table, new_df, max_quiet_hours)
            sessions_table.merge(new_df, merge_sessions)

    stream_df = stream_table(spark, data_dir, "meter_readings", files_per_batch)
    received_at = F.col("received_at")
    process_available_batches(
        stream_df.select(
            "meter_id", received_at.alias("first_at"), received_at.alias("last_at")
        ),
        state_dir,
        process_batch,
    )
    return gaps_table.read()


def _refresh_feed_gaps(
    gaps_table: PartitionedTable,
    sessions_table: PartitionedTable,
    new_df: DataFrame,
    max_quiet_hours: float,
) -> None:
    """Recompute feed gaps from the earliest month in which the new sessions can open or close one.

    The cutoff month is found by looking back ``max_quiet_hours`` from the first new delivery or the last
    stored month, whichever is earlier. A gap that starts before the cutoff is retained, but may now end sooner.
    """
    last_stored_month = max(
        (partition.partition("=")[2] for partition in sessions_table.partitions()),
        default=None,
    )
    first_day = F.least(
        F.min(to_local_date("first_at", UTC)), F.lit(last_stored_month).cast("date")
    )
    first_month = F.unix_date(
        month_start(F.date_sub(first_day, math.ceil(max_quiet_hours / 24)))
    )
    if (epoch_day := new_df.agg(first_month).first()[0]) is None:
        return
    cutoff_date = F.date_from_unix_date(F.lit(epoch_day))
    is_recent = F.col(PERIOD) >= cutoff_date

    overlapping_gaps_df = gaps_table.scan().filter(
        ~is_recent
        & F.coalesce(to_local_date("resumed_at", UTC) >= cutoff_date, F.lit(True))
    )
    existing_df = (
        sessions_table.scan()
        .filter(is_recent)
        .drop(PERIOD)
        .union(overlapping_gaps_df.select("meter_id", "silent_from", "silent_from"))
    )
    with staged(
        gaps.silences(
            gaps.merge_delivery_sessions(existing_df.union(new_df), max_quiet_hours),
            max_quiet_hours,
        )
    ) as gaps_df:
        is_recent_gap = to_local_date("silent_from", UTC) >= cutoff_date
        gaps_table.upsert(gaps_df.filter(~is_recent_gap), is_stored=True)
        gaps_table.overwrite(
            gaps_df.filter(is_recent_gap),
            gaps_table.partitions_of(gaps_table.scan().filter(is_recent)),
        )
