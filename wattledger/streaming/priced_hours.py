"""Streaming jobs that write tables of priced hourly readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.functions.money import AMOUNTS
from wattledger.operators import costs, feed, prices, reading_documents
from wattledger.operators.metering_points import CONSUMPTION
from wattledger.operators.reading_documents import FETCH_ORDER
from wattledger.plans.drop_folder import FAILURES_FOLDER, load_files
from wattledger.plans.inputs import read_file_prices
from wattledger.plans.store import STORE_NAME, as_stored_hours, open_store
from wattledger.settings import DEFAULTS, Settings
from wattledger.sinks.catalog import Database
from wattledger.sinks.table import PartitionedTable, Partitions, TableSpec
from wattledger.sources.documents import parse_reading_documents
from wattledger.sources.file_contents import (
    FILE_STATUS_COLUMNS,
    LISTING_SCHEMA,
    list_files,
)
from wattledger.sources.folders import Labels, resolve_folder_uri, read_listed_files
from wattledger.sources.tables import (
    AMOUNT_COLUMNS,
    UNLIMITED_FILE_AGE_OPTIONS,
    SCHEMAS,
    stream_table,
)
from wattledger.streaming.feed_monitors import CURRENT_READINGS
from wattledger.streaming.runner import process_available_batches
from wattledger.workspace import Output, checkpoint_rows, unique_attempt_options

FETCHED_READINGS = TableSpec(
    schema="meter_id bigint, ts_local timestamp_ntz, customer_id bigint, wh double, "
    "fetched_at timestamp, doc_id bigint",
    keys=("meter_id", "ts_local"),
    time_column="ts_local",
    version=FETCH_ORDER,
)

APPLIED_PRICES = TableSpec(
    f"ts_local timestamp_ntz, {prices.PRICE} double",
    keys=("ts_local",),
    time_column="ts_local",
    grain="year",
)

CURRENT_PRICES = TableSpec(
    schema=SCHEMAS["spot_prices"],
    keys=("ts_local",),
    time_column="ts_local",
    version=("published_at", "price_id"),
    grain="year",
)

HOURLY_COSTS = TableSpec(
    f"meter_id bigint, ts_local timestamp_ntz, {AMOUNT_COLUMNS}",
    keys=("meter_id", "ts_local"),
    time_column="ts_local",
)


def daily_refresh_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Price newly fetched reading documents and upsert their hourly rows, so refetches apply corrections.

    Each hour uses the latest document that contains it, regardless of arrival order. Readings are
    stored even without a matching price, so late or corrected prices can still be applied to them.
    The priced rows are upserted into the keyed table that the dashboard reads.
    """
    output = Output(spark, output_dir)
    state_dir = output / "daily_refresh"
    database = Database(output)
    readings_table = PartitionedTable(state_dir / "readings", FETCHED_READINGS)
    applied_prices_table = PartitionedTable(state_dir / "prices", APPLIED_PRICES)
    store_table = open_store(database, None)
    hourly_prices_df = read_file_prices(spark, data_dir, settings)
    dst_partitions = set(
        readings_table.partitions_of(costs.find_utc_collisions(hourly_prices_df))
    )

    def price_partitions(partitions: Partitions) -> DataFrame:
        return costs.price_readings(
            readings_table.read(partitions), hourly_prices_df, settings.spot_margin
        )

    def upsert_priced_hours(partitions: Partitions) -> None:
        """Price and upsert readings. Local times are unique per meter, so UTC collides only on DST transition days."""
        partitions = (
            readings_table.partitions() if partitions is None else set(partitions)
        )
        regular_days_df = as_stored_hours(
            price_partitions(partitions - dst_partitions), may_share_instants=False
        )
        store_table.upsert(
            regular_days_df.unionByName(
                as_stored_hours(price_partitions(partitions & dst_partitions))
            )
        )

    def process_batch(documents_df: DataFrame, _: int) -> None:
        affected_partitions = readings_table.upsert(
            reading_documents.newest_readings(parse_reading_documents(documents_df))
        )
        upsert_priced_hours(affected_partitions)

    new_prices_df = checkpoint_rows(
        hourly_prices_df.select(*applied_prices_table.schema.names).subtract(
            applied_prices_table.read()
        )
    )
    if partitions_to_reprice := readings_table.partitions() & set(
        readings_table.partitions_of(new_prices_df)
    ):
        upsert_priced_hours(partitions_to_reprice)
    applied_prices_table.upsert(new_prices_df, is_stored=True)

    stream_df = stream_table(spark, data_dir, "reading_documents", files_per_batch)
    process_available_batches(
        stream_df.filter(F.col("data_type") == CONSUMPTION), state_dir, process_batch
    )
    database.refresh(STORE_NAME)
    return price_partitions(None).select(
        "meter_id", "ts_local", "ts_utc", "doc_id", *AMOUNTS
    )


def watch_drop_folder(
    spark: SparkSession,
    folder: str,
    output_dir: str,
    labels: Labels | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest new files from a drop folder into the keyed table, and archive them.

    Each run writes a listing of the folder, and the stream reads those listings, so a file name can be
    reused any number of times. A failed file is reported once and left in place; it is retried if it changes.
    """
    output = Output(spark, output_dir)
    folder_uri = resolve_folder_uri(spark, folder)
    state_dir = output / "folder_watch"
    database = Database(output)
    store_table = open_store(database, None)

    (output / FAILURES_FOLDER).make_folder()
    failed_files_df = spark.read.schema(LISTING_SCHEMA).json(
        (output / FAILURES_FOLDER).uri, recursiveFileLookup=True
    )
    new_files_df = list_files(spark, folder_uri).join(
        failed_files_df, list(FILE_STATUS_COLUMNS), "left_anti"
    )
    listings_uri = (state_dir / "arrivals").uri
    new_files_df.write.options(
        maxRecordsPerFile=files_per_batch or 0, **unique_attempt_options()
    ).json(listings_uri, mode="append")

    def process_batch(listing_df: DataFrame, batch_id: int) -> None:
        load_files(
            read_listed_files(listing_df, folder_uri, labels),
            store_table.upsert,
            folder_uri,
            output,
            f"batch-{batch_id}",
        )

    reader = spark.readStream.schema(LISTING_SCHEMA).options(
        **UNLIMITED_FILE_AGE_OPTIONS
    )
    process_available_batches(
        (reader.option("maxFilesPerTrigger", 1) if files_per_batch else reader).json(
            listings_uri
        ),
        state_dir,
        process_batch,
    )
    return database.read_table(STORE_NAME).drop("modified_at")


def hourly_costs_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Compute hourly costs from the reading and price feeds, handling late or corrected data in either.

    Both feeds run in a single query, so their batches never overlap. The latest rows of each feed
    are stored, matched or not, and the costs affected by a batch are recomputed from them:
    a reading is priced once its price arrives, and a price correction is applied to all meters.
    """
    state_dir = Output(spark, output_dir) / "hourly_costs"
    readings_table = PartitionedTable(state_dir / "readings", CURRENT_READINGS)
    prices_table = PartitionedTable(state_dir / "prices", CURRENT_PRICES)
    costs_table = PartitionedTable(state_dir / "costs", HOURLY_COSTS)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        new_prices_df = checkpoint_rows(
            prices.current_prices(batch_df.select(*prices_table.schema.names))
        )
        prices_table.upsert(new_prices_df, is_stored=True)
        affected_partitions = readings_table.upsert(feed.current_readings(batch_df))
        if affected_partitions is not None:
            affected_partitions = {
                *affected_partitions,
                *readings_table.partitions_of(new_prices_df),
            }
        price_lookup_df = costs.build_price_lookup(prices_table.read(), settings.zone)
        costs_table.upsert(
            costs.price_readings(
                readings_table.read(affected_partitions),
                price_lookup_df,
                settings.spot_margin,
            )
        )

    reading_stream_df = stream_table(spark, data_dir, "meter_readings", files_per_batch)
    consumption_df = reading_stream_df.filter(
        feed.is_usable() & (F.col("data_type") == CONSUMPTION)
    )
    price_stream_df = prices.usable_prices(
        stream_table(spark, data_dir, "spot_prices", files_per_batch)
    )
    process_available_batches(
        consumption_df.unionByName(price_stream_df, allowMissingColumns=True),
        state_dir,
        process_batch,
    )
    return costs_table.read()
