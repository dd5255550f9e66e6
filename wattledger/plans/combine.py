"""Jobs that join readings with prices to compute hourly costs, standalone or as part of the refresh pipeline."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.functions import clock
from wattledger.functions.columns import array_size_or_zero
from wattledger.functions.money import AMOUNTS
from wattledger.operators import costs, prices, reading_documents, rollups
from wattledger.operators.feed import current_readings, time_span_aggs
from wattledger.operators.joins import broadcast_if_small
from wattledger.operators.metering_points import CONSUMPTION
from wattledger.operators.reading_documents import (
    FETCH_ORDER,
    METER_YEAR,
    latest_documents,
)
from wattledger.plans import dashboard
from wattledger.plans.inputs import read_feed_prices, read_file_prices, read_years
from wattledger.plans.landing import PriceExport, land_documents
from wattledger.plans.store import (
    STORE_NAME,
    as_stored_hours,
    open_store,
    store_hours,
    read_stored_hours,
)
from wattledger.session import meanwhile
from wattledger.settings import DEFAULTS, Settings
from wattledger.sinks.catalog import Database
from wattledger.sinks.exports import write_combined_files
from wattledger.sources.tables import read_table
from wattledger.workspace import Output, collect_metrics

_N_REPORTED_PRICES = 5


def combine_hourly_costs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute hourly costs from the latest consumption document per meter and year.

    Writes one file per meter and year to ``combined`` and reports metrics on dropped records.
    """
    output = Output(spark, output_dir)
    latest_docs = latest_documents(
        _filter_consumption(read_years(spark, data_dir, "reading_documents", settings))
    )
    hours = _combine(
        output, latest_docs, read_file_prices(spark, data_dir, settings), settings
    )
    return hours.select("meter_id", "ts_local", "ts_utc", "ts_text", *AMOUNTS)


def combine_service_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write combined files in the web service's format to ``service_combined``.

    The format uses rounded amounts and a fixed +0200 offset all year, which some consumers rely on.
    """
    output = Output(spark, output_dir)
    latest_docs = latest_documents(
        _filter_consumption(read_years(spark, data_dir, "reading_documents", settings))
    )
    entries = reading_documents.service_entries(latest_docs)
    priced = costs.price_service_entries(
        entries, read_file_prices(spark, data_dir, settings), settings.spot_margin
    )

    columns = [*METER_YEAR, "month_pos", "entry_pos", "ts_text", *AMOUNTS]
    hours = output.save(
        "service_hours", priced.select(*columns, "customer_id", "n_rows")
    )
    write_combined_files(
        hours,
        output,
        ["ts_text", "month_pos", "entry_pos"],
        settings.years,
        "service_combined",
    )
    return hours.filter(F.col("ts_text").isNotNull()).select(*columns)


def feed_hourly_costs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute hourly costs in one batch from the flat feed's current consumption readings and current prices."""
    readings = current_readings(
        _filter_consumption(read_table(spark, data_dir, "meter_readings")),
        "customer_id",
    )
    hours = costs.price_readings(
        readings, read_feed_prices(spark, data_dir, settings), settings.spot_margin
    )
    return hours.select("meter_id", "ts_local", "ts_utc", "customer_id", *AMOUNTS)


def refresh_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the full pipeline, from logins and downloads to each meter's spot vs. fixed price report.

    The stages write ``landed``, ``prices``, ``combined`` and ``report`` in order. The run stops at
    the first failure. Each stage overwrites its own output, so a rerun needs no cleanup.
    """
    output = Output(spark, output_dir)
    report = costs.compare_with_fixed(
        _refresh(output, data_dir, settings), METER_YEAR, settings.fixed_price
    )
    return output.save("report", report.drop("cost_at_mean_price", "savings_percent"))


def refresh_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    year: int = 2025,
) -> DataFrame:
    """Upsert a year of downloaded data into the keyed table and write its dashboard pages to ``views``.

    Used for manual, nightly and start-up refreshes. If set, ``settings.years`` overrides ``year``;
    other years' files and rows are preserved. Returns an overview of the whole table, with the
    number of refreshed hours. The run stops at the first failed stage and is safe to retry.
    """
    output = Output(spark, output_dir)
    settings = replace(settings, years=settings.years or (year,))
    refreshed = output.save(
        "refreshed_hours", as_stored_hours(_refresh(output, data_dir, settings))
    )
    database = Database(output)
    store_hours(database, data_dir, refreshed, is_stored=True)
    dashboard.write_views(
        output,
        f"views/{'-'.join(map(str, settings.years))}",
        database.location.uri,
        settings,
    )

    group_keys = ["meter_id", "cal_year"]
    n_customers = F.count_distinct("customer_id").alias("n_customers")
    overview = rollups.yearly_overview(
        rollups.valid_hours_with_calendar(read_stored_hours(database), settings.zone),
        n_customers,
    )
    refreshed_counts = (
        rollups.valid_hours_with_calendar(refreshed, settings.zone)
        .groupBy(*group_keys)
        .count()
    )
    count_columns = (
        "n_hours",
        F.coalesce("count", F.lit(0)).alias("n_refreshed"),
        "n_customers",
    )
    metric_columns = (
        "consumption_kwh",
        "cost_euros",
        "mean_price",
        "peak_kwh",
        "peak_ts",
    )
    return overview.join(refreshed_counts, group_keys, "left").select(
        *group_keys, *count_columns, *metric_columns
    )


def missing_year_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backfill and return hourly costs for meter-years that have a download but no stored rows.

    The rows are appended to the keyed table atomically. Downloads for other years are filtered out
    before parsing.
    """
    output = Output(spark, output_dir)
    database = Database(output)
    table = open_store(database, data_dir)
    stored_years = table.read().select(
        "meter_id",
        F.year(clock.to_local_date("ts_utc", settings.zone)).alias("data_year"),
    )

    downloads = _filter_consumption(
        read_years(spark, data_dir, "reading_documents", settings)
    )
    backfill_docs = downloads.join(
        broadcast_if_small(stored_years.distinct()), list(METER_YEAR), "left_anti"
    )
    documents = reading_documents.with_readings(latest_documents(backfill_docs))
    readings = documents.select(
        "meter_id", "customer_id", *FETCH_ORDER, F.inline("readings")
    )
    priced = costs.price_readings(
        readings, read_file_prices(spark, data_dir, settings), settings.spot_margin
    )

    backfill_hours = output.save("last_backfill", priced.drop("place", "wh", "ts_text"))
    table.append(as_stored_hours(backfill_hours))
    database.refresh(STORE_NAME)
    return backfill_hours.select("meter_id", "ts_local", "ts_utc", *AMOUNTS)


def _filter_consumption(documents: DataFrame) -> DataFrame:
    return documents.filter(F.col("data_type") == CONSUMPTION)


def _refresh(output: Output, data_dir: str, settings: Settings) -> DataFrame:
    """Land the downloads, export the prices, and join the two to return hourly costs.

    Prices are computed concurrently with the landing stage, but written only after it succeeds.
    """

    def prepare_prices() -> tuple[PriceExport, DataFrame, dict[str, object]]:
        export = PriceExport(output.spark, data_dir, settings)
        lookup = costs.build_price_lookup(
            prices.last_listed_prices(export.entries), settings.zone
        )
        preview = export.entries.orderBy("data_year", "entry_pos").limit(
            _N_REPORTED_PRICES
        )
        return (
            export,
            lookup,
            collect_metrics(
                preview.agg(F.sort_array(F.collect_list(F.struct("*"))).alias("prices"))
            ),
        )

    with meanwhile(output.spark, prepare_prices) as prices_future:
        landed = land_documents(
            output, data_dir, settings, per=(*METER_YEAR, "data_type")
        )
    export, hourly_prices, first_prices = prices_future.result()
    export.write(output)
    output.record("first_prices", first_prices)
    return _combine(output, _filter_consumption(landed), hourly_prices, settings)


def _combine(
    output: Output, documents: DataFrame, hourly_prices: DataFrame, settings: Settings
) -> DataFrame:
    """Write combined files from one document per meter and year, and return the hourly costs.

    The documents are parsed once and materialized as ``hours``. That table retains unpriced readings
    and one row per document without readings, so the metrics are exact without a second parse.
    """
    passthrough_columns = [
        *METER_YEAR,
        *FETCH_ORDER,
        "customer_id",
        "n_unreadable",
        "n_entries",
    ]
    parsed_docs = reading_documents.with_readings(documents).withColumn(
        "n_rows", array_size_or_zero("readings")
    )
    readings = parsed_docs.select(
        *passthrough_columns, "n_rows", F.inline_outer("readings")
    )
    joined = costs.price_readings(
        readings, hourly_prices, settings.spot_margin, how="left"
    )
    hours = output.save("hours", joined.drop("place", "wh"))

    with meanwhile(
        output.spark,
        lambda: collect_metrics(
            _losses(hours), hourly_prices.agg(*time_span_aggs("price"))
        ),
    ) as metrics_future:
        write_combined_files(hours, output, ["ts_utc", "ts_local"], settings.years)
    output.record("combine", metrics_future.result())
    return hours.filter(F.col("ts_utc").isNotNull())


def _losses(hours: DataFrame) -> DataFrame:
    document_stats = hours.groupBy(*METER_YEAR, "n_unreadable", "n_entries").agg(
        *time_span_aggs("reading"), F.count("cost_euros").alias("n_priced")
    )
    return document_stats.agg(
        F.sum("n_unreadable").alias("unreadable_documents"),
        F.sum(F.col("n_entries") - F.col("n_readings")).alias("dropped_entries"),
        F.sum(F.col("n_readings") - F.col("n_priced")).alias("unpriced_hours"),
        F.sum("n_readings").alias("n_readings"),
        F.min("first_reading").alias("first_reading"),
        F.max("last_reading").alias("last_reading"),
    )
