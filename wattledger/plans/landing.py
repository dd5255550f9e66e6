"""Ingestion jobs for raw downloads: metering points, reading documents and prices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.functions.columns import array_size_or_zero
from wattledger.functions.money import to_kwh
from wattledger.operators import metering_points, prices, reading_documents
from wattledger.operators.prices import PRICE
from wattledger.plans.inputs import read_years
from wattledger.settings import DEFAULTS, Settings
from wattledger.sinks import exports
from wattledger.sources import documents
from wattledger.sources.price_files import parse_price_lines
from wattledger.sources.tables import read_table
from wattledger.workspace import Output, checkpoint_rows, collect_metrics


class PriceExport:
    """The VAT-inclusive ``entries`` of each year's latest price download, computed but not yet written."""

    def __init__(self, spark: SparkSession, data_dir: str, settings: Settings) -> None:
        downloads = documents.parse_price_documents(
            read_years(spark, data_dir, "price_documents", settings)
        )
        price_lists = checkpoint_rows(prices.latest_price_lists(downloads))
        self.entries = checkpoint_rows(
            prices.prices_with_vat(price_lists, settings.vat_rate)
        )
        n_entries = self.entries.count()
        self._losses = collect_metrics(
            price_lists.agg(
                F.sum("n_unreadable").alias("unreadable_documents"),
                (F.sum(array_size_or_zero("prices")) - n_entries).alias(
                    "dropped_entries"
                ),
                F.lit(n_entries).alias("written_prices"),
            )
        )

    def write(self, output: Output) -> DataFrame:
        """Write the price files, record the written and dropped counts, and return the entries."""
        exports.write_price_files(self.entries, output)
        output.record("price_export", self._losses)
        return self.entries


def metering_point_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each login's consumption and production metering points, or give the reason it has none."""
    logins = documents.parse_customer_documents(
        read_table(spark, data_dir, "customer_documents")
    )
    return metering_points.select_metering_points(logins)


def reading_landing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Land the latest readable document per selected metering point and year, and log monthly completeness.

    Writes the documents to ``landed`` and the returned log to ``completeness_log``.
    """
    output = Output(spark, output_dir)
    landed_docs = land_documents(
        output, data_dir, settings, per=("gsrn", "data_type", "data_year")
    )
    return output.save(
        "completeness_log", reading_documents.completeness_log(landed_docs)
    )


def reading_entries_flatten(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten every readable reading document into one row per hourly entry.

    Writes the rows to ``entries`` and lists unreadable documents in
    ``unreadable_documents`` so that they can be refetched.
    """
    output = Output(spark, output_dir)
    parsed_docs = documents.parse_reading_documents(
        read_table(spark, data_dir, "reading_documents")
    )
    columns = (
        "doc_id",
        "month_pos",
        "entry_pos",
        "meter_id",
        "data_type",
        "is_netted",
        "is_untimed",
        "ts_local",
    )
    entries = reading_documents.explode_entries(parsed_docs).select(
        *columns, to_kwh("wh").alias("energy_kwh")
    )
    saved_entries = output.save("entries", entries)
    is_entry = F.col("entry_pos").isNotNull()
    output.save(
        "unreadable_documents",
        saved_entries.filter(~is_entry).select("doc_id", "meter_id", "data_type"),
    )
    return saved_entries.filter(is_entry)


def price_vat_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Add VAT to each year's latest price download and write it to ``prices`` as a semicolon-delimited file."""
    output = Output(spark, output_dir)
    return PriceExport(spark, data_dir, settings).write(output)


def price_csv_read(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the price files into one price per local timestamp, and report the number of invalid lines."""
    lines = parse_price_lines(read_table(spark, data_dir, "price_lines"))
    counts = lines.agg(
        F.count("*").alias("lines"),
        F.count_if(~F.col("is_valid")).alias("invalid_lines"),
    )
    Output(spark, output_dir).report("price_lines", counts)
    return prices.last_line_prices(lines)


def price_intervals_read(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse price lists into UTC intervals in list order, and report unreadable documents and dropped entries."""
    parsed_docs = documents.parse_interval_documents(
        read_table(spark, data_dir, "interval_documents")
    )
    price_lists = checkpoint_rows(parsed_docs.select("doc_id", "prices"))
    intervals = prices.price_intervals(price_lists)
    Output(spark, output_dir).report(
        "price_intervals",
        price_lists.agg(
            F.count_if(F.col("prices").isNull()).alias("unreadable_documents"),
            (F.sum(array_size_or_zero("prices")) - intervals.count()).alias(
                "dropped_entries"
            ),
        ),
    )
    is_empty = (F.col("end_ts") <= F.col("start_ts")).alias("is_empty")
    return intervals.select(
        "doc_id", "entry_pos", "start_ts", "end_ts", PRICE, is_empty
    )


def land_documents(
    output: Output, data_dir: str, settings: Settings, per: Sequence[str]
) -> DataFrame:
    """Write and read back the selected metering points' latest readable document for each ``per`` key."""
    raw_docs = read_years(output.spark, data_dir, "reading_documents", settings)
    selected_points = metering_point_selection(output.spark, data_dir)
    selected_docs = metering_points.filter_by_selected_points(
        raw_docs, selected_points, settings.select_by_note
    )
    latest_docs = reading_documents.latest_documents(selected_docs, per)
    return exports.write_landed_documents(
        reading_documents.filter_readable(latest_docs), output, settings.years
    )
