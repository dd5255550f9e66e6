"""Data quality jobs for missing, duplicate, revised, unpriced or incorrectly timestamped readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.operators import feed, gaps, reading_documents, sketches
from wattledger.operators.combined_files import find_wrong_offsets
from wattledger.operators.metering_points import CONSUMPTION
from wattledger.plans.inputs import read_hours, read_valid_file_hours
from wattledger.settings import DEFAULTS, Settings
from wattledger.sources.documents import parse_reading_documents
from wattledger.sources.tables import read_table


def reading_document_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each reading document's entries by outcome: kept, invalid timestamp, missing value or overwritten."""
    documents = read_table(spark, data_dir, "reading_documents")
    return reading_documents.count_entry_outcomes(parse_reading_documents(documents))


def reading_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the hours that each new fetch of a reading document added, removed or changed."""
    documents = reading_documents.filter_refetched(
        read_table(spark, data_dir, "reading_documents")
    )
    return reading_documents.find_revisions(parse_reading_documents(documents))


def netting_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much netting against on-site production reduced billed consumption, by meter and month."""
    documents = read_table(spark, data_dir, "reading_documents").filter(
        F.col("data_type") == CONSUMPTION
    )
    return reading_documents.netting_by_month(
        reading_documents.latest_documents(documents)
    )


def readings_deduplicate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate the reading feed to the latest value per meter and local timestamp, and add UTC timestamps."""
    return feed.deduplicate(
        read_table(spark, data_dir, "meter_readings"), settings.zone
    )


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and time range of each meter's readings alongside those of the prices."""
    readings = read_table(spark, data_dir, "meter_readings")
    return feed.profile_sources(readings, read_table(spark, data_dir, "spot_prices"))


def last_readings(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return each meter's latest ``count`` readings, to check data freshness."""
    return feed.newest_readings(read_table(spark, data_dir, "meter_readings"), count)


def daily_completeness(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the received and expected number of hourly readings for each meter and day."""
    return feed.completeness_by_day(
        read_table(spark, data_dir, "meter_readings"), settings.zone
    )


def unpriced_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the consumption that is excluded from all costs because its hour has no price."""
    readings = read_table(spark, data_dir, "meter_readings")
    return feed.unpriced_by_month(readings, read_table(spark, data_dir, "spot_prices"))


def approx_reporting_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct meters and customers with readings per day, month and year."""
    return sketches.reporting_meters(read_table(spark, data_dir, "meter_readings"))


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps in each meter's stored hourly series so that they can be refetched."""
    return gaps.find_gaps(read_hours(spark, data_dir, DEFAULTS))


def reading_gap_fill(
    spark: SparkSession, data_dir: str, max_gap_hours: int = 24
) -> DataFrame:
    """Interpolate the missing hours in short gaps so that daily totals aren't understated."""
    return gaps.fill_gaps(read_hours(spark, data_dir, DEFAULTS), max_gap_hours)


def fixed_offset_repair(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find and correct lines in combined files that have the wrong UTC offset, such as +0200 in summer."""
    return find_wrong_offsets(read_valid_file_hours(spark, data_dir), settings.zone)
