"""Build price series from four sources: downloads, price files, the flat feed and interval lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions import clock
from wattledger.functions.columns import array_size_or_zero
from wattledger.functions.money import with_vat
from wattledger.functions.numbers import is_finite
from wattledger.functions.stamps import parse_local_stamp, parse_utc_timestamp
from wattledger.operators.joins import with_validity_intervals, lookup_intervals
from wattledger.operators.versions import latest_per_key

PRICE = "price_cents_per_kwh"


def latest_price_lists(documents: DataFrame) -> DataFrame:
    """Return the latest download per year, preferring non-empty ones, with the failure count ``n_unreadable``."""
    flagged = documents.withColumn("has_prices", array_size_or_zero("prices") > 0)
    n_unreadable = F.count_if(F.col("prices").isNull()).alias("n_unreadable")
    return latest_per_key(
        flagged, ["data_year"], ["has_prices", "fetched_at", "doc_id"], n_unreadable
    ).drop("has_prices")


def prices_with_vat(price_lists: DataFrame, vat_rate: float) -> DataFrame:
    """Return the list position and VAT-inclusive price of each entry with a valid timestamp and a value."""
    entries = price_lists.select(
        "data_year", F.posexplode("prices").alias("entry_pos", "entry")
    )
    priced = entries.filter(F.col("entry.value").isNotNull()).select(
        "data_year",
        "entry_pos",
        parse_local_stamp("entry.timeStamp").alias("ts_local"),
        with_vat("entry.value", vat_rate).alias(PRICE),
    )
    return priced.filter(F.col("ts_local").isNotNull())


def last_listed_prices(entries: DataFrame) -> DataFrame:
    """Return the last listed price per local timestamp, ignoring entries outside their list's year."""
    in_year = entries.filter(F.year("ts_local") == F.col("data_year"))
    return in_year.groupBy("ts_local").agg(F.max_by(PRICE, "entry_pos").alias(PRICE))


def last_line_prices(lines: DataFrame) -> DataFrame:
    """Return the price and ID of the last valid line per local timestamp, with the valid line count."""
    return (
        lines.filter("is_valid")
        .groupBy("ts_local")
        .agg(
            F.max_by(PRICE, "line_id").alias(PRICE),
            F.max("line_id").alias("line_id"),
            F.count("*").alias("n_lines"),
        )
    )


def usable_prices(feed: DataFrame) -> DataFrame:
    return feed.filter(F.col("ts_local").isNotNull() & is_finite(PRICE))


def current_prices(feed: DataFrame) -> DataFrame:
    """Return the most recently published usable feed row per local timestamp."""
    return latest_per_key(
        usable_prices(feed), ["ts_local"], ["published_at", "price_id"]
    )


def price_intervals(documents: DataFrame) -> DataFrame:
    """Explode entries into ``start_ts``, ``end_ts`` and price, keeping those with two valid UTC timestamps."""
    entries = documents.select("*", F.posexplode("prices").alias("entry_pos", "entry"))
    parsed = entries.withColumns(
        {
            "start_ts": parse_utc_timestamp("entry.startDate"),
            "end_ts": parse_utc_timestamp("entry.endDate"),
            PRICE: F.col("entry.price"),
        }
    )
    return parsed.drop("prices", "entry").dropna(subset=["start_ts", "end_ts"])


def price_at_request(requests: DataFrame, documents: DataFrame, zone: str) -> DataFrame:
    """Look up the latest price list as of each distinct request, and its first entry covering that time.

    Each entry is clipped to its list's validity interval. That interval is also appended as a
    fallback entry with a null price, so a single lookup finds both the list and the price.
    """
    price_lists = with_validity_intervals(
        documents.filter(F.col("prices").isNotNull()), [], "fetched_at", "doc_id"
    )
    entries = price_intervals(price_lists).withColumns(
        {
            "valid_from": F.greatest("valid_from", "start_ts"),
            "valid_to": F.least("valid_to", "end_ts"),
        }
    )
    fallback_entries = price_lists.withColumn("entry_pos", F.array_size("prices")).drop(
        "prices"
    )
    priced_requests = lookup_intervals(
        requests.select("request_id", "asked_at"),
        "asked_at",
        entries.unionByName(fallback_entries, allowMissingColumns=True),
        ["doc_id", PRICE],
        priority="entry_pos",
    )
    return priced_requests.select(
        "request_id",
        clock.to_local_time("asked_at", zone).alias("asked_local"),
        clock.zone_name("asked_at", zone).alias("zone_name"),
        "doc_id",
        PRICE,
    )
