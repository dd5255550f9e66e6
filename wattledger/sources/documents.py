"""Parsing of raw JSON downloads with explicit schemas.

Each parser replaces the ``body`` column with its parsed content. A malformed body (truncated,
an error page, a schema mismatch, or missing its outer array or map) keeps its row with null
content, so a job can count it and continue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.columns import with_column_no_pushdown
from wattledger.functions.strict_json import parse_json

CUSTOMER_DOCUMENT_SCHEMA = """struct<
    token: string,
    customer_datas: map<string, struct<meteringpoints: array<struct<
        type: string, gsrn: string, additional_information: string, device: struct<name: string>
    >>>>
>"""

READING_MONTHS_SCHEMA = """array<struct<
    month: int,
    hourly_values: array<struct<t: string, v: double>>,
    hourly_values_netted: array<struct<t: string, v: double>>
>>"""

PRICE_DOCUMENT_SCHEMA = "array<struct<timeStamp: string, value: double>>"

INTERVAL_DOCUMENT_SCHEMA = (
    "struct<prices: array<struct<price: double, startDate: string, endDate: string>>>"
)


def parse_customer_documents(documents: DataFrame) -> DataFrame:
    """Parse login responses into ``has_token`` and the ``customers`` map. The token itself is dropped."""
    parsed = _replace_body_with_parsed(
        documents, "content", parse_json("body", CUSTOMER_DOCUMENT_SCHEMA)
    )
    return parsed.withColumns(
        {
            "has_token": F.coalesce(F.col("content.token") != "", F.lit(False)),
            "customers": F.col("content.customer_datas"),
        }
    ).drop("content")


def parse_reading_documents(documents: DataFrame) -> DataFrame:
    """Parse a year of readings for a metering point into the ``months`` array of hourly values in Wh."""
    return _replace_body_with_parsed(
        documents,
        "months",
        parse_json("body", f"struct<months: {READING_MONTHS_SCHEMA}>")["months"],
    )


def parse_price_documents(documents: DataFrame) -> DataFrame:
    """Parse a year of hourly prices, excluding VAT, into the ``prices`` array."""
    return _replace_body_with_parsed(
        documents, "prices", parse_json("body", PRICE_DOCUMENT_SCHEMA)
    )


def parse_interval_documents(documents: DataFrame) -> DataFrame:
    """Parse interval prices for the most recent days into the ``prices`` array."""
    return _replace_body_with_parsed(
        documents, "prices", parse_json("body", INTERVAL_DOCUMENT_SCHEMA)["prices"]
    )


def _replace_body_with_parsed(
    documents: DataFrame, column_name: str, content: Column
) -> DataFrame:
    return with_column_no_pushdown(documents, column_name, content).drop("body")
