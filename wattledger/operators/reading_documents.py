"""Extract hourly readings from parsed reading documents.

* A month's *entries* are its netted values if it has any, and otherwise its raw values.
* An entry's *timestamp* is its ``t``. If ``t`` is null, it is the start of the month plus the
  entry's position in wall-clock hours.
* A document's *readings* are its entries with a value and a timestamp in the document's year,
  deduplicated by timestamp, keeping the last.

Each document covers one year of one metering point. Per-document logic runs within the row using
array functions, so entries are shuffled only when they must be combined across documents.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.columns import array_size_or_zero, with_column_no_pushdown
from wattledger.functions.money import to_kwh
from wattledger.functions.stamps import parse_local_stamp
from wattledger.operators.joins import broadcast_if_small, join_summary
from wattledger.operators.series import with_next_row
from wattledger.operators.versions import latest_per_key, latest_of_few
from wattledger.sources.documents import parse_reading_documents
from wattledger.workspace import materialize_as_parquet

METER_YEAR = ("meter_id", "data_year")
FETCH_ORDER = ("fetched_at", "doc_id")
ENTRY_ORDER = ("month_pos", "entry_pos")

_SERIES = (*METER_YEAR, "data_type")


def filter_readable(documents: DataFrame) -> DataFrame:
    return documents.filter(F.col("months").isNotNull())


def latest_documents(
    downloads: DataFrame, keys: Sequence[str] = METER_YEAR
) -> DataFrame:
    """Return the latest readable download per key, parsed, with the failed fetch count ``n_unreadable``.

    A key whose fetches all failed keeps a row with null ``months``, so that it can be reported.
    Bodies are validated before the shuffle and deduplication uses only metadata, so it never sorts a body.
    """
    flagged = parse_reading_documents(downloads).withColumn(
        "is_readable", F.col("months").isNotNull()
    )
    order = ["is_readable", *FETCH_ORDER]
    n_unreadable = F.count_if(~F.col("is_readable")).alias("n_unreadable")
    latest_ids = latest_per_key(
        flagged.select(*keys, *order), keys, order, n_unreadable
    ).select("doc_id", "n_unreadable")
    return parse_reading_documents(
        downloads.join(broadcast_if_small(latest_ids), "doc_id")
    )


def explode_entries(documents: DataFrame) -> DataFrame:
    """Return one row per entry, with its positions, source flags, timestamp and ``wh``.

    Entries are not filtered or deduplicated. An unreadable document yields one row with a null ``entry_pos``.
    """
    doc_cols = [name for name in documents.columns if name != "months"]
    flagged = documents.withColumn("is_unreadable", F.col("months").isNull())
    months = flagged.select(
        *doc_cols,
        "is_unreadable",
        F.posexplode_outer("months").alias("month_pos", "month"),
    )
    month, entry = F.col("month"), F.col("entry")
    entries = months.withColumns(
        {"is_netted": _is_netted(month), "midnight": _month_start(month)}
    ).select("*", F.posexplode_outer(_month_entries(month)).alias("entry_pos", "entry"))
    return entries.filter(
        F.col("entry_pos").isNotNull() | F.col("is_unreadable")
    ).select(
        *doc_cols,
        *ENTRY_ORDER,
        "is_netted",
        entry["t"].isNull().alias("is_untimed"),
        _entry_timestamp(entry, F.col("entry_pos"), F.col("midnight")).alias(
            "ts_local"
        ),
        entry["v"].alias("wh"),
    )


def newest_readings(documents: DataFrame) -> DataFrame:
    """Return the most recently fetched reading per meter and local timestamp, with its ``doc_id``."""
    order = (*FETCH_ORDER, *ENTRY_ORDER)
    non_null = explode_entries(documents).filter(F.col("wh").isNotNull())
    in_year = with_column_no_pushdown(non_null, "year", F.year("ts_local")).filter(
        F.col("year") == F.col("data_year")
    )
    readings = in_year.select("meter_id", "ts_local", "customer_id", "wh", *order)
    return latest_of_few(readings, ["meter_id", "ts_local"], order)


def with_readings(documents: DataFrame) -> DataFrame:
    """Replace ``months`` with ``readings``, a time-ordered array of (``ts_local``, ``place``, ``wh``) structs.

    ``n_entries`` counts all entries, ``n_timed`` those with a timestamp in the year, and ``n_valued``
    those that also have a value. All four columns are null for an unreadable document.
    """

    def is_complete(entry: Column) -> Column:
        return entry["ts_local"].isNotNull() & entry["wh"].isNotNull()

    def is_last_for_timestamp(entry: Column, index: Column) -> Column:
        return ~entry["ts_local"].eqNullSafe(F.get("valued", index + 1)["ts_local"])

    flattened = documents.withColumns(
        {"ts_local": _times_in_year(), "wh": _entry_values()}
    )
    positions = F.sequence(F.lit(0), F.array_size("wh")).alias("place")
    ordered = flattened.withColumn(
        "valued",
        F.sort_array(F.filter(F.arrays_zip("ts_local", positions, "wh"), is_complete)),
    )
    counted = ordered.withColumns(
        {
            "n_entries": F.array_size("ts_local").cast("bigint"),
            "n_timed": F.array_size(F.array_compact("ts_local")).cast("bigint"),
            "n_valued": F.array_size("valued").cast("bigint"),
        }
    )
    deduplicated = with_column_no_pushdown(
        counted, "readings", F.filter("valued", is_last_for_timestamp)
    )
    return deduplicated.drop("months", "ts_local", "wh", "valued")


def count_entry_outcomes(documents: DataFrame) -> DataFrame:
    """Count each document's retained entries, and its dropped entries by reason."""
    n_kept = F.array_size("readings").cast("bigint")
    return with_readings(documents).select(
        "doc_id",
        F.col("readings").isNotNull().alias("is_readable"),
        "n_entries",
        (F.col("n_entries") - F.col("n_timed")).alias("n_bad_time"),
        (F.col("n_timed") - F.col("n_valued")).alias("n_no_value"),
        (F.col("n_valued") - n_kept).alias("n_overwritten"),
        n_kept.alias("n_kept"),
    )


def service_entries(documents: DataFrame) -> DataFrame:
    """Return entries as the web service reads them, with ``ts_local``, ``wh`` and the per-document count ``n_rows``.

    The service uses the netted array even if it is empty, does not infer missing timestamps and keeps
    duplicate ones. Entries that it does not bill have a null ``ts_local``.
    """

    def get_values(month: Column) -> Column:
        return F.coalesce(month["hourly_values_netted"], month["hourly_values"])

    total = F.aggregate(
        "months",
        F.lit(0).cast("bigint"),
        lambda acc, month: acc + array_size_or_zero(get_values(month)),
    )
    months = _explode_months(documents.withColumn("n_rows", total))
    entries = months.select(
        "*", F.posexplode(get_values(F.col("month"))).alias("entry_pos", "entry")
    ).drop("month")
    in_year = F.substring("entry.t", 1, 4).try_cast("int") == F.col("data_year")
    billed_ts = F.when(
        in_year & F.col("entry.v").isNotNull(), parse_local_stamp("entry.t")
    )
    return entries.withColumns({"ts_local": billed_ts, "wh": F.col("entry.v")}).drop(
        "entry"
    )


def completeness_log(documents: DataFrame) -> DataFrame:
    """Return the record count and the first and last unparsed ``t`` for each month with raw values."""
    total = F.aggregate(
        "months",
        F.lit(0).cast("bigint"),
        lambda acc, month: acc + array_size_or_zero(month["hourly_values"]),
    )
    values = F.col("month.hourly_values")
    return (
        _explode_months(documents.withColumn("total_hours", total))
        .filter(array_size_or_zero(values) > 0)
        .select(
            "doc_id",
            "month_pos",
            "gsrn",
            "data_type",
            "data_year",
            F.col("month.month").alias("month_no"),
            array_size_or_zero(values).alias("n_records"),
            F.try_element_at(values, F.lit(1))["t"].alias("first_t"),
            F.try_element_at(values, F.lit(-1))["t"].alias("last_t"),
            "total_hours",
        )
    )


def netting_by_month(documents: DataFrame) -> DataFrame:
    """Compute raw energy, netted energy and their difference for each month where both arrays are non-empty."""
    raw = F.col("month.hourly_values.v")
    netted = F.col("month.hourly_values_netted.v")

    def sum_kwh(values: Column) -> Column:
        return to_kwh(
            F.aggregate(F.array_compact(values), F.lit(0.0), lambda acc, wh: acc + wh)
        )

    months = _explode_months(documents).filter(
        (array_size_or_zero(raw) > 0) & (array_size_or_zero(netted) > 0)
    )
    return months.select(
        *METER_YEAR,
        "month_pos",
        F.col("month.month").alias("month_no"),
        array_size_or_zero(F.array_compact(raw)).alias("n_raw"),
        array_size_or_zero(F.array_compact(netted)).alias("n_netted"),
        sum_kwh(raw).alias("raw_kwh"),
        sum_kwh(netted).alias("netted_kwh"),
    ).withColumn("reduction_kwh", F.col("raw_kwh") - F.col("netted_kwh"))


def filter_refetched(documents: DataFrame) -> DataFrame:
    """Keep documents whose series was fetched more than once. Ignores bodies, so it can run before parsing."""
    refetched_series = documents.groupBy(*_SERIES).count().filter(F.col("count") > 1)
    return join_summary(documents, refetched_series, _SERIES, "left_semi")


def find_revisions(documents: DataFrame) -> DataFrame:
    """Return the readings added, removed or changed between consecutive readable fetches of a series.

    Fetches are paired using only metadata, then joined back to their readings by ID. This distributes
    the comparisons evenly and avoids skew when one meter is fetched very often.
    """
    fetches = materialize_as_parquet(
        with_readings(filter_readable(documents)).select(
            *_SERIES, *FETCH_ORDER, "readings"
        )
    )
    with_next = with_next_row(fetches.drop("readings"), _SERIES, FETCH_ORDER)
    pairs = (
        with_next.select(
            "meter_id", F.col("doc_id").alias("previous_doc_id"), "following.doc_id"
        )
        .join(
            fetches.select("doc_id", "readings").toDF("previous_doc_id", "earlier"),
            "previous_doc_id",
        )
        .join(fetches.select("doc_id", "readings").toDF("doc_id", "later"), "doc_id")
    )
    values_by_ts = F.map_zip_with(
        F.map_from_arrays("earlier.ts_local", "earlier.wh"),
        F.map_from_arrays("later.ts_local", "later.wh"),
        lambda ts, old, new: F.struct(
            ts.alias("ts_local"), old.alias("old_wh"), new.alias("new_wh")
        ),
    )
    comparisons = pairs.select(
        "meter_id", "previous_doc_id", "doc_id", F.inline(F.map_values(values_by_ts))
    )
    kind = (
        F.when(F.col("old_wh").isNull(), "added")
        .when(F.col("new_wh").isNull(), "removed")
        .otherwise("changed")
    )
    return comparisons.filter(~F.col("old_wh").eqNullSafe(F.col("new_wh"))).select(
        "doc_id",
        "ts_local",
        "meter_id",
        "previous_doc_id",
        kind.alias("change_kind"),
        "old_wh",
        "new_wh",
    )


def _explode_months(documents: DataFrame) -> DataFrame:
    return documents.select(
        "*", F.posexplode("months").alias("month_pos", "month")
    ).drop("months")


def _flatten_months(get_array: Callable[[Column], Column]) -> Column:
    """Apply ``get_array`` to each of a document's months and concatenate the non-null results."""
    return F.flatten(F.array_compact(F.transform("months", get_array)))


def _entry_values() -> Column:
    return _flatten_months(lambda month: _month_entries(month)["v"])


def _times_in_year() -> Column:
    """Return a document's entry timestamps, with null for any that are invalid or outside its year."""

    def get_timestamps(month: Column) -> Column:
        return F.transform(
            _month_entries(month),
            lambda entry, pos: _entry_timestamp(entry, pos, _month_start(month)),
        )

    return F.transform(
        _flatten_months(get_timestamps),
        lambda ts: F.when(F.year(ts) == F.col("data_year"), ts),
    )


def _is_netted(month: Column) -> Column:
    return array_size_or_zero(month["hourly_values_netted"]) > 0


def _month_entries(month: Column) -> Column:
    return F.when(_is_netted(month), month["hourly_values_netted"]).otherwise(
        month["hourly_values"]
    )


def _month_start(month: Column) -> Column:
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(
        F.col("data_year"), month["month"], F.lit(1), zero, zero, zero
    )


def _entry_timestamp(entry: Column, entry_pos: Column, month_start: Column) -> Column:
    inferred_ts = month_start + F.expr("INTERVAL 1 HOUR") * entry_pos
    return F.when(entry["t"].isNull(), inferred_ts).otherwise(
        parse_local_stamp(entry["t"])
    )
