"""Test column expressions against hand-computed values. The malformed inputs are synthetic."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.building import clock, instant, collect_sorted_rows
from wattledger.functions import clock as clocks
from wattledger.functions import display, money, numbers, stamps
from wattledger.functions.strict_json import parse_json
from wattledger.operators import rollups
from wattledger.sources.combined_files import is_good_line

HELSINKI = "Europe/Helsinki"


@pytest.fixture
def check(spark):
    """Return a helper asserting that a column expression maps each input string to its expected value."""

    def assert_expression_results(build_expr, expected: dict) -> None:
        input_df = spark.createDataFrame([(text,) for text in expected], "text string")
        actual = (
            input_df.select(build_expr(F.col("text")).alias("value"))
            .toArrow()["value"]
            .to_pylist()
        )
        assert dict(zip(expected, actual, strict=True)) == expected

    return assert_expression_results


def test_ambiguous_and_nonexistent_local_times_use_pre_transition_offset(check):
    check(
        lambda text: clocks.to_instant(text.cast("timestamp_ntz"), HELSINKI),
        {
            "2025-10-26 03:30": instant("2025-10-26 00:30"),
            "2025-10-26 04:00": instant("2025-10-26 02:00"),
            "2025-03-30 03:30": instant("2025-03-30 01:30"),
            "2025-03-30 04:00": instant("2025-03-30 01:00"),
            "2025-06-01 00:00": instant("2025-05-31 21:00"),
            "2025-03-09 02:30:00.000001": instant("2025-03-09 00:30:00.000001"),
        },
    )


def test_dst_overlap_instants_map_to_same_local_time(check):
    check(
        lambda text: clocks.to_local_time(text.cast("timestamp"), HELSINKI),
        {
            "2025-10-26 00:30:00Z": clock("2025-10-26 03:30"),
            "2025-10-26 01:30:00Z": clock("2025-10-26 03:30"),
            "2025-11-02 06:30:00Z": clock("2025-11-02 08:30"),
        },
    )


def test_possible_instants_handles_normal_ambiguous_and_nonexistent_times(check):
    check(
        lambda text: clocks.possible_instants(text.cast("timestamp_ntz"), HELSINKI),
        {
            "2025-10-25 12:00": [instant("2025-10-25 09:00")],
            "2025-10-26 03:30": [
                instant("2025-10-26 00:30"),
                instant("2025-10-26 01:30"),
            ],
            "2025-03-30 03:30": [],
        },
    )


def test_to_epoch_hour_is_null_unless_exactly_on_the_hour(check):
    unaligned = (
        "2025-01-01 05:00:00.000001",
        "2025-01-01 05:30",
        "1969-12-31 23:59:59.999999",
    )
    aligned = ("2025-03-09 02:00", "1900-01-01 07:00", "9999-12-31 23:00")
    expected = dict.fromkeys(unaligned) | {
        text: (clock(text) - clock("1970-01-01")) // timedelta(hours=1)
        for text in aligned
    }
    check(lambda text: clocks.to_epoch_hour(text.cast("timestamp_ntz")), expected)


def test_calendar_fields_use_given_time_zone(check):
    def extract_calendar_fields(text):
        timestamp = text.cast("timestamp")
        return F.struct(
            clocks.to_local_date(timestamp, HELSINKI).alias("date"),
            clocks.to_local_hour(timestamp, HELSINKI).alias("hour"),
            clocks.zone_name(timestamp, HELSINKI).alias("zone"),
        )

    check(
        extract_calendar_fields,
        {
            "2025-12-31 22:00:00Z": {
                "date": date(2026, 1, 1),
                "hour": 0,
                "zone": "EET",
            },
            "2025-06-30 20:59:59.9Z": {
                "date": date(2025, 6, 30),
                "hour": 23,
                "zone": "EEST",
            },
            "1969-12-31 21:59:59.5Z": {
                "date": date(1969, 12, 31),
                "hour": 23,
                "zone": "EET",
            },
        },
    )


def test_only_dst_start_date_skips_an_hour(check):
    expected = {"2025-03-30": 23, "2025-10-26": 24, "2025-03-09": 24}
    check(lambda text: clocks.count_local_hours(text.cast("date"), HELSINKI), expected)
    skipped_hours = {"2025-03-30": [3], "2025-10-26": [], "2025-03-09": []}
    check(
        lambda text: clocks.dst_skipped_hours(text.cast("date"), HELSINKI),
        skipped_hours,
    )


def test_local_timestamp_parsing_is_strict(check):
    invalid_inputs = (
        "2025-02-29T00:00:00",
        "2025-01-01T24:00:00",
        "2025-01-01 00:00:00",
        "2025-01-01T00:00:00\n",
        None,
    )
    check(
        stamps.parse_local_stamp,
        {
            "2024-02-29T23:59:59": clock("2024-02-29 23:59:59"),
            **dict.fromkeys(invalid_inputs),
        },
    )


def test_offset_timestamp_round_trips(check):
    def round_trip(text):
        local_time = stamps.parse_local_time(text)
        return stamps.format_offset_timestamp(
            local_time,
            stamps.instant_at_offset(local_time, stamps.parse_utc_offset(text)),
        )

    inputs = [
        f"2025-03-09T02:30:00{offset}"
        for offset in ("+0300", "-0030", "-0945", "+1800", "+0000")
    ]
    check(round_trip, {text: text for text in inputs})


def test_line_validation_accepts_only_valid_dates(check):
    years = (1900, 2000, 2024, 2025)
    valid_dates = {
        str(date(year, 1, 1) + timedelta(days=n)) for year in years for n in range(366)
    }
    candidate_dates = [
        f"{year}-{month:02d}-{day:02d}"
        for year in years
        for month in range(14)
        for day in range(33)
    ]
    check(
        is_good_line,
        {f"{day}T23:59:59-1800,1,2,3": day in valid_dates for day in candidate_dates},
    )


def test_line_validation_accepts_only_finite_numbers(check):
    valid_inputs = (
        "1.",
        "-.5",
        "+1",
        "6e-05",
        "1e308",
        "1e-999",
        "0e999",
        "9" * 308,
        "0" * 400 + "1",
    )
    invalid_inputs = ("2e308", "9" * 309, "1e", "1 ", "1d", "٣", "", "1,1")
    expected = dict.fromkeys(valid_inputs, True) | dict.fromkeys(invalid_inputs, False)
    check(
        lambda text: is_good_line(
            F.concat(F.lit("2025-06-01T00:00:00+0300,1,2,"), text)
        ),
        expected,
    )


def test_leading_number_parses_longest_numeric_prefix_if_finite(check):
    expected = {
        "12,5abc": 12.5,
        " -0.4 snt": -0.4,
        "\t.5e1x": 5.0,
        "1e": 1.0,
        "1,2,3": 1.2,
        "0x10": 0.0,
    }
    check(
        numbers.leading_number_with_comma,
        expected | dict.fromkeys(("", "abc", "NaN", "−1", "1e999", "\n1", None)),
    )


def test_is_finite_never_returns_null(check):
    expected = {
        "0": True,
        "-1e308": True,
        "NaN": False,
        "Infinity": False,
        "-Infinity": False,
        None: False,
    }
    check(lambda text: numbers.is_finite(text.cast("double")), expected)


def test_vat_is_added_in_decimal_arithmetic(check):
    expected = {
        "8": 10.04,
        "1": 1.26,
        "-1": -1.26,
        "3": 3.77,
        "0.003": 0.0,
        "1e20": 1.255e20,
        "Infinity": math.inf,
    }
    check(
        lambda text: money.with_vat(text.cast("double"), 0.255),
        {k: pytest.approx(v) for k, v in expected.items()},
    )


def test_exact_sum_matches_decimal_arithmetic(spark):
    rng = random.Random(5)
    near_ties = [
        float(f"{rng.randrange(-9999, 9999)}.{rng.randrange(10**9):09d}5")
        for _ in range(300)
    ]
    amounts = near_ties + [
        rng.gauss(0, 1) * 10 ** rng.randrange(-12, 16) for _ in range(900)
    ]
    rows = [(n % 400, amount) for n, amount in enumerate(amounts)] + [
        (400, 1.0),
        (400, 1e300),
    ]

    def sum_as_decimal(values: list[float]) -> Decimal:
        return sum(
            Decimal(repr(value)).quantize(Decimal("1e-9"), ROUND_HALF_UP)
            for value in values
        )

    grouped = spark.createDataFrame(rows, "key int, amount double").groupBy("key")
    expected = [(key, sum_as_decimal(amounts[key::400])) for key in range(400)] + [
        (400, None)
    ]
    assert (
        collect_sorted_rows(grouped.agg(money.exact_sum("amount").alias("total")))
        == expected
    )


def test_amounts_outside_decimal_range_are_rounded(check):
    expected = {
        "1000000000000.75": 1000000000.001,
        "-1000000000000.25": -1000000000.0,
        "1e300": 1e300 / 1000,
    }
    check(
        lambda text: money.rounded_amounts(text.cast("double"), F.lit(1.0), 0.6)[
            "consumption_kwh"
        ],
        expected,
    )


def test_annual_page_flags_metrics_affected_by_out_of_range_amount(spark):
    rows = [
        (1, instant("2025-03-05 12:00"), 2.0, 5.0, 1e18),
        (1, instant("2025-04-05 12:00"), 0.0, 5.0, 0.5),
    ]
    hourly_df = spark.createDataFrame(rows, ["meter_id", "ts_utc", *money.AMOUNTS])
    assert collect_sorted_rows(
        rollups.annual_page(rollups.valid_hours_with_calendar(hourly_df, HELSINKI), 8.5)
    ) == [
        (1, "2025", "out of range", "2.00 kWh", "out of range", "out of range"),
        (1, "2025-03", "out of range", "2.00 kWh", "out of range", "out of range"),
        (1, "2025-04", None, "0.00 kWh", "0.50 EUR", "spent more 0.50 EUR"),
    ]


def test_cost_includes_the_margin_and_may_be_negative(check):
    expected = {"10": pytest.approx(0.159), "-1": pytest.approx(-0.006)}
    check(
        lambda text: money.spot_cost(
            money.to_kwh(F.lit(1500)), text.cast("double"), 0.6
        ),
        expected,
    )


def test_trend_marks_tie_with_fixed_price_as_more_expensive(check):
    expected = {"8.49": "▼", "8.4999999999": "▲", "8.5": "▲", "9": "▲", None: None}
    check(lambda text: money.trend(text.cast("double"), 8.5), expected)


def test_formatted_amounts_have_two_decimals_and_no_negative_zero(check):
    expected = {
        "1234.5": "1234.50 EUR",
        "0.005": "0.01 EUR",
        "-0.005": "-0.01 EUR",
        "-0.004": "0.00 EUR",
    }
    check(
        lambda text: display.format_amount(text.cast("decimal(20,9)"), "EUR"), expected
    )


def test_effective_price_avoids_double_rounding(check):
    kwh = F.lit(Decimal(10**12)).cast("decimal(30,9)")
    check(
        lambda text: display.format_amount(
            display.exact_effective_price(text.cast("decimal(30,9)"), kwh), "c"
        ),
        {
            "85049999999.999999999": "8.50 c",
            "85050000000": "8.51 c",
            "-85050000000": "-8.51 c",
        },
    )


def test_parse_json_returns_null_unless_entire_document_is_valid(check):
    valid_cases = {
        '{"items": [{"t": "a", "v": 1}]}': [{"t": "a", "v": 1.0}],
        ' {"other": {"t": 5},\n "items": [null, {"t": null}]}\n': [
            None,
            {"t": None, "v": None},
        ],
        '{"items": [{"t": "\\u00e4 \\"t\\": 5"}]}': [{"t": 'ä "t": 5', "v": None}],
    }
    invalid_inputs = (
        '{"items": [{"t": "a"}',
        '{"items": []} and more',
        '{"items": []}, {"items": []}',
        '{"items": []}]}',
        '{"items": []}],"x":[1',
        '{"items": []}],"seal":"guessed"} and more',
        '{"items": [{"\\u0074": 5}]}',
        '[{"items": []}]',
        "{'items': []}",
        '{"Items": []}',
        '{"items": [{"t": 5}]}',
        '{"items": [{"t": {"a": 1}}]}',
        '{"items": [{"v": "1"}]}',
        '{"items": [{"v": NaN}]}',
        "",
        None,
    )
    schema = "struct<items: array<struct<t: string, v: double>>>"
    check(
        lambda text: parse_json(text, schema)["items"],
        valid_cases | dict.fromkeys(invalid_inputs),
    )
