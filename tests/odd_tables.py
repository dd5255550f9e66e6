"""Generators for small input tables with a high proportion of edge cases.

All data is synthetic, including the tokens and the deliberately corrupted text.
Rows cluster around DST transitions and the year boundary, and include frequent ties, nulls,
NaN, infinities, timestamps not aligned to the hour and slightly malformed values for every format.
"""

from __future__ import annotations

import json
import math
import random
import unicodedata
from datetime import UTC, datetime, timedelta

from tests.building import HEADER, clock, instant

HOUR = timedelta(hours=1)

# Both DST transitions in Helsinki and in New York, a month boundary and a year boundary.
_STARTS = (
    "2025-03-29 20:00",
    "2025-10-25 20:00",
    "2025-03-08 22:00",
    "2025-11-01 22:00",
    "2025-05-31 18:00",
)
LOCAL_TIMES = [
    clock(start) + n * HOUR
    for start in (*_STARTS, "2025-12-31 18:00")
    for n in range(12)
]

_INVALID_TIMESTAMPS = (
    "2025-02-30T00:00:00",
    "2025-03-30T24:00:00",
    "2025-03-30 01:00:00",
    " 2025-03-30T01:00:00",
    "2025-03-30T01:00:00\n",
    "2025-03-30T01:00:00Z",
    "2025-03-30T01:00:60",
    "2025-3-30T01:00:00",
    "2025-03-30T01:00",
    "",
)
_EDGE_CASE_NUMBERS = (
    " 1.2 kWh",
    "\t-.5e1x",
    "1e",
    "",
    "NaN",
    "Infinity",
    "1e999",
    "−1",
    "0x10",
    "1d",
    "+",
    ".",
    "3,5",
)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    generators = {
        "customer_documents": _generate_customer_documents,
        "customer_settings": _generate_customer_settings,
        "reading_documents": _generate_reading_documents,
        "meter_readings": _generate_meter_readings,
        "combined_files": _generate_combined_files,
        "consumption_data": _generate_consumption_data,
        "consumption_lake": _generate_consumption_lake,
        "price_requests": _generate_price_requests,
        "price_documents": _generate_price_documents,
        "price_lines": _generate_price_lines,
        "spot_prices": _generate_spot_prices,
        "interval_documents": _generate_interval_documents,
        "outdoor_temperatures": _generate_outdoor_temperatures,
    }
    return {
        name: generate(_RandomDataGenerator(f"{seed} {name}"))
        for name, generate in generators.items()
    }


class _RandomDataGenerator(random.Random):
    def one(self, *options):
        return self.choice(options)

    def mostly(self, default, *edge_cases, share: float = 0.15):
        return self.choice(edge_cases) if self.random() < share else default

    def amount(self, *edge_cases: float | None) -> float | None:
        """Return a random multiple of 1/8, or occasionally an edge-case value.

        Multiples of 1/8 sum exactly in any order, so rounding error cannot affect zero sums or ties.
        """
        return self.mostly(
            self.randint(-8, 40) / 8,
            math.nan,
            math.inf,
            -math.inf,
            -0.0,
            *edge_cases,
            share=0.06,
        )

    def clock(self) -> datetime:
        return self.choice(LOCAL_TIMES) + self.mostly(
            timedelta(), timedelta(minutes=30), timedelta(microseconds=1)
        )

    def instant(self) -> datetime:
        return self.clock().replace(tzinfo=UTC)

    def tied_instant(self) -> datetime:
        return instant("2026-01-05") + self.randrange(3) * timedelta(microseconds=1)

    def stamp(self) -> str:
        return self.mostly(self.choice(LOCAL_TIMES).isoformat(), *_INVALID_TIMESTAMPS)

    def some(self, factory, max_count: int) -> list:
        return [factory() for _ in range(self.randint(0, max_count))]

    def sparse(self, fields: dict) -> dict | None:
        """Randomly drop or null out fields, occasionally adding an unknown field or returning None."""
        sampled = {
            name: self.mostly(value, None, share=0.06)
            for name, value in fields.items()
            if self.random() > 0.05
        }
        return self.mostly(
            sampled,
            None,
            {**sampled, "unknown": {"t": 5, "gsrn": [], "timeStamp": 1}},
            share=0.08,
        )

    def body(self, payload, *wrong_type_payloads) -> str | None:
        text = json.dumps(
            payload, indent=self.one(None, 2), ensure_ascii=self.one(True, False)
        )
        malformed = (
            None,
            "",
            "null",
            "<html>",
            '{"message": "no"}',
            text[:-1],
            text + " x",
            text * 2,
            f"[{text}]",
        )
        return self.mostly(
            text,
            *malformed,
            text.replace('"', "'"),
            *map(json.dumps, wrong_type_payloads),
            share=0.25,
        )

    def with_repeats(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.choices(rows, k=len(rows) // 4)
        return self.sample(rows, len(rows))


def _generate_customer_documents(dice: _RandomDataGenerator) -> list[tuple]:
    note = "Liittymällä tuotannon käyttöpaikka."

    def make_metering_point():
        fields = {
            "type": dice.one("kulutus", "kulutus", "Kulutus", "kulutus ", "tuotanto"),
            "gsrn": dice.mostly(
                f"point-{dice.randrange(400)}",
                "",
                *(f"point-{n}" for n in range(5)),
                share=0.2,
            ),
            "additional_information": dice.one(
                note, note[:-1], unicodedata.normalize("NFD", note)
            ),
            "device": dice.sparse(
                {"name": dice.one("Tuotannon virtuaalilaite", "Mittari")}
            ),
        }
        return dice.sparse(fields)

    def make_body():
        keys = dice.some(
            lambda: dice.mostly(
                str(dice.randrange(300)), "", "ä", "\uffee", "\U0001f50c", "a.b"
            ),
            3,
        )
        customers = {
            key: dice.sparse({"meteringpoints": dice.some(make_metering_point, 4)})
            for key in keys
        }
        numeric_gsrn_payload = {
            "token": "made-up",
            "customer_datas": {"1": {"meteringpoints": [{"gsrn": 7}]}},
        }
        payload = {
            "token": dice.mostly("made-up", "", None),
            "customer_datas": customers,
        }
        return dice.body(
            payload,
            numeric_gsrn_payload,
            {**payload, "token": 5},
            {**payload, "customer_datas": []},
        )

    return [(doc_id, dice.tied_instant(), make_body()) for doc_id in range(150)]


def _generate_customer_settings(dice: _RandomDataGenerator) -> list[tuple]:
    return [
        (
            n,
            dice.randrange(3),
            dice.instant(),
            dice.amount(None, 0.0),
            dice.amount(None),
        )
        for n in range(40)
    ]


def _generate_reading_documents(dice: _RandomDataGenerator) -> list[tuple]:
    def make_entries():
        return dice.some(
            lambda: dice.sparse(
                {"t": dice.stamp(), "v": dice.one(0, -125, 500, 500, 62.5, 1250)}
            ),
            25,
        )

    def make_month():
        month = dice.one(1, 6, 6, 12, 0, 13)
        raw = make_entries()
        netted = dice.one([], make_entries())
        return dice.sparse(
            {"month": month, "hourly_values": raw, "hourly_values_netted": netted}
        )

    def make_body():
        wrong_type_payloads = [
            {"months": [{"hourly_values": [entry]}]}
            for entry in ({"t": 5, "v": 1}, {"v": "1"}, {"v": "NaN"})
        ]
        return dice.body(
            {"months": dice.some(make_month, 3)},
            *wrong_type_payloads,
            {"months": {}},
            {"Months": []},
        )

    def make_row(doc_id: int):
        data_type = dice.one(
            "consumption", "consumption", "consumption", "production", "Consumption"
        )
        gsrn = f"point-{dice.randrange(6)}"
        return (
            doc_id,
            dice.randrange(8),
            1,
            gsrn,
            data_type,
            dice.one(2025, 2025, 2026),
            dice.tied_instant(),
            make_body(),
        )

    return [make_row(doc_id) for doc_id in dice.sample(range(-50, 100), 150)]


def _generate_meter_readings(dice: _RandomDataGenerator) -> list[tuple]:
    def make_row(reading_id: int):
        time = dice.clock()
        delay = dice.one(-2, 5, 36, 50, 72, 500) * HOUR + dice.mostly(
            timedelta(), timedelta(microseconds=1)
        )
        received_at = instant(str(time.date())) + delay
        data_type = dice.one("consumption", "consumption", "production", "Production")
        customer_id = dice.randrange(2 if data_type == "production" else 3)
        kwh = dice.amount(None)
        return (
            reading_id,
            dice.randrange(4),
            customer_id,
            data_type,
            dice.mostly(time, None),
            kwh and kwh * 1000,
            received_at,
        )

    return dice.with_repeats([make_row(reading_id) for reading_id in range(900)])


def _generate_combined_files(dice: _RandomDataGenerator) -> list[tuple]:
    def make_valid_line():
        timestamp = dice.choice(LOCAL_TIMES).isoformat() + dice.one(
            "+0200", "+0200", "+0300", "-0030", "+1800", "-0000"
        )
        return ",".join(
            [
                timestamp,
                *(
                    dice.one("0", "1.", ".5", "-2.25", "+8.5", "125e-3", "1E1")
                    for _ in range(3)
                ),
            ]
        )

    def make_invalid_line():
        timestamp, *numbers = make_valid_line().split(",")
        numbers[dice.randrange(3)] = dice.choice(_EDGE_CASE_NUMBERS)
        bad_number_line = ",".join([timestamp, *numbers])
        bad_timestamp = dice.one(
            timestamp[:19] + "+1801",
            timestamp[:19] + "+0260",
            timestamp[:19],
            dice.choice(_INVALID_TIMESTAMPS) + "+0200",
        )
        return dice.one(
            bad_number_line,
            bad_number_line,
            bad_number_line,
            bad_timestamp + ",1,1,1",
            make_valid_line() + ",9",
            make_valid_line() + "\r\r",
            HEADER,
            " ",
        )

    def make_body():
        lines = dice.some(make_valid_line, 30) + dice.mostly(
            [], dice.some(make_invalid_line, 6), [""], share=0.4
        )
        header = dice.mostly(HEADER, HEADER.lower(), "\ufeff" + HEADER, "\n" + HEADER)
        text = dice.one("\n", "\r\n").join(
            [header, *dice.sample(lines, len(lines))]
        ) + dice.one("", "\n", "\r")
        return dice.mostly(text, None, "", "\r\n", HEADER, share=0.1)

    def make_file_name():
        return dice.mostly(
            "combined.csv",
            "combined.CSV",
            "a.csv.tmp",
            "mökki 100%.csv",
            "_a/b.csv",
            ".csv",
            share=0.3,
        )

    return [
        (
            n,
            dice.randrange(5),
            dice.randrange(3),
            make_file_name(),
            dice.tied_instant(),
            make_body(),
        )
        for n in range(90)
    ]


def _generate_consumption_data(dice: _RandomDataGenerator) -> list[tuple]:
    keys = sorted({(dice.randrange(4), dice.instant()) for _ in range(400)})
    random_rows = [
        (meter_id, dice.randrange(4), time, dice.amount(), dice.amount(), dice.amount())
        for meter_id, time in keys
    ]

    start = instant("2026-01-10")

    def make_consumption_with_spikes(hour_index: int) -> float:
        return dice.mostly(
            hour_index % 24 / 8 + dice.randrange(3) / 8, 30.0, -9.0, share=0.01
        )

    periodic_rows = [
        (meter_id, 7, start + n * HOUR, make_consumption_with_spikes(n), n % 7, 0.125)
        for meter_id in (10, 11)
        for n in range(30 * 24)
        if dice.random() > 0.02
    ]
    zero_consumption_rows = [
        (12, 8, start + n * HOUR, 0.0, float(n % 5), 0.0) for n in range(50)
    ]
    fixed_price_rows = [
        (13, 9, start + n * HOUR, 2.0, 8.5, 0.17) for n in (-364 * 24, 0, 24, 49)
    ]
    return (
        random_rows
        + periodic_rows
        + zero_consumption_rows
        + fixed_price_rows
        + [(14, 9, start, -0.001, 1.0, -0.004)]
    )


def _generate_consumption_lake(dice: _RandomDataGenerator) -> list[tuple]:
    boundary = instant("2026-01-16")

    def make_row():
        time = dice.one(
            dice.instant(),
            boundary + dice.randint(-3, 60) * HOUR,
            boundary - timedelta(microseconds=1),
            None,
        )
        return (
            dice.one(0, 1, 2, 10),
            time,
            *(dice.amount(None) for _ in range(3)),
            dice.tied_instant(),
        )

    overlapping_rows = [
        (
            12,
            instant("2026-01-10") + n * HOUR,
            dice.mostly(0.0, -0.0, 1.0, None),
            n % 5,
            0.0,
            dice.tied_instant(),
        )
        for n in dice.choices(range(40), k=90)
    ]
    missing_value_rows = [
        (20, boundary, None, 1.0, 1.0, boundary),
        (20, boundary, math.nan, 1.0, 1.0, boundary),
    ]
    return dice.with_repeats(
        [make_row() for _ in range(500)] + overlapping_rows + missing_value_rows
    )


def _generate_price_requests(dice: _RandomDataGenerator) -> list[tuple]:
    edge_cases = (None, instant("2020-01-01"), instant("2300-01-01"))
    return dice.with_repeats(
        [
            (n, dice.one(1, None), dice.mostly(dice.instant(), *edge_cases))
            for n in range(300)
        ]
    )


def _generate_price_documents(dice: _RandomDataGenerator) -> list[tuple]:
    def make_body():
        values = (1, -1, 8, 0.002, 3.87, 0, 3, 1e-7)
        entries = [
            dice.sparse({"timeStamp": dice.stamp(), "value": dice.choice(values)})
            for _ in range(120)
        ]
        return dice.body(
            dice.mostly(entries, []),
            [{"timeStamp": 1, "value": 1}],
            {"value": 1},
            [{"value": "1"}],
        )

    rows = [
        (doc_id, dice.one(2025, 2026), dice.tied_instant(), make_body())
        for doc_id in range(14)
    ]
    return [
        *rows,
        (20, 2025, instant("2026-02-01"), "[]"),
        (21, 2027, instant("2026-02-01"), "["),
    ]


def _generate_price_lines(dice: _RandomDataGenerator) -> list[tuple]:
    def make_line():
        value = dice.mostly(
            dice.one("8.5", "-0.6", "12,5", "0", "4.125", "1,2,3"),
            *_EDGE_CASE_NUMBERS,
            share=0.3,
        )
        return dice.mostly(
            f"{dice.stamp()};{value}{dice.one('', ';c/kWh', chr(13))}",
            None,
            "",
            "timeStamp;value",
        )

    return [
        (line_id, "prices.csv", make_line()) for line_id in dice.sample(range(200), 200)
    ]


def _generate_spot_prices(dice: _RandomDataGenerator) -> list[tuple]:
    return [
        (n, dice.mostly(dice.clock(), None), dice.amount(None), dice.instant())
        for n in range(150)
    ]


def _generate_interval_documents(dice: _RandomDataGenerator) -> list[tuple]:
    def make_timestamp_string(time: datetime) -> str:
        timestamp = time.isoformat()
        return dice.mostly(
            timestamp + dice.one("Z", "", ".000Z", ".000001"),
            "soon",
            timestamp + "+00:00",
        )

    def make_entry():
        start = dice.choice(LOCAL_TIMES)
        interval = (start, start + dice.one(0.25, 1, 1, 3, 0, -1, 100, 5000) * HOUR)
        start, end = dice.mostly(
            interval, (clock("0001-01-01"), clock("9999-12-31")), share=0.01
        )
        return dice.sparse(
            {
                "price": dice.randrange(99) / 4,
                "startDate": make_timestamp_string(start),
                "endDate": make_timestamp_string(end),
            }
        )

    def make_body():
        wrong_type_payloads = (
            {"prices": [{"startDate": 0}]},
            {"prices": [{"price": True}]},
        )
        return dice.body({"prices": dice.some(make_entry, 40)}, *wrong_type_payloads)

    return [(doc_id, dice.instant(), make_body()) for doc_id in range(30)]


def _generate_outdoor_temperatures(dice: _RandomDataGenerator) -> list[tuple]:
    dates = [dice.mostly(dice.clock().date(), None) for _ in range(20)]
    return [
        (row_id, day, dice.amount(None, 25.0), dice.tied_instant())
        for row_id, day in enumerate(dates)
    ]
