"""Tests for battery savings, interval pricing, month-close settlement and year-over-year cost changes.

Expected results are computed by brute force or by hand.
"""

from __future__ import annotations

import json
import random

import pytest

from tests.building import clock, instant, collect_sorted_rows
from tests.test_worked_examples import about, hour
from wattledger.operators.battery import max_savings
from wattledger.plans import billing


@pytest.mark.parametrize(("capacity", "power"), [(10, 5), (3, 5), (7, 2), (0, 5)])
def test_max_savings_matches_brute_force_optimum(capacity, power):
    rng = random.Random(capacity)
    for _ in range(50):
        hours = [(rng.randint(-1, 7), rng.randint(-5, 9)) for _ in range(15)]
        best_by_charge = {0: 0}
        for consumption, price in hours:
            deltas = range(-min(max(consumption, 0), power), power + 1)
            outcomes = sorted(
                (cents - delta * price, charge + delta)
                for charge, cents in best_by_charge.items()
                for delta in deltas
            )
            best_by_charge = {
                charge: cents for cents, charge in outcomes if 0 <= charge <= capacity
            }
        assert max_savings(hours, capacity, power) == pytest.approx(
            best_by_charge[0] / 100
        )


def test_battery_charge_persists_across_gaps_and_resets_each_month(
    spark, tables, empty_dir
):
    rows = [
        hour("2025-01-20", 3, 12),
        hour("2025-01-05", 1, 2),
        hour("2025-01-30", 1, 0),
        hour("2025-02-05", 9, 50),
    ]
    savings_df = billing.battery_savings(spark, tables(consumption_data=rows))
    assert collect_sorted_rows(savings_df) == [
        (1, "2025-01", 3, 5.0, 3.0, 0.3),
        (1, "2025-02", 1, 9.0, 1.0, 0.0),
    ]
    assert billing.battery_savings(spark, empty_dir).isEmpty()


def test_older_price_lists_fill_gaps_and_partially_priced_hours_are_not_covered(
    spark, tables
):
    def make_price_document(doc_id: int, *entries: tuple) -> tuple:
        format_timestamp = "2025-06-01T{}:00".format
        prices = [
            {
                "price": price,
                "startDate": format_timestamp(start),
                "endDate": format_timestamp(end),
            }
            for start, end, price in entries
        ]
        return (doc_id, instant("2025-06-01"), json.dumps({"prices": prices}))

    newer_doc = make_price_document(
        2, ("10:00", "10:30", None), ("10:15", "10:30", 20), ("10:00", "10:30", 8)
    )
    rows = [hour("2025-06-01 10:00", 100, 5, 5.5), hour("2025-06-01 10:45", 1)]
    data_dir = tables(
        consumption_data=rows,
        interval_documents=[make_price_document(1, ("09:00", "11:30", 4)), newer_doc],
    )
    assert collect_sorted_rows(billing.interval_price_costs(spark, data_dir)) == [
        (1, "2025-06", 2, 1, 100.0, 5.5, 9.5)
    ]


def test_data_arriving_after_month_close_only_affects_final_bill(spark, tables):
    first_hour = clock("2025-06-01")
    last_hour = clock("2025-06-30 23:00")
    cutoff = instant("2025-07-02")
    after_cutoff = instant("2025-07-02 00:00:01")
    readings = [
        (1, first_hour, 1e5, cutoff),
        (1, first_hour, 1e5, cutoff),
        (2, first_hour, 2e5, after_cutoff),
        (3, last_hour, 1e5, cutoff),
    ]
    data_dir = tables(
        meter_readings=[
            (reading_id, 1, 5, "consumption", *rest) for reading_id, *rest in readings
        ],
        spot_prices=[(1, first_hour, 9.4, cutoff), (2, last_hour, 4.4, after_cutoff)],
    )
    settlement_df = billing.month_close_settlement(spark, data_dir)
    assert collect_sorted_rows(settlement_df) == about(
        (1, "2025-06", 1, 100.0, 10.0, 2, 300.0, 25.0, 15.0)
    )


def test_cost_change_splits_into_volume_and_price_effects_over_matched_local_times(
    spark, tables
):
    rows = [
        *[hour(f"2025-10-26 0{utc_hour}:00", 1, cost=2) for utc_hour in (0, 1)],
        hour("2026-10-26 01:00", 3, cost=9),
        hour("2026-10-27 01:00", 50),
        *[hour("2025-01-05", 0), hour("2026-01-05", 1)],
    ]
    assert collect_sorted_rows(
        billing.year_cost_change(spark, tables(consumption_data=rows))
    ) == [
        (1, 1, 1, 1.0, 1.0, 0.0, 1.0, None, None),
        (1, 10, 1, 3.0, 9.0, 2.0, 4.0, 2.0, 3.0),
    ]
