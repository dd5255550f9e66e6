"""Verify that skew-resistant operators match simple single-machine reference implementations."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import instant, collect_sorted_rows
from wattledger.operators.components import connected_components
from wattledger.operators.joins import with_validity_intervals, lookup_intervals
from wattledger.operators.quantiles import exact_quantiles, with_median
from wattledger.operators.series import top_rows, with_next_row, with_rank
from wattledger.operators.versions import latest_per_key, upsert

START = instant("2025-01-01")


@pytest.fixture
def dice() -> random.Random:
    return random.Random(7)


@pytest.fixture(autouse=True)
def several_tasks(spark_conf):
    """Disable AQE partition coalescing, which would run small inputs in one task and leave hot keys unsplit."""
    spark_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def generate_skewed_key(rng: random.Random) -> int:
    return 0 if rng.random() < 0.6 else rng.randrange(1, 30)


def group_by_key(rows) -> dict[int, list]:
    groups = defaultdict(list)
    for key, value in sorted(rows):
        groups[key].append(value)
    return groups


@pytest.mark.parametrize("block_days", [None, 1, 30])
@pytest.mark.parametrize("min_hours", [None, 20])
def test_next_row_is_found_across_time_blocks(spark, dice, block_days, min_hours):
    rows = {
        (generate_skewed_key(dice), START + timedelta(hours=dice.randrange(5000)))
        for _ in range(600)
    }
    expected = [
        (key, *pair)
        for key, timestamps in group_by_key(rows).items()
        for pair in pairwise([*timestamps, None])
    ]
    gap_filter = None
    if min_hours:
        gap_filter = (
            F.unix_seconds("following.at") - F.unix_seconds("at") > min_hours * 3600
        )
        min_gap = timedelta(hours=min_hours)
        expected = [
            (key, ts, next_ts)
            for key, ts, next_ts in expected
            if next_ts and next_ts - ts > min_gap
        ]

    series_df = spark.createDataFrame(list(rows), "key int, at timestamp")
    result_df = with_next_row(
        series_df, ["key"], ["at"], keep=gap_filter, block_days=block_days
    )
    assert (
        collect_sorted_rows(
            result_df.select("key", "at", F.col("following.at").alias("after"))
        )
        == expected
    )


def test_ranks_are_consecutive_across_range_partitions(spark, dice):
    rows = [
        (generate_skewed_key(dice), value) for value in dice.sample(range(10_000), 800)
    ]
    expected = [
        (key, value, len(values) - n)
        for key, values in group_by_key(rows).items()
        for n, value in enumerate(values)
    ]
    ranked_df = with_rank(
        spark.createDataFrame(rows, "key int, value int"),
        ["key"],
        [F.desc("value")],
        "rank",
    )
    assert collect_sorted_rows(ranked_df) == expected


@pytest.mark.parametrize("salted", [False, True])
def test_top_rows_are_unaffected_by_salting(spark, dice, salted):
    rows = [
        (generate_skewed_key(dice), value) for value in dice.sample(range(10_000), 300)
    ]
    expected = [
        (key, value, n)
        for key, values in group_by_key(rows).items()
        for n, value in enumerate(values[:4], 1)
    ]
    salt = F.col("value") % 7 if salted else None
    top_df = top_rows(
        spark.createDataFrame(rows, "key int, value int"),
        ["key"],
        ["value"],
        4,
        salt=salt,
    )
    assert collect_sorted_rows(top_df) == expected


def test_quantiles_are_exact_for_ties_zeros_and_extremes(spark, dice):
    def generate_value() -> float:
        return dice.choice(
            [0.0, -0.0, 1.0, 5e-324, -1e300, dice.gauss(0, 3), 1 + dice.random() / 1000]
        )

    rows = [(generate_skewed_key(dice), generate_value()) for _ in range(1500)] + [
        (99, 4.0)
    ]
    probabilities = {
        "least": 0.0,
        "low": 0.02,
        "middle": 0.5,
        "high": 0.98,
        "greatest": 1.0,
    }
    actual = collect_sorted_rows(
        exact_quantiles(
            spark.createDataFrame(rows, "key int, value double"),
            ["key"],
            "value",
            probabilities,
        )
    )
    expected = [
        (key, len(values), *np.quantile(values, list(probabilities.values())))
        for key, values in group_by_key(rows).items()
    ]
    np.testing.assert_allclose(actual, expected, rtol=1e-9, atol=1e-300)


def test_with_median_adds_group_median_to_every_row(spark, dice):
    rows = [(generate_skewed_key(dice), float(dice.randrange(9))) for _ in range(200)]
    groups = group_by_key(rows)
    result_df = with_median(
        spark.createDataFrame(rows, "key int, value double"), ["key"], "value", "median"
    )
    assert collect_sorted_rows(result_df) == [
        (key, value, len(groups[key]), np.median(groups[key]))
        for key, value in sorted(rows)
    ]


def test_lookup_matches_intervals_of_any_length(spark, dice):
    def generate_timestamp():
        return START + timedelta(
            minutes=15 * dice.randrange(-400, 400),
            microseconds=dice.choice([0, 0, 1, -1]),
        )

    durations = [
        timedelta(hours=hours)
        for hours in (-1, 0, 1e-9, 0.25, 1, 63, 64, 65, 5000, 10**6, 6 * 10**7)
    ]
    intervals = [
        (
            dice.randrange(8),
            start := generate_timestamp(),
            start + dice.choice(durations),
            n,
        )
        for n in range(80)
    ]
    boundaries = [
        (key, boundary) for key, start, end, _ in intervals for boundary in (start, end)
    ]
    points = list(
        enumerate(
            [
                *boundaries,
                *((dice.randrange(9), generate_timestamp()) for _ in range(200)),
                (0, None),
            ]
        )
    )

    def find_first_matching_interval(key, ts):
        return next(
            (
                n
                for interval_key, start, end, n in intervals
                if ts and interval_key == key and start <= ts < end
            ),
            None,
        )

    result_df = lookup_intervals(
        spark.createDataFrame(
            [(n, *point) for n, point in points] * 2, "id int, key int, at timestamp"
        ),
        "at",
        spark.createDataFrame(
            intervals, "key int, valid_from timestamp, valid_to timestamp, number int"
        ),
        ["number"],
        keys=["key"],
        priority="number",
    )
    assert collect_sorted_rows(result_df, "id", "number") == [
        (n, find_first_matching_interval(*point)) for n, point in points
    ]


def test_validity_interval_ends_at_next_version(spark):
    next_start = START + timedelta(days=900)
    versions_df = spark.createDataFrame(
        [(1, START, 5), (1, START, 6), (1, next_start, 2)],
        "key int, since timestamp, id int",
    )
    intervals = collect_sorted_rows(
        with_validity_intervals(versions_df, ["key"], "since", "id"),
        "valid_from",
        "id",
        "valid_to",
    )
    assert intervals == [
        (START, 6, next_start),
        (next_start, 2, instant("9999-12-31 23:59:59.999999")),
    ]


def test_connected_components_handles_long_chains_and_large_stars(spark, dice):
    chain_nodes = dice.sample(range(300), 300)
    star_edges = [(1500, leaf) for leaf in range(1000, 1200)]
    random_edges = [
        (dice.randrange(2000, 2150), dice.randrange(2000, 2150)) for _ in range(90)
    ]
    edges = [
        *pairwise(chain_nodes),
        *star_edges,
        *random_edges,
        *random_edges,
        (5000, 5000),
    ]

    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        collect_sorted_rows(
            connected_components(
                spark.createDataFrame(edges, "node int, neighbour int")
            )
        )
        == expected
    )


def test_latest_per_key_keeps_entire_row_including_nulls(spark):
    versions = [(1, 5, 1, "old"), (1, 6, 1, "tied"), (1, 6, 2, None)]
    versions_df = spark.createDataFrame(versions, "key int, a int, b int, v string")
    assert collect_sorted_rows(
        latest_per_key(versions_df, ["key"], ["a", "b"], F.count("*").alias("n"))
    ) == [(1, 6, 2, None, 3)]


def test_upsert_updates_and_inserts(spark):
    existing_df = spark.createDataFrame(
        [(1, "kept"), (2, "old")], "key int, value string"
    )
    incoming_df = spark.createDataFrame(
        [(2, "new"), (3, "added")], "key int, value string"
    )
    assert collect_sorted_rows(upsert(existing_df, incoming_df, ["key"])) == [
        (1, "kept"),
        (2, "new"),
        (3, "added"),
    ]
