"""Verify that approximate aggregations and samples stay within their error bounds of the exact results."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.building import collect_sorted_rows
from tests.comparing import assert_same_rows, run_sql
from wattledger.plans import lake, portfolio, quality
from wattledger.plans.shared_sql import HOURS, utc
from wattledger.sources.tables import read_table


def assert_close_count(estimate: int, exact: int) -> None:
    assert estimate >= 1
    assert abs(estimate - exact) <= max(0.05 * exact, 2)


def query_exact_rows(query: str, data_dir: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in run_sql(f"{query} ORDER BY ALL", data_dir).to_pylist()
    ]


def test_heatmap_quantile_rank_error_is_within_one_percent(spark, data_dir):
    cells = query_exact_rows(
        f"WITH {HOURS} SELECT weekday_no, hour_of_day, list(kwh) FROM hours GROUP BY ALL",
        data_dir,
    )
    approx_rows = collect_sorted_rows(
        portfolio.approx_heatmap_quantiles(spark, data_dir)
    )
    for (*cell_key, values), (weekday, hour, n_hours, *estimates) in zip(
        cells, approx_rows, strict=True
    ):
        assert (*cell_key, len(values)) == (weekday, hour, n_hours)
        assert (
            min(values) <= estimates[0] <= estimates[1] <= estimates[2] <= max(values)
        )
        for probability, estimate in zip((0.02, 0.5, 0.98), estimates, strict=True):
            assert np.less(values, estimate).sum() <= (probability + 0.01) * n_hours + 1
            assert (
                np.less_equal(values, estimate).sum()
                >= (probability - 0.01) * n_hours - 1
            )


def test_approx_reporting_meter_counts_are_within_five_percent(spark, data_dir):
    exact_rows = query_exact_rows(
        """SELECT period, count(*), count(DISTINCT meter_id), count(DISTINCT customer_id)
        FROM (SELECT *, left(ts_local::VARCHAR, unnest([4, 7, 10])) AS period FROM meter_readings)
        WHERE ts_local IS NOT NULL AND isfinite(wh) GROUP BY ALL""",
        data_dir,
    )
    for exact, approx in zip(
        exact_rows,
        collect_sorted_rows(quality.approx_reporting_meters(spark, data_dir)),
        strict=True,
    ):
        assert approx[:2] == exact[:2]
        assert_close_count(approx[2], exact[2])
        assert_close_count(approx[3], exact[3])


def test_approx_lake_duplicate_counts_are_within_five_percent(spark, data_dir):
    exact_rows = query_exact_rows(
        f"""SELECT strftime({utc("ts_time")}, '%Y-%m'), count(*), count(DISTINCT (meter_id, ts_time))
        FROM consumption_lake WHERE ts_time IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    approx_rows = collect_sorted_rows(lake.approx_lake_duplicates(spark, data_dir))
    for exact, (month, n_rows, n_keys, duplicate_ratio) in zip(
        exact_rows, approx_rows, strict=True
    ):
        assert (month, n_rows) == exact[:2]
        assert_close_count(n_keys, exact[2])
        assert 0 <= duplicate_ratio == pytest.approx(1 - n_keys / n_rows)


def test_sample_has_expected_size_and_no_time_or_usage_bias(spark, data_dir):
    columns = "meter_id, ts_utc, customer_id, price_cents_per_kwh, consumption_kwh"
    population = run_sql(
        f"""WITH {HOURS}
        SELECT {columns}, count(*) OVER own AS n,
               (row_number() OVER (own ORDER BY ts_utc, meter_id) - 0.5) / n AS by_time,
               (row_number() OVER (own ORDER BY kwh, ts_utc, meter_id) - 0.5) / n AS by_use
        FROM hours WINDOW own AS (PARTITION BY customer_id)""",
        data_dir,
    ).to_pandas()
    sample = portfolio.scatter_sample(spark, data_dir).toArrow().to_pandas()
    matched = sample.merge(population, validate="one_to_one")
    assert len(matched) == len(sample)
    assert (
        matched.groupby("customer_id")
        .size()
        .equals(population.groupby("customer_id").size().clip(upper=500))
    )

    downsampled = matched[matched["n"] > 500]
    for rank_col in ("by_time", "by_use") if len(downsampled) else ():
        assert abs(downsampled[rank_col].mean() - 0.5) <= 2 / math.sqrt(
            len(downsampled)
        )


def test_sample_depends_on_seed_but_not_row_order(spark, sample_dir, tmp_path):
    consumption_df = read_table(spark, sample_dir, "consumption_data")
    consumption_df.repartition(5).write.parquet(
        str(tmp_path / "consumption_data.parquet")
    )
    sample_df = portfolio.scatter_sample(spark, sample_dir, size=20)
    assert_same_rows(portfolio.scatter_sample(spark, tmp_path, size=20), sample_df)
    assert collect_sorted_rows(
        portfolio.scatter_sample(spark, sample_dir, size=20, seed=1)
    ) != collect_sorted_rows(sample_df)
