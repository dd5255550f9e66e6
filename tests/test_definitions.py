"""Check that every job expressible in SQL matches its reference SQL on typical, edge-case and empty tables."""

from __future__ import annotations

import importlib

import pytest

from tests.comparing import assert_same_rows, run_sql
from wattledger.jobs import all_jobs

JOBS = all_jobs()

# Reference queries that aren't named after their job.
REFERENCE_SQL_NAMES = {
    "adhoc_sql": "UPLOAD_SUMMARY",
    "daily_refresh_stream": "REFRESHED_HOURS",
    "hourly_costs_stream": "HOURLY_COSTS",
    "daily_totals_stream": "DAILY_TOTALS",
    "delivery_delay_stream": "DELIVERY_DELAYS",
    "silent_meters_stream": "SILENT_METERS",
}

# Jobs that produce estimates, models or side effects are tested separately.
JOBS_WITHOUT_REFERENCE_SQL = {
    "annual_report_text",
    "approx_heatmap_quantiles",
    "approx_lake_duplicates",
    "approx_reporting_meters",
    "battery_savings",
    "consumption_forecast",
    "forecast_with_saved_model",
    "load_disaggregation",
    "load_profile_clusters",
    "monthly_report_text",
    "rebuild_lake",
    "repack_lake",
    "scatter_sample",
}


def get_reference_sql(job_name: str) -> str:
    module = importlib.import_module(f"{JOBS[job_name].__module__}_sql")
    return getattr(module, REFERENCE_SQL_NAMES.get(job_name, job_name.upper()))


@pytest.mark.parametrize("name", sorted(set(JOBS) - JOBS_WITHOUT_REFERENCE_SQL))
def test_job_matches_reference_sql(spark, data_dir, empty_dir, name):
    expected = run_sql(get_reference_sql(name), data_dir)
    assert (expected.num_rows == 0) == (data_dir == empty_dir)
    assert_same_rows(JOBS[name](spark, data_dir), expected)
