"""Test the physical plan properties that the jobs rely on to scale."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.building import instant
from wattledger.jobs import all_jobs
from wattledger.operators import costs, prices, reading_documents
from wattledger.operators.joins import broadcast_if_small, join_summary
from wattledger.plans import charts, dashboard, portfolio, store
from wattledger.sources.documents import parse_reading_documents
from wattledger.sources.tables import read_table

JOBS = all_jobs()

# Maximum number of shuffles allowed for each job.
EXPECTED_SHUFFLES = {
    "metering_point_selection": 0,
    "reading_document_validation": 0,
    "fixed_offset_repair": 0,
    "annual_report": 1,
    "netting_effect": 1,
    "dashboard_overview": 1,
    "price_sensitivity": 1,
    "usage_anomalies": 1,
    "approx_heatmap_quantiles": 1,
    "approx_lake_duplicates": 1,
    "monthly_report": 2,
    "monthly_report_extended": 2,
    "dashboard_consumption": 2,
    "dashboard_monthly_cost": 2,
    "dashboard_patterns": 2,
    "dashboard_annual": 2,
    "rolling_usage_trend": 2,
    "cheap_hour_usage": 2,
    "fixed_price_sweep": 2,
    "reading_gaps": 2,
    "last_readings": 2,
    "daily_completeness": 3,
    "source_profile": 4,
}


@pytest.fixture
def plan_of(capsys, spark_conf):
    spark_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_plan_is_within_shuffle_limit_without_python_udfs_or_nested_loop_joins(
    spark, sample_dir, plan_of, name
):
    plan = plan_of(JOBS[name](spark, sample_dir))
    assert len(re.findall(r"\bExchange ", plan)) <= EXPECTED_SHUFFLES[name]
    assert not re.search("Python|CartesianProduct|NestedLoop", plan)


def test_filter_on_parse_status_does_not_reparse_file(spark, sample_dir, plan_of):
    assert plan_of(JOBS["annual_report"](spark, sample_dir)).count("RLIKE") == 1


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir, plan_of):
    plan = plan_of(charts.heatmap_colour_bounds(spark, sample_dir))
    assert "GreaterThanOrEqual(ts_time" in plan
    assert (
        "ReadSchema: struct<meter_id:bigint,ts_time:timestamp,consumption_kwh:double>"
        in plan
    )
    assert "customer_id" not in plan_of(dashboard.dashboard_overview(spark, sample_dir))


def test_latest_documents_does_not_sort_or_aggregate_document_bodies(
    spark, sample_dir, plan_of
):
    latest_df = reading_documents.latest_documents(
        read_table(spark, sample_dir, "reading_documents")
    )
    assert not re.search("Sort|Aggregate", plan_of(latest_df))


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, plan_of):
    for job in (portfolio.scatter_sample, portfolio.savings_ranking):
        assert re.search(r"WindowGroupLimit .*Partial", plan_of(job(spark, sample_dir)))


def test_repricing_stored_hours_does_not_shuffle(spark, sample_dir, plan_of):
    late_prices = costs.find_late_prices(
        prices.current_prices(read_table(spark, sample_dir, "spot_prices")),
        "Europe/Helsinki",
    )
    repriced_df = costs.reprice(
        read_table(spark, sample_dir, "consumption_data"), late_prices
    )
    assert not re.search(r"\bExchange ", plan_of(repriced_df))


def test_sort_distributes_duplicates_of_one_hour_across_partitions(
    spark, spark_conf, tables
):
    spark_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    duplicates = [
        (1, instant("2026-02-01"), 1.0, 1.0, 1.0, instant("2026-02-02"))
    ] * 4000
    result_df = charts.recent_hours_scan(spark, tables(consumption_lake=duplicates))
    partition_ids = result_df.select(F.spark_partition_id()).toArrow()[0].to_pylist()
    assert max(Counter(partition_ids).values()) < len(duplicates) / 4


def test_broadcast_if_small_respects_row_limit(spark, plan_of):
    assert "Broadcast" in plan_of(
        spark.range(99).join(broadcast_if_small(spark.range(10), max_rows=10), "id")
    )
    assert "Broadcast" not in plan_of(
        spark.range(99).join(broadcast_if_small(spark.range(11), max_rows=10), "id")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_join_summary_uses_skew_join_for_hot_key(spark, spark_conf, plan_of, how):
    spark_conf(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_key = F.when(F.col("id") % 50 == 0, F.col("id")).otherwise(0)
    skewed_df = spark.range(50_000, numPartitions=8).withColumn("key", skewed_key)
    joined_df = join_summary(skewed_df, skewed_df.groupBy("key").count(), ["key"], how)
    assert joined_df.toArrow().num_rows == 50_000
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize("step", ["newest_readings", "as_stored_hours"])
def test_refresh_sorts_hours_only_after_shuffle(spark, sample_dir, plan_of, step):
    if step == "newest_readings":
        documents_df = parse_reading_documents(
            read_table(spark, sample_dir, "reading_documents")
        )
        deduplicated_df = reading_documents.newest_readings(documents_df)
    else:
        lineage_columns = {
            "ts_local": F.col("ts_utc").cast("timestamp_ntz"),
            "fetched_at": F.col("ts_utc"),
            "doc_id": F.lit(1),
        }
        deduplicated_df = store.as_stored_hours(
            read_table(spark, sample_dir, "consumption_data").withColumns(
                lineage_columns
            )
        )
    after_shuffle, before_shuffle = plan_of(deduplicated_df).split(
        "Exchange hashpartitioning(meter_id"
    )
    assert (before_shuffle.count("Sort ["), after_shuffle.count("Sort [")) == (0, 1)
