"""K-means clustering of meters by daily load profile."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.operators.patterns import HOURS
from wattledger.operators.rollups import KWH
from wattledger.workspace import checkpoint_rows

PROFILES_PER_TASK = 100_000
MIN_TASKS = 8
MAX_ATTEMPTS = 10


def build_load_profiles(hourly: DataFrame) -> DataFrame:
    """Build each meter's ``profile``: mean consumption by hour of day, L1-normalized to remove scale.

    Meters with a missing hour of the day or zero consumption have no profile and are excluded.
    """
    means = hourly.groupBy("meter_id", "hour_of_day").agg(F.avg(KWH).alias("mean"))
    by_hour = F.sort_array(F.collect_list(F.struct("hour_of_day", "mean")))
    raw_profiles = means.groupBy("meter_id").agg(by_hour["mean"].alias("means"))
    with_scale = raw_profiles.withColumn(
        "scale", _array_sum(F.transform("means", lambda mean: F.abs(mean)))
    )
    valid_profiles = with_scale.filter(
        (F.array_size("means") == len(HOURS)) & (F.col("scale") > 0)
    )
    return valid_profiles.select(
        "meter_id",
        F.transform("means", lambda mean: mean / F.col("scale")).alias("profile"),
    )


def assign_clusters(profiles: DataFrame, n_clusters: int, seed: int) -> DataFrame:
    """Add ``cluster_no``, leaving no cluster empty unless there are fewer distinct profiles than clusters.

    K-means initialization depends on partitioning and row order. Profiles are therefore partitioned and sorted
    by meter, and rounded to remove floating-point noise, so the same input and seed produce the same clusters.
    """
    points = checkpoint_rows(
        profiles.withColumn(
            "point", F.transform("profile", lambda share: F.round(share, 12))
        )
    )
    n_meters, n_distinct_profiles = points.agg(
        F.count("*"), F.count_distinct("point")
    ).first()
    k = min(n_clusters, n_distinct_profiles)
    if k < 2:
        return points.drop("point").withColumn("cluster_no", F.lit(0))

    n_partitions = max(math.ceil(n_meters / PROFILES_PER_TASK), MIN_TASKS)
    partitioned = points.repartition(n_partitions, "meter_id").sortWithinPartitions(
        "meter_id"
    )
    features = partitioned.withColumn("features", array_to_vector(F.col("point")))
    for attempt in range(MAX_ATTEMPTS):
        k_means = KMeans(
            k=k, seed=seed + attempt, initSteps=2 + attempt, maxIter=100, tol=1e-5
        )
        model = k_means.setPredictionCol("cluster_no").fit(features)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model.transform(features).drop("point", "features")
    raise RuntimeError(
        f"k-means left a cluster empty in each of {MAX_ATTEMPTS} attempts."
    )


def cluster_centres(members: DataFrame) -> DataFrame:
    """Compute each cluster's size and ``centre``, the mean profile of its members."""
    centre = F.array(*[F.avg(F.col("profile")[hour]) for hour in HOURS])
    return members.groupBy("cluster_no").agg(
        F.count("*").alias("n_meters"), centre.alias("centre")
    )


def distances_to_centres(members: DataFrame, centres: DataFrame) -> DataFrame:
    """Compute each meter's Euclidean distance to its cluster centre. ``centres`` has one row per cluster."""
    squared_diffs = F.zip_with(
        "profile", "centre", lambda value, mean: (value - mean) * (value - mean)
    )
    joined = members.join(F.broadcast(centres), "cluster_no")
    return joined.select(
        "meter_id", "cluster_no", F.sqrt(_array_sum(squared_diffs)).alias("distance")
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)
