"""SparkSession creation for standalone runs, and helpers that work with any session."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming checkpoints a price list in every micro-batch; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression costs more than planning a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Unlike the default INT96 timestamps, TIMESTAMP_MICROS has statistics that let scans skip row groups.
PARQUET_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession. With spark-submit, set ``master`` on the command line instead.

    The defaults do not affect job results, so jobs can run on any session.
    """
    builder = SparkSession.builder.appName("wattledger").config(
        map={**_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark settings that can only be set at session level.

    Settings that already have the requested value are skipped, so overlapping contexts do not leak overrides.
    """
    originals = {
        name: current
        for name, value in settings.items()
        if (current := spark.conf.get(name)) != str(value)
    }
    try:
        for name in originals:
            spark.conf.set(name, settings[name])
        yield
    finally:
        for name, value in originals.items():
            spark.conf.set(name, value)


@contextmanager
def meanwhile(spark: SparkSession, step: Callable[[], object]) -> Iterator[Future]:
    """Run ``step`` in a background thread so that its small Spark jobs do not leave the cluster idle.

    The thread inherits the caller's job group and scheduler pool, and is joined when the context
    exits. Exceptions are raised only when the future's result is requested.
    """
    with ThreadPoolExecutor(1) as thread_pool:
        yield thread_pool.submit(inheritable_thread_target(spark)(step))


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to saturate the cluster, even with dynamic allocation."""
    cores = spark.sparkContext.defaultParallelism
    if spark.sparkContext.master.startswith("local"):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def get_listing_settings(spark: SparkSession) -> dict[str, int]:
    """Return settings that cap file listing parallelism; Spark otherwise runs one task per directory."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": get_target_parallelism(
            spark
        )
    }
