"""Partition statistics and file compaction for tables that are appended to."""

from __future__ import annotations

from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.sinks.table import PartitionedTable, partition_name
from wattledger.sources.tables import PERIOD
from wattledger.workspace import checkpoint_rows


def get_partition_stats(table: PartitionedTable) -> DataFrame:
    """Return the row count, file count and size in bytes of each partition, without reading data columns."""
    file_stats_df = (
        table.scan()
        .groupBy(PERIOD, "_metadata.file_name", "_metadata.file_size")
        .count()
    )
    return file_stats_df.groupBy(PERIOD).agg(
        F.sum("count").alias("n_rows"),
        F.count("*").alias("n_files"),
        F.sum("file_size").alias("n_bytes"),
    )


def compact_partitions(table: PartitionedTable, target_bytes: int) -> DataFrame:
    """Rewrite partitions whose file count is at least double or at most half the target count.

    All rows are preserved. Returns the pre-compaction ``get_partition_stats`` with an ``is_repacked`` flag.
    """
    target_files = F.greatest(F.round(F.col("n_bytes") / target_bytes), F.lit(1)).cast(
        "int"
    )
    needs_rewrite = (F.col("n_files") >= 2 * target_files) | (
        target_files >= 2 * F.col("n_files")
    )
    stats_df = checkpoint_rows(
        get_partition_stats(table).withColumn("is_repacked", needs_rewrite)
    )

    if n_files := dict(
        stats_df.filter("is_repacked").select(partition_name(), target_files).collect()
    ):
        table.overwrite(
            table.read(n_files), n_files, partial(_repartition_by_target_file, n_files)
        )
    return stats_df


def _repartition_by_target_file(n_files: dict[str, int], rows: DataFrame) -> DataFrame:
    """Distribute each partition's rows round-robin across its target files, so duplicate rows cause no skew.

    The broadcast lookup has one row per partition, so its size is bounded by the table's date range.
    """
    *offsets, n_tasks = accumulate(n_files.values(), initial=0)
    lookup = pa.table(
        {
            "_partition": list(n_files),
            "_n_files": list(n_files.values()),
            "_first_file": offsets,
        }
    )
    joined_df = rows.join(
        F.broadcast(rows.sparkSession.createDataFrame(lookup)),
        partition_name() == F.col("_partition"),
    )
    file_index = F.col("_first_file") + F.pmod(
        F.monotonically_increasing_id(), F.col("_n_files")
    )
    return joined_df.repartitionById(n_tasks, file_index.cast("int")).select(
        *rows.columns
    )
