"""Run a streaming query until all available data has been processed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from wattledger.filesystem import HadoopPath
from wattledger.session import configured, get_listing_settings


def process_available_batches(
    stream_df: DataFrame,
    state_dir: HadoopPath,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch`` with each available micro-batch and its batch ID, then return.

    Progress is checkpointed in ``<state_dir>/checkpoint``. An interrupted batch is replayed,
    so ``process_batch`` must be idempotent.
    """
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(
        availableNow=True
    )
    with configured(state_dir.spark, get_listing_settings(state_dir.spark)):
        query = writer.option(
            "checkpointLocation", (state_dir / "checkpoint").uri
        ).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
