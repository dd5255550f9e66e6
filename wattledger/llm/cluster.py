"""Cluster utilities for the operators: shipping code to executors and checkpointing intermediate tables."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.llm.arrays import split_by_size
from wattledger.llm.texts import byte_lengths
from wattledger.session import configured
from wattledger.workspace import (
    materialize_as_parquet,
    generate_run_name,
    get_shared_folder,
)

_PACKAGE = __name__.partition(".")[0]


def publish_shared_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Write a file to the shared folder and return its URI, from which any new executor can fetch it."""
    target = get_shared_folder(spark) / name
    target.write_bytes(content)
    return target.uri


def ship_library(spark: SparkSession) -> None:
    """Make this library importable in Python tasks, whether or not the executors have it installed."""
    shipped_archives = _list_shipped_archives(spark.sparkContext)
    if shipped_archives:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path, source in _iter_source_files(resources.files(_PACKAGE), _PACKAGE):
            archive.writestr(path, source)
    archive_uri = publish_shared_file(
        spark, f"{generate_run_name(_PACKAGE)}.zip", buffer.getvalue()
    )
    spark.sparkContext.addPyFile(archive_uri)
    shipped_archives.append(archive_uri)


def checkpoint_to_storage(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared folder so it survives executor loss, and clean up its shuffle files."""
    with configured(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize_as_parquet(df)


def make_batched_text_udf(
    spark: SparkSession,
    batch_fn: Callable[[pa.Array], pa.Array],
    return_type: str,
    batch_bytes: int = 1 << 20,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``batch_fn`` to batches of about ``batch_bytes``, never splitting a text."""
    ship_library(spark)

    def apply_in_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in split_by_size(byte_lengths(texts), batch_bytes):
                yield batch_fn(texts[batch_slice])

    # Spark would evaluate a deterministic UDF twice when filtering on its result.
    return F.arrow_udf(apply_in_batches, return_type).asNondeterministic()


@cache
def _list_shipped_archives(context: SparkContext) -> list[str]:
    return []


def _iter_source_files(
    directory: Traversable, path: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
