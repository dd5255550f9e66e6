"""Recursive file listing and reading on the executors.

Spark's built-in listing skips names that start with '_' or '.', never opens empty files, and
fails on names containing a colon. A billing loader must account for all of these, so file names get no
special treatment here. The only exceptions are the marker, checksum and temporary files from Spark's writers.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.session import get_target_parallelism

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A file's path, size and modification time as of when it was listed or read.
FILE_STATUS_COLUMNS = ("path", "n_bytes", "written_nanos")
LISTING_SCHEMA = "path string, n_bytes bigint, written_nanos bigint"

_IGNORED_PATH_PATTERN = re.compile(
    r"/(_SUCCESS|\.[^/]*\.crc)\Z|/(_temporary|\.spark-staging-[^/]*)(/|\Z)"
)
_LISTING_BATCH_ROWS = 10_000
_BATCH_BYTES = 16 << 20


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path, for use inside a task."""
    return fs.FileSystem.from_uri(quote(uri, safe=":/@").replace("s3a://", "s3://", 1))


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``FILE_STATUS_COLUMNS`` of all files under a folder URI, listing subfolders in parallel."""
    root = (
        spark.range(1, numPartitions=1)
        .select(F.lit(folder), F.lit(None).cast("bigint"), "id")
        .toDF(*FILE_STATUS_COLUMNS)
    )
    entries = root.mapInArrow(partial(_expand_folders, folder, False), LISTING_SCHEMA)
    return entries.repartition(get_target_parallelism(spark), "path").mapInArrow(
        partial(_expand_folders, folder, True), LISTING_SCHEMA
    )


def read_files(listing: DataFrame, folder: str, may_be_gone: bool = False) -> DataFrame:
    """Read each file's current ``FILE_STATUS_COLUMNS`` and ``content``. Missing files raise unless ``may_be_gone``."""
    paths = listing.select("path").repartition(
        get_target_parallelism(listing.sparkSession), "path"
    )
    return paths.mapInArrow(
        partial(_read_file_batches, folder, may_be_gone),
        f"{LISTING_SCHEMA}, content binary",
    )


def _expand_folders(
    folder: str, recursive: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each folder entry, identified by a null size, with the entries it contains."""
    filesystem, root = open_folder(folder)
    for batch in batches:
        yield batch.filter(batch["n_bytes"].is_valid())
        for path in batch["path"].filter(batch["n_bytes"].is_null()).to_pylist():
            file_infos = filesystem.get_file_info(
                fs.FileSelector(root + path.removeprefix(folder), recursive=recursive)
            )
            entries = (
                dict(
                    zip(
                        FILE_STATUS_COLUMNS,
                        (folder + relative_path, entry.size, entry.mtime_ns),
                        strict=True,
                    )
                )
                for entry in file_infos
                if not _IGNORED_PATH_PATTERN.search(
                    relative_path := entry.path.removeprefix(root)
                )
                and (
                    entry.is_file
                    or entry.type == fs.FileType.Directory
                    and not recursive
                )
            )
            for chunk in batched(entries, _LISTING_BATCH_ROWS):
                yield pa.RecordBatch.from_pylist(list(chunk), batch.schema)


def _read_file_batches(
    folder: str, may_be_gone: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = open_folder(folder)
    files, n_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        status = filesystem.get_file_info(root + path.removeprefix(folder))
        if may_be_gone and not status.is_file:
            continue
        with filesystem.open_input_stream(status.path, compression=None) as stream:
            content = stream.read()
        files.append(
            {
                "path": path,
                "n_bytes": status.size,
                "written_nanos": status.mtime_ns,
                "content": content,
            }
        )
        n_bytes += len(path) + len(content)
        if n_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(files)
            files, n_bytes = [], 0
    if files:
        yield pa.RecordBatch.from_pylist(files)
