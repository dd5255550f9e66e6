"""Move ingested files from the drop folder to the archive, in parallel on the executors."""

from __future__ import annotations

import posixpath
import sys
from collections.abc import Iterable
from functools import partial

from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from wattledger.sources.file_contents import open_folder

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def archive_files(files: DataFrame, drop_folder: str, archive_folder: str) -> None:
    """Move the files in the ``path`` column to the archive folder, preserving their relative paths.

    Both folders must be full URIs on the same file system. Nothing is deleted or overwritten, and a
    retried task skips files that were already moved. A file whose size or modification time no longer
    matches ``n_bytes`` and ``written_nanos`` was replaced after ingestion and is left for the next load.
    """
    relative_path = F.substr("path", F.length(F.lit(drop_folder)) + 2)
    n_tasks = files.sparkSession.sparkContext.defaultParallelism
    manifest_df = files.select(
        relative_path.alias("name"), "n_bytes", "written_nanos"
    ).repartition(n_tasks, "name")
    manifest_df.foreachPartition(partial(_move_files, drop_folder, archive_folder))


def _move_files(drop_folder: str, archive_folder: str, files: Iterable[Row]) -> None:
    filesystem, source_root = open_folder(drop_folder)
    _, target_root = open_folder(archive_folder)
    for name, n_bytes, mtime_ns in files:
        source, target = filesystem.get_file_info(
            [f"{source_root}/{name}", f"{target_root}/{name}"]
        )
        is_unchanged = source.size == n_bytes and source.mtime_ns == mtime_ns
        if is_unchanged and target.type == fs.FileType.NotFound:
            filesystem.create_dir(posixpath.dirname(target.path))
            filesystem.move(source.path, target.path)
