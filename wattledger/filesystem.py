"""File utilities for any file system Spark supports: local, HDFS or an object store."""

from __future__ import annotations

from functools import cache

from pyspark import SparkContext
from pyspark.sql import SparkSession

# On a mounted file system, Hadoop writes a checksum sidecar for each file. Other programs don't keep
# these up to date, and they double the number of files to create.
NO_CHECKSUM_CONF = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class HadoopPath:
    """A file or directory accessed using a Spark session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: object) -> None:
        self.spark = spark
        self._make_path = _get_hadoop_path_class(spark.sparkContext)
        raw_path = self._make_path(str(path))
        self._system = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(raw_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.uri}/{name}")

    def __str__(self) -> str:
        return self.uri

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def has_child(self, pattern: str = "*") -> bool:
        """Return whether the directory contains an entry whose name matches a glob pattern."""
        if not self.exists():
            return False
        glob_filter = self.spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        return len(self._system.listStatus(self._path, glob_filter)) > 0

    def child_names(self) -> list[str]:
        """List entry names, or return [] if the directory is missing. Use only on directories of bounded size."""
        return (
            [
                status.getPath().getName()
                for status in self._system.listStatus(self._path)
            ]
            if self.exists()
            else []
        )

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def move(self, source_name: str, target_dir: HadoopPath, name: str) -> None:
        """Move a child entry, if it still exists, to ``target_dir/name``. The target must not exist."""
        source = self._make_path(f"{self}/{source_name}")
        target = self._make_path(f"{target_dir}/{name}")
        if self._system.exists(source) and (
            self._system.exists(target) or not self._system.rename(source, target)
        ):
            raise OSError(
                f"{self}/{source_name} can't be moved to {target_dir}/{name}."
            )

    def read_text(self) -> str:
        """Read a small file as text, returning an empty string if it does not exist."""
        if not self.exists():
            return ""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        stream = self._system.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()


class ScratchDirectory(HadoopPath):
    """A temporary directory created on construction. This is the only path type that supports deletion."""

    def __init__(self, parent: HadoopPath, name: str) -> None:
        super().__init__(parent.spark, f"{parent}/{name}")
        if self.exists():
            raise FileExistsError(self.uri)
        self.make_folder()
        self.name = name

    def remove(self) -> None:
        self._system.delete(self._path, True)


@cache
def _get_hadoop_path_class(context: SparkContext):
    return context._jvm.org.apache.hadoop.fs.Path
