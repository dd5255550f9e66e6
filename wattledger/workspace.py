"""Storage for job outputs and intermediate results."""

from __future__ import annotations

import json
import logging
import posixpath
import secrets
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.filesystem import HadoopPath, ScratchDirectory
from wattledger.session import PARQUET_SETTINGS, configured

log = logging.getLogger(__name__)

OWNER_MARK = "_wattledger"
REPLACED_FOLDER = "replaced"

# Format report timestamps in Spark, since bad input can contain years outside Python's datetime range.
_REPORT_FORMAT = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "ignoreNullFields": "false",
}


def generate_run_name(prefix: str) -> str:
    """Return a unique directory name that sorts chronologically."""
    return f"{prefix}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def get_shared_folder(spark: SparkSession) -> HadoopPath:
    """The folder that every executor can reach, as the cluster names it in spark.checkpoint.dir.

    A temporary folder stands in only for a local session that names none.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="wattledger-")
    shared_dir = HadoopPath(spark, checkpoint_dir)
    if not (sc.getCheckpointDir() or "").startswith(shared_dir.uri):
        sc.setCheckpointDir(shared_dir.uri)
    return shared_dir


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, so that it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def write_and_read_back(rows: DataFrame, target: HadoopPath) -> DataFrame:
    """Write a DataFrame as Parquet and read it back to truncate its lineage."""
    _write_parquet(rows, target)
    return target.spark.read.schema(rows.schema).parquet(target.uri)


def _write_parquet(rows: DataFrame, target: HadoopPath) -> None:
    with configured(rows.sparkSession, PARQUET_SETTINGS):
        rows.write.parquet(target.uri)


def unique_attempt_options() -> dict[str, int]:
    """Return writer options that isolate a write from earlier writes to the same directory.

    By default every write stages its files as attempt 0, so an append would commit the completed
    tasks of a killed run along with its own.
    """
    return {"mapreduce.job.application.attempt.id": secrets.randbits(31)}


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize like ``checkpoint_rows``, but as Parquet, so wide DataFrames benefit from column pruning."""
    return write_and_read_back(
        rows, get_shared_folder(rows.sparkSession) / generate_run_name("rows")
    )


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame in a scratch table for repeated reads, and delete the table on exit."""
    scratch_dir = ScratchDirectory(
        get_shared_folder(rows.sparkSession), generate_run_name("scratch")
    )
    try:
        yield write_and_read_back(rows, scratch_dir / "rows")
    finally:
        scratch_dir.remove()


def collect_metrics(*summary_dfs: DataFrame) -> dict[str, object]:
    """Collect single-row summary DataFrames into a dict of JSON values keyed by column name."""
    metrics: dict[str, object] = {}
    for summary_df in summary_dfs:
        metrics.update(
            json.loads(
                summary_df.select(F.to_json(F.struct("*"), _REPORT_FORMAT)).first()[0]
            )
        )
    return metrics


class Output(HadoopPath):
    """Output directory for a job's tables, exports and reports, each stored under a fixed name.

    Defaults to a new subdirectory of the shared directory. A rerun on the same path overwrites or
    resumes from its contents, so the directory must be empty or have been initialized by this
    library. This prevents data loss from a mistyped path.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        super().__init__(
            spark, path or get_shared_folder(spark) / generate_run_name("output")
        )
        marker_file = self / OWNER_MARK
        if not marker_file.exists():
            if self.has_child():
                raise FileExistsError(
                    f"{self} holds other files; choose an empty output folder."
                )
            marker_file.write_text("Output folder of wattledger jobs.\n")

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a Parquet table, replacing any previous version, and read it back."""
        with self.replacing(name) as staging_path:
            _write_parquet(rows, staging_path)
        return self.spark.read.schema(rows.schema).parquet((self / name).uri)

    @contextmanager
    def replacing(self, name: str) -> Iterator[HadoopPath]:
        """Yield a staging path that replaces ``name`` only if the block succeeds.

        The previous version is archived in ``replaced``.
        """
        staging_dir = ScratchDirectory(self, generate_run_name("_writing"))
        try:
            yield staging_dir / "files"
            if (self / name).exists():
                (self / REPLACED_FOLDER).make_folder()
                self.move(
                    name,
                    self / REPLACED_FOLDER,
                    generate_run_name(name.replace("/", ",")),
                )
            (self / posixpath.dirname(name)).make_folder()
            staging_dir.move("files", self, name)
        finally:
            staging_dir.remove()

    def report(self, name: str, *summary_dfs: DataFrame) -> dict[str, object]:
        """Log the metrics from single-row summary DataFrames and write them to reports/<name>.json."""
        return self.record(name, collect_metrics(*summary_dfs))

    def record(self, name: str, metrics: dict[str, object]) -> dict[str, object]:
        """Log already collected metrics and write them to reports/<name>.json."""
        metrics_json = json.dumps(metrics)
        (self / f"reports/{name}.json").write_text(metrics_json + "\n")
        log.info("%s: %s", name, metrics_json)
        return metrics
