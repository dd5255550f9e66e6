"""Jobs that ingest a drop folder of combined files into the keyed table or an external database.

Valid files are loaded in full and then moved to ``archive/<load>`` in the output folder. All other
files are skipped, left in place and listed with the rejection reason in ``failed_files/<load>``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.filesystem import HadoopPath
from wattledger.functions.columns import array_size_or_zero
from wattledger.operators.combined_files import audit_files, newest_lines
from wattledger.plans.store import store_hours, read_stored_hours
from wattledger.sinks import relational
from wattledger.sinks.archive import archive_files
from wattledger.sinks.catalog import Database
from wattledger.sources.combined_files import (
    VALID_OUTCOME,
    validate_files,
    data_lines,
    parse_valid_hourly_rows,
)
from wattledger.sources.file_contents import FILE_STATUS_COLUMNS
from wattledger.sources.folders import Labels, read_drop_folder
from wattledger.sources.tables import read_table
from wattledger.workspace import Output, generate_run_name, staged

FAILURES_FOLDER = "failed_files"


def folder_load_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each combined file without loading it, and write line-level errors to ``bad_lines``."""
    output = Output(spark, output_dir)
    audit = output.save(
        "file_audit", audit_files(read_table(spark, data_dir, "combined_files"))
    )
    output.save(
        "bad_lines", audit.select("file_id", "file_name", F.inline("bad_lines"))
    )
    return audit.select(
        "file_id",
        "outcome",
        "n_data_lines",
        "n_bad_lines",
        "first_bad_line",
        "n_repeated",
    )


def load_drop_folder(
    spark: SparkSession,
    folder: str,
    output_dir: str,
    data_dir: str | None = None,
    labels: Labels | None = None,
) -> DataFrame:
    """Upsert a drop folder into the keyed table, archive the loaded files and return the table.

    Creates the database and table if they don't exist. If ``data_dir`` is given, a new table is
    seeded from its ``consumption_data``. Safe to rerun after an interruption at any point.
    """
    output = Output(spark, output_dir)
    files = read_drop_folder(spark, folder, labels)
    database = Database(output)
    load_files(
        files,
        partial(store_hours, database, data_dir),
        folder,
        output,
        generate_run_name("load"),
    )
    return read_stored_hours(database)


def sync_drop_folder(
    spark: SparkSession,
    folder: str,
    output_dir: str,
    table: relational.RelationalTable,
    data_dir: str | None = None,
    labels: Labels | None = None,
    drop_table: bool = False,
) -> DataFrame:
    """Upsert a drop folder into an external database, using one transaction per file.

    ``drop_table`` drops and recreates the table. If ``data_dir`` is given, the table is first seeded
    from its ``consumption_data``. Returns each file's outcome and loaded line count. A file that
    the database rejects is rolled back and has the outcome 'refused'.
    """
    output = Output(spark, output_dir)
    files = read_drop_folder(spark, folder, labels)
    if drop_table:
        table.drop()
    table.create()
    if data_dir:
        relational.copy_hours(read_table(spark, data_dir, "consumption_data"), table)

    run_name = generate_run_name("sync")
    with staged(_check_files_and_labels(files)) as validated_files:
        upsert_results = relational.upsert_files(
            validated_files.filter(F.col("outcome") == VALID_OUTCOME), table
        )
        file_results = (
            validated_files.withColumn("n_lines", array_size_or_zero(data_lines()))
            .drop("lines")
            .join(upsert_results, "path", "left")
        )
        outcome = F.when(F.col("error").isNotNull(), "refused").otherwise(
            F.col("outcome")
        )
        outcomes = output.save(
            f"synced_files/{run_name}", file_results.withColumn("outcome", outcome)
        )
    _archive_processed_files(outcomes, folder, output, run_name)
    n_loaded = F.when(F.col("outcome") == VALID_OUTCOME, F.col("n_lines")).otherwise(0)
    return outcomes.select(
        "file_id", "meter_id", "outcome", n_loaded.alias("n_loaded_lines"), "error"
    )


def load_files(
    files: DataFrame,
    upsert: Callable[[DataFrame], object],
    folder: str,
    output: Output,
    load: str,
) -> None:
    """Upsert the rows of valid files, and archive those files only after the upsert succeeds.

    The files are read once into a staging table, so the archived files are exactly those loaded.
    """
    with staged(_check_files_and_labels(files)) as validated_files:
        upsert(newest_lines(parse_valid_hourly_rows(validated_files)))
        _archive_processed_files(validated_files, folder, output, load)


def _check_files_and_labels(files: DataFrame) -> DataFrame:
    """Run ``validate_files`` and mark valid files as 'unlabelled' if their meter or customer ID is missing."""
    is_unlabelled = (F.col("outcome") == VALID_OUTCOME) & (
        F.col("meter_id").isNull() | F.col("customer_id").isNull()
    )
    outcome = F.when(is_unlabelled, "unlabelled").otherwise(F.col("outcome"))
    return validate_files(files).withColumn("outcome", outcome)


def _archive_processed_files(
    files: DataFrame, folder: str, output: Output, load: str
) -> None:
    is_loaded = F.col("outcome") == VALID_OUTCOME
    with output.replacing(f"{FAILURES_FOLDER}/{load}") as staging_path:
        files.filter(~is_loaded).select(
            *FILE_STATUS_COLUMNS, "file_id", "outcome"
        ).write.json(staging_path.uri)
    archive_files(
        files.filter(is_loaded),
        HadoopPath(output.spark, folder).uri,
        (output / f"archive/{load}").uri,
    )
