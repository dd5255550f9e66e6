"""Readers that load folders of raw files using the input table schemas.

File contents don't identify the customer or meter, so the path does: *labels* such as ``meter_id=7``
appear in folder names or as file name prefixes, each followed by a comma.

    drop/customer_id=3/meter_id=7/combined.csv
    drop/customer_id=3,meter_id=7,combined.csv

Two labels are optional. The id (``file_id``, ``doc_id``) defaults to a hash of the path and
modification time. ``modified_at``, in epoch microseconds, overrides the file's modification time,
for storage systems that don't preserve it on upload.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from wattledger.filesystem import HadoopPath
from wattledger.sources.file_contents import FILE_STATUS_COLUMNS, list_files, read_files
from wattledger.sources.tables import SCHEMAS
from wattledger.workspace import checkpoint_rows

Labels = Mapping[str, object]


def read_drop_folder(
    spark: SparkSession, folder: str, labels: Labels | None = None
) -> DataFrame:
    """Read each file under a folder as a ``combined_files`` row, plus the ``FILE_STATUS_COLUMNS``.

    ``labels`` provides defaults for labels missing from a path, as in a single-meter folder.
    """
    return _as_table_rows(_read_whole_files(spark, folder), "combined_files", labels)


def read_listed_files(
    listing: DataFrame, folder: str, labels: Labels | None = None
) -> DataFrame:
    """Read previously listed files like ``read_drop_folder``, skipping any that have since been archived."""
    return _as_table_rows(
        read_files(listing, folder, may_be_gone=True), "combined_files", labels
    )


def read_document_folder(
    spark: SparkSession, folder: str, table: str, labels: Labels | None = None
) -> DataFrame:
    """Read downloaded files as rows of a table with a ``body`` column, such as ``reading_documents``."""
    return _as_table_rows(_read_whole_files(spark, folder), table, labels).drop(
        *FILE_STATUS_COLUMNS
    )


def read_price_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read yearly price files as ``price_lines`` rows, with ids ordered by path and line number.

    There is one file per year, so the unpartitioned window that numbers them holds only a few rows.
    """
    files = checkpoint_rows(_read_whole_files(spark, folder))
    file_numbers = files.select(
        "path",
        F.row_number().over(Window.orderBy("path")).cast("bigint").alias("file_no"),
    )
    lines = files.select(
        "path", F.posexplode(F.split(F.col("content").cast("string"), "\n"))
    )
    return lines.join(file_numbers, "path").select(
        (F.shiftleft("file_no", 32) + F.col("pos")).alias("line_id"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("col").alias("line_text"),
    )


def resolve_folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of an input folder, which must exist."""
    location = HadoopPath(spark, folder)
    if not location.exists():
        raise FileNotFoundError(f"The input folder is absent: {location}")
    return location.uri


def _read_whole_files(spark: SparkSession, folder: str) -> DataFrame:
    uri = resolve_folder_uri(spark, folder)
    return read_files(list_files(spark, uri), uri)


def _as_table_rows(files: DataFrame, table: str, labels: Labels | None) -> DataFrame:
    def extract_label(name: str, data_type: DataType | str) -> Column:
        path_value = F.nullif(
            F.regexp_extract("path", rf"(?s).*[/,]{name}=([^/,]+)[/,]", 1), F.lit("")
        )
        return F.coalesce(
            path_value.try_cast(data_type),
            F.lit((labels or {}).get(name)).cast(data_type),
        )

    schema = DataType.fromDDL(SCHEMAS[table])
    id_column = schema.names[0]
    written_at = F.timestamp_millis(F.expr("written_nanos div 1000000"))
    modified_at = F.coalesce(
        F.timestamp_micros(extract_label("modified_at", "bigint")), written_at
    )
    file_columns = {
        id_column: F.coalesce(
            extract_label(id_column, "bigint"), F.xxhash64("path", modified_at)
        ),
        "file_name": F.substring_index("path", "/", -1),
        "modified_at": modified_at,
        "fetched_at": modified_at,
        "body": F.col("content").cast("string"),
    }
    columns = [
        (
            file_columns[f.name]
            if f.name in file_columns
            else extract_label(f.name, f.dataType)
        )
        for f in schema
    ]
    return files.select(*columns, *FILE_STATUS_COLUMNS).toDF(
        *schema.names, *FILE_STATUS_COLUMNS
    )
