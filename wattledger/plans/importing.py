"""Import a folder of downloaded files into an input table."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.filesystem import HadoopPath
from wattledger.sources.folders import Labels, read_document_folder, read_price_folder
from wattledger.sources.tables import SCHEMAS, read_table_or_empty
from wattledger.workspace import unique_attempt_options, staged

DOCUMENT_TABLES = tuple(
    name for name, schema in SCHEMAS.items() if schema.endswith("body string")
)
IMPORTABLE_TABLES = (*DOCUMENT_TABLES, "price_lines")


def import_folder(
    spark: SparkSession,
    folder: str,
    table: str,
    data_dir: str,
    labels: Labels | None = None,
) -> int:
    """Append a folder's files to an input table, and return the number of rows added.

    Documents already in the table are skipped. New price lines get higher IDs than existing
    ones, so the latest import takes precedence.
    """
    if table not in IMPORTABLE_TABLES:
        raise ValueError(
            f"{table} isn't made of files; choose from {list(IMPORTABLE_TABLES)}."
        )
    existing_rows = read_table_or_empty(spark, data_dir, table)
    if table == "price_lines":
        max_line_id = existing_rows.agg(F.max("line_id")).first()[0] or 0
        new_rows = read_price_folder(spark, folder).withColumn(
            "line_id", F.col("line_id") + max_line_id
        )
    else:
        new_rows = read_document_folder(spark, folder, table, labels).join(
            existing_rows, existing_rows.columns[0], "left_anti"
        )

    with staged(new_rows) as staged_rows:
        _require_labels(staged_rows)
        target = HadoopPath(spark, f"{data_dir}/{table}.parquet")
        staged_rows.write.options(**unique_attempt_options()).parquet(
            target.uri, mode="append"
        )
        return staged_rows.count()


def _require_labels(df: DataFrame) -> None:
    if (
        invalid_row := df.filter(
            reduce(or_, (F.col(name).isNull() for name in df.columns))
        )
        .drop("body")
        .first()
    ):
        null_columns = [
            name for name, value in invalid_row.asDict().items() if value is None
        ]
        raise ValueError(
            f"Neither the path of a file nor the given labels say its {', '.join(null_columns)}."
        )
