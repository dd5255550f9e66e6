"""Helpers for building small test inputs and reading results independently of the system time zone."""

from __future__ import annotations

import json
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from wattledger.sources.tables import SCHEMAS

HEADER = "timestamp,consumption_kWh,price_cents_per_kWh,cost_euros"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}


def clock(text: str) -> datetime:
    return datetime.fromisoformat(text)


def instant(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def write_input_tables(folder: Path, **tables: list[tuple]) -> str:
    """Append the given rows to each named input table as a new Parquet file."""
    for name, rows in tables.items():
        columns = [column_ddl.split() for column_ddl in SCHEMAS[name].split(",")]
        schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
        pq.write_table(
            table, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
        )
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, optionally selecting only the given columns."""
    selected_df = df.select(*columns) if columns else df
    return [
        tuple(row.values())
        for row in selected_df.orderBy(*selected_df.columns).toArrow().to_pylist()
    ]


def make_combined_csv(*lines: str, end: str = "\n") -> str:
    return end.join([HEADER, *lines]) + end


def make_reading_document(
    doc_id: int, *months: dict | None, meter_id: int = 1, day: int = 1, **overrides
) -> tuple:
    """Build a reading_documents row fetched on the given day of December 2025."""
    row = {
        "doc_id": doc_id,
        "meter_id": meter_id,
        "customer_id": 50,
        "gsrn": f"point-{meter_id}",
        "data_type": "consumption",
        "data_year": 2025,
        "fetched_at": instant(f"2025-12-{day:02d}"),
        "body": json.dumps({"months": months}),
    }
    return tuple((row | overrides).values())


def month(
    month_number: int | None, *raw: tuple, netted: list[tuple] | None = None
) -> dict:
    """Build one month entry of a reading document from (timestamp, value) pairs."""

    def to_entries(pairs):
        return None if pairs is None else [{"t": t, "v": v} for t, v in pairs]

    return {
        "month": month_number,
        "hourly_values": to_entries(raw),
        "hourly_values_netted": to_entries(netted),
    }


def list_data_files(folder: Path, suffix: str = ".parquet") -> set[Path]:
    """Recursively list the data files in a directory, excluding Spark and table metadata."""
    files = folder.rglob(f"*{suffix}")
    return {
        f
        for f in files
        if f.is_file()
        and not any(p.startswith(("_", ".")) for p in f.relative_to(folder).parts)
    }


def read_report(output_dir: Path, name: str) -> dict:
    return json.loads((output_dir / "reports" / f"{name}.json").read_text())
