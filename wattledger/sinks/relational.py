"""Upserts into an external relational database, run from the executors.

Spark's JDBC writer only supports inserts and commits per task. Each file must be loaded atomically,
so every task opens a DB-API connection and commits one transaction per file. The SQL is compatible
with both PostgreSQL and SQLite.

SQLite allows one writer at a time, so load time is determined by the work done under its write lock.
Each task therefore stages its records in a private temporary table, which needs no lock, and
acquires the lock only to merge them. It checkpoints the write-ahead log (WAL) after releasing the
lock, while the next task writes.
"""

from __future__ import annotations

import importlib
import math
import re
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from itertools import batched, chain, pairwise
from types import ModuleType

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions import clock, stamps
from wattledger.functions.columns import ColumnOrName
from wattledger.functions.money import AMOUNTS
from wattledger.sources.combined_files import data_lines, parse_line_amounts

try:
    import fcntl
except ImportError:
    fcntl = None

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CREATE_TABLE = """CREATE TABLE IF NOT EXISTS {table} (
    meter_id BIGINT NOT NULL,
    ts_utc TIMESTAMP WITH TIME ZONE NOT NULL,
    customer_id BIGINT NOT NULL,
    consumption_kwh DOUBLE PRECISION NOT NULL,
    price_cents_per_kwh DOUBLE PRECISION NOT NULL,
    cost_euros DOUBLE PRECISION NOT NULL,
    modified_at TIMESTAMP WITH TIME ZONE,
    file_id BIGINT,
    PRIMARY KEY (meter_id, ts_utc)
)"""

KEY = ("meter_id", "ts_utc")

# Record fields for stored hourly rows and for file lines, which also identify their source file.
HOUR_FIELDS = (*KEY, "customer_id", *AMOUNTS)
LINE_FIELDS = (*HOUR_FIELDS, "modified_at", "file_id")

INSERT = (
    "INSERT INTO {table} AS stored ({fields}) {rows} ON CONFLICT (meter_id, ts_utc) "
)

# Files commit in any order and failed tasks are retried, so an older file must never overwrite a newer one.
UPDATE_IF_NEWER = """DO UPDATE SET
    (customer_id, consumption_kwh, price_cents_per_kwh, cost_euros, modified_at, file_id) = (
        excluded.customer_id, excluded.consumption_kwh, excluded.price_cents_per_kwh,
        excluded.cost_euros, excluded.modified_at, excluded.file_id)
    WHERE stored.file_id IS NULL
        OR (stored.modified_at, stored.file_id) <= (excluded.modified_at, excluded.file_id)"""

# Rows per INSERT statement; small enough for the client to cache a prepared statement for each batch size.
STATEMENT_ROWS = 100

# Target number of hourly rows or file lines per range partition.
RANGE_ROWS = 250_000

# Staged row count at which a task acquires the write lock; leaves headroom for an oversized range partition.
TURN_ROWS = 2 * RANGE_ROWS

# The WAL resets only if checkpointed with no active writer. At this size, it is checkpointed under the write lock.
LOG_BYTES = 256 << 20

# This name requires quoting, so it can't shadow the target table.
_STAGE = 'temp."staged records"'


@dataclass(frozen=True)
class RelationalTable:
    """A table of priced hourly rows that each executor connects to with ``<module>.connect(dsn, **options)``."""

    module: str
    dsn: str = field(repr=False)
    name: str = "consumption_data"
    options: Mapping[str, object] = field(default_factory=dict, repr=False)
    max_connections: int = 32

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w+(\.\w+)?", self.name):
            raise ValueError(f"{self.name!r} is no plain table name.")

    @property
    def client(self) -> ModuleType:
        return importlib.import_module(self.module)

    @property
    def is_sqlite(self) -> bool:
        return self.module == "sqlite3"

    def connect(self) -> closing:
        return closing(self.client.connect(self.dsn, **self.options))

    def create(self) -> None:
        """Create the table if missing. On SQLite, WITHOUT ROWID avoids writing a second B-tree for the primary key."""
        self._execute(
            CREATE_TABLE.format(table=self.name)
            + (" WITHOUT ROWID" if self.is_sqlite else "")
        )

    def drop(self) -> None:
        self._execute(f"DROP TABLE IF EXISTS {self.name}")

    def commit_each(
        self,
        connection,
        fields: Sequence[str],
        transactions: Iterable[Sequence[tuple]],
        on_conflict: str,
    ) -> Iterator[Exception | None]:
        """Atomically insert each list of records with distinct keys, yielding its error or None."""

        def build_insert(rows: str) -> str:
            return (
                INSERT.format(table=self.name, fields=", ".join(fields), rows=rows)
                + on_conflict
            )

        if self.is_sqlite:
            merge_sql = build_insert(
                f"SELECT * FROM {_STAGE} WHERE rowid > ? AND rowid <= ?"
            )
            for bounds in self._stage(connection, fields, transactions):
                with _deferred_checkpoint(connection), _turn(connection):
                    errors = [
                        self._commit(connection, [(merge_sql, rowid_range)])
                        for rowid_range in pairwise(bounds)
                    ]
                yield from errors
        else:
            for records in transactions:
                yield self._commit(
                    connection,
                    [
                        (build_insert(rows), params)
                        for rows, params in self._value_lists(records)
                    ],
                )

    def _stage(
        self, connection, fields: Sequence[str], transactions: Iterable[Sequence[tuple]]
    ) -> Iterator[list[int]]:
        """Load the staging table in batches, yielding the rowid boundaries of each batch's transactions."""
        connection.execute("PRAGMA temp_store = MEMORY")
        connection.execute(f"DROP TABLE IF EXISTS {_STAGE}")
        connection.execute(f"CREATE TABLE {_STAGE} ({', '.join(fields)})")
        bounds = [0]
        for records in transactions:
            if bounds[-1] >= TURN_ROWS:
                yield bounds
                connection.execute(f"DELETE FROM {_STAGE}")
                bounds = [0]
            for rows, params in self._value_lists(records):
                connection.execute(f"INSERT INTO {_STAGE} {rows}", params)
            connection.commit()
            bounds.append(bounds[-1] + len(records))
        yield bounds

    def _value_lists(self, records: Sequence[tuple]) -> Iterator[tuple[str, list]]:
        placeholder = "?" if self.client.paramstyle == "qmark" else "%s"
        for chunk in batched(records, STATEMENT_ROWS):
            row_template = f"({', '.join([placeholder] * len(chunk[0]))})"
            yield f"VALUES {', '.join([row_template] * len(chunk))}", list(
                chain(*chunk)
            )

    def _commit(
        self, connection, statements: Sequence[tuple[str, Sequence]]
    ) -> Exception | None:
        """Run statements in one transaction and return its error or None. All are built before any lock is taken."""
        try:
            cursor = connection.cursor()
            for statement, params in statements:
                cursor.execute(statement, params)
            connection.commit()
        except self.client.DatabaseError as error:
            connection.rollback()
            return error
        return None

    def _execute(self, statement: str) -> None:
        with self.connect() as connection:
            connection.cursor().execute(statement)
            connection.commit()


def copy_hours(hours: DataFrame, table: RelationalTable) -> int:
    """Insert the hourly rows missing from the table and return the input row count."""

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with table.connect() as connection:
            transactions = (_columns_to_records(batch.columns) for batch in batches)
            for error in table.commit_each(
                connection, HOUR_FIELDS, transactions, "DO NOTHING"
            ):
                if error:
                    raise error
        yield from ()

    n_hours = hours.count()
    partitioned = _repartition_by_range(
        hours.select(*HOUR_FIELDS), n_hours, table, *KEY
    )
    partitioned.withColumn("ts_utc", _format_utc_timestamp(F.col("ts_utc"))).mapInArrow(
        write_partition, "nothing int"
    ).count()
    return n_hours


def upsert_files(files: DataFrame, table: RelationalTable) -> DataFrame:
    """Upsert the data lines of each valid file in one transaction, rolling back files the database rejects.

    Returns each file's ``path`` with the database ``error`` or null. The writes happen when the
    result is evaluated, so the caller should materialize it once. Each meter's latest file is
    written first, so the lines it supersedes don't need to be written.
    """

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with table.connect() as connection:
            for batch in batches:
                transactions = (
                    _deduplicate_and_sort_by_key(
                        _columns_to_records(records.values.flatten())
                    )
                    for records in batch["records"]
                )
                results = table.commit_each(
                    connection, LINE_FIELDS, transactions, UPDATE_IF_NEWER
                )
                errors = [str(error) if error else None for error in results]
                yield pa.record_batch(
                    {"path": batch["path"], "error": pa.array(errors, pa.string())}
                )

    def build_record(line: Column) -> Column:
        ts_utc = _format_utc_timestamp(stamps.parse_offset_timestamp(line))
        return F.struct(
            "meter_id",
            ts_utc,
            "customer_id",
            *parse_line_amounts(line),
            "modified_at",
            "file_id",
        )

    n_lines = files.agg(F.sum(F.array_size("lines"))).first()[0] or 0
    partitioned = _repartition_by_range(
        files, n_lines, table, "meter_id", F.desc("modified_at"), F.desc("file_id")
    )
    records = F.transform(data_lines(), build_record)
    prepared = partitioned.withColumn(
        "modified_at", _format_utc_timestamp(F.col("modified_at"))
    ).select("path", records.alias("records"))
    return prepared.mapInArrow(write_partition, "path string, error string")


def _repartition_by_range(
    rows: DataFrame, n_records: int, table: RelationalTable, *order: ColumnOrName
) -> DataFrame:
    """Range-partition and sort rows in key order, so each task touches few pages regardless of table size.

    Tasks start in range order, so in an initial load most append to the end of the table, which is cheapest.
    """
    partitioned = rows.repartitionByRange(
        n_records // RANGE_ROWS + 1, *order
    ).sortWithinPartitions(*order)
    # SQLite is written from a single machine, whose core count may already limit concurrent connections.
    if (
        table.is_sqlite
        and rows.sparkSession.sparkContext.defaultParallelism <= table.max_connections
    ):
        return partitioned
    return partitioned.coalesce(table.max_connections)


@contextmanager
def _deferred_checkpoint(connection) -> Iterator[None]:
    """Checkpoint SQLite's WAL after the block, instead of every few MB as its commits would by default."""
    (page_bytes,) = connection.execute("PRAGMA page_size").fetchall()[0]
    connection.execute(
        f"PRAGMA wal_autocheckpoint = {LOG_BYTES // page_bytes}"
    ).fetchall()
    yield
    connection.execute("PRAGMA main.wal_checkpoint(PASSIVE)").fetchall()


@contextmanager
def _turn(connection) -> Iterator[None]:
    """Serialize SQLite writers with a lock file next to the database, on platforms that support flock.

    SQLite's busy handler sleeps and retries, which leaves the database idle and lets tasks write
    out of order. SQLite's own lock still protects the data, including from writers that skip the lock file.
    """
    _, _, db_path = connection.execute("PRAGMA database_list").fetchall()[0]
    if not (db_path and fcntl):
        yield
        return
    with open(f"{db_path}-turn", "ab") as lock_file:
        fcntl.flock(lock_file, fcntl.LOCK_EX)
        yield


def _format_utc_timestamp(timestamp: Column) -> Column:
    return F.concat(
        clock.to_local_time(timestamp, clock.UTC).cast("string"), F.lit("+00:00")
    )


def _columns_to_records(columns: Iterable[pa.Array]) -> list[tuple]:
    return list(zip(*map(_to_db_values, columns), strict=True))


def _deduplicate_and_sort_by_key(records: Iterable[tuple]) -> list[tuple]:
    """Keep the last record per key and sort by key, so transactions lock rows in the same order and can't deadlock."""
    return sorted({record[:2]: record for record in records}.values())


def _to_db_values(column: pa.Array) -> list:
    """Convert to Python values, with NaN as text: PostgreSQL parses it, and SQLite stores a float NaN as NULL."""
    values = column.to_numpy(zero_copy_only=False).tolist()
    if pa.types.is_floating(column.type) and pc.any(pc.is_nan(column)).as_py():
        return ["NaN" if math.isnan(value) else value for value in values]
    return values
