"""Partitioned Parquet tables with upserts and crash recovery.

A table has one partition directory per ``period`` of its time column, holding files of bounded size
that are each sorted by key. An upsert writes new keys to new files and rewrites only the files
that contain a changed row.

Spark writes each change once to a staging directory, and the files are then moved into place.
Replaced files are retained in ``_replaced``. A table supports only one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampType

from wattledger.filesystem import NO_CHECKSUM_CONF, HadoopPath, ScratchDirectory
from wattledger.functions.clock import UTC, to_local_date
from wattledger.session import PARQUET_SETTINGS, configured, get_listing_settings
from wattledger.sources.tables import PERIOD
from wattledger.workspace import generate_run_name, staged

LAYOUT_FILE = "_layout.json"

# Maximum number of key ranges an upsert broadcasts. Hash collisions only widen a range, so no match is missed.
MAX_KEY_RANGES = 1_000_000

# A selection of partitions, identified by ``partition_name``; None selects all of them.
Partitions = Collection[str] | None

# Distributes rows, which include the period column, across write tasks.
LayoutTransform = Callable[[DataFrame], DataFrame]


def partition_name() -> Column:
    """Return the partition directory name, such as 'period=2025-06-01'. Unlike the period, it is never null."""
    return F.concat(
        F.lit(f"{PERIOD}="),
        F.coalesce(F.col(PERIOD).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__")),
    )


def balanced(rows: DataFrame) -> DataFrame:
    """Rebalance rows so that small partitions get one file each and large ones are split across tasks."""
    return rows.hint("rebalance", PERIOD)


@dataclass(frozen=True)
class TableSpec:
    """The schema, keys and storage layout of a table.

    Attributes:
        schema: the columns, as DDL.
        keys: the primary key columns; files are sorted by them.
        time_column: a date, local timestamp or timestamp (partitioned in UTC), determined by the key.
        version: the columns that decide which of two rows with the same key is newer.
        grain: the partition granularity: 'day', 'month' or 'year'.
        file_rows: the maximum rows per file, which also bounds the rows rewritten by a single-row update.
    """

    schema: str
    keys: tuple[str, ...]
    time_column: str
    version: tuple[str, ...] = ()
    grain: str = "day"
    file_rows: int = 1_000_000


class PartitionedTable:
    """A table stored in a directory, populated from ``initial`` on first use.

    Opening a table completes any interrupted commit.
    """

    def __init__(
        self, location: HadoopPath, spec: TableSpec, initial: DataFrame | None = None
    ) -> None:
        self.spark = location.spark
        self.location = location
        self.spec = spec
        self.schema = DataType.fromDDL(spec.schema)
        self._pending = location / "_pending"

        layout = json.dumps({"grain": spec.grain})
        saved_layout = (location / LAYOUT_FILE).read_text()
        if saved_layout and saved_layout != layout:
            raise ValueError(
                f"The table in {location} has the layout {saved_layout}; start a new one from it."
            )
        if journal_name := self._pending.read_text():
            self._publish(journal_name)
        if not saved_layout:
            if initial is not None:
                self.overwrite(initial)
            (location / LAYOUT_FILE).write_text(layout)

    def read(self, partitions: Partitions = None) -> DataFrame:
        """Read the whole table or the given partitions."""
        return self.scan(partitions).drop(PERIOD)

    def read_dates(self, start_date: date, end_date: date = date.max) -> DataFrame:
        """Read the rows in an inclusive date range, pruning partitions outside it."""
        partition_filter = F.col(PERIOD).between(
            self._period(F.lit(start_date)), end_date
        )
        return (
            self.scan()
            .filter(partition_filter & self._date().between(start_date, end_date))
            .drop(PERIOD)
        )

    def scan(self, partitions: Partitions = None) -> DataFrame:
        """Read rows with the period column and Spark's file metadata, listing files only in the given partitions."""
        root = self.location.uri
        schema = f"{self.spec.schema}, {PERIOD} date"
        paths = (
            [root]
            if partitions is None
            else [f"{root}/{name}" for name in self.partitions() & set(partitions)]
        )
        with configured(self.spark, get_listing_settings(self.spark)):
            return (
                self.spark.read.schema(schema).option("basePath", root).parquet(*paths)
            )

    def partitions(self) -> set[str]:
        return _list_partitions(self.location)

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Collect the partition names for the rows. The result size depends on the date range, not the row count."""
        periods = self._placed(rows).select(PERIOD).distinct()
        return [name for (name,) in periods.select(partition_name()).collect()]

    def append(self, rows: DataFrame) -> None:
        """Atomically append rows as new files, without checking keys or modifying existing files."""
        self._commit(rows, [])

    def overwrite(
        self,
        rows: DataFrame,
        partitions: Partitions = None,
        distribute: LayoutTransform = balanced,
    ) -> None:
        """Overwrite the whole table or the given partitions. The rows may be derived from the data they replace."""
        self._commit(
            rows,
            sorted(self.partitions() if partitions is None else partitions),
            distribute,
        )

    def upsert(self, rows: DataFrame, is_stored: bool = False) -> Partitions:
        """Upsert rows with distinct keys, unless the stored version is newer, and return the affected partitions.

        The operation is idempotent and independent of the order in which versions arrive. The rows are
        read more than once, so they are staged unless ``is_stored`` indicates they are already backed by files.
        """
        rows = rows.select(*self.schema.names)
        if not self.partitions():
            self.append(rows)
            return None
        with nullcontext(rows) if is_stored else staged(rows) as incoming:
            affected_partitions = self.partitions_of(incoming)
            if self.partitions().isdisjoint(affected_partitions):
                self.append(incoming)
            else:
                with staged(self._changes(incoming, affected_partitions)) as changes:
                    self._apply(changes)
        return affected_partitions

    def merge(
        self, rows: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the affected partitions with ``combine`` applied to their existing rows and the incoming rows."""
        with staged(rows) as incoming:
            if affected_partitions := self.partitions_of(incoming):
                self.overwrite(
                    combine(self.read(affected_partitions), incoming),
                    affected_partitions,
                )

    def _changes(self, incoming: DataFrame, partitions: Partitions) -> DataFrame:
        """Return the incoming inserts and updates. Each update has the ``_file`` of the row it replaces."""
        version = F.struct(*self.spec.version, F.lit(0))
        projection = F.struct(*self.spec.keys), F.struct(*self.schema.names), version
        file_path = F.concat_ws("/", partition_name(), "_metadata.file_name")
        candidates, _ = _split_by_key_ranges(
            self.scan(partitions).withColumn("_file", file_path), incoming, self.spec
        )
        existing = candidates.select(*projection, "_file").toDF(
            "key", "old", "old_version", "_file"
        )
        joined = (
            incoming.select(*projection)
            .toDF("key", "new", "new_version")
            .join(existing, "key", "left")
        )
        is_update = (F.col("new_version") >= F.col("old_version")) & (
            F.col("new") != F.col("old")
        )
        return joined.filter(F.col("_file").isNull() | is_update).select(
            "new.*", "_file"
        )

    def _apply(self, changes: DataFrame) -> None:
        files = [
            name for (name,) in changes.select("_file").dropna().distinct().collect()
        ]
        with configured(self.spark, get_listing_settings(self.spark)):
            affected = self.spark.read.schema(self.schema).parquet(
                *[f"{self.location}/{name}" for name in files]
            )
        updates = changes.filter(F.col("_file").isNotNull())
        candidates, out_of_range = _split_by_key_ranges(affected, updates, self.spec)
        join_condition = [
            candidates[key].eqNullSafe(updates[key]) for key in self.spec.keys
        ]
        self._commit(
            out_of_range.union(
                candidates.join(updates, join_condition, "left_anti")
            ).union(changes.drop("_file")),
            files,
        )

    def _commit(
        self,
        rows: DataFrame,
        replaced_paths: list[str],
        distribute: LayoutTransform = balanced,
    ) -> None:
        """Replace the given files or partitions with rows. The table is unchanged until the journal is recorded."""
        journal = ScratchDirectory(self.location, generate_run_name("_journal"))
        try:
            self._write(rows, journal, distribute)
        except Exception:
            journal.remove()
            raise
        (journal / "_replaces").write_text(json.dumps(replaced_paths))
        self._pending.write_text(journal.name)
        self._publish(journal.name)
        journal.remove()

    def _write(
        self, rows: DataFrame, journal: HadoopPath, distribute: LayoutTransform
    ) -> None:
        partitioned = distribute(self._placed(rows.select(*self.schema.names)))
        writer = partitioned.sortWithinPartitions(
            PERIOD, *self.spec.keys
        ).write.partitionBy(PERIOD)
        writer = writer.options(
            maxRecordsPerFile=self.spec.file_rows, **NO_CHECKSUM_CONF
        )
        with configured(rows.sparkSession, PARQUET_SETTINGS):
            writer.parquet(journal.uri, mode="append", compression="snappy")

    def _publish(self, journal_name: str) -> None:
        """Move a journal's files into the table. Safe to retry after a crash, as completed moves are skipped."""
        journal = self.location / journal_name
        archive_dir = self.location / f"_replaced/{journal_name}"
        if replaced_paths := json.loads((journal / "_replaces").read_text() or "[]"):
            archive_dir.make_folder()
            for entry in replaced_paths:
                self.location.move(entry, archive_dir, entry.replace("/", ","))
            journal.move("_replaces", archive_dir, "_replaces")
        existing_partitions = self.partitions()
        for partition in _list_partitions(journal):
            files = (
                (journal / partition).child_names()
                if partition in existing_partitions
                else None
            )
            for entry in (
                [partition]
                if files is None
                else [f"{partition}/{file}" for file in files]
            ):
                journal.move(entry, self.location, entry)
        self._pending.write_text("")

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(PERIOD, self._period(self._date()))

    def _date(self) -> Column:
        time_column = self.spec.time_column
        is_timestamp_ltz = self.schema[time_column].dataType == TimestampType()
        return (
            to_local_date(time_column, UTC)
            if is_timestamp_ltz
            else F.col(time_column).cast("date")
        )

    def _period(self, day: Column) -> Column:
        return day if self.spec.grain == "day" else F.trunc(day, self.spec.grain)


def build_upserted_rows(
    initial: DataFrame, rows: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the result of upserting ``rows`` into ``initial``, so that the table can be written in one pass.

    As in ``upsert``, null keys match and every duplicate of a key is updated. Both inputs are read twice.
    """
    column_names = DataType.fromDDL(spec.schema).names
    old, new = F.col("old"), F.col("new")

    def get_version(row: Column) -> Column:
        return F.struct(*(row[name].alias(name) for name in spec.version), F.lit(0))

    candidates, out_of_range = _split_by_key_ranges(
        initial.select(*column_names), rows, spec
    )
    existing = candidates.select(F.struct(*column_names).alias("old"))
    incoming = rows.select(F.struct(*column_names).alias("new"))
    joined = existing.join(
        incoming, [old[key].eqNullSafe(new[key]) for key in spec.keys], "full"
    )
    latest_row = F.when(
        new.isNull() | (get_version(new) < get_version(old)), old
    ).otherwise(new)
    return out_of_range.union(joined.select(latest_row.alias("row")).select("row.*"))


def _split_by_key_ranges(
    existing: DataFrame, rows: DataFrame, spec: TableSpec
) -> tuple[DataFrame, DataFrame]:
    """Split ``existing``, without shuffling it, into rows that may share a key with ``rows`` and rows that can't.

    All key columns except the last identify a *series*, such as a meter. An existing row only needs to be
    joined if its last key column is within the min/max range of ``rows`` for the same series.
    """
    *series_keys, range_key = map(F.col, spec.keys)
    bucket = F.pmod(F.xxhash64(*series_keys, F.lit(0)), MAX_KEY_RANGES)
    ranges = F.broadcast(
        rows.groupBy(bucket)
        .agg(F.min(range_key), F.max(range_key))
        .toDF("_range_no", "_from", "_to")
    )
    in_range = (bucket == F.col("_range_no")) & (
        range_key.isNull() | range_key.between(F.col("_from"), F.col("_to"))
    )
    return existing.join(ranges, in_range, "left_semi"), existing.join(
        ranges, in_range, "left_anti"
    )


def _list_partitions(folder: HadoopPath) -> set[str]:
    return {name for name in folder.child_names() if name.startswith(f"{PERIOD}=")}
