"""Register stored tables in a Spark catalog database located in a job's output directory."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Mapping

from pyspark.sql import DataFrame

from wattledger.filesystem import HadoopPath
from wattledger.session import configured, get_listing_settings
from wattledger.sinks.table import LAYOUT_FILE, PartitionedTable, TableSpec
from wattledger.sources.tables import PERIOD
from wattledger.workspace import Output, generate_run_name


class Database:
    """A catalog database located at ``<output>/<prefix>.db``.

    Its name combines the prefix with a hash of the output URI, so two outputs never share a database.
    An existing database with the same name but a different location is rejected. If the catalog does
    not persist across sessions, existing tables are registered again on their next use.

    The catalog deletes files on drop only for managed tables. The directory of any other table is
    moved to ``<output>/dropped``, from where it can be restored.
    """

    def __init__(self, output: Output, prefix: str = "store") -> None:
        self.spark = output.spark
        self._output = output
        self.name = _validate_identifier(
            f"{prefix}_{hashlib.sha256(output.uri.encode()).hexdigest()[:12]}"
        )
        self.location = output / f"{prefix}.db"
        if self.exists():
            existing_location = HadoopPath(
                self.spark, self.spark.catalog.getDatabase(self.name).locationUri
            )
            if existing_location.uri != self.location.uri:
                raise ValueError(
                    f"The database {self.name} lies at {existing_location}, outside this job's output."
                )

    def exists(self) -> bool:
        return self.spark.catalog.databaseExists(self.name)

    def create(self) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION {_quote_literal(self.location)}"
        )

    def drop(self) -> None:
        """Drop the database and all of its tables, if it exists."""
        tables = self.location.child_names()
        self._require_own(*tables)
        for table in tables:
            self.drop_table(table)
        self.spark.sql(f"DROP DATABASE IF EXISTS {self.name} CASCADE")

    def has_table(self, table: str) -> bool:
        """Return whether the table is fully initialized, including its initial rows."""
        return bool((self.location / f"{table}/{LAYOUT_FILE}").read_text())

    def open_table(
        self,
        table: str,
        spec: TableSpec,
        initial: DataFrame | None = None,
        properties: Mapping[str, object] | None = None,
    ) -> PartitionedTable:
        """Open a Snappy-compressed Parquet table, creating the database and table if needed."""
        self._declare(table, spec, properties or {})
        return PartitionedTable(self.location / table, spec, initial)

    def drop_table(self, table: str) -> None:
        """Drop a table and its data if it exists, regardless of which session created it."""
        self._require_own(table)
        if self.exists():
            self.spark.sql(f"DROP TABLE IF EXISTS {self.full_name(table)}")
        if (self.location / table).exists():
            trash_dir = self._output / "dropped"
            trash_dir.make_folder()
            self.location.move(table, trash_dir, generate_run_name(table))

    def refresh(self, table: str) -> None:
        """Register new partitions in the catalog and refresh the table's cached metadata."""
        name = self.full_name(table)
        registered = {
            partition
            for (partition,) in self.spark.sql(f"SHOW PARTITIONS {name}").collect()
        }
        new_dirs = [
            child.partition("=")
            for child in set((self.location / table).child_names()) - registered
        ]
        if clauses := [
            f"PARTITION ({PERIOD} = {_quote_literal(value)})"
            for column, _, value in new_dirs
            if column == PERIOD
        ]:
            with configured(
                self.spark,
                {"spark.sql.legacy.skipTypeValidationOnAlterPartition": "true"},
            ):
                self.spark.sql(
                    f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(clauses)}"
                )
        self.spark.catalog.refreshTable(name)

    def read_table(self, table: str) -> DataFrame:
        """Read the table's current data, refreshing the catalog so that queries by name see the same rows."""
        self.refresh(table)
        schema = self.spark.table(self.full_name(table)).schema
        with configured(self.spark, get_listing_settings(self.spark)):
            return (
                self.spark.read.schema(schema)
                .parquet((self.location / table).uri)
                .drop(PERIOD)
            )

    def table_properties(self, table: str) -> dict[str, str]:
        return dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.full_name(table)}").collect()
        )

    def full_name(self, table: str) -> str:
        return f"{self.name}.{_validate_identifier(table)}"

    def _require_own(self, *tables: str) -> None:
        """Raise ``PermissionError`` if a table's path exists but has neither a catalog entry nor a layout file."""
        for table in tables:
            table_dir = self.location / table
            is_registered = self.exists() and table in [
                entry.name for entry in self.spark.catalog.listTables(self.name)
            ]
            if table_dir.exists() and not (
                is_registered or (table_dir / LAYOUT_FILE).exists()
            ):
                raise PermissionError(
                    f"{table_dir} is no table of this library, so it isn't dropped."
                )

    def _declare(
        self, table: str, spec: TableSpec, properties: Mapping[str, object]
    ) -> None:
        self.create()
        table_dir = self.location / table
        clauses = (
            [f"LOCATION {_quote_literal(table_dir)}"] if table_dir.has_child() else []
        )
        if properties:
            pairs = ", ".join(
                f"{_quote_literal(key)} = {_quote_literal(value)}"
                for key, value in properties.items()
            )
            clauses.append(f"TBLPROPERTIES ({pairs})")
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.full_name(table)} ({spec.schema}, {PERIOD} date)
            USING parquet OPTIONS (compression 'snappy') PARTITIONED BY ({PERIOD}) {" ".join(clauses)}"""
        )


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[a-z_][a-z0-9_]*", name):
        raise ValueError(
            f"{name!r} is no name of lower-case letters, digits and underscores."
        )
    return name


def _quote_literal(value: object) -> str:
    return "'" + re.sub(r"(['\\])", r"\\\1", str(value)) + "'"
