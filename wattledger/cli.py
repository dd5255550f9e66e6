"""Command-line interface. See ``python -m wattledger --help``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from wattledger import jobs
from wattledger.plans import charts, drop_folder, importing, lake
from wattledger.plans.store import STORE_NAME, read_cumulative_year
from wattledger.session import build_session
from wattledger.settings import Settings
from wattledger.sinks.catalog import Database
from wattledger.sinks.relational import RelationalTable
from wattledger.streaming.priced_hours import watch_drop_folder
from wattledger.workspace import Output

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

# The connection string may contain a password, so it isn't accepted as a command-line argument.
DSN_ENV_VAR = "DATABASE_DSN"


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, show the first rows of its result and return the exit code."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in jobs.all_jobs().items():
            print(f"{name:<30}{jobs.summary(job)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wattledger").setLevel(logging.INFO)
    try:
        result = options.run(build_session(options.master, dict(options.conf)), options)
        if result is not None:
            result.show(options.rows, truncate=False)
    except (PySparkException, OSError, ValueError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a job by name."""
    job = jobs.all_jobs()[options.job]
    parameters = inspect.signature(job).parameters
    allowed_params = set(parameters) - {
        "spark",
        "data_dir",
        "output_dir",
        "settings",
        "summary",
    }
    job_kwargs = {name: _parse_job_param(text) for name, text in options.set}
    if unknown_params := set(job_kwargs) - allowed_params:
        raise ValueError(
            f"{options.job} has no parameter {sorted(unknown_params)}; it takes {sorted(allowed_params)}."
        )

    output = Output(spark, options.output) if options.output else None
    common_kwargs = {
        "settings": _resolve_settings(options),
        "output_dir": options.output,
    }
    result = job(
        spark,
        options.data,
        **job_kwargs,
        **{name: common_kwargs[name] for name in common_kwargs if name in parameters},
    )
    if options.where:
        result = result.filter(options.where)
    return output.save(f"results/{options.job}", result) if output else result


def _import(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add a folder of downloaded files to an input table."""
    n_rows = importing.import_folder(
        spark, options.folder, options.table, options.data, dict(options.label)
    )
    log.info("Added %d rows to %s.", n_rows, options.table)


def _load(spark: SparkSession, options: argparse.Namespace) -> DataFrame | None:
    """Upsert a drop folder of combined files into the keyed table, and archive them."""
    if options.drop_table:
        Database(Output(spark, options.output)).drop_table(STORE_NAME)
        return None
    labels = dict(options.label)
    if options.watch:
        return watch_drop_folder(spark, options.folder, options.output, labels)
    return drop_folder.load_drop_folder(
        spark, options.folder, options.output, options.start_from, labels
    )


def _sync(spark: SparkSession, options: argparse.Namespace) -> DataFrame | None:
    """Upsert a drop folder of combined files into the external database specified by DATABASE_DSN."""
    if not os.environ.get(DSN_ENV_VAR):
        raise ValueError(f"Set {DSN_ENV_VAR} to the database's connection string.")
    table = RelationalTable(options.module, os.environ[DSN_ENV_VAR], options.table)
    if options.drop_table:
        table.drop()
        return None
    labels = dict(options.label)
    return drop_folder.sync_drop_folder(
        spark, options.folder, options.output, table, options.start_from, labels
    )


def _lake(spark: SparkSession, options: argparse.Namespace) -> DataFrame | None:
    """Drop the lakehouse table or its database, and upload the combined files."""
    steps = {
        step: getattr(options, step)
        for step in ("drop_table", "drop_database", "upload")
    }
    if not any(steps.values()):
        raise ValueError(
            "Choose at least one of --drop-table, --drop-database and --upload."
        )
    return lake.manage_lake(spark, options.data, options.output, **steps)


def _charts(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write data for the selected charts (all by default) over the lookback window."""
    selected = [name for name in charts.CHARTS if getattr(options, name)]
    chart_names = selected if selected and not options.all else list(charts.CHARTS)
    charts.write_charts(
        spark, options.data, options.output, chart_names, options.run_time, options.days
    )
    log.info(
        "Wrote the charts %s to %s/charts.", ", ".join(chart_names), options.output
    )


def _cumulative(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Read one year of chart data from the materialised cumulative table."""
    years = _resolve_settings(options).years
    if len(years) != 1:
        raise ValueError("Name one year, with --year or YEAR.")
    return read_cumulative_year(spark, options.output, years[0]).orderBy(
        "meter_id", "cal_date"
    )


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a SQL statement on the input tables."""
    return lake.adhoc_sql(spark, options.data, options.statement)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wattledger", description="Hourly electricity use and prices on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the jobs.")

    def add_command(
        name: str, handler: Command, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            parents=[_build_common_parser()],
        )
        subparser.set_defaults(run=handler)
        if "data" in path_args:
            subparser.add_argument(
                "--data", required=True, help="folder of the input tables"
            )
        if "output" in path_args:
            subparser.add_argument(
                "--output",
                required=True,
                help="folder for stored tables, exports and reports",
            )
        if "files" in path_args:
            subparser.add_argument("folder", help="folder of the files")
            _add_key_value_option(
                subparser,
                "--label",
                "value for files whose path has none, like meter_id=7",
            )
        return subparser

    run_parser = add_command("run", _run, "data")
    run_parser.add_argument(
        "job",
        choices=jobs.all_jobs(),
        metavar="job",
        help="one of the names that 'list' shows",
    )
    run_parser.add_argument(
        "--output",
        help="folder for what the job writes, and for its result as results/<job>",
    )
    run_parser.add_argument(
        "--where", help="SQL condition on the result, like 'meter_id = 7'"
    )
    _add_key_value_option(run_parser, "--set", "a parameter of the job, like count=3")

    add_command("import", _import, "data", "files").add_argument(
        "--table", required=True, choices=importing.IMPORTABLE_TABLES
    )

    start_from_help = (
        "folder of input tables whose consumption_data a new table starts from"
    )
    load_group = add_command(
        "load", _load, "output", "files"
    ).add_mutually_exclusive_group()
    load_group.add_argument("--start-from", help=start_from_help)
    load_group.add_argument(
        "--drop-table",
        action="store_true",
        help="drop the keyed table instead of loading",
    )
    load_group.add_argument(
        "--watch",
        action="store_true",
        help="read the folder as a stream, so each file only once",
    )

    sync_parser = add_command("sync", _sync, "output", "files")
    sync_parser.add_argument("--start-from", help=start_from_help)
    sync_parser.add_argument(
        "--module",
        default="psycopg2",
        help="DB-API module, installed on the executors too",
    )
    sync_parser.add_argument("--table", default="consumption_data")
    sync_parser.add_argument(
        "--drop-table", action="store_true", help="drop the table instead of loading"
    )

    lake_parser = add_command("lake", _lake, "data", "output")
    for flag in ("--drop-table", "--drop-database", "--upload"):
        lake_parser.add_argument(flag, action="store_true")

    charts_parser = add_command("charts", _charts, "data", "output")
    charts_parser.add_argument("--days", type=int, default=charts.DAYS)
    charts_parser.add_argument(
        "--run-time",
        type=_parse_timestamp,
        default=datetime.now(UTC),
        help="ISO time; by default now",
    )
    for name in ("all", *charts.CHARTS):
        charts_parser.add_argument(f"--{name}", action="store_true")

    add_command("cumulative", _cumulative, "output")
    add_command("sql", _sql, "data").add_argument("statement")
    return parser


def _build_common_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    settings = parser.add_argument_group("settings")
    settings.add_argument(
        "--spot-margin", type=float, help="c/kWh; by default SPOT_MARGIN or 0.6"
    )
    settings.add_argument(
        "--fixed-price", type=float, help="c/kWh; by default FIXED_PRICE or 8.5"
    )
    settings.add_argument("--vat-rate", type=float, help="by default 0.255")
    settings.add_argument(
        "--zone", help="by default Europe/Helsinki; UTC reports on the UTC calendar"
    )
    settings.add_argument(
        "--year", type=int, action="append", help="repeatable; by default YEAR or all"
    )
    settings.add_argument(
        "--select-by-note",
        action="store_true",
        help="pick consumption points by note, not type",
    )
    session = parser.add_argument_group("session")
    session.add_argument("--master", help="Spark master, unless spark-submit names it")
    _add_key_value_option(session, "--conf", "a Spark setting")
    session.add_argument(
        "--rows", type=int, default=20, help="how many rows of the result to show"
    )
    return parser


def _add_key_value_option(options, flag: str, help_text: str) -> None:
    options.add_argument(
        flag,
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=help_text,
    )


def _resolve_settings(options: argparse.Namespace) -> Settings:
    names = ("spot_margin", "fixed_price", "vat_rate", "zone", "select_by_note")
    overrides = {
        name: getattr(options, name)
        for name in names
        if getattr(options, name) is not None
    }
    if options.year:
        overrides["years"] = tuple(options.year)
    return replace(Settings.from_environment(), **overrides)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} isn't NAME=VALUE")
    return key, value


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_job_param(text: str) -> object:
    """Parse a job parameter as JSON (a number or list of numbers), falling back to an ISO timestamp."""
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return _parse_timestamp(text)
