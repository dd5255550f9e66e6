"""File exports for consumers outside Spark: landed documents, price files and combined files."""

from __future__ import annotations

import posixpath
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.filesystem import HadoopPath, ScratchDirectory
from wattledger.functions.money import AMOUNTS
from wattledger.functions.stamps import format_local_timestamp
from wattledger.sources.combined_files import HEADER
from wattledger.sources.file_contents import open_folder
from wattledger.sources.price_files import PRICE_COLUMNS, PRICE_SEPARATOR
from wattledger.workspace import REPLACED_FOLDER, Output, generate_run_name

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LANDED_FOLDER = "landed"
PRICES_FOLDER = "prices"
COMBINED_FOLDER = "combined"

# Each year's combined files are hashed into this many directories, regardless of the number of meters.
_NUM_BUCKETS = 64
_FILE_LABELS = ("data_year", "meter_id", "customer_id")
_FILE_NAME_TEMPLATE = "data_year={data_year}/{shelf:02d}/customer_id={customer_id},meter_id={meter_id},combined.csv"


def write_landed_documents(
    documents_df: DataFrame, output: Output, years: Sequence[int]
) -> DataFrame:
    """Write documents to ``landed`` as JSON Lines and read them back.

    Output is partitioned by ``data_type`` and ``data_year``. Overwrites ``years``, or all years if empty.
    """
    writer = documents_df.write.partitionBy("data_type", "data_year")
    write = partial(writer.json, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    _replace_years(output, LANDED_FOLDER, years, lambda aside: write(f"{aside}/files"))
    landed_df = output.spark.read.schema(documents_df.schema).json(
        (output / LANDED_FOLDER).uri
    )
    return landed_df.filter(F.col("data_year").isin(*years)) if years else landed_df


def write_price_files(prices_df: DataFrame, output: Output) -> None:
    """Write one CSV file per ``data_year`` partition of ``prices``, in source order; other years are untouched.

    Each year's prices come from a single document, so they fit in one task.
    """
    time_col, price_col = PRICE_COLUMNS
    sorted_df = prices_df.repartition("data_year").sortWithinPartitions(
        "data_year", "entry_pos"
    )
    csv_df = sorted_df.select(
        "data_year",
        format_local_timestamp("ts_local").alias(time_col),
        F.col("price_cents_per_kwh").alias(price_col),
    )
    write = partial(
        csv_df.write.partitionBy("data_year").csv, sep=PRICE_SEPARATOR, header=True
    )
    (output / PRICES_FOLDER).make_folder()
    if years := prices_df.agg(F.collect_set("data_year")).first()[0]:
        _replace_years(
            output, PRICES_FOLDER, years, lambda aside: write(f"{aside}/files")
        )


def write_combined_files(
    hourly_df: DataFrame,
    output: Output,
    order_by: Sequence[str],
    years: Sequence[int],
    folder: str = COMBINED_FOLDER,
) -> None:
    """Overwrite ``years`` (all if empty) with one combined file per meter and year, sorted by ``order_by``.

    File names include the labels the loaders expect, so the output is a valid drop folder. Each file
    comes from one document, which bounds its size. Tasks write the files directly, so no single step
    has to iterate over all of them.

    ``n_rows`` holds the expected input row count for each file, including rows that produce no line
    because ``ts_text`` is null. A task that has all of a file's rows writes it immediately, so only
    files that span multiple partitions are shuffled.
    """
    rows = hourly_df.select(
        *_FILE_LABELS,
        F.xxhash64(*_FILE_LABELS).alias("file"),
        F.pmod(F.xxhash64("meter_id"), F.lit(_NUM_BUCKETS)).alias("shelf"),
        "n_rows",
        *order_by,
        F.when(
            F.col("ts_text").isNotNull(), F.concat_ws(",", "ts_text", *AMOUNTS)
        ).alias("line"),
    )

    def write(aside: str) -> None:
        def write_and_get_remaining(df: DataFrame) -> DataFrame:
            sorted_df = df.sortWithinPartitions("file", *_FILE_LABELS, *order_by)
            return sorted_df.mapInArrow(
                partial(_write_complete_files, aside), rows.schema
            )

        remaining_df = write_and_get_remaining(rows).repartition(*_FILE_LABELS)
        if n_unwritten := write_and_get_remaining(remaining_df).count():
            raise ValueError(
                f"{n_unwritten} rows belong to files that have fewer rows than their n_rows."
            )

    _replace_years(output, folder, years, write)


def _write_complete_files(
    aside: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each file whose rows are all in ``batches``, and yield the remaining rows.

    Files are written to a temporary path and then renamed, so task retries leave no partial or duplicate output.
    """
    filesystem, root = open_folder(aside)
    temp_path = f"{root}/{uuid.uuid4()}"
    for name, file_batches in groupby(
        _split_batches_by_file(batches), _build_file_name
    ):
        rows = pa.Table.from_batches(file_batches)
        if len(rows) < rows["n_rows"][0].as_py():
            yield from rows.to_batches()
        elif len(lines := rows["line"].combine_chunks().drop_null().cast(pa.binary())):
            body = pc.binary_join(
                pa.ListArray.from_arrays([0, len(lines)], lines), b"\n"
            )[0].as_py()
            with filesystem.open_output_stream(temp_path, compression=None) as stream:
                stream.write(b"%b\n%b\n" % (HEADER.encode(), body))
            filesystem.create_dir(posixpath.dirname(f"{root}/files/{name}"))
            filesystem.move(temp_path, f"{root}/files/{name}")


def _split_batches_by_file(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in pairwise(
            [0, *pc.run_end_encode(batch["file"]).run_ends.to_pylist()]
        ):
            yield batch[start:end]


def _build_file_name(rows: pa.RecordBatch) -> str:
    return _FILE_NAME_TEMPLATE.format_map(
        {label: rows[label][0].as_py() for label in (*_FILE_LABELS, "shelf")}
    )


def _replace_years(
    output: Output, folder: str, years: Sequence[int], write: Callable[[str], None]
) -> None:
    """Call ``write`` to populate ``files`` in a staging directory, then swap in its year partitions.

    The previous files are moved to ``replaced``.
    """
    staging_dir = ScratchDirectory(output, generate_run_name("_writing"))
    try:
        write(staging_dir.uri)
        _move_years(
            output / folder,
            output / f"{REPLACED_FOLDER}/{generate_run_name(folder)}",
            years,
        )
        (output / folder).make_folder()
        _move_years(staging_dir / "files", output / folder, ())
    finally:
        staging_dir.remove()


def _move_years(source: HadoopPath, target: HadoopPath, years: Sequence[int]) -> None:
    for name in source.child_names():
        partition_col, _, value = name.partition("=")
        if partition_col == "data_type":
            _move_years(source / name, target / name, years)
        elif partition_col == "data_year" and (not years or int(value) in years):
            target.make_folder()
            source.move(name, target, name)
