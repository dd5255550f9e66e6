"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCS_SCHEMA = "doc_id bigint, text string"


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(struct)))


def to_multiset(rows: Iterable) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, rows))


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*table.to_pydict().values(), strict=True))


def generate_text(seed: int, n_words: int) -> str:
    """Generate random text that shares no passage with text from other seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeiouäklmnprstv", k=rng.randint(2, 9)))
        for _ in range(n_words)
    )


def generate_overlapping_docs(
    seed: int, n_docs: int, n_words: int = 60
) -> list[tuple[int | None, str | None]]:
    """Generate duplicate, near-duplicate, spliced and repetitive docs with edge-case whitespace, IDs and texts."""
    rng = random.Random(seed)
    word_lists = [generate_text(seed + i, n_words).split() for i in range(4)]
    boilerplate = generate_text(-seed - 1000, n_words // 4).split()
    while len(word_lists) < n_docs:
        words, other = list(rng.choice(word_lists)), rng.choice(word_lists)
        for _ in range(rng.choice((0, 1, 1, 2, 4))):
            pos = rng.randrange(len(words) + 1)
            insert = rng.choice(
                (
                    [],
                    [f"new{len(word_lists)}"],
                    ["A\0"],
                    boilerplate,
                    other[pos : pos + 9],
                    ["la", "di"] * 9,
                )
            )
            words[pos : pos + rng.choice((0, 1, 12))] = insert
        word_lists.append(words)
    separators = [" "] * 30 + ["\n", "\t ", "\r\n", "\x0b"]
    texts = [
        "".join(word + random.Random(word).choice(separators) for word in words)
        for words in word_lists
    ]
    rows = list(zip(rng.sample(range(-5, 5 * n_docs), n_docs), texts, strict=True))
    edge_cases = [
        None,
        "",
        " \n ",
        "one",
        "ONE",
        "two words",
        "x" * 300,
        "x" * 300,
        "no\xa0break",
    ]
    return rows + [(10**12 + i, text) for i, text in enumerate(edge_cases)]
