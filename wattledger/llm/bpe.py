"""Byte-pair encoding (BPE) with a precompiled lexicon of frequent words.

Words are counted over the whole corpus. The most frequent are encoded once and compiled into a
minimal transducer, which the Python workers on each node share as a memory-mapped file. Other
words are encoded on demand, so the lexicon affects only performance, never the token ids.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.llm.arrays import split_by_size
from wattledger.llm.bpe_vocabulary import Vocabulary, interleave_by_mask
from wattledger.llm.cluster import (
    publish_shared_file,
    ship_library,
    make_batched_text_udf,
)
from wattledger.llm.texts import byte_lengths, to_contiguous_array
from wattledger.llm.transducer import Transducer, compile_lexicon
from wattledger.workspace import generate_run_name

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_BATCH_BYTES = 2 << 20
_MAX_WORD_BYTES = 32


@dataclass(frozen=True)
class BpeCodec:
    """BPE encoder and decoder matching ``tokenizers``, without added special tokens, padding or truncation.

    Null and empty texts encode to an empty list, and null ids decode to an empty string. There is no
    limit on text or word length. Rows are processed independently, so duplicates are preserved and
    empty input gives empty output. Output columns overwrite existing columns with the same name.
    """

    vocabulary_file: str
    lexicon_file: str

    @classmethod
    def for_corpus(
        cls,
        docs: DataFrame,
        tokenizer_path: str | None = None,
        lexicon_words: int = 100_000,
        text_column: str = "text",
    ) -> BpeCodec:
        """Build a codec whose lexicon holds the ``lexicon_words`` most frequent words of up to 32 bytes.

        Ties are broken lexicographically. Only these words are collected to the driver. The tokenizer
        file is read on the driver, by default from the ``TOKENIZER_DIR`` directory.
        """
        spark = docs.sparkSession
        tokenizer_json = Path(
            tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        ).read_bytes()
        vocabulary = Vocabulary(tokenizer_json.decode())
        ship_library(spark)
        vocabulary_file = _distribute_file(spark, "vocabulary", tokenizer_json)

        def count_batch_words(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for batch_slice in split_by_size(
                    byte_lengths(batch[0]), 4 * _BATCH_BYTES
                ):
                    yield _count_words(
                        _load_vocabulary(vocabulary_file), batch[0][batch_slice]
                    )

        counts = docs.select(docs[text_column].cast("string")).mapInArrow(
            count_batch_words, "word binary, n bigint"
        )
        totals = (
            counts.filter(F.length("word") <= _MAX_WORD_BYTES)
            .groupBy("word")
            .agg(F.sum("n").alias("n"))
        )
        top_words = (
            totals.filter(F.col("n") > 1)
            .orderBy(F.desc("n"), "word")
            .limit(lexicon_words)
        )
        words = to_contiguous_array(top_words.select("word").toArrow()["word"])
        entries = dict(
            zip(words.to_pylist(), vocabulary.merge(words).to_pylist(), strict=True)
        )
        return cls(
            vocabulary_file,
            _distribute_file(spark, "lexicon", compile_lexicon(entries).tobytes()),
        )

    def encode(
        self, docs: DataFrame, text_column: str = "text", ids_column: str = "token_ids"
    ) -> DataFrame:
        """Add a column with the token ids of each text."""
        encode_udf = make_batched_text_udf(
            docs.sparkSession, self._encode, "array<int>", _BATCH_BYTES
        )
        return docs.withColumn(ids_column, encode_udf(docs[text_column].cast("string")))

    def decode(
        self, df: DataFrame, ids_column: str = "token_ids", text_column: str = "decoded"
    ) -> DataFrame:
        """Add a column of decoded text: space-separated tokens that keep their end-of-word suffixes."""

        def decode(ids: pa.Array) -> pa.Array:
            return _load_vocabulary(self.vocabulary_file).decode(ids)

        return df.withColumn(text_column, F.arrow_udf(decode, "string")(df[ids_column]))

    def round_trip(
        self,
        docs: DataFrame,
        text_column: str = "text",
        result_column: str = "round_trip",
    ) -> DataFrame:
        """Add a struct column with ``token_ids`` and ``decoded``, computed in a single pass."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self._encode(texts)
            decoded = _load_vocabulary(self.vocabulary_file).decode(ids)
            return pa.StructArray.from_arrays([ids, decoded], ["token_ids", "decoded"])

        result_type = "struct<token_ids: array<int>, decoded: string>"
        round_trip_udf = make_batched_text_udf(
            docs.sparkSession, encode_and_decode, result_type, _BATCH_BYTES
        )
        return docs.withColumn(
            result_column, round_trip_udf(docs[text_column].cast("string"))
        )

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode a batch, deduplicating whitespace-delimited chunks before splitting and words before lookup."""
        vocabulary = _load_vocabulary(self.vocabulary_file)
        chunks = _split_on_whitespace(texts)
        distinct_chunks = chunks.flatten().dictionary_encode()
        words = vocabulary.split(distinct_chunks.dictionary)
        distinct_words = words.flatten().dictionary_encode()
        lexicon_ids = _load_lexicon(self.lexicon_file).look_up(
            distinct_words.dictionary
        )
        fallback_ids = vocabulary.merge(
            distinct_words.dictionary.filter(lexicon_ids.is_null())
        )
        word_ids = interleave_by_mask(
            lexicon_ids.is_valid(), lexicon_ids.drop_null(), fallback_ids
        )
        chunk_ids = _concat_lists(word_ids.take(distinct_words.indices), words.offsets)
        return _concat_lists(chunk_ids.take(distinct_chunks.indices), chunks.offsets)


def _split_on_whitespace(texts: pa.Array) -> pa.ListArray:
    return pc.ascii_split_whitespace(pc.fill_null(texts, ""))


def _concat_lists(lists: pa.ListArray, offsets: pa.Array) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def _count_words(vocabulary: Vocabulary, texts: pa.Array) -> pa.RecordBatch:
    chunks, counts = _split_on_whitespace(texts).flatten().value_counts().flatten()
    words = vocabulary.split(chunks)
    distinct_words = words.flatten().dictionary_encode()
    totals = np.bincount(
        distinct_words.indices.to_numpy(),
        counts.take(words.value_parent_indices()).to_numpy(),
    )
    return pa.record_batch(
        {"word": distinct_words.dictionary, "n": totals.astype(np.int64)}
    )


def _distribute_file(spark: SparkSession, purpose: str, content: bytes) -> str:
    name = generate_run_name(purpose)
    spark.sparkContext.addFile(publish_shared_file(spark, name, content))
    return name


@lru_cache(maxsize=1)
def _load_vocabulary(name: str) -> Vocabulary:
    return Vocabulary(Path(SparkFiles.get(name)).read_text("utf-8"))


@lru_cache(maxsize=1)
def _load_lexicon(name: str) -> Transducer:
    return Transducer(np.memmap(SparkFiles.get(name), np.int64, "r"))
