"""Detect benchmark passages in training data using spaced seeds, tolerating word substitutions.

A mask specifies which words of a short span are hashed and which are ignored (Ma, Tromp and Li,
"PatternHunter", Bioinformatics 2002). The masks form a lossless family: wherever the substitutions
fall in a window, at least one mask avoids them all. Training and benchmark seeds are joined on their
hash, and each hit is verified by comparing the surrounding words.

The benchmark is never assumed to be small. Only a fixed-size Bloom filter is broadcast, to drop most
training seeds before the shuffle; a larger benchmark just raises its false positive rate.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.columns import evaluate_once, with_column_no_pushdown
from wattledger.llm.arrays import find_sequence_indices, split_by_size, concat_ranges
from wattledger.llm.cluster import checkpoint_to_storage, ship_library
from wattledger.llm.texts import TextBatch, byte_lengths, hash_windows

_SEEDS_SCHEMA = "id bigint, seed bigint, position bigint, context array<bigint>"
_FILTER_WORDS = 1 << 20
_BATCH_BYTES = 1 << 19
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


@dataclass(frozen=True)
class SpacedSeeds:
    """Seed configuration. An overlap is ``window`` consecutive words with at most ``substitutions`` mismatches.

    In a mask, 1 marks a hashed word and 0 an ignored one. Mask sets that could miss an overlap are rejected.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11101111", "1100110111", "11101001011")

    def __post_init__(self) -> None:
        if not 0 <= self.substitutions < self.window <= 30:
            raise ValueError(
                "A window has at most 30 words, and more words than substitutions."
            )
        if not all(
            mask.strip("0") == mask and set(mask) <= {"0", "1"} and mask
            for mask in self.masks
        ):
            raise ValueError("A mask consists of 0 and 1, with 1 at both ends.")
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(
                self._fits_around(mask, set(substituted)) for mask in self.masks
            ):
                raise ValueError(
                    f"These masks miss a window whose words {substituted} are replaced."
                )

    @property
    def lead(self) -> int:
        """The maximum number of words by which a window can start before its seed."""
        return self.window - min(map(len, self.masks))

    def _fits_around(self, mask: str, substituted: set[int]) -> bool:
        starts = range(self.window - len(mask) + 1)
        return any(
            substituted.isdisjoint(
                start + offset for offset in _get_hashed_positions(mask)
            )
            for start in starts
        )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find every passage that a document shares with an item of ``benchmark`` (``item_id``, ``text``).

    Returns one row per document, item and alignment: ``doc_id``, ``item_id``, the half-open word span
    ``doc_start`` to ``doc_end``, ``item_start``, and the matching word count ``n_matching``. A passage
    found in many items is listed once per item; ``find_contaminated_documents`` avoids this fan-out.

    Words are lowercased and split on whitespace and ASCII punctuation. Positions beyond the bounds of
    either text count as substitutions, so texts with fewer than ``window - substitutions`` words never
    match; nor do null texts. Rows that share an id, including null, are treated as one document or
    item, so duplicate rows don't affect the result. Other columns are ignored, the result is empty if
    either input is empty, and long texts are never truncated.
    """
    seeds = seeds or SpacedSeeds()
    doc_seeds, benchmark_seeds = _build_seed_join_inputs(
        docs.select(docs[id_column], docs[text_column]), benchmark, seeds
    )
    hits = with_column_no_pushdown(
        doc_seeds.join(benchmark_seeds, "seed"), "agreeing", _context_match_mask(seeds)
    )
    hits = with_column_no_pushdown(
        hits, "matching", _overlap_mask(F.col("agreeing"), seeds)
    ).filter(F.col("matching") != 0)
    exploded_hits = hits.withColumn(
        "place", F.explode(F.lit(list(range(seeds.lead + seeds.window))))
    )
    word_position = F.col("position") + F.col("place") - seeds.lead
    span_aggs = F.min(word_position).alias("doc_start"), F.max(word_position + 1).alias(
        "doc_end"
    )
    return (
        exploded_hits.filter(F.getbit("matching", "place") == 1)
        .groupBy(
            "doc_id",
            "item_id",
            (F.col("position") - F.col("item_position")).alias("shift"),
        )
        .agg(*span_aggs, F.count_distinct(word_position).alias("n_matching"))
        .withColumn("item_start", F.col("doc_start") - F.col("shift"))
        .select("doc_id", "item_id", "doc_start", "doc_end", "item_start", "n_matching")
    )


def find_contaminated_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_hits``, ``first_hit`` and ``last_hit`` for each document ``find_overlaps`` would report.

    A hit is the word position of a document seed within an overlap. The semi join stops at the first
    item that confirms a hit, so a passage shared by many items and documents causes no join fan-out.
    """
    seeds = seeds or SpacedSeeds()
    doc_seeds, benchmark_seeds = _build_seed_join_inputs(
        docs.select(docs[id_column], docs[text_column]), benchmark, seeds
    )
    item_contexts = checkpoint_to_storage(
        benchmark_seeds.select(
            F.col("seed").alias("item_seed"), "item_context"
        ).distinct()
    )
    is_confirmed = evaluate_once(
        _context_match_mask(seeds),
        lambda match_mask: _overlap_mask(match_mask, seeds) != 0,
    )
    hits = doc_seeds.join(
        item_contexts, (F.col("seed") == F.col("item_seed")) & is_confirmed, "left_semi"
    )
    span_aggs = F.min("position").alias("first_hit"), F.max("position").alias(
        "last_hit"
    )
    return hits.groupBy("doc_id").agg(
        F.count_distinct("position").alias("n_hits"), *span_aggs
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the documents that ``find_overlaps`` would report and return the remaining rows unchanged."""
    contaminated_ids = checkpoint_to_storage(
        find_contaminated_documents(
            docs, benchmark, seeds, id_column, text_column
        ).select("doc_id")
    )
    return docs.join(
        contaminated_ids,
        docs[id_column].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )


def _build_seed_join_inputs(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> tuple[DataFrame, DataFrame]:
    """Return the document seeds that pass the benchmark's Bloom filter, and all benchmark seeds."""
    ship_library(docs.sparkSession)
    benchmark_seeds = checkpoint_to_storage(
        _build_seed_df(benchmark.select("item_id", "text").distinct(), seeds)
    )
    doc_seeds = _build_seed_df(
        docs, seeds, _broadcast_bloom_filter(benchmark_seeds)
    ).withColumnRenamed("id", "doc_id")
    return doc_seeds, benchmark_seeds.toDF(
        "item_id", "seed", "item_position", "item_context"
    )


def _get_hashed_positions(mask: str) -> list[int]:
    return [position for position, bit in enumerate(mask) if bit == "1"]


def _build_seed_df(
    texts: DataFrame, seeds: SpacedSeeds, bloom_filter: Broadcast | None = None
) -> DataFrame:
    """Extract seeds from (id, text) rows, keeping only those that pass ``bloom_filter`` if one is given."""

    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in split_by_size(byte_lengths(batch["text"]), _BATCH_BYTES):
                yield from _iter_seed_batches(
                    batch[batch_slice],
                    seeds,
                    bloom_filter.value if bloom_filter else None,
                )

    df = texts.toDF("id", "text")
    return df.select(
        F.col("id").cast("bigint"), F.col("text").cast("string")
    ).mapInArrow(extract_seeds, _SEEDS_SCHEMA)


def _iter_seed_batches(
    batch: pa.RecordBatch, seeds: SpacedSeeds, bloom_filter: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    """Yield one batch of seeds per mask, with the hashes of their context words; 0 marks padding."""
    texts = TextBatch(pc.utf8_lower(batch["text"]))
    texts.data = np.frombuffer(
        texts.data.tobytes().translate(_PUNCTUATION_TO_SPACE), np.uint8
    )
    word_counts = np.diff(texts.words.offsets)
    text_starts = texts.words.offsets + seeds.window * np.arange(
        1, len(word_counts) + 2
    )
    word_hashes = np.zeros(text_starts[-1], np.uint64)
    word_hashes[concat_ranges(text_starts[:-1], word_counts)] = texts.word_hashes()
    context_offsets = np.arange(-seeds.lead, seeds.window)
    for mask_index, mask in enumerate(seeds.masks):
        seed_hashes = hash_windows(
            word_hashes, _get_hashed_positions(mask)
        ) + np.uint64(mask_index)
        is_seed = (word_hashes[: len(seed_hashes)] != 0) & (
            word_hashes[len(mask) - 1 :] != 0
        )
        if bloom_filter is not None:
            is_seed &= (
                bloom_filter[(seed_hashes >> 6 & _FILTER_WORDS - 1).view(np.int64)]
                >> (seed_hashes & 63)
                & 1
                == 1
            )
        positions = np.flatnonzero(is_seed)
        row_indices = find_sequence_indices(text_starts, positions)
        contexts = word_hashes[positions[:, None] + context_offsets].view(np.int64)
        yield pa.record_batch(
            {
                "id": batch["id"].take(row_indices),
                "seed": seed_hashes[positions].view(np.int64),
                "position": positions - text_starts[row_indices],
                "context": pa.ListArray.from_arrays(
                    np.arange(len(positions) + 1) * len(context_offsets),
                    contexts.ravel(),
                ),
            }
        )


def _broadcast_bloom_filter(benchmark_seeds: DataFrame) -> Broadcast:
    """Build and broadcast an 8 MiB single-hash Bloom filter, indexed by the low bits of each seed."""
    word_index = (
        F.shiftrightunsigned("seed", 6).bitwiseAND(_FILTER_WORDS - 1).alias("word")
    )
    nonzero_words = (
        benchmark_seeds.groupBy(word_index)
        .agg(F.expr("bit_or(shiftleft(1L, int(seed & 63)))").alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(_FILTER_WORDS, np.uint64)
    bitset[nonzero_words["word"].to_numpy()] = (
        nonzero_words["bits"].to_numpy().view(np.uint64)
    )
    return benchmark_seeds.sparkSession.sparkContext.broadcast(bitset)


def _context_match_mask(seeds: SpacedSeeds) -> Column:
    """Return a bitmask of the positions where the document and item contexts have the same word."""
    doc_context = F.col("context")
    item_context = F.col("item_context")
    bits = [
        ((doc_context[i] == item_context[i]) & (doc_context[i] != 0)).cast("bigint")
        * (1 << i)
        for i in range(seeds.lead + seeds.window)
    ]
    return reduce(lambda acc, bit: acc + bit, bits)


def _overlap_mask(match_mask: Column, seeds: SpacedSeeds) -> Column:
    """Keep the bits of ``match_mask`` that fall in a window with at most ``seeds.substitutions`` mismatches."""
    windows = [
        match_mask.bitwiseAND((1 << seeds.window) - 1 << start)
        for start in range(seeds.lead + 1)
    ]
    matching_windows = [
        F.when(F.bit_count(bits) >= seeds.window - seeds.substitutions, bits).otherwise(
            0
        )
        for bits in windows
    ]
    return reduce(lambda acc, bits: acc.bitwiseOR(bits), matching_windows)
