"""Exact top-k search by inner product on a bit-sliced index.

Based on Rinfret, O'Neil and O'Neil, "Bit-Sliced Index Arithmetic" (SIGMOD 2001). A block of rows
is stored as one bitmap per bit of each quantised component. A query's scores are a weighted sum
of these bitmaps, computed with full adders on 64 rows at a time. The top rows are then selected by
scanning from the sum's most significant slice downward, without decoding or sorting scores.

Neither side is broadcast: each pair of index block and query block is searched independently.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.llm.cluster import ship_library
from wattledger.llm.texts import to_contiguous_array

_INDEX_SCHEMA = (
    "row_block bigint, ids binary, minima binary, depths binary, slices binary"
)
_QUERIES_SCHEMA = "query_block bigint, query_ids binary, vectors binary"
_SCORES_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
# Below this squared L2 norm, the inner product of any two vectors fits in 64 bits.
_MAX_SQUARED_LENGTH = 9e18


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    scale: float = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    exclude_own: bool = True,
    block_rows: int = 32_768,
    block_queries: int = 256,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Each component x is quantised to floor(scale * x), and the score is the integer inner product. Ties
    are broken by ascending id. With ``exclude_own``, candidates with the query's id are excluded.

    Rows are dropped if the id or vector is null, if a component is null or non-finite, or if the
    quantised vector's norm exceeds 3e9, where scores could overflow 64 bits. Vectors with fewer
    dimensions are zero-padded. Duplicate candidates are ranked separately; queries are deduplicated
    by id, keeping the lexicographically greatest vector. Other columns are ignored, and the result
    is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k is at least 1.")
    ship_library(candidates.sparkSession)
    candidate_vectors = _quantise_vectors(candidates, id_column, vector_column, scale)
    query_vectors = (
        _quantise_vectors(queries, id_column, vector_column, scale)
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )
    n_row_blocks = math.ceil(max(candidates.count(), 1) / block_rows)
    n_query_blocks = math.ceil(max(queries.count(), 1) / block_queries)
    index = (
        _assign_blocks(candidate_vectors, n_row_blocks)
        .groupBy("block")
        .applyInArrow(_build_index_block, _INDEX_SCHEMA)
    )
    query_blocks = (
        _assign_blocks(query_vectors, n_query_blocks)
        .groupBy("block")
        .applyInArrow(_build_query_block, _QUERIES_SCHEMA)
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield _search_block(batch.slice(row, 1).to_pylist()[0], k, exclude_own)

    join_keys = ("row_block", "query_block")
    n_block_pairs = n_row_blocks * n_query_blocks
    n_partitions = min(
        n_block_pairs,
        int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    index = index.withColumn("query_block", _explode_range(n_query_blocks)).repartition(
        n_partitions, *join_keys
    )
    query_blocks = query_blocks.withColumn(
        "row_block", _explode_range(n_row_blocks)
    ).repartition(n_partitions, *join_keys)
    scores = index.join(query_blocks.hint("merge"), list(join_keys)).mapInArrow(
        search, _SCORES_SCHEMA
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class BitSlicedBlock:
    """An index block with rows sorted by id. Component ``j``, minus its minimum, uses ``depths[j]`` bit slices."""

    def __init__(
        self,
        ids: np.ndarray,
        minima: np.ndarray,
        depths: np.ndarray,
        slices: np.ndarray,
    ) -> None:
        self.ids = ids
        self.minima = minima
        self.depths = depths
        self.slices = slices
        self._with_complements = np.concatenate((slices, ~slices))
        self._first_slices = (np.cumsum(depths) - depths).tolist()

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> BitSlicedBlock:
        order = np.argsort(ids)
        minima = vectors.min(axis=0)
        columns = np.zeros((vectors.shape[1], -(-len(ids) // 64) * 64), np.int64)
        columns[:, : len(ids)] = (vectors[order] - minima).T
        depths = np.array(
            [int(maximum).bit_length() for maximum in columns.max(axis=1)], np.int64
        )
        bits = [
            column >> bit & 1 == 1
            for column, depth in zip(columns, depths, strict=True)
            for bit in range(depth)
        ]
        slices = np.packbits(
            np.array(bits, bool).reshape(-1, columns.shape[1]),
            axis=1,
            bitorder="little",
        )
        return cls(ids[order], minima, depths, slices.view(np.uint64))

    def best(
        self, query: np.ndarray, k: int, excluded_id: int | None = None
    ) -> list[tuple[int, int]]:
        """Return the ids and scores of the top ``k`` rows."""
        slices, score_offset = self._weighted_sum(query.tolist())
        selected, tied = 0, (1 << len(self.ids)) - 1
        if excluded_id is not None:
            start, end = (
                int(np.searchsorted(self.ids, excluded_id, side))
                for side in ("left", "right")
            )
            tied ^= (1 << end) - (1 << start)
        for bitmap in reversed(slices):
            candidates = selected | tied & bitmap
            if candidates.bit_count() > k:
                tied &= bitmap
            else:
                selected, tied = candidates, tied & ~bitmap
        # Rows still tied have identical scores, so fill the remaining slots by ascending id.
        rows = [
            *_iter_lowest_set_bits(selected, k),
            *_iter_lowest_set_bits(tied, k - selected.bit_count()),
        ]
        return [
            (
                int(self.ids[row]),
                score_offset
                + sum((bitmap >> row & 1) << bit for bit, bitmap in enumerate(slices)),
            )
            for row in rows
        ]

    def _weighted_sum(self, query: list[int]) -> tuple[list[int], int]:
        """Return all rows' scores as bit slices, least significant first, and a constant offset to add to them.

        Each weight is decomposed into signed powers of two. Each power shifts the component's slices,
        and negative terms use the slices' complements.
        """
        addends: dict[int, list[int]] = defaultdict(list)
        score_offset = 0
        for weight, minimum, depth, start in zip(
            query, self.minima.tolist(), self.depths.tolist(), self._first_slices
        ):
            score_offset += weight * minimum
            for shift, is_negative in _to_signed_powers(weight):
                score_offset -= is_negative * ((1 << depth) - 1 << shift)
                base = start + is_negative * len(self.slices)
                for bit in range(depth):
                    addends[shift + bit].append(base + bit)
        slices, carries = [], []
        while addends or carries:
            bitmaps = np.concatenate(
                [self._with_complements[addends.pop(len(slices), [])], *carries]
            )
            total, carries = _add_bitmaps(bitmaps)
            slices.append(int.from_bytes(total.tobytes(), "little"))
        return slices, score_offset


def _add_bitmaps(bitmaps: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add the bitmaps at one bit position, returning the sum bitmap and the carries into the next position."""
    carries = []
    while n_triples := len(bitmaps) // 3:
        a, b, c = (
            bitmaps[part * n_triples : (part + 1) * n_triples] for part in range(3)
        )
        partial_sum = a ^ b
        carries.append(a & b | partial_sum & c)
        c ^= partial_sum
        bitmaps = bitmaps[2 * n_triples :]
    if len(bitmaps) == 2:
        carries.append(bitmaps[:1] & bitmaps[1:])
        bitmaps = bitmaps[:1] ^ bitmaps[1:]
    return bitmaps, carries


def _to_signed_powers(number: int) -> Iterator[tuple[int, bool]]:
    """Yield ``(exponent, is_negative)`` for the fewest signed powers of two summing to a number (non-adjacent form)."""
    shift = 0
    while number:
        if number & 1:
            is_negative = number & 3 == 3
            yield shift, is_negative
            number += 1 if is_negative else -1
        number >>= 1
        shift += 1


def _iter_lowest_set_bits(bitmap: int, count: int) -> Iterator[int]:
    for _ in range(min(count, bitmap.bit_count())):
        yield (bitmap & -bitmap).bit_length() - 1
        bitmap &= bitmap - 1


def _quantise_vectors(
    rows: DataFrame, id_column: str, vector_column: str, scale: float
) -> DataFrame:
    scaled = F.transform(rows[vector_column], lambda x: x.cast("double") * scale)
    rows = rows.select(
        rows[id_column].cast("bigint").alias("id"), scaled.alias("scaled")
    )
    # This check also rejects vectors with a null, NaN or infinite component.
    has_valid_norm = (
        F.aggregate("scaled", F.lit(0.0), lambda acc, x: acc + x * x)
        <= _MAX_SQUARED_LENGTH
    )
    vector = F.transform("scaled", lambda x: F.floor(x))
    return rows.filter(F.col("id").isNotNull() & has_valid_norm).select(
        "id", vector.alias("vector")
    )


def _assign_blocks(rows: DataFrame, n_blocks: int) -> DataFrame:
    return rows.withColumn("block", F.pmod(F.xxhash64("id", "vector"), F.lit(n_blocks)))


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1)))


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        to_contiguous_array(vectors).flatten().to_numpy()
    )
    return matrix


def _build_index_block(rows: pa.Table) -> pa.Table:
    block = BitSlicedBlock.of(rows["id"].to_numpy(), _to_matrix(rows["vector"]))
    arrays = {
        "ids": block.ids,
        "minima": block.minima,
        "depths": block.depths,
        "slices": block.slices,
    }
    return pa.table(
        {
            "row_block": rows["block"][:1],
            **{name: [array.tobytes()] for name, array in arrays.items()},
        }
    )


def _build_query_block(rows: pa.Table) -> pa.Table:
    ids = rows["id"].to_numpy().tobytes()
    vectors = _to_matrix(rows["vector"]).tobytes()
    return pa.table(
        {"query_block": rows["block"][:1], "query_ids": [ids], "vectors": [vectors]}
    )


def _search_block(
    block_pair: dict[str, bytes], k: int, exclude_own: bool
) -> pa.RecordBatch:
    ids, minima, depths, query_ids, vectors = (
        np.frombuffer(block_pair[name], np.int64)
        for name in ("ids", "minima", "depths", "query_ids", "vectors")
    )
    slices = np.frombuffer(block_pair["slices"], np.uint64).reshape(
        -1, -(-len(ids) // 64)
    )
    block = BitSlicedBlock(ids, minima, depths, slices)
    results = [
        (query_id, *hit)
        for query_id, query in zip(
            query_ids.tolist(), vectors.reshape(len(query_ids), -1), strict=True
        )
        for hit in block.best(query, k, query_id if exclude_own else None)
    ]
    return pa.record_batch(
        list(np.array(results, np.int64).reshape(-1, 3).T),
        ["query_id", "vec_id", "score"],
    )
