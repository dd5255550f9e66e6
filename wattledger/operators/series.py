"""Skew-resistant lead, rank and top-N operators that avoid processing a whole series in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.clock import DAY_SECONDS
from wattledger.functions.columns import ColumnOrName
from wattledger.workspace import checkpoint_rows


def with_next_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_cols: Sequence[str] = (),
    keep: Column | None = None,
    block_days: int | None = None,
) -> DataFrame:
    """Add the struct ``following`` with the ``order`` and ``value_cols`` of the key's next row, or null.

    ``order`` must be unique within a key. The result is filtered by ``keep``, a predicate that may
    reference ``following``.

    A plain ``lead`` would sort a key's whole history in one task. Instead, the history is split into
    independently sorted blocks, and only each block's first and last rows enter the cross-block window.
    By default, range partitioning gives evenly sized blocks regardless of skew. If rows are spread over
    time and ``order`` starts with a timestamp, set ``block_days`` to split by time and save a shuffle.
    """
    if block_days:
        blocks = df.withColumn(
            "_block", F.floor(F.unix_seconds(order[0]) / (block_days * DAY_SECONDS))
        )
    else:
        blocks = _with_range_blocks(df, [*keys, *order])
    keep = F.lit(True) if keep is None else keep
    next_row = F.lead(F.struct(*order, *value_cols))

    window = Window.partitionBy(*keys, "_block").orderBy(*order)
    with_next = blocks.withColumns(
        {"following": next_row.over(window), "_first": F.row_number().over(window) == 1}
    )
    is_boundary = F.col("_first") | F.col("following").isNull()
    candidates = with_next.filter(is_boundary | keep).withColumn(
        "_block", F.when(~is_boundary, F.col("_block"))
    )
    resolved = candidates.withColumn(
        "following", F.coalesce("following", next_row.over(window))
    )
    return resolved.filter(keep).drop("_block", "_first")


def with_rank(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], rank: str
) -> DataFrame:
    """Add a 1-based row number per key. Intended for a few keys with very many rows.

    Each range partition is numbered independently, then offset by the key's row count in earlier ones.
    The partitions are checkpointed so that both steps see the same boundaries.
    """
    block_keys = [*keys, "_block"]
    blocks = checkpoint_rows(_with_range_blocks(df, [*keys, *order]))
    n_preceding = F.sum("count").over(
        Window.partitionBy(*keys).orderBy("_block")
    ) - F.col("count")
    offsets = (
        blocks.groupBy(*block_keys)
        .count()
        .select(*block_keys, n_preceding.alias("_before"))
    )
    row_number = F.col("_before") + F.row_number().over(
        Window.partitionBy(*block_keys).orderBy(*order)
    )
    return blocks.join(offsets, block_keys).select(*df.columns, row_number.alias(rank))


def top_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int,
    rank: str = "rank_no",
    salt: Column | None = None,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in the column named by ``rank``.

    Spark applies the limit in each map task before the shuffle. If even ``limit`` rows per task
    would be too many for a hot key, pass ``salt`` to split the key for a preliminary top-N pass.
    """

    def take_top_n(candidates: DataFrame, *partition_cols: ColumnOrName) -> DataFrame:
        ranked = candidates.withColumn(
            rank,
            F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order)),
        )
        return ranked.filter(F.col(rank) <= limit)

    return take_top_n(df if salt is None else take_top_n(df, *keys, salt), *keys)


def _with_range_blocks(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition by ``order`` into roughly equal blocks and add the partition ID as ``_block``."""
    return df.repartitionByRange(*order).withColumn("_block", F.spark_partition_id())
