"""Convert reply trees into formatted conversations using only DataFrame operations.

Paths are computed by pointer doubling: each self-join doubles the distance covered towards the root
and accumulates the scores, so a path of n messages needs about log2(n) joins. The same jump tables
are then used to expand each selected leaf into all of its ancestors. Texts are only joined at the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattledger.llm.chat_template import TURN_END, escape_text, format_turn_header
from wattledger.llm.cluster import checkpoint_to_storage


def format_best_branches(
    messages: DataFrame,
    branches_per_tree: int | None = 1,
    loss_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Format each tree's top ``branches_per_tree`` root-to-leaf paths, or all paths if it is ``None``.

    ``messages`` must have ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``; other
    columns are ignored. Branches are ranked by highest mean message score, then most turns, then
    smallest leaf id. The result has ``tree_id``, ``rank``, ``leaf_id``, ``score``, ``n_turns``,
    ``formatted``, and ``loss_spans``: the half-open UTF-8 byte ranges in ``formatted`` that contain the
    message texts for ``loss_roles``.

    Null roles and texts are treated as empty. Null and NaN scores are ignored, and branches with no scores
    rank last. Rows with a null tree id form one tree. A message with a null or missing parent is a root.
    Messages with a null id, and those in or descended from a cycle, are dropped. Rows with the same tree and
    message ids are deduplicated by keeping the maximum (score, parent, role, text). Empty input produces an
    empty result, and texts and paths are never truncated.
    """
    content = F.struct(
        F.nanvl(F.col("score").cast("double"), F.lit(None)).alias("score"),
        "parent_id",
        "role",
        "text",
    )
    valid_messages = messages.filter(F.col("message_id").isNotNull())
    # Wrap tree_id in a struct to make it a null-safe join key.
    nodes = valid_messages.groupBy(
        F.struct("tree_id").alias("tree"), F.col("message_id").alias("node")
    )
    nodes = checkpoint_to_storage(
        nodes.agg(F.max(content).alias("content")).select("tree", "node", "content.*")
    )

    paths, jump_tables = _compute_root_paths(nodes)
    parents = nodes.select("tree", F.col("parent_id").alias("node")).distinct()
    branches = paths.join(parents, ["tree", "node"], "left_anti").select(
        "tree",
        F.col("node").alias("leaf_id"),
        F.try_divide("score_sum", "n_scores").alias("score"),
        "n_turns",
    )
    rank_window = Window.partitionBy("tree").orderBy(
        F.desc_nulls_last("score"), F.desc("n_turns"), "leaf_id"
    )
    ranked = branches.withColumn("rank", F.row_number().over(rank_window))
    top_branches = (
        ranked
        if branches_per_tree is None
        else ranked.filter(F.col("rank") <= branches_per_tree)
    )
    turns = _with_ancestors(top_branches, jump_tables).join(
        nodes.select("tree", "node", "role", "text"), ["tree", "node"]
    )
    return _format_conversations(turns, loss_roles)


def _compute_root_paths(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return the length and score totals of each node's root path, and jump tables for distances 1, 2, 4, ...

    Each row aggregates the messages from ``node`` up to but excluding ``ancestor``, which is null once
    the path includes the root.
    """
    paths = nodes.select(
        "tree",
        "node",
        F.col("parent_id").alias("ancestor"),
        F.lit(1).cast("bigint").alias("n_turns"),
        F.coalesce("score", F.lit(0.0)).alias("score_sum"),
        F.col("score").isNotNull().cast("bigint").alias("n_scores"),
    )
    sum_columns = ("n_turns", "score_sum", "n_scores")
    is_pending = F.col("ancestor").isNotNull()
    jump_tables, prev_n_pending = [], None
    # Each iteration completes at least one path unless only cycles remain, so stop when there is no progress.
    while (n_pending := paths.filter(is_pending).count()) not in (0, prev_n_pending):
        jump_tables.append(paths.filter(is_pending).select("tree", "node", "ancestor"))
        ancestor_paths = paths.select(
            "tree",
            F.col("node").alias("ancestor"),
            F.struct("ancestor", *sum_columns).alias("further"),
        )
        extended = paths.filter(is_pending).join(
            ancestor_paths, ["tree", "ancestor"], "left"
        )
        totals = [
            (F.col(name) + F.coalesce(F.col("further")[name], F.lit(0))).alias(name)
            for name in sum_columns
        ]
        paths = checkpoint_to_storage(
            extended.select("tree", "node", "further.ancestor", *totals).union(
                paths.filter(~is_pending)
            )
        )
        prev_n_pending = n_pending
    return paths.filter(~is_pending), jump_tables


def _with_ancestors(branches: DataFrame, jump_tables: list[DataFrame]) -> DataFrame:
    """Expand each branch into one row per ``node``, with its ``height`` above the leaf."""
    turns = branches.withColumns(
        {"node": F.col("leaf_id"), "height": F.lit(0).cast("bigint")}
    )
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        current = F.struct("node", "height")
        ancestor = F.struct(
            F.col("ancestor").alias("node"),
            (F.col("height") + 2**level).alias("height"),
        )
        expanded = turns.join(jump_table, ["tree", "node"], "left").select(
            *branches.columns, F.inline(F.array(current, ancestor))
        )
        turns = expanded.filter(F.col("height") < F.col("n_turns"))
    return turns


def _format_conversations(turns: DataFrame, loss_roles: Sequence[str]) -> DataFrame:
    turns = turns.withColumn("text", escape_text(F.col("text")))
    turns = turns.withColumn(
        "marked", F.concat(format_turn_header(F.col("role")), "text", F.lit(TURN_END))
    )
    turns = turns.withColumn("text_bytes", F.octet_length("text")).drop("text")
    cumulative_window = (
        Window.partitionBy("tree", "leaf_id")
        .orderBy(F.desc("height"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    turns = turns.withColumn(
        "end", F.sum(F.octet_length("marked")).over(cumulative_window) - len(TURN_END)
    )
    span = F.struct((F.col("end") - F.col("text_bytes")).alias("start"), "end")
    conversations = turns.groupBy("tree", "leaf_id", "rank", "score", "n_turns").agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("end", "marked")))["marked"], ""
        ).alias("formatted"),
        F.sort_array(
            F.collect_list(F.when(F.col("role").isin(list(loss_roles)), span))
        ).alias("loss_spans"),
    )
    return conversations.select(
        "tree.tree_id", "rank", "leaf_id", "score", "n_turns", "formatted", "loss_spans"
    )
