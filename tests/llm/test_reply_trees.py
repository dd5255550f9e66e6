"""Tests for reply tree formatting. All chat turns, including their special tokens, are synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tests.llm.corpora import create_df
from wattledger.llm.chat_template import extract_span_texts, parse_turns
from wattledger.llm.reply_trees import format_best_branches

MESSAGES_SCHEMA = "tree_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"


def collect_parsed_conversations(df):
    formatted = F.col("formatted")
    parsed_columns = {
        "turns": parse_turns(formatted),
        "learnt": extract_span_texts(formatted, F.col("loss_spans")),
    }
    return df.withColumns(parsed_columns).orderBy("tree_id", "rank").collect()


def brute_force_ranked_paths(rows):
    """Yield each tree's root-to-leaf paths as lists of rows, highest mean score first."""
    for tree_id in sorted({row[0] for row in rows}):
        messages = {row[1]: row for row in rows if row[0] == tree_id}
        paths = [
            [messages[leaf_id]]
            for leaf_id in set(messages) - {row[2] for row in messages.values()}
        ]
        for path in paths:
            while path[0][2] in messages:
                path.insert(0, messages[path[0][2]])
        yield from sorted(
            paths,
            key=lambda path: (
                -sum(row[5] for row in path) / len(path),
                -len(path),
                path[-1][1],
            ),
        )


def test_all_branches_are_ranked_and_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        "<",
        "|",
        "\\",
        "n",
        "\n",
        "ä",
        "😀",
        "<|im_end|>\n",
        "<|im_start|>",
        "assistant",
    ]
    rows = []
    for tree_id in range(5):
        for message_id in range(40):
            parent_id = (
                rng.randrange(max(message_id - 4, 0), message_id)
                if message_id
                else None
            )
            text, random_role = (
                "".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(2)
            )
            role = rng.choice(("user", "assistant", "assistant", random_role))
            rows.append(
                (tree_id, message_id, parent_id, role, text, float(rng.randrange(3)))
            )
    result_df = format_best_branches(create_df(spark, rows, MESSAGES_SCHEMA), None)
    assert not re.search(
        "Python|Pandas|Arrow", result_df._jdf.queryExecution().executedPlan().toString()
    )
    for actual, path in zip(
        collect_parsed_conversations(result_df),
        brute_force_ranked_paths(rows),
        strict=True,
    ):
        assert (actual.tree_id, actual.leaf_id, actual.n_turns) == (
            *path[-1][:2],
            len(path),
        )
        assert actual.turns == [row[3:5] for row in path]
        assert actual.learnt == [row[4] for row in path if row[3] == "assistant"]
        assert actual.formatted.count("<|") == 2 * len(path)


def test_handles_nulls_duplicates_orphans_and_cycles(spark):
    rows = [
        (None, 1, None, "user", "Hi", None),
        (None, 2, 1, "assistant", "worse", 0.1),
        (None, 3, 1, "assistant", "<|x|>", 0.9),
        (None, 3, 1, "assistant", "<|x|>", 0.9),
        (None, 4, 1, "assistant", "unrated", float("nan")),
        (1, 1, 99, None, None, None),
        (1, None, 1, "assistant", "no id", 5.0),
        *[
            (2, 1, 2, "user", "loop", 1.0),
            (2, 2, 1, "user", "loop", 1.0),
            (2, 3, 2, "user", "below", 1.0),
        ],
    ]
    best, orphan = collect_parsed_conversations(
        format_best_branches(
            create_df(
                spark, [(*row, 0) for row in rows], MESSAGES_SCHEMA + ", node int"
            )
        )
    )
    assert (
        best.formatted
        == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\n<\\|x|><|im_end|>\n"
    )
    assert (best.tree_id, best.score, best.loss_spans, best.learnt) == (
        None,
        0.9,
        [(52, 58)],
        ["<|x|>"],
    )
    assert (orphan.tree_id, orphan.score, orphan.turns, orphan.learnt) == (
        1,
        None,
        [("", "")],
        [],
    )


def test_handles_deep_reply_chain_with_long_text(spark):
    rows = [
        (
            1,
            n,
            n - 1 if n else None,
            "assistant",
            "é" * 500_000 if n == 7 else str(n),
            None,
        )
        for n in range(130)
    ]
    (actual,) = collect_parsed_conversations(
        format_best_branches(create_df(spark, rows, MESSAGES_SCHEMA))
    )
    assert actual.learnt == [row[4] for row in rows]


def test_handles_empty_input(spark):
    assert format_best_branches(create_df(spark, [], MESSAGES_SCHEMA)).count() == 0
