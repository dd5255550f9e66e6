"""Column expressions for the ChatML template: formatting and parsing turns, escaping and unescaping text.

A turn is ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline. Roles and texts are
escaped by inserting a backslash after every ``<`` that precedes ``|`` or a backslash. Escaped values
cannot contain special tokens, and removing the backslash after each ``<`` restores the original.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattledger.functions.columns import evaluate_once

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_ESCAPED_LINE_BREAK = "<\\n"


def escape_text(text: Column) -> Column:
    """Escape special tokens in the text. Null becomes an empty string."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(?=[|\\])", r"<\\")


def unescape_text(text: Column) -> Column:
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def format_turn_header(role: Column) -> Column:
    escaped_role = F.replace(escape_text(role), F.lit("\n"), F.lit(_ESCAPED_LINE_BREAK))
    return F.concat(F.lit(TURN_START), escaped_role, F.lit("\n"))


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the unescaped ``role`` and ``text`` of each turn."""

    def parse_turn(parts: Column) -> Column:
        role = F.replace(
            F.substr(parts[0], F.lit(len(TURN_START) + 1)),
            F.lit(_ESCAPED_LINE_BREAK),
            F.lit("\n"),
        )
        return F.struct(
            unescape_text(role).alias("role"), unescape_text(parts[1]).alias("text")
        )

    turns = F.array_remove(F.split(formatted, re.escape(TURN_END)), "")
    return F.transform(
        F.transform(turns, lambda turn: F.split(turn, "\n", 2)), parse_turn
    )


def extract_span_texts(formatted: Column, spans: Column) -> Column:
    """Return the unescaped text of each UTF-8 byte span in a formatted conversation."""

    def decode_spans(utf8_bytes: Column) -> Column:
        parts = F.transform(
            spans,
            lambda span: F.substring(utf8_bytes, span.start + 1, span.end - span.start),
        )
        return F.transform(parts, lambda part: unescape_text(part.cast("string")))

    return evaluate_once(formatted.cast("binary"), decode_spans)
