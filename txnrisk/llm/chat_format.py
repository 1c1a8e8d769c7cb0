"""Format conversations as ChatML training text with a loss mask, and parse them back.

A turn is ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline. Text is escaped by adding
a backslash after every ``<`` that is followed by zero or more backslashes and a ``|``. This prevents control
token injection, is reversible, and leaves nearly all texts unchanged. Roles are URL-encoded, which does not
affect the standard ones.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    arrow_udf,
    col,
    collect_list,
    concat,
    floor,
    length,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    url_decode,
    url_encode,
    when,
)

from txnrisk.llm.batches import sanitize_text
from txnrisk.llm.reply_trees import best_paths

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def format_reply_trees(
    messages_df: DataFrame,
    max_branches: int | None = 1,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_row: int | None = None,
) -> DataFrame:
    """Format each path from ``reply_trees.best_paths`` as one row. See that function for ties and malformed rows.

    Each row has ``conv_id``, ``branch``, ``leaf_id``, ``branch_score``, the ``formatted`` text and ``loss_spans``:
    the (``start``, ``end``) code point offsets of each message text from ``trained_roles``. A null role or text
    is treated as empty, and nothing is truncated. If a path may be too long for one row, set ``turns_per_row``
    to split it across several rows, each with a 0-based ``part`` number and its own spans.
    """
    turns_df = best_paths(messages_df, max_branches).withColumns(
        {
            "head": concat(
                lit(TURN_START), url_encode(sanitize_text("role")), lit("\n")
            ),
            "text": escape(sanitize_text()),
            "part": (
                floor(col("turn") / turns_per_row)
                if turns_per_row
                else lit(0).cast("long")
            ),
        }
    )
    group_cols = ["conv_id", "branch", "leaf_id", "branch_score", "part"]
    window = (
        Window.partitionBy("conv_id", "branch", "part")
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end = F.sum(length("head") + length("text") + len(TURN_END)).over(window) - len(
        TURN_END
    )
    span = struct((end - length("text")).alias("start"), end.alias("end"))
    formatted_turns_df = turns_df.select(
        *group_cols,
        struct("turn", concat("head", "text", lit(TURN_END)).alias("text")).alias(
            "piece"
        ),
        when(col("role").isin(*trained_roles), span).alias("span"),
    )
    return formatted_turns_df.groupBy(*group_cols).agg(
        array_join(sort_array(collect_list("piece"))["text"], "").alias("formatted"),
        sort_array(collect_list("span")).alias("loss_spans"),
    )


def escape(text: Column) -> Column:
    """Escape the text so that it contains no ``<|``."""
    return regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    """Restore text escaped by ``escape``."""
    return regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the original (``role``, ``text``) of each turn."""

    def parse_turn(turn: Column) -> Column:
        role, text = (
            split(substr(turn, lit(len(TURN_START) + 1)), "\n", 2)[i] for i in (0, 1)
        )
        return struct(url_decode(role).alias("role"), unescape(text).alias("text"))

    return transform(array_remove(split(formatted, rf"\Q{TURN_END}\E"), ""), parse_turn)


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract the original text of each span. Uses a UDF because every Spark ``substring`` call rescans the text."""

    @arrow_udf("array<string>")
    def extract_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip((text.as_py() for text in texts), spans.to_pylist())
        substrings = [
            [text[span["start"] : span["end"]] for span in row_spans]
            for text, row_spans in rows
        ]
        return pa.array(substrings, pa.list_(pa.string()))

    return transform(extract_spans(formatted, loss_spans), unescape)
