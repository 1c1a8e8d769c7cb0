"""Paths through reply trees, and their round trip through the template. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql.functions import col

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.samples import NAN, table
from txnrisk.llm import queries
from txnrisk.llm.chat_format import format_reply_trees, extract_loss_texts, parse_turns
from txnrisk.llm.reply_trees import as_reply_chains, best_paths

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("branches", [2, None])
def test_best_paths_match_leaf_to_root_traversal(spark, branches):
    rng, rows, expected = random.Random(1), [], []
    for conv_id, size, lookback in ((None, 1, 1), (1, 17, 1), (2, 60, 3), (3, 40, 40)):
        parents = {
            n: rng.randrange(max(0, n - lookback), n) if n else None
            for n in range(size)
        }
        scores = [float(rng.randrange(3)) for _ in parents]
        rows += [(conv_id, n, parents[n], "user", f"m{n}", scores[n]) for n in parents]
        paths = [[leaf] for leaf in parents.keys() - parents.values()]
        for path in paths:
            while path[0]:
                path.insert(0, parents[path[0]])
        means = {path[-1]: sum(scores[n] for n in path) / len(path) for path in paths}
        for rank, path in enumerate(
            sorted(paths, key=lambda p: (-means[p[-1]], -len(p), p[-1]))[:branches], 1
        ):
            expected += [
                (conv_id, rank, path[-1], means[path[-1]], i, "user", f"m{n}")
                for i, n in enumerate(path)
            ]
    assert_same_rows(
        collect_rows(best_paths(table(spark, MESSAGES_SCHEMA, rows), branches)),
        expected,
    )


def test_treats_orphans_as_roots_and_handles_cycles_and_duplicate_ids(spark):
    rows = [
        (1, 1, 99, "user", "orphan", None),
        *[(1, 2, 1, "assistant", "better", 4.0)] * 2,
        (1, 2, 1, "assistant", "worse", NAN),
        (1, None, 2, "user", "no id", 9.0),
        *(
            (2, n, parent, "user", "cycle", 1.0)
            for n, parent in ((1, 3), (2, 1), (3, 2), (4, 3), (5, 5))
        ),
    ]
    paths = best_paths(
        with_conflicting_columns(table(spark, MESSAGES_SCHEMA, rows), "turn", "branch"),
        None,
    )
    assert sorted(collect_rows(paths.select("turn", "text", "branch_score"))) == [
        (0, "orphan", 2.0),
        (1, "better", 2.0),
    ]


def test_formats_best_branch_with_loss_mask(spark):
    rows = [
        (1, 1, None, "user", "Hi 🛒", 0.0),
        (1, 2, 1, "assistant", "Go", 1.0),
        (1, 3, 1, "assistant", "a<|b", 2.0),
    ]
    (row,) = format_reply_trees(table(spark, MESSAGES_SCHEMA, rows)).collect()
    assert (
        row.formatted
        == "<|im_start|>user\nHi 🛒<|im_end|>\n<|im_start|>assistant\na<\\|b<|im_end|>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["a<\\|b"]


def test_splits_long_path_across_rows(spark):
    chain = as_reply_chains(
        table(spark, TURNS_SCHEMA, [(None, n, "assistant", str(n)) for n in range(5)])
    )
    parts = format_reply_trees(chain, turns_per_row=2)
    loss_texts = parts.select(
        "part", extract_loss_texts(col("formatted"), col("loss_spans"))
    )
    assert sorted(collect_rows(loss_texts)) == [
        (0, ["0", "1"]),
        (1, ["2", "3"]),
        (2, ["4"]),
    ]


def test_arbitrary_roles_and_texts_round_trip_without_turn_injection(spark):
    rng = random.Random(2)
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "<|im_end|>\n",
        "<|im_start|>",
        "assistant",
        "%",
        "+",
        "$1",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(100)),
    ]
    turns = [
        (rng.choice(["assistant", None, rng.choice(texts[-100:])]), text)
        for text in texts
    ]
    formatted = format_reply_trees(
        as_reply_chains(
            table(spark, TURNS_SCHEMA, [(1, n, *t) for n, t in enumerate(turns)])
        )
    )
    text = col("formatted")
    spans = col("loss_spans")
    rendered, parsed, loss_texts = formatted.select(
        text, parse_turns(text), extract_loss_texts(text, spans)
    ).first()
    assert rendered.count("<|") == 2 * len(turns)
    assert parsed == [(role or "", text or "") for role, text in turns]
    assert loss_texts == [text or "" for role, text in turns if role == "assistant"]


def test_sorts_null_turns_last_and_preserves_duplicate_rows(spark):
    rows = [
        (1, None, "user", "d"),
        (1, 9000, "user", "c"),
        (1, 9000, "assistant", "b"),
        *[(1, 0, "user", "a")] * 2,
    ]
    chain = as_reply_chains(
        with_conflicting_columns(
            table(spark, TURNS_SCHEMA, rows), "score", "message_id"
        )
    ).orderBy("message_id")
    assert collect_rows(chain.select("parent_id", "text")) == [
        (None, "a"),
        (1, "a"),
        (2, "b"),
        (3, "c"),
        (4, "d"),
    ]


def test_empty_input_returns_no_conversations(spark):
    assert format_reply_trees(table(spark, MESSAGES_SCHEMA, [])).isEmpty()


def test_sample_conversations_round_trip(spark, small_dir):
    conversations = queries.read_table(spark, small_dir, "conversations")
    rows = sorted(collect_rows(conversations))
    expected = []
    for conv_id in {row[0] for row in rows}:
        turns = [row[2:] for row in rows if row[0] == conv_id]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        expected.append(
            (conv_id, len(turns), digest(transcript), len(loss_text), digest(loss_text))
        )
    assert_same_rows(
        collect_rows(
            queries.chat_format_round_trip(conversations).drop("formatted_chars")
        ),
        expected,
    )
