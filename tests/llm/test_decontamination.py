"""Tests that suffix array contamination search exactly matches a brute-force sliding window search."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from tests.comparing import assert_same_rows, collect_rows, collect_column
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    create_documents_df,
)
from tests.samples import table
from txnrisk.llm import queries
from txnrisk.llm.decontamination import find_contamination, remove_contaminated
from txnrisk.llm.suffix_arrays import suffix_array


def benchmark(spark, items):
    return table(spark, "item_id long, text string", items)


def split_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(docs, items, window: int):
    """Yield (doc_id, word count, matched word count, matched item ids) for each document."""
    ngram_index = defaultdict(set)
    for item_id, words in (
        (item_id, split_words(text)) for item_id, text in items if split_words(text)
    ):
        for start in range(max(len(words) - window + 1, 1)):
            ngram_index[words[start : start + window]].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, text in docs:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in ngram_index:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ngram_index[words[start : start + length]]
        yield doc_id, len(words), len(hit_positions), sorted(matched_ids - {None})


@pytest.mark.parametrize("alphabet", [1, 2, 50])
def test_suffixes_are_sorted(alphabet):
    symbols = [
        *np.random.default_rng(1).integers(alphabet, size=500).tolist(),
        alphabet,
    ]
    assert suffix_array(np.array(symbols)).tolist() == sorted(
        range(501), key=lambda start: symbols[start:]
    )


@pytest.mark.parametrize("block_bytes", [10**6, 500])
def test_repetitive_and_edge_case_texts_match_brute_force_across_block_sizes(
    spark, block_bytes
):
    rng = random.Random(2)

    def generate_text(n_words: int) -> str:
        return "".join(
            rng.choice(["a", "A", "é", "É"]) + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(n_words)
        )

    docs = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *(generate_text(rng.randrange(60)) for _ in range(80))]
        ),
        (None, "word"),
        (None, "word"),
    ]
    items = [(n % 17, generate_text(rng.randrange(4, 20))) for n in range(20)]
    items += [
        (None, generate_text(5)),
        (90, None),
        (91, "?!"),
        (92, "word " * 9),
        (92, "word " * 9),
        (93, "支店"),
    ]
    result = find_contamination(
        create_documents_df(spark, docs),
        benchmark(spark, items),
        6,
        block_bytes=block_bytes,
    )
    assert_same_rows(
        collect_rows(result.select("doc_id", "n_words", "n_hit", "item_ids")),
        brute_force_contamination(docs, items, 6),
    )


def test_matches_are_maximal_and_do_not_cross_document_boundaries(spark):
    docs = documents(spark, ["x b c d e y a b c", "d e"])
    rows = (
        find_contamination(docs.coalesce(1), benchmark(spark, [(7, "a b c d e f")]), 3)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.matches, row.longest_match) for row in rows] == [
        ([(1, 4, 7, 1), (6, 3, 7, 0)], 4),
        ([], 0),
    ]


def test_five_percent_threshold_is_inclusive_and_clean_rows_are_unchanged(spark):
    docs = with_conflicting_columns(
        documents(spark, ["leak" + " x" * 19, "leak" + " x" * 20, None]),
        "matches",
        "contaminated",
    )
    cleaned = remove_contaminated(
        docs, with_conflicting_columns(benchmark(spark, [(1, "Leak")]), "doc_id")
    )
    assert (
        cleaned.columns == docs.columns
        and collect_rows(cleaned) == collect_rows(docs)[1:]
    )
    assert collect_column(
        find_contamination(docs, benchmark(spark, [(1, "leak")])), "contaminated"
    ) == [True, False, False]


def test_empty_tables(spark):
    assert collect_column(
        find_contamination(documents(spark, ["a b"]), benchmark(spark, [])), "n_hit"
    ) == [0]
    assert collect_column(
        find_contamination(documents(spark, [None]), benchmark(spark, [(1, "a")])),
        "n_words",
    ) == [0]
    assert find_contamination(
        documents(spark, []), benchmark(spark, [(1, "a")])
    ).isEmpty()


def test_query_matches_brute_force_on_sample_data(spark, small_dir):
    docs = collect_rows(
        queries.read_table(spark, small_dir, "documents").select("doc_id", "text")
    )
    items = collect_rows(queries.read_table(spark, small_dir, "benchmark"))
    expected = []
    for doc_id, n_words, n_hit, ids in brute_force_contamination(docs, items, 13):
        digest = hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                n_words,
                n_hit,
                len(ids),
                digest,
                n_hit > 0 and 20 * n_hit >= n_words,
            )
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(
        collect_rows(
            queries.benchmark_contamination(spark, small_dir).drop("longest_match")
        ),
        expected,
    )
