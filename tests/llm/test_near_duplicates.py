"""Tests that near-duplicate groups match a brute-force pairwise comparison of full shingle sets."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
    with_conflicting_columns,
    create_documents_df,
)
from tests.samples import table
from txnrisk.llm import queries
from txnrisk.llm.components import connected_components
from txnrisk.llm.minhash import MinHashScheme
from txnrisk.llm.near_duplicates import near_duplicate_groups, remove_near_duplicates


def brute_force_near_duplicates(
    docs: list[tuple[int, str | None]], width: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in docs:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[n : n + width])
            for n in range(max(len(words) - width + 1, 1))
            if words
        }
    components = {doc_id: doc_id for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        n_shared = len(left & right)
        if n_shared and 100 * n_shared >= 80 * (len(left) + len(right) - n_shared):
            min_label, max_label = sorted((components[left_id], components[right_id]))
            components = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in components.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), label, label == doc_id)
        for doc_id, label in components.items()
    ]


@pytest.mark.parametrize(
    ("session", "width", "block_nodes"), [("spark", 2, 4), ("harsh_spark", 5, 256)]
)
def test_clusters_chains_and_edge_cases_match_brute_force(
    request, session, width, block_nodes
):
    rng = random.Random(width)
    base_words = generate_words(rng, 150)
    prefix = generate_words(rng, 100)
    chain = [generate_words(rng, 120)]
    for _ in range(30):
        chain.append(apply_random_edits(rng, chain[-1], 12 // width))
    cluster = [
        apply_random_edits(rng, base_words, rng.randrange(40 // width))
        for _ in range(80)
    ]
    prefixed_docs = [
        prefix + generate_words(rng, rng.randrange(8, 30)) for _ in range(40)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A",
        "É",
        "é",
        *map(" ".join, [*chain, *cluster, *prefixed_docs]),
    ]
    rng.shuffle(texts)
    docs = documents(request.getfixturevalue(session), texts)
    groups = near_duplicate_groups(docs, MinHashScheme(width), block_nodes)
    assert_same_rows(
        collect_rows(groups), brute_force_near_duplicates(list(enumerate(texts)), width)
    )


def test_similarity_threshold_is_inclusive_and_group_labels_ignore_null_ids(spark):
    rows = [
        (5, "a b c d"),
        (3, "a b c d e"),
        (3, "a b c d e"),
        (None, "a b c d"),
        (1, "a b c"),
        (None, "x"),
        (7, ""),
    ]
    groups = near_duplicate_groups(
        with_conflicting_columns(create_documents_df(spark, rows), "kept", "signature"),
        MinHashScheme(1),
    )
    expected = [
        (5, 4, 3, False),
        (3, 5, 3, True),
        (3, 5, 3, True),
        (None, 4, 3, False),
        (1, 3, 1, True),
    ]
    assert_same_rows(
        collect_rows(groups), [*expected, (None, 1, None, True), (7, 0, 7, True)]
    )


def test_keeps_one_row_per_group_with_duplicate_rows_and_ids(spark):
    rows = [
        (2, "a b"),
        (2, "a b"),
        (3, "A  b"),
        (None, "a b"),
        (None, "c"),
        (None, "c"),
        (3, "d"),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, [*rows, (4, None), (5, None)])
    )
    deduped = remove_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert_same_rows(
        collect_rows(deduped.select("doc_id", "text")),
        [(2, "a b"), (None, "c"), (3, "d"), (4, None), (5, None)],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_near_duplicates(documents(spark, [])).isEmpty()


def test_pruning_respects_miss_probability_and_drops_dissimilar_pairs():
    scheme = MinHashScheme(1, miss_probability=0.05)
    pairs = np.arange(4000).reshape(-1, 2)

    def measure_pass_rate(n_shared: int) -> float:
        texts = [
            " ".join(f"{pair}_{n}" for n in range(size))
            for pair in range(len(pairs))
            for size in (100, n_shared)
        ]
        signatures = scheme.sketch(pa.array(texts))[1]
        assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(
            n_shared / 100, abs=0.01
        )
        return len(scheme.prune(signatures, pairs)) / len(pairs)

    assert measure_pass_rate(80) >= 0.975 and measure_pass_rate(45) <= 0.01


def test_long_chain_forms_one_connected_component(spark):
    nodes = random.Random(3).sample(range(100), 100)
    edges = table(
        spark,
        "node long, other long",
        [*zip(nodes, nodes[1:]), (200, 201), (201, 200), (300, 300)],
    )
    assert sorted(collect_rows(connected_components(edges))) == [
        *((node, 0) for node in range(1, 100)),
        (201, 200),
    ]


def test_query_matches_brute_force_on_sample_data(spark, small_dir):
    docs = collect_rows(
        queries.read_table(spark, small_dir, "documents").select("doc_id", "text")
    )
    assert_same_rows(
        collect_rows(queries.near_duplicate_documents(spark, small_dir)),
        brute_force_near_duplicates(docs, 2),
    )
