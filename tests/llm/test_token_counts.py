"""Tests for token counting, using the tokenizers library as the reference."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows, collect_rows, collect_column
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    create_documents_df,
)
from txnrisk.llm import queries
from txnrisk.llm.token_counts import TokenCounter, count_tokens


@pytest.fixture(scope="module")
def config():
    return json.loads(
        Path(queries.vocabulary_path(queries.WORD_VOCABULARY)).read_bytes()
    )


@pytest.fixture(scope="module")
def counter(config):
    return TokenCounter(config)


def count_reference_tokens(config: dict, texts: list[str | None]) -> list[int]:
    tokenizer = Tokenizer.from_str(json.dumps(config))
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def test_counts_match_reference_for_edge_case_texts(spark, config, counter):
    counts_df = count_tokens(documents(spark, EDGE_CASE_TEXTS), counter).orderBy(
        "doc_id"
    )
    expected = zip(EDGE_CASE_TEXTS, count_reference_tokens(config, EDGE_CASE_TEXTS))
    assert collect_rows(counts_df.select("n_bytes", "n_tokens")) == [
        (len((text or "").encode()), n) for text, n in expected
    ]


def test_counts_match_reference_across_code_points(config, counter):
    texts = [f"a{chr(code_point)}'s {chr(code_point)}1" for code_point in range(0xD800)]
    assert counter.count(pa.array(texts)).tolist() == count_reference_tokens(
        config, texts
    )
    assert counter.count(pa.array(["", " "])).tolist() == [0, 0]


def test_fast_path_excludes_vocabulary_words_unreachable_by_merges(config):
    # "ab" merges first, after which "a" + "bc" can no longer form.
    merges = [["a", "b"], ["b", "c</w>"], ["a", "bc</w>"]]
    small_config = config | {"model": config["model"] | {"merges": merges}}
    counter = TokenCounter(small_config)
    assert (
        b"bc" in counter.proven.to_pylist() and b"abc" not in counter.proven.to_pylist()
    )
    assert (
        counter.count(pa.array(["bc", "abc"])).tolist()
        == count_reference_tokens(small_config, ["bc", "abc"])
        == [1, 2]
    )


def test_text_at_token_limit_is_not_flagged(spark, counter):
    assert collect_column(
        count_tokens(documents(spark, ["a a", "a a a"]), counter, limit=2), "over_limit"
    ) == [False, True]


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark, counter):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(None, "é"), (None, "é")]),
        "n_bytes",
        "n_tokens",
        "over_limit",
    )
    counts_df = count_tokens(docs_df, counter).select(
        "doc_id", "source", "n_bytes", "n_tokens", "over_limit"
    )
    assert collect_rows(counts_df) == [(None, "own", 2, 1, False)] * 2
    assert count_tokens(docs_df.limit(0), counter).isEmpty()


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        TokenCounter.from_file(queries.vocabulary_path("byte_bpe_50k.json"))


def test_query_counts_tokens_for_every_sample_document(spark, small_dir, config):
    ids, texts = zip(
        *collect_rows(
            queries.read_table(spark, small_dir, "documents").select("doc_id", "text")
        )
    )
    expected = [
        (i, len(text.encode()), n, n > 2048)
        for i, text, n in zip(ids, texts, count_reference_tokens(config, texts))
    ]
    assert_same_rows(
        collect_rows(queries.document_token_counts(spark, small_dir)), expected
    )
