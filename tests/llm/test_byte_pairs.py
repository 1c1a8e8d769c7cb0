"""Tests that byte-level BPE matches tiktoken's token ids and decodes back to the original bytes."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from tests.comparing import (
    assert_same_rows,
    get_query_plan,
    collect_rows,
    collect_column,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    create_documents_df,
)
from tests.samples import table
from txnrisk.llm import queries
from txnrisk.llm.batches import with_arrow_batch_limit
from txnrisk.llm.byte_pairs import BytePairCodec, decode_documents, encode_documents


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.from_file(queries.vocabulary_path(queries.BYTE_VOCABULARY))


def build_reference_encoder(codec: BytePairCodec):
    ranks = {token: rank for rank, token in enumerate(codec.vocabulary.to_pylist())}
    return tiktoken.Encoding(
        "test", pat_str=codec.pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.mark.parametrize("seed", range(25))
def test_encoding_matches_tiktoken_with_out_of_order_merge_ranks(seed):
    rng = random.Random(seed)
    tokens = [bytes([value]) for value in range(256)]
    tokens += dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(30)
    )
    codec = BytePairCodec({token: rank for rank, token in enumerate(tokens)})
    texts = ["".join(rng.choices("aaaabbb ", k=rng.randrange(80))) for _ in range(100)]
    assert codec.encode(pa.array(texts)).to_pylist() == list(
        map(build_reference_encoder(codec), texts)
    )


def test_pretokenization_matches_tiktoken_across_code_points(codec):
    texts = [
        f"a{chr(code_point)}'s {chr(code_point)}1"
        for code_point in (*range(0xD800), *range(0xE000, 0x20000))
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == list(
        map(build_reference_encoder(codec), texts)
    )


@pytest.mark.parametrize("packed", [False, True])
def test_null_empty_and_very_long_texts_round_trip(spark, codec, packed):
    encoded = encode_documents(documents(spark, EDGE_CASE_TEXTS), codec, packed)
    rows = decode_documents(encoded, codec).collect()
    encode = build_reference_encoder(codec)
    assert len(rows) == len(EDGE_CASE_TEXTS)
    for row in rows:
        ids = np.frombuffer(row.token_ids, "<u4").tolist() if packed else row.token_ids
        assert (ids, row.n_tokens, row.decoded) == (
            encode(row.text or ""),
            len(ids),
            (row.text or "").encode(),
        )


def test_invalid_token_ids_decode_to_null(spark, codec):
    ids_df = table(
        spark, "token_ids array<int>", [[64], [], None, [64, None], [-1], [10**6]]
    )
    assert collect_column(decode_documents(ids_df, codec), "decoded") == [
        b"a",
        b"",
        None,
        None,
        None,
        None,
    ]
    packed_df = table(spark, "token_ids binary", [b"@\0\0\0", b"@\0", None])
    assert collect_column(decode_documents(packed_df, codec), "decoded") == [
        b"a",
        None,
        None,
    ]


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark, codec):
    docs = with_conflicting_columns(
        create_documents_df(spark, [(None, "a"), (None, "a")]),
        "N_TOKENS",
        "token_ids",
        "decoded",
    )
    encoded = encode_documents(docs, codec, round_trip=True)
    result = encoded.select(
        "doc_id", "source", "`a.b`", "n_tokens", "token_ids", "decoded"
    )
    assert collect_rows(result) == [(None, "own", "own", 1, [64], b"a")] * 2
    assert encode_documents(docs.limit(0), codec).isEmpty()


def test_encodes_empty_texts_and_invalid_utf8(spark, codec):
    assert codec.encode(pa.array(["", ""])).to_pylist() == [[], []]
    invalid_df = spark.sql("SELECT string(X'61FF') AS text")
    assert collect_column(
        encode_documents(invalid_df, codec, round_trip=True), "decoded"
    ) == ["a�".encode()]


def test_query_matches_tiktoken_digests_without_shuffle(spark, small_dir, codec):
    encode = build_reference_encoder(codec)
    expected = []
    for doc_id, text in collect_rows(
        queries.read_table(spark, small_dir, "documents").select("doc_id", "text")
    ):
        ids = np.array(encode(text), "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                hashlib.sha256(ids).hexdigest(),
                hashlib.sha256(text.encode()).hexdigest(),
            )
        )
    result = queries.byte_pair_round_trip(spark, small_dir)
    assert "Exchange" not in get_query_plan(result)
    assert_same_rows(collect_rows(result), expected)


def test_arrow_batch_limit_preserves_result_and_session_config(spark, codec):
    docs = documents(spark, EDGE_CASE_TEXTS)
    settings = spark.conf.getAll
    assert_same_rows(
        *(
            collect_rows(encode_documents(df, codec))
            for df in (with_arrow_batch_limit(docs, 100), docs)
        )
    )
    assert spark.conf.getAll == settings
