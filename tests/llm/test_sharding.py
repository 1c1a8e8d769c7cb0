"""Tests for shard assignment against a reference implementation that splits buckets recursively."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, length, lit, lpad, octet_length, xxhash64

from tests.comparing import assert_same_rows, collect_rows, collect_column
from tests.llm.corpora import documents, with_conflicting_columns, create_documents_df
from txnrisk.llm import queries
from txnrisk.llm.sharding import assign_shards, shard_manifest, write_shards


def assign_reference_shards(
    rows: list[tuple[int, str, int]], max_bytes: int, prefix: str = ""
) -> dict[int, str]:
    if len(rows) <= 1 or sum(size for *_, size in rows) <= max_bytes:
        return {doc_id: f"s{prefix}" for doc_id, *_ in rows}
    low, high = ([row for row in rows if row[1][len(prefix)] == bit] for bit in "01")
    return assign_reference_shards(
        low, max_bytes, f"{prefix}0"
    ) | assign_reference_shards(high, max_bytes, f"{prefix}1")


@pytest.mark.parametrize(
    ("session", "max_bytes"), [("spark", 1000), ("harsh_spark", 5000)]
)
def test_only_oversized_buckets_are_split(request, session, max_bytes):
    rng = random.Random(1)
    texts = [
        None,
        "",
        "y" * 200_000,
        *("x" * int(rng.lognormvariate(5, 1.3)) for _ in range(400)),
    ]
    docs_df = documents(request.getfixturevalue(session), texts)
    text_col = coalesce("text", lit(""))
    hashed_rows = collect_rows(
        docs_df.select(
            "doc_id",
            lpad(F.bin(xxhash64("doc_id", text_col)), 64, "0"),
            length(text_col),
        )
    )
    assignments = collect_rows(
        assign_shards(docs_df, max_bytes).select("doc_id", "shard")
    )
    assert sorted(assignments) == sorted(
        assign_reference_shards(hashed_rows, max_bytes).items()
    )


def test_bucket_at_size_limit_is_not_split(spark):
    assert collect_column(assign_shards(documents(spark, ["é", "ab"]), 4), "shard") == [
        "s",
        "s",
    ]


def test_heavily_duplicated_rows_overflow_into_shards_within_size_limit(spark):
    rows = (
        [(None, "x" * 30)] * 200
        + [(1, "y" * 500)] * 2
        + [(2, None)] * 3
        + [(n, "x" * 30) for n in range(3, 50)]
    )
    sizes_by_shard = defaultdict(list)
    for shard, n_bytes in collect_rows(
        assign_shards(create_documents_df(spark, rows), 100).select("shard", "n_bytes")
    ):
        sizes_by_shard[shard].append(n_bytes)
    assert (
        sum(map(len, sizes_by_shard.values())) == len(rows)
        and None not in sizes_by_shard
    )
    assert all(
        sum(sizes) <= 100 or len(sizes) == 1 for sizes in sizes_by_shard.values()
    )


def test_writes_one_file_per_shard_and_preserves_rows_and_columns(spark, tmp_path):
    docs_df = with_conflicting_columns(
        documents(spark, ["x" * n for n in range(60)]), "shard", "n_bytes"
    )
    written_df = write_shards(docs_df, f"{tmp_path}/shards", 300)
    assert_same_rows(
        *(collect_rows(df.drop("shard", "n_bytes")) for df in (written_df, docs_df))
    )
    manifest = shard_manifest(spark, f"{tmp_path}/shards").collect()
    assert len(list(tmp_path.glob("shards/*/*.parquet"))) == len(manifest) > 5
    assert all(shard.n_bytes <= 300 for shard in manifest)


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert write_shards(documents(spark, []), f"{tmp_path}/shards").isEmpty()


def test_query_lists_every_sample_document(spark, tiny_dir):
    expected_df = queries.read_table(spark, tiny_dir, "documents").select(
        "doc_id", octet_length("text")
    )
    assert_same_rows(
        collect_rows(queries.document_shards(spark, tiny_dir).drop("shard")),
        collect_rows(expected_df),
    )
