"""Predefined corpus queries over a data directory. Each takes ``(spark, data_dir)`` and reads full tables.

The directory contains ``documents``, ``labels``, ``benchmark``, ``conversations`` and ``embeddings`` as
``<name>.parquet``. Vocabulary files are loaded from the directory set in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from txnrisk.llm.batches import MIB
from txnrisk.llm.byte_pairs import BytePairCodec, encode_documents
from txnrisk.llm.chat_format import format_reply_trees, extract_loss_texts, parse_turns
from txnrisk.llm.decontamination import find_contamination
from txnrisk.llm.line_dedup import remove_repeated_lines
from txnrisk.llm.minhash import MinHashScheme
from txnrisk.llm.near_duplicates import near_duplicate_groups
from txnrisk.llm.neighbours import nearest_neighbours
from txnrisk.llm.personal_data import find_personal_data, fit_tagger, label_by_rules
from txnrisk.llm.pii_patterns import BASE_KINDS
from txnrisk.llm.quality import (
    GOOD,
    fit_quality_model,
    grades_from_labels,
    score_quality,
)
from txnrisk.llm.reply_trees import as_reply_chains
from txnrisk.llm.sharding import write_shards
from txnrisk.llm.token_counts import TokenCounter, count_tokens
from txnrisk.session import make_work_path
from txnrisk.sources.datasets import get_standard_table_path

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(get_standard_table_path(data_dir, name))


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary file's path. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shards of at most 16 MiB of text, and return each document's shard assignment."""
    sharded = write_shards(
        read_table(spark, data_dir, "documents"),
        make_work_path(spark, "shards"),
        16 * MIB,
    )
    return sharded.select("doc_id", "shard", "n_bytes")


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes for verification."""
    codec = BytePairCodec.from_file(vocabulary_path(BYTE_VOCABULARY))
    documents = read_table(spark, data_dir, "documents")
    encoded = encode_documents(
        documents, codec, packed=True, round_trip=True, keep=["doc_id"]
    )
    digests = sha2("token_ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return encoded.select("doc_id", "n_tokens", *digests)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect personal data in each document. Return counts and a digest of rule matches, and all spans as a string."""
    documents = read_table(spark, data_dir, "documents")
    tagged = find_personal_data(
        documents, fit_tagger(label_by_rules(documents)), keep=["doc_id"]
    )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("base_spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans_col: str) -> Column:
        return array_join(
            transform(
                spans_col, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    digest = sha2(format_spans("base_spans"), 256).alias("base_sha256")
    return tagged.select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        digest,
        format_spans("spans").alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines with at least 80% word similarity to an earlier line, and report the removals per document."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = remove_repeated_lines(documents, min_percent=80)
    return deduplicated.select(
        "doc_id", size("removed_lines").alias("n_removed"), "removed_lines", "text"
    )


def chat_format_round_trip(conversations: DataFrame) -> DataFrame:
    """Format linear conversations, parse them back, and return digests for verifying the round trip."""
    formatted = format_reply_trees(as_reply_chains(conversations))
    parsed = formatted.select(
        "conv_id",
        parse_turns(col("formatted")).alias("turns"),
        array_join(extract_loss_texts(col("formatted"), col("loss_spans")), "").alias(
            "loss_text"
        ),
        length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss_text").cast("long").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.where(col("vec_id") % 20 == 0), k=20
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed a 2,048-token context window."""
    counter = TokenCounter.from_file(vocabulary_path(WORD_VOCABULARY))
    return count_tokens(
        read_table(spark, data_dir, "documents"), counter, limit=2048, keep=["doc_id"]
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard threshold of 0.8 on two-word shingles."""
    scheme = MinHashScheme(shingle_words=2, min_percent=80)
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), scheme)


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, and whether it is more likely good than junk or toxic."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_quality_model(
        documents, grades_from_labels(read_table(spark, data_dir, "labels"))
    )
    return score_quality(documents, model, min_grade=GOOD, keep=["doc_id"])


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark overlap (13 or more consecutive words) and summarise the matched items."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    sorted_item_ids = sort_array(col("item_ids").cast("array<string>"))
    return find_contamination(
        documents, benchmark, window=13, min_hit_percent=5, keep=["doc_id"]
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )
