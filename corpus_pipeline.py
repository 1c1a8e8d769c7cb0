"""From raw documents to token ids for training: filter, deduplicate, decontaminate and encode.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory that also contains ``labels``
and ``benchmark``. All stages except the last preserve the input columns. See each stage's operator for how
nulls, ties, duplicate rows and empty tables are handled.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from txnrisk.llm.batches import with_arrow_batch_limit, sanitize_text
from txnrisk.llm.byte_pairs import BytePairCodec, encode_documents
from txnrisk.llm.decontamination import remove_contaminated
from txnrisk.llm.line_dedup import filter_repeated_lines
from txnrisk.llm.minhash import MinHashScheme
from txnrisk.llm.near_duplicates import remove_near_duplicates
from txnrisk.llm.quality import (
    GOOD,
    fit_quality_model,
    grades_from_labels,
    select_by_quality,
)
from txnrisk.llm.queries import BYTE_VOCABULARY, read_table, vocabulary_path
from txnrisk.session import build_session, make_work_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or are more likely to be junk or toxic than good."""
    docs = with_arrow_batch_limit(docs)
    model = fit_quality_model(
        docs, grades_from_labels(read_table(spark, sf_dir, "labels"))
    )
    return select_by_quality(docs, model, min_grade=GOOD)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents left with no words as a result."""
    return filter_repeated_lines(docs, min_percent=80)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group."""
    return remove_near_duplicates(
        with_arrow_batch_limit(docs), MinHashScheme(shingle_words=5, min_percent=80)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark text."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return remove_contaminated(
        with_arrow_batch_limit(docs), benchmark, window=13, min_hit_percent=5
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``n_tokens``, ``token_ids`` and ``round_trips`` (whether the ids decode to the text; null counts as empty)."""
    codec = BytePairCodec.from_file(vocabulary_path(BYTE_VOCABULARY))
    encoded = encode_documents(with_arrow_batch_limit(docs), codec, round_trip=True)
    return encoded.withColumn(
        "round_trips", col("decoded") == sanitize_text().cast("binary")
    ).drop("decoded")


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("minhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared work directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        stage_path = make_work_path(spark, name)
        result.write.parquet(stage_path)
        docs = spark.read.schema(result.schema).parquet(stage_path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir",
        help="the folder that holds documents, labels and benchmark as <name>.parquet",
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
