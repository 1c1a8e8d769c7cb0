"""Jobs that ingest the topic without scoring it, for inspection, reprocessing and retraining."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from txnrisk.operators.cleaning import parse_dates
from txnrisk.operators.keyed import MergeRule
from txnrisk.operators.messages import (
    filter_valid_messages,
    validate_messages,
    parse_transactions,
    rejected_messages,
)
from txnrisk.schemas import (
    BIGINT,
    MESSAGE_ORDER,
    MESSAGE_POSITION,
    TIMESTAMP,
    TRANSACTION,
    TYPED_TRANSACTION,
    build_schema,
)
from txnrisk.sources.stores import open_reject_store
from txnrisk.sources.tables import Table
from txnrisk.sources.topics import Topic
from txnrisk.streaming.runner import start_job, build_stream_writer

CONSOLE = "console"
PREVIEW = build_schema(
    build_schema(msg_partition=BIGINT, msg_offset=BIGINT), TRANSACTION
)
INGESTED_TRANSACTION = build_schema(
    TYPED_TRANSACTION, delivery_count=BIGINT, first_sent_at=TIMESTAMP
)


def preview_topic(
    spark: SparkSession,
    topic: Topic,
    sink: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append every message, parsed but not cleaned, to the ``console`` sink or a Parquet directory."""
    writer = build_stream_writer(
        parse_transactions(topic.subscribe(spark)).select(PREVIEW.names),
        checkpoint,
        interval,
    )
    return (
        writer.format("console").start(truncate=False)
        if sink == CONSOLE
        else writer.format("parquet").start(sink)
    )


def quarantine_topic(
    spark: SparkSession,
    topic: Topic,
    table: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Quarantine invalid messages with their rejection reason and raw payload so that they can be resent."""
    rejected_df = rejected_messages(
        validate_messages(topic.subscribe(spark), fields=())
    )
    return start_job(
        rejected_df, open_reject_store(spark, table).upsert, checkpoint, interval
    )


def ingest_transactions(
    spark: SparkSession,
    topic: Topic,
    table: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the latest version of each transaction, including its label and delivery count.

    Corrections can arrive weeks late, so a watermark could never safely evict a key. The stream is
    therefore stateless and deduplicates against the target table instead.
    """
    merge_rule = MergeRule(
        ["trans_num"], MESSAGE_ORDER, sums=["delivery_count"], minima=["first_sent_at"]
    )
    target_table = Table(spark, table).declare(
        build_schema(INGESTED_TRANSACTION, MESSAGE_POSITION), merge_rule
    )
    transactions_df = parse_dates(
        filter_valid_messages(validate_messages(topic.subscribe(spark)))
    ).withColumns({"delivery_count": lit(1), "first_sent_at": col("sent_at")})
    return start_job(transactions_df, target_table.upsert, checkpoint, interval)


def read_ingested_transactions(spark: SparkSession, table: str) -> DataFrame:
    """Read the table written by ``ingest_transactions``."""
    return Table(spark, table).read().select(INGESTED_TRANSACTION.names)
