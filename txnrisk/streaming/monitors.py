"""Live figures about the topic: its health, the served model's quality, and sliding totals.

Every message counts however late it is, so these jobs set no watermark. Their state grows with the
calendar, by one row per day or per partition and hour, and not with the traffic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    unix_seconds,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from txnrisk.functions.times import event_date, hour_start, parse_timestamp_utc
from txnrisk.functions.values import has_text, nan_to_null, zero_if_missing
from txnrisk.functions.verdicts import confusion_counts, precision, recall
from txnrisk.models.catalog import load_models
from txnrisk.models.fitted import DEFAULT_MODELS
from txnrisk.models.scoring import score_models
from txnrisk.operators.cleaning import is_trainable
from txnrisk.operators.features import FIELD_FEATURES
from txnrisk.operators.keyed import MergeRule
from txnrisk.operators.messages import (
    filter_valid_messages,
    validate_messages,
    parse_transactions,
)
from txnrisk.schemas import (
    BIGINT,
    DOUBLE,
    EVENT_TIME,
    LABEL,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from txnrisk.sources.tables import BatchIdentity, Table
from txnrisk.sources.topics import Topic
from txnrisk.streaming.runner import (
    start_job,
    start_stateful_job,
    build_stateful_session,
)

# Each state partition writes a file per micro-batch, so keep the partition count low for this small state.
STATE_PARTITIONS = 8

_WINDOW_KEY = build_schema(window_start=TIMESTAMP, category=TEXT, window_end=TIMESTAMP)
_WINDOW_SUMS = build_schema(
    message_count=BIGINT, labelled_frauds=BIGINT, total_amount=DOUBLE
)


def monitor_topic_health(
    spark: SparkSession,
    topic: Topic,
    table: str,
    checkpoint: str,
    interval: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Track message counts, rejections, missing amounts and delays per partition and ``sent_at`` hour."""
    spark = build_stateful_session(spark, state_partitions)
    parsed_df = parse_transactions(
        topic.subscribe(spark), ["trans_num", EVENT_TIME, "amt"]
    )
    delay_seconds = unix_seconds("sent_at") - unix_seconds(parse_timestamp_utc())
    delays_df = parsed_df.withColumn(
        "delay", when(has_text("trans_num"), delay_seconds)
    )
    is_valid = isnotnull("delay")
    health_df = delays_df.groupBy(
        "msg_partition", hour_start("sent_at").alias("hour_start")
    ).agg(
        count("*").alias("message_count"),
        count_if(~is_valid).alias("rejected_count"),
        count_if(is_valid & nan_to_null("amt").isNull()).alias("missing_amount_count"),
        F.max("delay").alias("max_delay_seconds"),
        avg("delay").alias("avg_delay_seconds"),
    )
    return _start_aggregate_upsert(
        health_df, ["msg_partition", "hour_start"], table, checkpoint, interval
    )


def monitor_model_quality(
    spark: SparkSession,
    topic: Topic,
    models: str,
    table: str,
    checkpoint: str,
    name: str = DEFAULT_MODELS[0],
    full_features: bool = False,
    interval: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Track a model's daily confusion matrix counts, precision and recall on labelled messages."""
    spark = build_stateful_session(spark, state_partitions)
    loaded_models = load_models(spark, models, [name])
    required_cols = ["trans_num", EVENT_TIME, "category", "dob", LABEL, *FIELD_FEATURES]
    parsed_df = parse_transactions(topic.subscribe(spark), required_cols)
    scored_df = score_models(
        parsed_df.where(is_trainable()), loaded_models, full_features
    )
    counts_df = scored_df.groupBy(event_date().alias("event_date")).agg(
        *confusion_counts(LABEL, "prediction")
    )
    return _start_aggregate_upsert(
        counts_df.select("*", precision(), recall()),
        ["event_date"],
        table,
        checkpoint,
        interval,
    )


def monitor_sliding_totals(
    spark: SparkSession,
    topic: Topic,
    table: str,
    checkpoint: str,
    hours: int = 24,
    interval: str | None = None,
) -> StreamingQuery:
    """Track per-category totals over windows of length ``hours`` that slide hourly; see ``read_sliding_totals``.

    Each micro-batch is pre-aggregated by clock hour before it is expanded into windows and added to the
    table. A streaming window aggregation would replicate every message once per window (24 times by default).
    """
    merge_rule = MergeRule(_WINDOW_KEY.names, sums=_WINDOW_SUMS.names)
    totals_table = Table(spark, table).declare(
        build_schema(_WINDOW_KEY, _WINDOW_SUMS), merge_rule
    )

    def upsert_window_totals(batch_df: DataFrame, batch: BatchIdentity) -> None:
        hourly_df = batch_df.groupBy(
            hour_start(parse_timestamp_utc()).alias("hour"), "category"
        ).agg(
            count("*").alias("message_count"),
            count_if(col(LABEL) == 1).alias("labelled_frauds"),
            F.sum(zero_if_missing("amt")).alias("total_amount"),
        )
        windowed_df = hourly_df.select("*", window("hour", f"{hours} hours", "1 hour"))
        totals_table.upsert(
            windowed_df.selectExpr(
                "*", "window.start AS window_start", "window.end AS window_end"
            ),
            batch,
        )

    validated_df = validate_messages(topic.subscribe(spark), ["category", "amt", LABEL])
    filtered_df = (
        filter_valid_messages(validated_df)
        .where("category IS NOT NULL")
        .select(EVENT_TIME, "category", "amt", LABEL)
    )
    return start_job(filtered_df, upsert_window_totals, checkpoint, interval)


def read_sliding_totals(spark: SparkSession, table: str) -> DataFrame:
    """Return the message count, labelled fraud count and average amount per window and category."""
    totals_df = Table(spark, table).read()
    return totals_df.withColumn(
        "avg_amount", col("total_amount") / col("message_count")
    ).drop("total_amount")


def _start_aggregate_upsert(
    agg_df: DataFrame,
    key_cols: Sequence[str],
    table: str,
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that upserts the updated rows of a streaming aggregation after each micro-batch."""
    target_table = Table(agg_df.sparkSession, table).declare(
        agg_df.schema.toNullable(), MergeRule(key_cols)
    )
    return start_stateful_job(agg_df, target_table, checkpoint, interval)
