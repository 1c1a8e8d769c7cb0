"""Streaming queries. Each runs a job over a recorded topic until it catches up, then returns the final table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from txnrisk.models.fitted import ALL_MODELS, DEFAULT_MODELS
from txnrisk.queries import sql_parts as sql
from txnrisk.schemas import ALERT, EVENT_TIME, PREDICTION_KEY, SCORE
from txnrisk.session import make_work_path
from txnrisk.sources.datasets import read_dataset, get_standard_table_path
from txnrisk.sources.stores import read_predictions
from txnrisk.sources.topics import FolderTopic
from txnrisk.streaming import landing, monitors, rates
from txnrisk.streaming.rehearsals import rehearse_restart
from txnrisk.streaming.scoring import ScoringOutputs, score_topic

_GBT = "saved.model = 'GBT'"


def score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stream with the default model and return predictions for the latest version of each transaction."""
    return read_predictions(
        spark, _run_scoring_stream(spark, data_dir, DEFAULT_MODELS).predictions
    )


SCORE_STREAM_SQL = f"{sql.scoring(sql.LATEST_MESSAGES, sql.FIELD_INPUTS, _GBT)} {sql.SCORED_PREDICTIONS}"


def score_stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert table after scoring with all three models and notifications enabled."""
    return read_dataset(
        spark, _run_scoring_stream(spark, data_dir, ALL_MODELS, "outbox").alerts, ALERT
    )


SCORE_STREAM_ALERTS_SQL = f"""{sql.scoring(sql.VALID_MESSAGES, sql.FIELD_INPUTS)}
SELECT {sql.ALERT_COLUMNS} FROM scored WHERE verdict = 1
QUALIFY row_number() OVER (PARTITION BY transaction_id, model {sql.NEWEST_FIRST}) = 1"""


def score_stream_full_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score table with all 14 features derived in the stream, so that it matches batch scoring."""
    return read_dataset(
        spark,
        _run_scoring_stream(
            spark, data_dir, ALL_MODELS, "scores", full_features=True
        ).scores,
        SCORE,
    )


SCORE_STREAM_FULL_FEATURES_SQL = f"""{sql.scoring(sql.LATEST_MESSAGES, sql.ALL_INPUTS)}
SELECT transaction_id, model, features, probability, verdict AS prediction FROM scored"""


def score_stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the populated store, with alert counts per row, after a mid-batch crash and restart."""
    work_dir = make_work_path(spark, "restart")
    store_path = get_standard_table_path(data_dir, "stored_predictions")
    messages_path = get_standard_table_path(data_dir, "txn_messages")
    models_path = get_standard_table_path(data_dir, "saved_models")
    rehearse_restart(spark, messages_path, models_path, work_dir, start_from=store_path)

    outputs = ScoringOutputs.under(work_dir)
    alert_counts = (
        read_dataset(spark, outputs.alerts)
        .groupBy(*PREDICTION_KEY)
        .agg(count("*").alias("alert_count"))
    )
    predictions = read_predictions(spark, outputs.predictions).select(
        *PREDICTION_KEY, EVENT_TIME, "amt", "prediction"
    )
    return predictions.join(alert_counts, list(PREDICTION_KEY), "left").na.fill(
        0, ["alert_count"]
    )


SCORE_STREAM_RESTART_SQL = f"""{sql.scoring(sql.VALID_MESSAGES, sql.FIELD_INPUTS, _GBT)}
SELECT transaction_id, model, trans_date_trans_time, {sql.AMOUNT} AS amt, verdict AS prediction,
    (max(verdict) OVER (PARTITION BY transaction_id))::BIGINT AS alert_count
FROM scored QUALIFY row_number() OVER (PARTITION BY transaction_id {sql.NEWEST_FIRST}) = 1
UNION ALL
SELECT transaction_id, model, trans_date_trans_time, amt, prediction, 0
FROM (FROM stored_predictions ANTI JOIN scored USING (transaction_id, model))"""


def preview_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every message, decoded but not cleaned, as appended to the debug job's sink."""
    sink_path, checkpoint_path = _create_stream_paths(spark, "preview")
    landing.preview_topic(
        spark, _topic(data_dir), sink_path, checkpoint_path
    ).awaitTermination()
    return read_dataset(spark, sink_path, landing.PREVIEW)


PREVIEW_STREAM_SQL = (
    f"SELECT msg_partition, msg_offset, {sql.FIELDS} FROM {sql.MESSAGES}"
)


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that cannot be scored, with the rejection reason and raw payload."""
    table_path, checkpoint_path = _create_stream_paths(spark, "rejects")
    landing.quarantine_topic(
        spark, _topic(data_dir), table_path, checkpoint_path
    ).awaitTermination()
    return read_dataset(spark, table_path)


REJECTED_MESSAGES_SQL = f"""
SELECT msg_partition, msg_offset, sent_at,
    CASE WHEN NOT is_object THEN 'malformed' WHEN trans_num <> '' THEN 'no_time' ELSE 'no_id' END AS reason, msg_value
FROM {sql.MESSAGES} WHERE NOT {sql.SERVABLE}"""


def stream_dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic, deduplicating to the latest row per transaction and keeping labels for retraining."""
    table_path, checkpoint_path = _create_stream_paths(spark, "landed")
    landing.ingest_transactions(
        spark, _topic(data_dir), table_path, checkpoint_path
    ).awaitTermination()
    return landing.read_ingested_transactions(spark, table_path)


STREAM_DEDUP_MESSAGES_SQL = f"""SELECT * REPLACE ({sql.TIME} AS trans_date_trans_time, {sql.DOB} AS dob)
FROM (SELECT {sql.FIELDS}, count(*) OVER deliveries AS delivery_count, min(sent_at) OVER deliveries AS first_sent_at
    FROM {sql.VALID_MESSAGES} WINDOW deliveries AS (PARTITION BY trans_num)
    QUALIFY row_number() OVER (PARTITION BY trans_num {sql.NEWEST_FIRST}) = 1)"""


def stream_topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's message volume, rejected count and delay per partition and hour."""
    table_path, checkpoint_path = _create_stream_paths(spark, "health")
    monitors.monitor_topic_health(
        spark, _topic(data_dir), table_path, checkpoint_path
    ).awaitTermination()
    return read_dataset(spark, table_path)


STREAM_TOPIC_HEALTH_SQL = f"""
SELECT msg_partition, date_trunc('hour', sent_at) AS hour_start, count(*) AS message_count,
    count(*) - count(delay) AS rejected_count,
    count(delay) FILTER (WHERE amt IS NULL OR isnan(amt)) AS missing_amount_count,
    max(delay) AS max_delay_seconds, avg(delay) AS avg_delay_seconds
FROM (SELECT *, CASE WHEN {sql.SERVABLE} THEN (floor(epoch(sent_at)) - epoch({sql.TIME}))::BIGINT END AS delay
    FROM {sql.MESSAGES})
GROUP BY 1, 2"""


def stream_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the served model's daily confusion counts, precision and recall, based on labelled messages."""
    table_path, checkpoint_path = _create_stream_paths(spark, "quality")
    models_path = get_standard_table_path(data_dir, "saved_models")
    monitors.monitor_model_quality(
        spark, _topic(data_dir), models_path, table_path, checkpoint_path
    ).awaitTermination()
    return read_dataset(spark, table_path)


STREAM_MODEL_QUALITY_SQL = f"""{sql.scoring(sql.VALID_MESSAGES, sql.FIELD_INPUTS, _GBT)}
SELECT {sql.TIME}::DATE AS event_date, {sql.confusion_counts("is_fraud", "verdict = 1")}, {sql.PRECISION_AND_RECALL}
FROM scored WHERE is_fraud IN (0, 1) GROUP BY 1"""


def stream_sliding_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals per category over a 24-hour window that slides every hour."""
    table_path, checkpoint_path = _create_stream_paths(spark, "windows")
    monitors.monitor_sliding_totals(
        spark, _topic(data_dir), table_path, checkpoint_path, hours=24
    ).awaitTermination()
    return monitors.read_sliding_totals(spark, table_path)


STREAM_SLIDING_DAY_TOTALS_SQL = f"""
SELECT window_start, category, window_start + INTERVAL 24 HOUR AS window_end, count(*) AS message_count,
    count(*) FILTER (WHERE is_fraud = 1) AS labelled_frauds, avg({sql.AMOUNT}) AS avg_amount
FROM (SELECT category, is_fraud, amt, date_trunc('hour', {sql.TIME}) - to_hours(unnest(range(24))) AS window_start
    FROM {sql.VALID_MESSAGES} WHERE category IS NOT NULL)
GROUP BY 1, 2"""


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts for the hourly chart, maintained as predictions are inserted and updated."""
    output_dir, checkpoint_path = _create_stream_paths(spark, "hourly")
    writes_path = get_standard_table_path(data_dir, "prediction_writes")
    rates.track_hourly_counts(
        spark, writes_path, output_dir, checkpoint_path
    ).awaitTermination()
    return rates.read_hourly_counts(spark, output_dir)


STREAM_HOURLY_COUNTS_SQL = f"""SELECT model, date_trunc('hour', {sql.TIME}) AS hour_start, {sql.RATES}
FROM {sql.LATEST_WRITES} WHERE {sql.TIME} IS NOT NULL GROUP BY 1, 2"""


def stream_merchant_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's fraud rate and flagged amount in cents, seeded from the store and updated by writes."""
    output_dir, checkpoint_path = _create_stream_paths(spark, "merchants")
    writes_path = get_standard_table_path(data_dir, "prediction_writes")
    store_path = get_standard_table_path(data_dir, "stored_predictions")
    rates.track_merchant_rates(
        spark, writes_path, output_dir, checkpoint_path, start_from=store_path
    ).awaitTermination()
    return rates.read_merchant_rates(spark, output_dir)


STREAM_MERCHANT_RATES_SQL = f"""
SELECT merchant, {sql.RATES}, sum(if(prediction = 1 AND isfinite(amt), round(amt * 100), 0))::BIGINT AS fraud_cents
FROM {sql.UPDATED_STORE} WHERE merchant IS NOT NULL GROUP BY 1"""


def _topic(data_dir: str) -> FolderTopic:
    return FolderTopic(get_standard_table_path(data_dir, "txn_messages"))


def _create_stream_paths(spark: SparkSession, prefix: str) -> tuple[str, str]:
    """Return unique output and checkpoint paths for a streaming job."""
    work_dir = make_work_path(spark, prefix)
    return f"{work_dir}/output", f"{work_dir}/checkpoint"


def _run_scoring_stream(
    spark: SparkSession,
    data_dir: str,
    model_names: Sequence[str],
    *optional_outputs: str,
    full_features: bool = False,
) -> ScoringOutputs:
    output_dir, checkpoint_path = _create_stream_paths(spark, "scoring")
    outputs = ScoringOutputs.under(output_dir, *optional_outputs)
    models_path = get_standard_table_path(data_dir, "saved_models")
    score_topic(
        spark,
        _topic(data_dir),
        models_path,
        outputs,
        checkpoint_path,
        model_names,
        full_features,
    ).awaitTermination()
    return outputs
