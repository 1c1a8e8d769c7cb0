"""Batch jobs that create alerts and notifications to process a backlog or recover lost streaming batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators.alerting import (
    build_alert_notifications,
    build_alerts,
    build_missing_alerts,
)
from txnrisk.operators.writes import get_latest_writes
from txnrisk.schemas import PREDICTION_KEY, PREDICTION_WRITE
from txnrisk.session import stored
from txnrisk.sources.datasets import read_dataset
from txnrisk.sources.stores import (
    open_alert_store,
    open_outbox_store,
    read_predictions,
    read_store,
)


def raise_alerts(spark: SparkSession, writes: str, alerts: str) -> DataFrame:
    """Upsert an alert for each key whose latest write is flagged, and return the alert table."""
    table = open_alert_store(spark, alerts)
    latest_writes_df = get_latest_writes(read_dataset(spark, writes, PREDICTION_WRITE))
    table.upsert(build_alerts(latest_writes_df, keep=["write_seq"]), distinct_keys=True)
    return read_store(table)


def backfill_alerts(spark: SparkSession, predictions: str, alerts: str) -> DataFrame:
    """Insert and return missing alerts for flagged transactions. Existing alerts are unchanged."""
    table = open_alert_store(spark, alerts)
    new_alerts_df = stored(
        build_missing_alerts(read_predictions(spark, predictions), table.read()),
        "added-alerts",
    )
    table.upsert(new_alerts_df, distinct_keys=True)
    return new_alerts_df


def queue_notifications(
    spark: SparkSession, predictions: str, outbox: str, enabled: bool = False
) -> DataFrame:
    """Queue a notification for each flagged prediction that has none yet, and return the outbox.

    Nothing is queued unless ``enabled`` is true. Sending email is left to the outbox consumer.
    """
    table = open_outbox_store(spark, outbox)
    if enabled:
        notifications_df = build_alert_notifications(
            read_predictions(spark, predictions)
        )
        table.upsert(
            notifications_df.join(table.read(), list(PREDICTION_KEY), "left_anti"),
            distinct_keys=True,
        )
    return read_store(table)
