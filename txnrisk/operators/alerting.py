"""Build alerts and notifications from predictions, and monitor the alert table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    expr,
    format_string,
    lit,
    when,
)

from txnrisk.functions.times import parse_timestamp_utc
from txnrisk.functions.values import has_text, nan_to_null, zero_if_missing
from txnrisk.functions.verdicts import alert_id, alert_type, is_flagged, risk_score
from txnrisk.operators.evaluation import get_latest_labels
from txnrisk.operators.monitoring import fraud_only
from txnrisk.operators.ranking import get_top_n_per_key, get_top_n
from txnrisk.schemas import ALERT, PREDICTION_KEY, STORED_ALERT

# Notification templates and the placeholder for a null merchant or category.
SUBJECT_TEMPLATE = "Fraud Alert: Transaction %s"
BODY_TEMPLATE = "- ID: %s\n- Amount: $%.2f\n- Merchant: %s\n- Category: %s\n- Model: %s"
MISSING_VALUE_TEXT = "None"


def build_alerts(predictions: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build a new alert for each flagged prediction, appending the columns in ``keep``."""
    alert_cols = {
        "alert_id": alert_id(*PREDICTION_KEY),
        "amt": zero_if_missing("amt"),
        "alert_type": alert_type("prediction", "amt"),
        "risk_score": risk_score("prediction", "amt"),
        "status": lit("NEW"),
    }
    return fraud_only(predictions).withColumns(alert_cols).select(*ALERT.names, *keep)


def build_alert_notifications(
    predictions: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Build a notification subject and body for each flagged prediction, appending the columns in ``keep``."""
    merchant, category = (
        coalesce(name, lit(MISSING_VALUE_TEXT)) for name in ("merchant", "category")
    )
    # Round first so that a refund of less than half a cent is not formatted as "$-0.00".
    amount = F.round(zero_if_missing("amt"), 2)
    return fraud_only(predictions).select(
        *PREDICTION_KEY,
        format_string(SUBJECT_TEMPLATE, "transaction_id").alias("subject"),
        format_string(
            BODY_TEMPLATE, "transaction_id", amount, merchant, category, "model"
        ).alias("body"),
        *keep,
    )


def build_missing_alerts(predictions: DataFrame, alerts: DataFrame) -> DataFrame:
    """Build alerts for flagged transactions that have no existing alert from any model."""
    alerted_ids_df = alerts.select("transaction_id").distinct()
    return build_alerts(
        fraud_only(predictions).join(alerted_ids_df, "transaction_id", "left_anti")
    )


def recent_alerts(
    alerts: DataFrame, predictions: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the most recent alerts, using the latest valid event time among each transaction's predictions."""
    alerted_df = predictions.join(
        alerts.select("transaction_id").distinct(), "transaction_id", "left_semi"
    )
    event_times_df = alerted_df.groupBy("transaction_id").agg(
        F.max(parse_timestamp_utc()).alias("event_time")
    )
    # A transaction's alerts share one event time, so only its first ``limit`` by alert ID can qualify.
    # Dropping the rest leaves the result unchanged and avoids skew from heavily replayed transactions.
    candidates_df = get_top_n_per_key(alerts, ["transaction_id"], ["alert_id"], limit)
    timestamped_df = candidates_df.join(
        event_times_df, "transaction_id", "left"
    ).select(*STORED_ALERT.names[:2], "event_time", *STORED_ALERT.names[2:])
    return get_top_n(timestamped_df, [desc_nulls_last("event_time"), "alert_id"], limit)


def reconcile_alerts(alerts: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return transactions whose alert and flagged prediction counts differ, with the mismatch type in ``problem``."""
    tagged_predictions_df = predictions.select(
        "transaction_id", "prediction", lit(False).alias("is_alert")
    )
    tagged_alerts_df = alerts.select("transaction_id", lit(True).alias("is_alert"))
    counts_df = (
        tagged_predictions_df.unionByName(tagged_alerts_df, allowMissingColumns=True)
        .groupBy("transaction_id")
        .agg(
            count_if(~col("is_alert")).alias("stored_rows"),
            count_if(is_flagged()).alias("flagged_rows"),
            count_if("is_alert").alias("alert_count"),
        )
    )
    mismatch_type = (
        when(col("stored_rows") == 0, "orphan")
        .when(col("flagged_rows") == 0, "not_flagged")
        .when(col("alert_count") < col("flagged_rows"), "missing")
        .otherwise("surplus")
    )
    return counts_df.where("alert_count != flagged_rows").withColumn(
        "problem", mismatch_type
    )


def alert_precision(alerts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute precision per alert type, with counts of fraudulent, legitimate and unlabelled transactions."""
    alerted_df = (
        alerts.where(has_text("transaction_id"))
        .groupBy("transaction_id", "alert_type")
        .count()
    )
    label = col("label")
    counts_df = (
        alerted_df.join(get_latest_labels(transactions), "transaction_id", "left")
        .groupBy("alert_type")
        .agg(
            F.sum("count").alias("alert_count"),
            count("*").alias("transaction_count"),
            count_if(label == 1).alias("confirmed"),
            count_if(label == 0).alias("false_alarms"),
            count_if(label.isNull()).alias("unlabelled"),
        )
    )
    return counts_df.withColumn(
        "precision", expr("try_divide(confirmed, confirmed + false_alarms)")
    )


def rank_cards(alerts: DataFrame, limit: int = 100) -> DataFrame:
    """Return the cards with the most alerted transactions. Duplicate alerts only increase ``alert_count``."""
    transactions_df = (
        alerts.where(has_text("cc_num") & has_text("transaction_id"))
        .groupBy("cc_num", "transaction_id")
        .agg(
            count("*").alias("alerts"),
            F.max(zero_if_missing("amt")).alias("amount"),
            F.max(nan_to_null("risk_score")).alias("risk"),
        )
    )
    cards_df = transactions_df.groupBy("cc_num").agg(
        count("*").alias("transaction_count"),
        F.sum("alerts").alias("alert_count"),
        F.sum("amount").alias("alerted_amount"),
        F.max("risk").alias("max_risk_score"),
    )
    return get_top_n(cards_df, [desc("transaction_count"), "cc_num"], limit)
