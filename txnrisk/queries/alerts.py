"""Queries for generating, backfilling, reconciling and evaluating alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import alerting, bursts
from txnrisk.plans.alerts import backfill_alerts, queue_notifications, raise_alerts
from txnrisk.queries import sql_parts as sql
from txnrisk.session import make_work_path
from txnrisk.sources.datasets import read_standard_tables, get_standard_table_path
from txnrisk.sources.stores import open_alert_store


def build_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the alert table from the pending prediction writes, with a type and a risk score for each alert."""
    return raise_alerts(
        spark,
        get_standard_table_path(data_dir, "prediction_writes"),
        make_work_path(spark, "alerts"),
    )


BUILD_ALERTS_SQL = (
    f"SELECT {sql.ALERT_COLUMNS} FROM {sql.LATEST_WRITES} WHERE prediction = 1"
)


def alert_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outbox with notifications enabled: one notification per flagged transaction and model."""
    store_path = get_standard_table_path(data_dir, "stored_predictions")
    return queue_notifications(
        spark, store_path, make_work_path(spark, "outbox"), enabled=True
    )


ALERT_NOTIFICATIONS_SQL = f"""
SELECT transaction_id, model, 'Fraud Alert: Transaction ' || transaction_id AS subject,
    concat_ws(chr(10),
        '- ID: ' || transaction_id,
        '- Amount: $' || replace(printf('%.2f', {sql.AMOUNT}), 'inf', 'Infinity'),
        '- Merchant: ' || coalesce(merchant, 'None'),
        '- Category: ' || coalesce(category, 'None'),
        '- Model: ' || model) AS body
FROM stored_predictions WHERE prediction = 1"""


def backfill_missing_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing alerts into a copy of the alert table and return the added alerts."""
    alert_store = open_alert_store(
        spark,
        make_work_path(spark, "alerts"),
        start_from=get_standard_table_path(data_dir, "stored_alerts"),
    )
    return backfill_alerts(
        spark, get_standard_table_path(data_dir, "stored_predictions"), alert_store.path
    )


BACKFILL_MISSING_ALERTS_SQL = f"""
SELECT {sql.ALERT_COLUMNS}
FROM (FROM stored_predictions ANTI JOIN stored_alerts USING (transaction_id)) WHERE prediction = 1"""


def recent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most recent alerts by transaction event time."""
    predictions = read_standard_tables(spark, data_dir, "stored_predictions")
    return alerting.recent_alerts(_read_alerts(spark, data_dir), predictions, limit=10)


RECENT_ALERTS_SQL = f"""
SELECT (row_number() OVER (ORDER BY event_time DESC NULLS LAST, alert_id))::INTEGER AS position,
    alert_id, transaction_id, event_time, cc_num, amt, merchant, alert_type, risk_score, status
FROM stored_alerts
LEFT JOIN (SELECT transaction_id, max({sql.TIME}) AS event_time FROM stored_predictions GROUP BY 1)
    USING (transaction_id)
ORDER BY 1 LIMIT 10"""


def alert_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatches between the alert table and the prediction store after lost or replayed batches."""
    return alerting.reconcile_alerts(
        _read_alerts(spark, data_dir),
        read_standard_tables(spark, data_dir, "stored_predictions"),
    )


ALERT_RECONCILIATION_SQL = """
SELECT transaction_id, coalesce(kept, 0) AS stored_rows, coalesce(flagged, 0) AS flagged_rows,
    coalesce(raised, 0) AS alert_count,
    CASE WHEN stored_rows = 0 THEN 'orphan' WHEN flagged_rows = 0 THEN 'not_flagged'
        WHEN alert_count < flagged_rows THEN 'missing' ELSE 'surplus' END AS problem
FROM (SELECT transaction_id, count(*) AS kept, count(*) FILTER (WHERE prediction = 1) AS flagged
    FROM stored_predictions GROUP BY 1)
FULL JOIN (SELECT transaction_id, count(*) AS raised FROM stored_alerts GROUP BY 1) USING (transaction_id)
WHERE alert_count <> flagged_rows"""


def alert_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision of each alert type against the fraud labels."""
    return alerting.alert_precision(
        _read_alerts(spark, data_dir), read_standard_tables(spark, data_dir, "txn_test")
    )


ALERT_PRECISION_SQL = f"""
SELECT alert_type, count(*) AS alert_count, count(DISTINCT transaction_id) AS transaction_count,
    count(DISTINCT transaction_id) FILTER (WHERE label = 1) AS confirmed,
    count(DISTINCT transaction_id) FILTER (WHERE label = 0) AS false_alarms,
    count(DISTINCT transaction_id) FILTER (WHERE label IS NULL) AS unlabelled,
    confirmed / nullif(confirmed + false_alarms, 0) AS "precision"
FROM stored_alerts LEFT JOIN {sql.LABELS} USING (transaction_id) WHERE transaction_id <> '' GROUP BY 1"""


def card_alert_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 cards by number of alerted transactions, for triage by fraud analysts."""
    return alerting.rank_cards(_read_alerts(spark, data_dir), limit=100)


CARD_ALERT_RANKING_SQL = f"""
SELECT (row_number() OVER (ORDER BY count(*) DESC, cc_num))::INTEGER AS position, cc_num, count(*) AS transaction_count,
    sum(alerts)::BIGINT AS alert_count, sum(amount) AS alerted_amount, max(risk) AS max_risk_score
FROM (SELECT cc_num, count(*) AS alerts, max({sql.AMOUNT}) AS amount, max({sql.nan_to_null("risk_score")}) AS risk
    FROM stored_alerts WHERE cc_num <> '' AND transaction_id <> '' GROUP BY cc_num, transaction_id)
GROUP BY cc_num ORDER BY 1 LIMIT 100"""


def card_fraud_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each card's flagged transactions into bursts, using a 24-hour inactivity gap."""
    return bursts.sessionize_flagged_transactions(
        read_standard_tables(spark, data_dir, "stored_predictions"), quiet_hours=24
    )


CARD_FRAUD_BURSTS_SQL = f"""WITH
    flagged AS (
        SELECT cc_num, min({sql.TIME}) AS moment, max({sql.AMOUNT}) AS amount FROM stored_predictions
        WHERE prediction = 1 AND cc_num <> '' AND {sql.TIME} IS NOT NULL GROUP BY cc_num, transaction_id),
    paused AS (
        SELECT *, moment > lag(moment) OVER (PARTITION BY cc_num ORDER BY moment) + INTERVAL 24 HOUR AS after_pause
        FROM flagged)
SELECT cc_num, burst_no, min(moment) AS first_time, max(moment) AS last_time,
    count(*) AS transaction_count, sum(amount) AS flagged_amount
FROM (SELECT *, 1 + count(*) FILTER (WHERE after_pause) OVER (PARTITION BY cc_num ORDER BY moment) AS burst_no
    FROM paused)
GROUP BY cc_num, burst_no"""


def _read_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_standard_tables(spark, data_dir, "stored_alerts")
