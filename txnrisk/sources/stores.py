"""Keyed tables shared between jobs, each with a primary key and a merge rule for resolving row versions.

An address is a path, or ``cassandra://keyspace/table`` for predictions and alerts stored in a serving
database.
"""

from __future__ import annotations

from datetime import date
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from txnrisk.operators.keyed import MergeRule
from txnrisk.operators.messages import REJECTED_MESSAGE
from txnrisk.schemas import (
    ALERT,
    BIGINT,
    EVENT_TIME,
    MESSAGE_ORDER,
    MESSAGE_POSITION,
    NOTIFICATION,
    PREDICTION,
    PREDICTION_KEY,
    SCORE,
    STORED_ALERT,
    build_schema,
)
from txnrisk.sources.connectors import ConnectorTable, open_cassandra_table
from txnrisk.sources.datasets import read_dataset
from txnrisk.sources.tables import EVENT_DATE, Table, extract_date

Store = Table | ConnectorTable

# Each row tracks the latest write sequence number and message position for its key, so stale updates of
# either kind are ignored. Between a sequenced write and a message, the one committed later takes precedence.
ORDERING_SCHEMA = build_schema(build_schema(write_seq=BIGINT), MESSAGE_POSITION)
_PREDICTION_MERGE_RULE = MergeRule(
    PREDICTION_KEY, ["write_seq"], other_order=MESSAGE_ORDER
)
_ALERT_MERGE_RULE = MergeRule(["alert_id"], ["write_seq"], other_order=MESSAGE_ORDER)


def open_prediction_store(
    spark: SparkSession, address: str, start_from: str | None = None
) -> Store:
    """Open the prediction store, which has one row per transaction and model."""
    return _open_store(spark, address, PREDICTION, _PREDICTION_MERGE_RULE, start_from)


def open_existing_prediction_store(spark: SparkSession, address: str) -> Store:
    """Open a prediction store that must exist, so repair jobs don't create an empty one at a mistyped path."""
    if not is_database(address) and not Table(spark, address).exists():
        raise ValueError(f"There is no prediction store at {address}")
    return open_prediction_store(spark, address)


def open_alert_store(
    spark: SparkSession, address: str, start_from: str | None = None
) -> Store:
    """Open the alert store, keyed by alert ID. The serving database table and its copies have only eight columns."""
    schema = STORED_ALERT if start_from or is_database(address) else ALERT
    return _open_store(spark, address, schema, _ALERT_MERGE_RULE, start_from)


def open_score_store(spark: SparkSession, address: str) -> Store:
    """Open the score store, which has the features and probability for each prediction."""
    return _open_store(spark, address, SCORE, _PREDICTION_MERGE_RULE)


def open_outbox_store(spark: SparkSession, address: str) -> Store:
    """Open the outbox, which has one notification per flagged transaction and model for a mailer to consume."""
    return _open_store(spark, address, NOTIFICATION, _PREDICTION_MERGE_RULE)


def open_reject_store(spark: SparkSession, path: str) -> Table:
    """Open the dead-letter table, which has one row per message that could not be scored."""
    return Table(spark, path).declare(REJECTED_MESSAGE, MergeRule(MESSAGE_ORDER))


def read_store(store: Store) -> DataFrame:
    """Read a store, dropping the ordering columns used only for merging."""
    return store.read().drop(*ORDERING_SCHEMA.names)


def read_predictions(spark: SparkSession, address: str) -> DataFrame:
    """Read predictions from a store or plain Parquet without creating a table."""
    return (
        open_prediction_store(spark, address).read()
        if is_database(address)
        else read_dataset(spark, address, PREDICTION)
    )


def read_predictions_by_date_range(
    spark: SparkSession, address: str, start_date: date, end_date: date
) -> DataFrame:
    """Read predictions in an inclusive event date range, with partition pruning if the store is compacted."""
    if not is_database(address) and Table(spark, address).exists():
        predictions = Table(spark, address).read_with_days()
    else:
        predictions = read_predictions(spark, address).withColumn(
            EVENT_DATE, extract_date(EVENT_TIME)
        )
    return predictions.where(col(EVENT_DATE).between(start_date, end_date)).select(
        PREDICTION.names
    )


def read_alerts(spark: SparkSession, address: str) -> DataFrame:
    """Read the eight common alert columns from a store or plain Parquet without creating a table."""
    return (
        open_alert_store(spark, address).read()
        if is_database(address)
        else read_dataset(spark, address, STORED_ALERT)
    )


def is_database(address: str) -> bool:
    return urlsplit(address).scheme == "cassandra"


def _open_store(
    spark: SparkSession,
    address: str,
    schema: StructType,
    merge_rule: MergeRule,
    start_from: str | None = None,
) -> Store:
    if not is_database(address):
        timestamp_col = EVENT_TIME if EVENT_TIME in schema.names else None
        return Table(spark, address).declare(
            build_schema(schema, ORDERING_SCHEMA), merge_rule, start_from, timestamp_col
        )
    if start_from:
        raise ValueError("Only a store on a file system can start from another dataset")
    url = urlsplit(address)
    return open_cassandra_table(
        spark, url.netloc, url.path.strip("/"), schema, merge_rule
    )
