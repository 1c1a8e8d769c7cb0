"""Queries for batch scoring and prediction store maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.plans.store import (
    apply_writes,
    backfill_predictions,
    create_store,
    explain_predictions,
    rescore_predictions,
    score_file,
)
from txnrisk.queries import sql_parts as sql
from txnrisk.session import make_work_path
from txnrisk.sources.datasets import get_standard_table_path


def score_models_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with every saved model, using the full set of training features."""
    source_path = get_standard_table_path(data_dir, "txn_test")
    models_path = get_standard_table_path(data_dir, "saved_models")
    return score_file(spark, source_path, models_path, make_work_path(spark, "scores"))


SCORE_MODELS_BATCH_SQL = f"""{sql.scoring(f"(FROM txn_test WHERE {sql.SERVABLE})", sql.ALL_INPUTS)}
SELECT row_no, model, trans_num AS transaction_id, probability, verdict AS prediction FROM scored"""


def explain_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each flagged test transaction, find the features that would flip the prediction if set to typical values."""
    return explain_predictions(
        spark,
        get_standard_table_path(data_dir, "txn_test"),
        get_standard_table_path(data_dir, "saved_models"),
    )


def upsert_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending writes into a copy of the prediction store and return the updated copy."""
    writes_path = get_standard_table_path(data_dir, "prediction_writes")
    return apply_writes(
        spark,
        writes_path,
        _copy_store(spark, data_dir),
        quarantine=make_work_path(spark, "keyless-writes"),
    )


UPSERT_PREDICTIONS_SQL = f"SELECT * FROM {sql.UPDATED_STORE}"


def backfill_missing_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing predictions for replayed transactions into a copy of the store and return the added rows."""
    source_path = get_standard_table_path(data_dir, "txn_test")
    models_path = get_standard_table_path(data_dir, "saved_models")
    return backfill_predictions(
        spark, source_path, models_path, _copy_store(spark, data_dir)
    )


_UNSCORED_TRANSACTIONS = f"""(SELECT *, trans_num AS transaction_id FROM txn_test
    WHERE {sql.SERVABLE} AND trans_num NOT IN (SELECT transaction_id FROM stored_predictions WHERE model = 'GBT')
    QUALIFY row_no = max(row_no) OVER (PARTITION BY trans_num))"""
BACKFILL_MISSING_PREDICTIONS_SQL = f"""{sql.scoring(_UNSCORED_TRANSACTIONS, sql.FIELD_INPUTS, "saved.model = 'GBT'")}
{sql.SCORED_PREDICTIONS}"""


def rescore_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore a copy of the store with the current models and return the old and new predictions."""
    return rescore_predictions(
        spark,
        get_standard_table_path(data_dir, "saved_models"),
        _copy_store(spark, data_dir),
    )


_STORED_ROWS = f"(SELECT * RENAME (model AS own_model) FROM stored_predictions WHERE {sql.TIME} IS NOT NULL)"
RESCORE_STORE_SQL = f"""{sql.scoring(_STORED_ROWS, sql.ALL_INPUTS, "saved.model = own_model")}
SELECT transaction_id, model, scored.prediction AS old_prediction, verdict AS prediction,
    verdict IS DISTINCT FROM scored.prediction AS changed
FROM scored"""


def _copy_store(spark: SparkSession, data_dir: str) -> str:
    store_path = make_work_path(spark, "store")
    create_store(
        spark,
        store_path,
        start_from=get_standard_table_path(data_dir, "stored_predictions"),
    )
    return store_path
