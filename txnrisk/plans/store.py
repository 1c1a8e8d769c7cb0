"""Batch scoring and prediction store maintenance: applying pending writes, backfilling and rescoring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from txnrisk.functions.times import is_valid_timestamp
from txnrisk.models.catalog import load_models
from txnrisk.models.diagnostics import explain_flags
from txnrisk.models.fitted import DEFAULT_MODELS
from txnrisk.models.scoring import to_prediction_records, score_models
from txnrisk.operators.cleaning import is_servable
from txnrisk.operators.keyed import MergeRule, get_latest_per_key, row_id_columns
from txnrisk.operators.lookup import Lookup
from txnrisk.operators.reshape import combine_datasets
from txnrisk.operators.writes import has_key
from txnrisk.schemas import PREDICTION_KEY, PREDICTION_WRITE
from txnrisk.session import run_concurrently, stored
from txnrisk.sources.datasets import read_dataset, read_transactions
from txnrisk.sources.stores import (
    open_existing_prediction_store,
    open_prediction_store,
    read_store,
)
from txnrisk.sources.tables import Table


def score_file(
    spark: SparkSession,
    source: str,
    models: str,
    table: str,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Score a transaction file with the named models (default: all), overwrite ``table`` and return it.

    All 14 features are computed as in training. Rows without an ID or a valid timestamp are dropped.
    """
    transactions = read_transactions(spark, source).where(is_servable())
    scores = score_models(transactions, load_models(spark, models, names)).select(
        *row_id_columns(transactions),
        "model",
        col("trans_num").alias("transaction_id"),
        "probability",
        "prediction",
    )
    return Table(spark, table).replace(scores).read()


def explain_predictions(
    spark: SparkSession, source: str, models: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Explain a file's flagged transactions: find each feature that would clear the flag if set to its baseline."""
    return explain_flags(
        read_transactions(spark, source), load_models(spark, models, names)
    )


def create_store(
    spark: SparkSession, store: str, start_from: str | None = None
) -> None:
    """Create a prediction store, empty or as an independent, writable copy of existing predictions."""
    open_prediction_store(spark, store, start_from)


def apply_writes(
    spark: SparkSession,
    writes: str,
    store: str,
    quarantine: str,
    append_only: bool = False,
) -> DataFrame:
    """Upsert sequenced writes into the prediction store, quarantine those without a key, and return the store.

    The store tracks each row's ``write_seq``, so applying writes is idempotent and order-independent.
    The store is then compacted, unless ``append_only`` defers that to a later ``compact``.
    """
    pending_writes = read_dataset(spark, writes, PREDICTION_WRITE)
    prediction_store = open_prediction_store(spark, store)
    quarantine_table = Table(spark, quarantine).declare(
        PREDICTION_WRITE, MergeRule(["write_seq"])
    )
    run_concurrently(
        spark,
        lambda: prediction_store.upsert(pending_writes.where(has_key())),
        lambda: quarantine_table.upsert(pending_writes.where(~has_key())),
    )
    if isinstance(prediction_store, Table) and not append_only:
        prediction_store.compact()
    return read_store(prediction_store)


def backfill_predictions(
    spark: SparkSession,
    source: str,
    models: str,
    store: str,
    name: str = DEFAULT_MODELS[0],
    full_features: bool = False,
) -> DataFrame:
    """Score a file's transactions that are missing from the store for one model, then upsert and return them.

    Duplicate transactions are deduplicated to the last delivered row before scoring.
    """
    served_models = load_models(spark, models, [name])
    prediction_store = open_existing_prediction_store(spark, store)
    stored_ids = (
        prediction_store.read()
        .where(col("model") == name)
        .select(col("transaction_id").alias("trans_num"))
    )
    transactions = read_transactions(spark, source).where(is_servable())
    # Anti-join on IDs only, to avoid shuffling the many full rows that are already in the store.
    source_ids = transactions.select("trans_num").distinct()
    missing_ids = Lookup(
        source_ids.join(stored_ids, "trans_num", "left_anti"), ["trans_num"]
    )
    missing_df = get_latest_per_key(
        missing_ids.join(transactions, "inner"),
        ["trans_num"],
        row_id_columns(transactions),
    )
    backfill_df = stored(
        to_prediction_records(score_models(missing_df, served_models, full_features)),
        "added-predictions",
    )
    prediction_store.upsert(backfill_df, distinct_keys=True)
    return backfill_df


def rescore_predictions(spark: SparkSession, models: str, store: str) -> DataFrame:
    """Rescore each stored row with the saved model of the same name, and return the old and new predictions.

    Only rows whose prediction changes are rewritten, and their other columns are preserved. Rows from
    other models and rows with an invalid timestamp are neither updated nor returned.
    """
    new_models = load_models(spark, models)
    prediction_store = open_existing_prediction_store(spark, store)
    eligible = (
        prediction_store.read()
        .where(is_valid_timestamp())
        .withColumnRenamed("prediction", "old_prediction")
    )
    # Filter per model so that each row is scored only by its matching model.
    scored_dfs = (
        score_models(eligible.where(col("model") == model.name).drop("model"), [model])
        for model in new_models
    )
    is_changed = ~col("prediction").eqNullSafe(col("old_prediction"))
    report_cols = [*PREDICTION_KEY, "old_prediction", "prediction"]
    row_struct = when(is_changed, struct("*")).alias("row")
    rescored = stored(
        combine_datasets(*scored_dfs).select(
            *report_cols, is_changed.alias("changed"), row_struct
        ),
        "verdicts",
    )
    prediction_store.upsert(
        rescored.where("changed").select("row.*"), distinct_keys=True
    )

    updated = prediction_store.read().join(
        rescored.where("changed").drop("prediction"), list(PREDICTION_KEY)
    )
    return combine_datasets(
        *(
            df.select(*report_cols, "changed")
            for df in (rescored.where("NOT changed"), updated)
        )
    )
