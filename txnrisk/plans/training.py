"""Training jobs: prepare the data, then fit, save and evaluate the classifiers.

A model folder contains one entry per model (``GBT``, ``RF``, ``LR``), which the scoring jobs load,
and the tables ``training_set``, ``unusable_rows``, ``category_means``, ``holdout/<model>`` and
``comparison`` under ``training``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, isnotnull, lit

from txnrisk.models.catalog import load_models, save_model
from txnrisk.models.export import as_saved_model
from txnrisk.models.fitted import ALL_MODELS, Model, check_model_names
from txnrisk.models.scoring import holdout_rows, score_models
from txnrisk.models.training_data import (
    TrainingSet,
    is_training_row,
    split_valid_transactions,
    unusable_rows,
)
from txnrisk.operators.cleaning import is_servable, is_trainable
from txnrisk.operators.evaluation import auc_roc, classification_metrics
from txnrisk.operators.keyed import get_latest_per_key, row_id_columns
from txnrisk.operators.reshape import combine_datasets, values_to_df
from txnrisk.plans.ingest import publish_file
from txnrisk.schemas import PREDICTION_KEY
from txnrisk.session import run_concurrently, stored
from txnrisk.sources.datasets import read_dataset, read_transactions
from txnrisk.sources.tables import Table
from txnrisk.sources.topics import FolderTopic
from txnrisk.streaming.scoring import ScoringOutputs, score_topic


def prepare_training_set(
    spark: SparkSession, source: str, folder: str, train: float = 0.8
) -> TrainingSet:
    """Write the training and holdout rows, the category means and the unusable rows to ``<folder>/training``.

    Fails before writing anything if a class has no training rows.
    """
    transactions = read_transactions(spark, source)
    data = TrainingSet.of(transactions, train)
    training_set_table, _, _ = run_concurrently(
        spark,
        lambda: _training_table(spark, folder, "training_set").replace(
            data.rows, partition_by=["split"]
        ),
        lambda: _training_table(spark, folder, "unusable_rows").replace(
            unusable_rows(transactions)
        ),
        lambda: _training_table(spark, folder, "category_means").replace(
            data.means.as_table()
        ),
    )
    return replace(data, rows=training_set_table.read())


def train_model(
    spark: SparkSession,
    source: str,
    folder: str,
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """Fit and save one model, and return its holdout scores."""
    check_model_names([name])
    return _fit_save_and_score(
        spark, prepare_training_set(spark, source, folder), folder, name, partitions
    )


def train_and_compare(
    spark: SparkSession,
    source: str,
    folder: str,
    names: Sequence[str] = ALL_MODELS,
    partitions: int | None = None,
) -> DataFrame:
    """Fit and save the named models concurrently, then write and return their holdout metrics.

    Metrics are unweighted, are computed from the saved holdout scores, and are 0 where undefined.
    """
    check_model_names(names)
    data = prepare_training_set(spark, source, folder)
    fit_tasks = (
        partial(_fit_save_and_score, spark, data, folder, name, partitions)
        for name in names
    )
    comparison = _compute_metrics(
        combine_datasets(*run_concurrently(spark, *fit_tasks)), names
    ).select(
        "model",
        _row_count(data.sizes.train).alias("train_rows"),
        _row_count(data.sizes.holdout).alias("holdout_rows"),
        "auc",
        "accuracy",
        col("weighted_f1").alias("f1"),
        "fraud_precision",
        "fraud_recall",
    )
    return (
        _training_table(spark, folder, "comparison")
        .replace(comparison.na.fill(0.0))
        .read()
    )


def export_models(
    spark: SparkSession, folder: str, table: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Overwrite ``table`` with the numeric parameters of the trained models in ``folder``, one row per model.

    Every scoring job accepts this table in place of the folder, and then does not require MLlib.
    """
    return write_model_table(spark, load_models(spark, folder, names), table)


def train_and_export(
    spark: SparkSession, source: str, table: str, partitions: int | None = None
) -> DataFrame:
    """Fit all models as in ``train_and_compare`` and export them to ``table`` as in ``export_models``.

    Returns the table with each model's ``fitted_mean_probability`` over the holdout rows with a non-null
    category. It is computed from the pre-export models, so consumers can use it to validate the export.
    """
    transactions = read_transactions(spark, source)
    data = TrainingSet.of(transactions).in_shared_folder()
    models = run_concurrently(
        spark, *(partial(data.fit, name, partitions) for name in ALL_MODELS)
    )
    holdout = split_valid_transactions(transactions).where(
        ~is_training_row() & isnotnull("category")
    )
    means = (
        score_models(holdout, models)
        .groupBy("model")
        .agg(avg("probability").alias("fitted_mean_probability"))
    )
    return write_model_table(spark, models, table).join(means, "model", "left")


def write_model_table(
    spark: SparkSession, models: Sequence[Model], table: str
) -> DataFrame:
    """Overwrite ``table`` with the numeric parameters of the trained models, and read it back."""
    model_dfs = run_concurrently(
        spark, *(partial(as_saved_model, spark, model) for model in models)
    )
    return Table(spark, table).replace(combine_datasets(*model_dfs)).read()


def evaluate_out_of_time(
    spark: SparkSession,
    history: str,
    later: str,
    names: Sequence[str] = ALL_MODELS,
    partitions: int | None = None,
) -> DataFrame:
    """Fit the named models on the full history and evaluate them on a later file to estimate serving performance."""
    check_model_names(names)
    data = TrainingSet.of(
        read_transactions(spark, history), train=1.0
    ).in_shared_folder()
    models = run_concurrently(
        spark, *(partial(data.fit, name, partitions) for name in names)
    )
    scored = score_models(read_transactions(spark, later).where(is_trainable()), models)
    metrics = _compute_metrics(
        stored(holdout_rows(scored), "later-scores"), names
    ).na.fill(0, ["tp", "fp", "fn", "tn"])
    return metrics.withColumn("train_rows", _row_count(data.sizes.train)).selectExpr(
        "model",
        "train_rows",
        "tp + fp + fn + tn AS test_rows",
        "tp + fn AS test_frauds",
        "tp AS caught",
        "fp AS false_alarms",
        "auc",
    )


def train_then_serve(
    spark: SparkSession,
    history: str,
    later: str,
    folder: str,
    name: str = "RF",
    partitions: int | None = None,
) -> DataFrame:
    """Run end to end: train and save a model, publish a later file, and score that stream with the saved model.

    Returns each streaming prediction with ``batch_probability``, the in-memory model's score for the
    same row read directly from the file. Any difference between them indicates a serving bug.
    """
    check_model_names([name])
    model_dir = f"{folder}/models"
    topic = FolderTopic(f"{folder}/topic")
    outputs = ScoringOutputs.under(folder, "scores")
    data = prepare_training_set(spark, history, model_dir, train=1.0)
    model, _ = run_concurrently(
        spark,
        partial(data.fit, name, partitions),
        partial(publish_file, spark, later, topic),
    )
    save_model(spark, model, model_dir)
    score_topic(
        spark,
        topic,
        model_dir,
        outputs,
        f"{folder}/checkpoint",
        [name],
        full_features=True,
    ).awaitTermination()

    servable_df = read_transactions(spark, later).where(is_servable())
    batch_scores = get_latest_per_key(
        score_models(servable_df, [model]), ["trans_num"], row_id_columns(servable_df)
    ).selectExpr(
        "trans_num AS transaction_id", "model", "probability AS batch_probability"
    )
    stream_scores = read_dataset(spark, outputs.scores).select(
        *PREDICTION_KEY, "probability"
    )
    stream_predictions = read_dataset(spark, outputs.predictions).join(
        stream_scores, list(PREDICTION_KEY)
    )
    comparison = stream_predictions.join(batch_scores, list(PREDICTION_KEY), "left")
    return comparison.select(
        *PREDICTION_KEY, "amt", "probability", "batch_probability", "prediction"
    )


def _training_table(spark: SparkSession, folder: str, name: str) -> Table:
    return Table(spark, f"{folder}/training/{name}")


def _fit_save_and_score(
    spark: SparkSession, data: TrainingSet, folder: str, name: str, partitions: int
) -> DataFrame:
    """Fit and save a model, then score the holdout set with the reloaded copy so metrics reflect what is served."""
    save_model(spark, data.fit(name, partitions), folder)
    (reloaded_model,) = load_models(spark, folder, [name])
    scored = reloaded_model.with_probability(data.holdout).withColumn(
        "model", lit(name)
    )
    return (
        _training_table(spark, folder, f"holdout/{name}")
        .replace(holdout_rows(scored, row_id_columns(scored)))
        .read()
    )


def _compute_metrics(holdout: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return one row of metrics per model name, with nulls for models that have no scored rows."""
    names_df = values_to_df(holdout.sparkSession, "model", names)
    return names_df.join(classification_metrics(holdout), "model", "left").join(
        auc_roc(holdout), "model", "left"
    )


def _row_count(class_counts: dict[int, int]) -> Column:
    return lit(sum(class_counts.values())).cast("bigint")
