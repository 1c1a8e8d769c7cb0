"""Feature engineering, training data preparation and model training on historical transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from txnrisk.models import diagnostics, training_data
from txnrisk.operators.features import (
    FEATURES,
    CategoryMeans,
    build_features,
    drop_non_features,
)
from txnrisk.plans import renewal, training
from txnrisk.queries import sql_parts as sql
from txnrisk.schemas import HISTORY_TABLES, LABEL
from txnrisk.session import make_work_path
from txnrisk.sources.datasets import read_standard_tables, get_standard_table_path
from txnrisk.sources.tables import Table

_SPLIT_ROWS = f"(SELECT *, md5('42:' || trans_num) < 'cccd' AS trains FROM txn_train WHERE {sql.TRAINABLE})"


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 14 numeric model features for each transaction, without identifying or string columns."""
    history = read_standard_tables(spark, data_dir, "txn_train")
    return drop_non_features(
        build_features(history, CategoryMeans.of(history)),
        before=["row_no"],
        after=[LABEL],
    )


FEATURE_TABLE_SQL = f"""
SELECT row_no, {", ".join(f'{feature} AS "{name}"' for name, feature in sql.FEATURES.items())}, is_fraud
FROM (SELECT *, avg({sql.finite("amt")}) OVER (PARTITION BY category) AS mean_amt FROM txn_train)"""


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the history 80/20 into train and holdout sets by a seeded row hash, independent of partitioning."""
    history = read_standard_tables(spark, data_dir, "txn_train").select("row_no", LABEL)
    return training_data.split_train_test(history, train=0.8, seed=42, key="row_no")


SPLIT_RANDOM_SQL = """
SELECT row_no, is_fraud, if(md5('42:' || row_no) < 'cccd', 'train', 'holdout') AS split FROM txn_train"""


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class weights that balance the minority fraud class against the legitimate class in training."""
    return training_data.class_weights(
        training_data.split_valid_transactions(
            read_standard_tables(spark, data_dir, "txn_train")
        )
    )


CLASS_WEIGHTS_SQL = f"""
SELECT is_fraud, count(*) FILTER (WHERE trains) AS train_rows, count(*) - train_rows AS holdout_rows,
    sum(train_rows) OVER () / (2 * train_rows) AS class_weight
FROM {_SPLIT_ROWS} GROUP BY is_fraud"""


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training data with a deterministic split, features free of holdout leakage, and class weights."""
    dataset = training.prepare_training_set(
        spark,
        get_standard_table_path(data_dir, "txn_train"),
        make_work_path(spark, "models"),
    )
    return dataset.rows.select(
        "row_no", "split", LABEL, array(*FEATURES).alias("features"), "class_weight"
    )


TRAINING_SET_SQL = f"""
SELECT row_no, if(trains, 'train', 'holdout') AS split, is_fraud, {sql.ALL_INPUTS} AS features,
    CASE WHEN trains THEN count(*) OVER (PARTITION BY trains) / (2 * count(*) OVER (PARTITION BY trains, is_fraud))
    END AS class_weight
FROM (SELECT *, CASE WHEN trains THEN {sql.finite("amt")} END AS learned,
        coalesce(avg(learned) OVER (PARTITION BY category), avg(learned) OVER ()) AS mean_amt
    FROM {_SPLIT_ROWS})"""


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a random forest, and return its predictions on the holdout set."""
    return _train_and_score_holdout(spark, data_dir, "RF")


def train_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a gradient-boosted tree model, and return its predictions on the holdout set."""
    return _train_and_score_holdout(spark, data_dir, "GBT")


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a logistic regression, and return its predictions on the holdout set."""
    return _train_and_score_holdout(spark, data_dir, "LR")


def get_logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the converged coefficients of the weighted logistic regression, for model explainability."""
    dataset = training_data.TrainingSet.of(
        read_standard_tables(spark, data_dir, "txn_train")
    ).in_shared_folder()
    return diagnostics.logistic_terms(dataset.train, dataset.fit("LR"))


def train_and_compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train all three classifiers and compare them on the holdout set."""
    return training.train_and_compare(
        spark,
        get_standard_table_path(data_dir, "txn_train"),
        make_work_path(spark, "models"),
    )


def evaluate_on_test_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train all three classifiers on the history and evaluate them on the out-of-time test set."""
    return training.evaluate_out_of_time(
        spark, *(get_standard_table_path(data_dir, name) for name in HISTORY_TABLES)
    )


def train_and_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a random forest, then publish the test set and score it as a stream."""
    train_path, test_path = (
        get_standard_table_path(data_dir, name) for name in HISTORY_TABLES
    )
    return training.train_then_serve(
        spark, train_path, test_path, make_work_path(spark, "serving"), "RF"
    )


def export_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train all three classifiers and export them as rows in the saved-model format used for scoring."""
    return training.train_and_export(
        spark,
        get_standard_table_path(data_dir, "txn_train"),
        make_work_path(spark, "exported"),
    )


def cross_validate_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate forest depths 3, 5 and 8 on three training folds; return the ROC AUCs and selected depth."""
    return renewal.tune_forest_depth(
        spark,
        get_standard_table_path(data_dir, "txn_train"),
        make_work_path(spark, "models"),
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train challengers on both history tables and compare them with the served models on newer topic data."""
    served_models = Table(spark, make_work_path(spark, "served")).replace(
        read_standard_tables(spark, data_dir, "saved_models")
    )
    history_paths = [get_standard_table_path(data_dir, name) for name in HISTORY_TABLES]
    return renewal.retrain_and_promote(
        spark,
        history_paths,
        get_standard_table_path(data_dir, "txn_messages"),
        served_models.path,
    )


def _train_and_score_holdout(
    spark: SparkSession, data_dir: str, model_name: str
) -> DataFrame:
    holdout = training.train_model(
        spark,
        get_standard_table_path(data_dir, "txn_train"),
        make_work_path(spark, "models"),
        model_name,
    )
    return holdout.selectExpr(
        "row_no",
        LABEL,
        "probability[1] AS probability",
        "int(prediction) AS prediction",
    )
