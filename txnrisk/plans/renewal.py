"""Model maintenance jobs: random forest tuning, retraining and champion/challenger promotion."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    conv,
    desc_nulls_last,
    first,
    lit,
    md5,
    substring,
    when,
)

from txnrisk.models.catalog import load_models, save_model
from txnrisk.models.fitted import ALL_MODELS
from txnrisk.models.scoring import holdout_rows, score_models
from txnrisk.models.training_data import (
    HOLDOUT,
    TRAIN,
    TrainingSet,
    is_training_row,
    split_valid_transactions,
)
from txnrisk.operators.cleaning import is_trainable
from txnrisk.operators.evaluation import auc_roc
from txnrisk.operators.keyed import get_latest_per_key
from txnrisk.operators.messages import parse_transactions
from txnrisk.operators.reshape import combine_datasets, values_to_df
from txnrisk.plans.profiling import read_history
from txnrisk.plans.training import write_model_table
from txnrisk.schemas import MESSAGE_ORDER, SAVED_MODEL, TRANSACTION
from txnrisk.session import checkpointed, run_concurrently, stored, make_work_path
from txnrisk.sources.datasets import read_dataset, read_transactions
from txnrisk.sources.tables import Table
from txnrisk.sources.topics import FolderTopic


def tune_forest_depth(
    spark: SparkSession,
    source: str,
    folder: str,
    depths: Sequence[int] = (3, 5, 8),
    folds: int = 3,
    partitions: int | None = None,
) -> DataFrame:
    """Tune the random forest's max depth by cross-validation, refit on all training rows and save it as ``RF``.

    Returns the ROC AUC per depth and fold, which is also written to ``<folder>/training/depths``. The
    depth with the highest mean AUC is selected, with ties going to the smallest depth. Folds are assigned
    by transaction ID, category means and class weights are computed from the training folds only, and
    holdout rows are excluded.
    """
    if not depths or folds < 2:
        raise ValueError("Cross-validation needs a depth and at least two folds")
    transactions = read_transactions(spark, source)
    train_df = split_valid_transactions(transactions).where(is_training_row())
    fold_id = (
        conv(substring(md5(concat(lit("42:"), "trans_num")), -4, 4), 16, 10).cast("int")
        % folds
    )

    def evaluate_fold(fold: int) -> DataFrame:
        data = TrainingSet.of_split(
            train_df.withColumn(
                "split", when(fold_id == fold, HOLDOUT).otherwise(TRAIN)
            )
        )
        data = data.in_shared_folder()
        forests = {
            depth: data.fit("RF", partitions, maxDepth=depth)
            for depth in sorted(set(depths))
        }
        scored = (
            forest.with_probability(data.holdout).withColumn("model", lit(d))
            for d, forest in forests.items()
        )
        auc_df = auc_roc(holdout_rows(combine_datasets(*scored)))
        return (
            values_to_df(spark, "model", list(forests))
            .join(auc_df, "model", "left")
            .selectExpr(
                "model AS max_depth",
                f"{fold} AS fold",
                f"{sum(data.sizes.train.values())}L AS train_rows",
                f"{sum(data.sizes.holdout.values())}L AS fold_rows",
                f"{data.sizes.holdout[1]}L AS fold_frauds",
                "auc",
            )
        )

    # These windows stay small because there is only one row per depth and fold.
    fold_metrics = combine_datasets(
        *run_concurrently(
            spark, *(partial(evaluate_fold, fold) for fold in range(folds))
        )
    )
    depth_window = (
        Window.partitionBy("max_depth").orderBy("fold").rowsBetween(-folds, folds)
    )
    best_depth = first("max_depth").over(
        Window.orderBy(desc_nulls_last("mean_auc"), "max_depth")
    )
    cv_metrics = fold_metrics.withColumn("mean_auc", avg("auc").over(depth_window))
    report = checkpointed(
        cv_metrics.withColumn("chosen", col("max_depth") == best_depth)
    )

    full_data = TrainingSet.of(transactions).in_shared_folder()
    save_model(
        spark,
        full_data.fit(
            "RF", partitions, maxDepth=report.where("chosen").first().max_depth
        ),
        folder,
    )
    return Table(spark, f"{folder}/training/depths").replace(report).read()


def retrain_and_promote(
    spark: SparkSession,
    sources: Sequence[str],
    recording: str,
    table: str,
    partitions: int | None = None,
) -> DataFrame:
    """Retrain all models and promote each candidate to the exported model table if it outperforms the served model.

    Both are evaluated by ROC AUC on the recorded messages, using the latest labelled version of each
    transaction that is not in the training data. The table is replaced atomically at the end, so a
    failed run leaves the served models unchanged. Returns the comparison.
    """
    served_models = load_models(spark, table, ALL_MODELS)
    history = read_history(spark, sources).where(is_trainable())
    data = TrainingSet.of(history, train=1.0).in_shared_folder()
    candidate_models = run_concurrently(
        spark, *(partial(data.fit, name, partitions) for name in ALL_MODELS)
    )
    candidate_table = make_work_path(spark, "candidates")
    candidate_rows = write_model_table(spark, candidate_models, candidate_table)

    labelled_df = parse_transactions(FolderTopic(recording).read(spark)).where(
        is_trainable()
    )
    latest_df = get_latest_per_key(labelled_df, ["trans_num"], MESSAGE_ORDER).select(
        TRANSACTION.names
    )
    eval_df = stored(
        latest_df.join(
            history.select("trans_num").distinct(), "trans_num", "left_anti"
        ),
        "unseen",
    )
    served_auc, candidate_auc = (
        auc_roc(holdout_rows(score_models(eval_df, models)))
        for models in (served_models, load_models(spark, candidate_table))
    )
    auc_df = served_auc.withColumnRenamed("auc", "served_auc").join(
        candidate_auc.select("model", "auc"), "model"
    )
    comparison = (
        values_to_df(spark, "model", ALL_MODELS)
        .join(auc_df, "model", "left")
        .selectExpr(
            "model",
            f"{sum(data.sizes.train.values())}L AS train_rows",
            "coalesce(fraud_rows + legit_rows, 0) AS judged_rows",
            "coalesce(fraud_rows, 0) AS judged_frauds",
            "served_auc",
            "auc AS candidate_auc",
            "coalesce(auc > served_auc, false) AS promoted",
        )
    )
    comparison = checkpointed(comparison)

    is_promoted = col("model").isin(
        [row.model for row in comparison.where("promoted").collect()]
    )
    retained_rows = read_dataset(spark, table, SAVED_MODEL).where(~is_promoted)
    Table(spark, table).replace(
        retained_rows.unionByName(candidate_rows.where(is_promoted))
    )
    return comparison
