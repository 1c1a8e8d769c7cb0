"""Model evaluation queries for holdout scores and production predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.models.catalog import load_models
from txnrisk.models.diagnostics import boosting_curve, serving_skew
from txnrisk.operators import evaluation
from txnrisk.queries import sql_parts as sql
from txnrisk.sources.datasets import read_standard_tables, get_standard_table_path

_SCORES = """(SELECT model, is_fraud, probability[2] AS score FROM holdout_scores
    WHERE is_fraud IN (0, 1) AND NOT isnan(score))"""


def auc_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each model."""
    return evaluation.auc_roc(read_standard_tables(spark, data_dir, "holdout_scores"))


AUC_ROC_SQL = f"""
SELECT model, count(*) FILTER (WHERE is_fraud = 1) AS fraud_rows, count(*) - fraud_rows AS legit_rows,
    (sum(mid_rank * is_fraud) - fraud_rows * (fraud_rows + 1) / 2) / nullif(fraud_rows * legit_rows, 0) AS auc
FROM (SELECT *,
        rank() OVER (PARTITION BY model ORDER BY score)
            + (count(*) OVER (PARTITION BY model, score) - 1) / 2 AS mid_rank
    FROM {_SCORES})
GROUP BY model"""


def auc_roc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC from sketches, for holdout sets too large to sort."""
    return evaluation.approximate_auc_roc(
        read_standard_tables(spark, data_dir, "holdout_scores")
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy and weighted F1 for each model.

    Fraud-class metrics are included because the overall metrics can mask poor fraud detection.
    """
    return evaluation.classification_metrics(
        read_standard_tables(spark, data_dir, "holdout_scores")
    )


CLASSIFICATION_METRICS_SQL = f"""
SELECT model, {sql.confusion_counts("is_fraud", "prediction = 1")}, (tp + tn) / count(*) AS accuracy,
    ((tp + fn) * 2 * tp / greatest(2 * tp + fp + fn, 1) + (tn + fp) * 2 * tn / greatest(2 * tn + fp + fn, 1)) / count(*)
        AS weighted_f1,
    tp / greatest(tp + fp, 1) AS fraud_precision, tp / greatest(tp + fn, 1) AS fraud_recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS fraud_f1, (tn + fp) / count(*) AS baseline_accuracy
FROM holdout_scores WHERE is_fraud IN (0, 1) AND prediction IN (0, 1) GROUP BY model"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC and precision-recall points to show the recall vs. false positive trade-off."""
    return evaluation.threshold_sweep(
        read_standard_tables(spark, data_dir, "holdout_scores")
    )


THRESHOLD_SWEEP_SQL = f"""
SELECT model, cut::INTEGER AS threshold_percent, {sql.confusion_counts("is_fraud", "score > cut / 100")},
    tp / nullif(tp + fn, 0) AS recall, tp / nullif(tp + fp, 0) AS "precision",
    fp / nullif(fp + tn, 0) AS false_alarm_rate
FROM (SELECT *, unnest(range(101)) AS cut FROM {_SCORES}) GROUP BY model, cut"""


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed fraud rate in ten equal-width probability bins for each model."""
    return evaluation.calibration(
        read_standard_tables(spark, data_dir, "holdout_scores"), bins=10
    )


SCORE_CALIBRATION_SQL = f"""
SELECT model, least(floor(score * 10), 9)::INTEGER AS band_no, count(*) AS scored_rows,
    count(*) FILTER (WHERE is_fraud = 1) AS fraud_rows, avg(score) AS mean_score, avg(is_fraud) AS fraud_share
FROM {_SCORES} WHERE score BETWEEN 0 AND 1 GROUP BY 1, 2"""


def live_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate stored predictions against ground-truth labels by model and week."""
    predictions = read_standard_tables(spark, data_dir, "stored_predictions")
    return evaluation.weekly_quality(
        predictions, read_standard_tables(spark, data_dir, "txn_test")
    )


LIVE_MODEL_QUALITY_SQL = f"""
SELECT model, date_trunc('week', {sql.TIME})::DATE AS week_start, {sql.confusion_counts("label", "prediction = 1")},
    count(*) - count(label) AS unlabelled, {sql.PRECISION_AND_RECALL},
    sum(if(label = 1 AND prediction = 1, {sql.AMOUNT}, 0)) AS caught_amount,
    sum(if(label = 1 AND prediction = 0, {sql.AMOUNT}, 0)) AS missed_amount
FROM stored_predictions LEFT JOIN {sql.LABELS} USING (transaction_id)
WHERE prediction IN (0, 1) AND {sql.TIME} IS NOT NULL GROUP BY 1, 2"""


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the agreement between each pair of models on the transactions both scored."""
    return evaluation.model_agreement(
        read_standard_tables(spark, data_dir, "stored_predictions")
    )


MODEL_AGREEMENT_SQL = """
SELECT a.model AS model_a, b.model AS model_b, count(*) AS shared_count,
    count(*) FILTER (WHERE a.prediction + b.prediction = 2) AS both_flagged,
    count(*) FILTER (WHERE a.prediction > b.prediction) AS only_a,
    count(*) FILTER (WHERE a.prediction < b.prediction) AS only_b,
    count(*) FILTER (WHERE a.prediction + b.prediction = 0) AS neither,
    (both_flagged + neither) / shared_count AS agreement,
    both_flagged / nullif(both_flagged + only_a + only_b, 0) AS flag_overlap
FROM stored_predictions AS a JOIN stored_predictions AS b USING (transaction_id)
WHERE a.model < b.model AND a.prediction IN (0, 1) AND b.prediction IN (0, 1) GROUP BY 1, 2"""


def serving_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the training-serving skew caused by setting 7 of the 14 features to zero."""
    models = load_models(spark, get_standard_table_path(data_dir, "saved_models"))
    return serving_skew(read_standard_tables(spark, data_dir, "txn_test"), models)


_FEATURE_SET_VARIANTS = (
    f"(SELECT *, unnest([14, 7]) AS known FROM txn_test WHERE {sql.SERVABLE})"
)
SERVING_SKEW_REPORT_SQL = f"""{sql.scoring(_FEATURE_SET_VARIANTS, f"list_resize(({sql.ALL_INPUTS})[:known], 14, 0)")}
SELECT model, count(row_no) AS scored_rows, count(*) FILTER (WHERE a.verdict = 1) AS flagged_full,
    count(*) FILTER (WHERE b.verdict = 1) AS flagged_zeroed,
    count(*) FILTER (WHERE a.verdict <> b.verdict) AS changed_rows,
    count(*) FILTER (WHERE a.verdict = 1 AND a.is_fraud = 1) AS caught_full,
    count(*) FILTER (WHERE b.verdict = 1 AND a.is_fraud = 1) AS caught_zeroed,
    avg(abs(a.probability - b.probability)) AS mean_probability_gap
FROM (FROM scored WHERE known = 14) AS a JOIN (FROM scored WHERE known = 7) AS b USING (row_no, model)
RIGHT JOIN saved_models USING (model) GROUP BY model"""


def boosting_round_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the served GBT model on the test set after each boosting round, to help choose the tree count."""
    (model,) = load_models(
        spark, get_standard_table_path(data_dir, "saved_models"), ["GBT"]
    )
    return boosting_curve(read_standard_tables(spark, data_dir, "txn_test"), model)


_LABELLED_TEST_ROWS = f"(FROM txn_test WHERE {sql.TRAINABLE})"
BOOSTING_ROUND_CURVE_SQL = f"""{sql.scoring(_LABELLED_TEST_ROWS, sql.ALL_INPUTS, "saved.model = 'GBT'")}
SELECT tree_no::INTEGER AS round_no, {sql.confusion_counts("is_fraud", "so_far > 0.5")},
    avg(-ln(if(is_fraud = 1, so_far, 1 - so_far))) AS log_loss
FROM (SELECT tree_no, is_fraud,
        1 / (1 + exp(-2 * (intercept + sum(output) OVER (PARTITION BY case_no ORDER BY tree_no)))) AS so_far
    FROM cases JOIN leaves USING (case_no))
RIGHT JOIN (SELECT DISTINCT tree_no FROM tree_nodes WHERE model = 'GBT') USING (tree_no)
GROUP BY tree_no"""
