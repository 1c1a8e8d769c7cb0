"""Tests for model metrics against hand-computed values and MLlib's evaluators."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)

from tests.comparing import assert_same_rows, collect_rows
from tests.samples import table
from txnrisk.operators import evaluation
from txnrisk.schemas import HOLDOUT_SCORE
from txnrisk.sources.datasets import read_standard_tables


def holdout(spark, labels, scores):
    rows = [
        ("M", label, float(score > 0.5), [1 - score, score])
        for label, score in zip(labels, scores)
    ]
    return table(spark, HOLDOUT_SCORE, rows)


def test_auc_roc_counts_ties_as_half(spark):
    assert collect_rows(
        evaluation.auc_roc(holdout(spark, [0, 0, 1, 1], [0.1, 0.4, 0.4, 0.8]))
    ) == [("M", 2, 2, 0.875)]


def test_f1_is_weighted_by_class_size(spark):
    metrics = evaluation.classification_metrics(
        holdout(spark, [0, 0, 0, 1], [0.0, 0.0, 1.0, 1.0])
    ).first()
    assert (
        metrics.accuracy,
        metrics.weighted_f1,
        metrics.fraud_precision,
    ) == pytest.approx((0.75, 23 / 30, 0.5))


def test_score_equal_to_threshold_is_not_flagged(spark):
    sweep_df = evaluation.threshold_sweep(
        holdout(spark, [1] * 101, [percent / 100 for percent in range(101)])
    )
    assert sorted(collect_rows(sweep_df.select("threshold_percent", "tp"))) == [
        (threshold, 100 - threshold) for threshold in range(101)
    ]


def test_calibration_assigns_probability_one_to_last_bin(spark):
    bins_df = evaluation.calibration(
        holdout(spark, [0, 0, 1, 1], [0.2, 0.5, 1.0, 7.0]), bins=2
    )
    assert_same_rows(
        collect_rows(bins_df), [("M", 0, 1, 0, 0.2, 0.0), ("M", 1, 2, 1, 0.75, 0.5)]
    )


def test_metrics_match_mllib_evaluators(spark, small_dir):
    scores_df = read_standard_tables(spark, small_dir, "holdout_scores").where(
        "model = 'GBT' AND is_fraud IS NOT NULL"
    )
    mllib_df = scores_df.selectExpr(
        "double(is_fraud) AS label", "prediction", "probability[1] AS rawPrediction"
    )
    metrics = (
        evaluation.classification_metrics(scores_df)
        .join(evaluation.auc_roc(scores_df), "model")
        .first()
    )
    assert metrics.auc == pytest.approx(
        BinaryClassificationEvaluator(numBins=0).evaluate(mllib_df)
    )
    assert metrics.accuracy == pytest.approx(
        MulticlassClassificationEvaluator(metricName="accuracy").evaluate(mllib_df)
    )
    assert metrics.weighted_f1 == pytest.approx(
        MulticlassClassificationEvaluator(metricName="f1").evaluate(mllib_df)
    )
