"""Model evaluation metrics for holdout scores and for production predictions once labels are available."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    log2,
    max_by,
    percentile_approx,
    rint,
    sequence,
    signum,
    sort_array,
    struct,
    trunc,
    when,
)

from txnrisk.functions.times import event_date
from txnrisk.functions.values import (
    is_binary,
    nan_to_null,
    safe_divide,
    zero_if_missing,
)
from txnrisk.functions.verdicts import confusion_counts, precision, recall
from txnrisk.operators.keyed import row_id_columns
from txnrisk.operators.profiling import QUANTILE_ACCURACY
from txnrisk.schemas import LABEL

# Score buckets per power of two, from fine to coarse. For any distribution, a fine bucket holds under 2^25
# distinct doubles, a coarse bucket holds 2^20 fine buckets, and about a million coarse buckets cover all doubles.
_SCORE_RESOLUTIONS = (2**28, 2**8)
# Upper bound on the absolute base-2 exponent of a double.
_MAX_BINARY_EXPONENT = 1100

# Number of quantiles used to approximate each class's scores. The AUC error is at most
# 1 / points + 2 / QUANTILE_ACCURACY, which is 0.0014.
_SKETCH_POINTS = 1000


def auc_roc(holdout: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC for each model, or null if either class is absent.

    AUC is the fraction of concordant (fraud, legitimate) pairs, with ties counting as half. To avoid a
    cross join or a single-task sort of a model's scores, adjacent scores are aggregated into progressively
    coarser buckets, each tracking its class counts and concordant pair count.
    """
    buckets = _aggregate_by_score(_select_labelled_scores(holdout), lit(1))
    for resolution in _SCORE_RESOLUTIONS:
        buckets = _merge_buckets(
            buckets.withColumn("cell", _score_bucket(resolution)), "cell"
        )
    return _merge_buckets(buckets).select(
        "model", "fraud_rows", "legit_rows", _auc_from_pair_counts().alias("auc")
    )


def approximate_auc_roc(holdout: DataFrame) -> DataFrame:
    """Estimate each model's ROC AUC to within 0.0014 from per-class quantile sketches, without shuffling raw scores."""
    midpoints = expr(
        f"array({', '.join(f'{(i + 0.5) / _SKETCH_POINTS}D' for i in range(_SKETCH_POINTS))})"
    )
    sketches = (
        _select_labelled_scores(holdout)
        .groupBy("model", LABEL)
        .agg(
            count("*").alias("rows"),
            percentile_approx("score", midpoints, QUANTILE_ACCURACY).alias("points"),
        )
    )
    merged = _merge_buckets(
        _aggregate_by_score(
            sketches.withColumn("score", explode("points")), col("rows")
        )
    )
    counts = (
        expr(f"{name} DIV {_SKETCH_POINTS}").alias(name)
        for name in ("fraud_rows", "legit_rows")
    )
    return merged.select(
        "model", *counts, _auc_from_pair_counts().alias("auc_estimate")
    )


def classification_metrics(holdout: DataFrame) -> DataFrame:
    """Compute confusion counts, accuracy, weighted F1 and fraud-class precision, recall and F1 for each model.

    Accuracy and weighted F1 alone can mask poor performance on the fraud class. ``baseline_accuracy`` is
    the accuracy of never predicting fraud. Ratios with a zero denominator are 0.
    """
    valid_df = holdout.where(is_binary(LABEL) & is_binary("prediction"))
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    positives = tp + fn
    negatives = tn + fp
    errors = fp + fn
    fraud_f1 = safe_divide(2 * tp, 2 * tp + errors)
    legit_f1 = safe_divide(2 * tn, 2 * tn + errors)
    metrics = {
        "accuracy": safe_divide(tp + tn, positives + negatives),
        "weighted_f1": safe_divide(
            fraud_f1 * positives + legit_f1 * negatives, positives + negatives
        ),
        "fraud_precision": safe_divide(tp, tp + fp),
        "fraud_recall": safe_divide(tp, positives),
        "fraud_f1": fraud_f1,
        "baseline_accuracy": safe_divide(negatives, positives + negatives),
    }
    return (
        valid_df.groupBy("model")
        .agg(*confusion_counts(LABEL, "prediction"))
        .withColumns(metrics)
    )


def threshold_sweep(holdout: DataFrame) -> DataFrame:
    """Compute each model's metrics at thresholds from 0% to 100%, flagging scores strictly above the threshold.

    Rows are pre-aggregated by the number of thresholds they exceed, so the sweep reads at most 204 rows per model.
    """
    nearest_threshold = rint(least(greatest("score", lit(0.0)), lit(1.0)) * 100)
    num_exceeded = (
        nearest_threshold + (col("score") > nearest_threshold / 100).cast("int")
    ).alias("passed")
    counts = (
        _select_labelled_scores(holdout).groupBy("model", LABEL, num_exceeded).count()
    )
    by_threshold = counts.withColumn(
        "threshold_percent", explode(sequence(lit(0), lit(100)))
    )
    flagged = col("threshold_percent") < col("passed")
    fraud = col(LABEL) == 1
    conditions = {
        "tp": flagged & fraud,
        "fp": flagged & ~fraud,
        "fn": ~flagged & fraud,
        "tn": ~flagged & ~fraud,
    }
    totals = by_threshold.groupBy("model", "threshold_percent").agg(
        *(
            _sum_if(condition, col("count")).alias(name)
            for name, condition in conditions.items()
        )
    )
    return totals.select(
        "*",
        recall(),
        precision(),
        expr("try_divide(fp, fp + tn)").alias("false_alarm_rate"),
    )


def calibration(holdout: DataFrame, bins: int = 10) -> DataFrame:
    """Compare the mean score with the observed fraud rate for each model and equal-width probability bin.

    Class weighting inflates predicted fraud probabilities, so scores must be calibrated with this table
    before being interpreted as risk. Scores outside [0, 1] are not valid probabilities and are excluded.
    """
    bin_index = (
        least(floor(col("score") * bins), lit(bins - 1)).cast("int").alias("band_no")
    )
    bin_stats = (
        _select_labelled_scores(holdout)
        .where("score BETWEEN 0 AND 1")
        .groupBy("model", bin_index)
        .agg(
            count("*").alias("scored_rows"),
            F.sum(LABEL).alias("fraud_rows"),
            avg("score").alias("mean_score"),
        )
    )
    return bin_stats.withColumn("fraud_share", col("fraud_rows") / col("scored_rows"))


def get_latest_labels(transactions: DataFrame) -> DataFrame:
    """Return (transaction_id, label) from the most recently delivered labelled row of each transaction."""
    labelled = transactions.where(is_binary(LABEL))
    order_cols = row_id_columns(transactions) or [LABEL]
    latest_label = max_by(
        LABEL, struct(*order_cols) if len(order_cols) > 1 else order_cols[0]
    ).alias("label")
    return labelled.groupBy(col("trans_num").alias("transaction_id")).agg(latest_label)


def weekly_quality(predictions: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute classification metrics and caught and missed fraud amounts per model and week (starting Monday)."""
    valid_df = predictions.where(is_binary("prediction")).select(
        "transaction_id",
        "model",
        "prediction",
        trunc(event_date(), "week").alias("week_start"),
        zero_if_missing("amt").alias("amt"),
    )
    labelled = valid_df.where("week_start IS NOT NULL").join(
        get_latest_labels(transactions), "transaction_id", "left"
    )
    counts = labelled.groupBy("model", "week_start").agg(
        *confusion_counts("label", "prediction"),
        count_if(isnull("label")).alias("unlabelled"),
        _sum_if(expr("label = 1 AND prediction = 1"), col("amt")).alias(
            "caught_amount"
        ),
        _sum_if(expr("label = 1 AND prediction = 0"), col("amt")).alias(
            "missed_amount"
        ),
    )
    return counts.select(
        *counts.columns[:-2], precision(), recall(), "caught_amount", "missed_amount"
    )


def model_agreement(predictions: DataFrame) -> DataFrame:
    """Compute the agreement between each pair of models on the transactions that both scored.

    Transactions are first counted by prediction pattern, which has one entry per model. The pairwise
    comparison then runs on the few distinct patterns instead of on every transaction.
    """
    pattern = sort_array(collect_list(struct("model", "prediction"))).alias("pattern")
    valid_df = predictions.where(is_binary("prediction"))
    pattern_counts = (
        valid_df.groupBy("transaction_id").agg(pattern).groupBy("pattern").count()
    )
    model_pairs = pattern_counts.withColumn("a", explode("pattern")).withColumn(
        "b", explode(F.filter("pattern", lambda other: other["model"] > col("a.model")))
    )
    a = col("a.prediction") == 1
    b = col("b.prediction") == 1
    conditions = {
        "both_flagged": a & b,
        "only_a": a & ~b,
        "only_b": ~a & b,
        "neither": ~a & ~b,
    }
    counts = model_pairs.groupBy(
        col("a.model").alias("model_a"), col("b.model").alias("model_b")
    ).agg(
        F.sum("count").alias("shared_count"),
        *(
            _sum_if(condition, col("count")).alias(name)
            for name, condition in conditions.items()
        ),
    )
    return counts.selectExpr(
        "*",
        "(both_flagged + neither) / shared_count AS agreement",
        "try_divide(both_flagged, shared_count - neither) AS flag_overlap",
    )


def _select_labelled_scores(holdout: DataFrame) -> DataFrame:
    """Select labelled rows with their fraud probability as ``score``, dropping null and NaN scores."""
    scores = holdout.where(is_binary(LABEL)).select(
        "model", LABEL, nan_to_null(get("probability", 1)).alias("score")
    )
    return scores.where("score IS NOT NULL")


def _sum_if(condition: Column, value: Column) -> Column:
    return F.sum(when(condition, value).otherwise(0))


def _aggregate_by_score(scores: DataFrame, weight: Column) -> DataFrame:
    """Build one bucket per model and distinct score. All pairs within a bucket are ties."""
    is_fraud = col(LABEL) == 1
    counts = scores.groupBy("model", "score").agg(
        _sum_if(is_fraud, weight).alias("fraud_rows"),
        _sum_if(~is_fraud, weight).alias("legit_rows"),
    )
    return counts.withColumn("right_pairs", expr("fraud_rows / 2 * legit_rows"))


def _merge_buckets(buckets: DataFrame, *group_cols: str) -> DataFrame:
    """Merge score buckets, adding a concordant pair for each fraud row and legitimate row in a lower bucket."""
    window = (
        Window.partitionBy("model", *group_cols)
        .orderBy("score")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative = buckets.withColumn(
        "legit_below", F.sum("legit_rows").over(window) - col("legit_rows")
    )
    return cumulative.groupBy("model", *group_cols).agg(
        F.min("score").alias("score"),
        F.sum("fraud_rows").alias("fraud_rows"),
        F.sum("legit_rows").alias("legit_rows"),
        expr("sum(right_pairs + double(fraud_rows) * legit_below)").alias(
            "right_pairs"
        ),
    )


def _score_bucket(resolution: int) -> Column:
    """Return a log-scale bucket index that is non-decreasing in the score, for any sign or magnitude."""
    exponent = least(
        coalesce(log2(F.abs("score")), lit(0.0)), lit(_MAX_BINARY_EXPONENT)
    )
    return signum("score") * (
        floor(exponent * resolution) + _MAX_BINARY_EXPONENT * resolution
    )


def _auc_from_pair_counts() -> Column:
    return expr("try_divide(right_pairs, double(fraud_rows) * legit_rows)")
