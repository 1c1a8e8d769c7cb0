"""Columns derived from model predictions: status, alert fields and evaluation metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    least,
    length,
    lit,
    md5,
    regexp_replace,
    try_divide,
    when,
)

from txnrisk.functions.values import ColumnOrName, as_column, percent, zero_if_missing

# A transaction is flagged when its fraud probability is strictly above this threshold.
FLAG_THRESHOLD = 0.5

# Alert policy: the dollar amount above which fraud is "high value", and the risk score parameters.
HIGH_VALUE_AMOUNT = 1000
BASE_RISK = 0.8
MAX_AMOUNT_RISK = 0.2
DOLLARS_PER_RISK_POINT = 10000


def verdict(probability: ColumnOrName) -> Column:
    """Return 1 if the fraud probability exceeds the threshold, else 0 (including for null and NaN)."""
    return (zero_if_missing(probability) > FLAG_THRESHOLD).cast("int")


def is_flagged(prediction: ColumnOrName = "prediction") -> Column:
    """Check whether the prediction is fraud."""
    return as_column(prediction) == 1


def status(prediction: ColumnOrName = "prediction") -> Column:
    """Return ``FRAUD`` for flagged rows and ``VALID`` otherwise, including for null predictions."""
    return when(is_flagged(prediction), "FRAUD").otherwise("VALID")


def alert_type(prediction: ColumnOrName, amount: ColumnOrName) -> Column:
    """Return the alert type based on the amount, or null if the transaction is not flagged."""
    is_high_value = zero_if_missing(amount) > HIGH_VALUE_AMOUNT
    return when(
        is_flagged(prediction),
        when(is_high_value, "HIGH_VALUE_FRAUD").otherwise("SUSPECTED_FRAUD"),
    )


def risk_score(prediction: ColumnOrName, amount: ColumnOrName) -> Column:
    """Return 0 if not flagged; otherwise 0.8, increasing with the amount to a cap of 1 at 2000 dollars."""
    amount_risk = least(
        lit(MAX_AMOUNT_RISK), zero_if_missing(amount) / DOLLARS_PER_RISK_POINT
    )
    return when(is_flagged(prediction), amount_risk + BASE_RISK).otherwise(0.0)


def alert_id(transaction_id: ColumnOrName, model: ColumnOrName) -> Column:
    """Build a deterministic, name-based UUID so that a repeated alert is upserted rather than duplicated.

    Prefixing the model name's length keeps the concatenated key unambiguous, and the version digit 3
    prevents collisions with random UUIDs.
    """
    alert_key = concat_ws(":", length(model).cast("string"), model, transaction_id)
    return regexp_replace(
        md5(alert_key), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )


def flag_counts() -> list[Column]:
    """Return the aggregates ``total_count`` (rows with a prediction) and ``fraud_count`` (flagged rows)."""
    return [
        count("prediction").alias("total_count"),
        count_if(is_flagged()).alias("fraud_count"),
    ]


def fraud_rate() -> Column:
    """Compute the percentage of flagged rows from the ``flag_counts`` columns."""
    return percent("fraud_count", "total_count").alias("fraud_rate")


def confusion_counts(label: ColumnOrName, prediction: ColumnOrName) -> list[Column]:
    """Return confusion matrix aggregates ``tp``, ``fp``, ``fn`` and ``tn``, with fraud as the positive class."""
    label, prediction = as_column(label), as_column(prediction)
    cells = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
    return [
        count_if((label == y_true) & (prediction == y_pred)).alias(name)
        for name, (y_true, y_pred) in cells.items()
    ]


def precision() -> Column:
    """Compute precision from the ``confusion_counts`` columns. Return null if nothing was flagged."""
    return try_divide("tp", col("tp") + col("fp")).alias("precision")


def recall() -> Column:
    """Compute recall from the ``confusion_counts`` columns. Return null if there was no fraud."""
    return try_divide("tp", col("tp") + col("fn")).alias("recall")
