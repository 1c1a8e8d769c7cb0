"""Dashboard metrics computed over all stored predictions.

A transaction is counted once per model that scored it. Filter on ``model`` first for single-model metrics.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    overlay,
    when,
)

from txnrisk.functions.bands import (
    AMOUNT_BANDS,
    amount_band,
    amount_band_no,
    band_label,
)
from txnrisk.functions.times import (
    hour_start,
    parse_timestamp_utc,
    is_valid_timestamp,
    parse_timestamp_ntz,
)
from txnrisk.functions.values import ColumnOrName, nan_to_null, percent
from txnrisk.functions.verdicts import flag_counts, fraud_rate, is_flagged
from txnrisk.operators.reshape import values_to_df, require_columns, unpivot_values
from txnrisk.schemas import EVENT_TIME

MIN_WINDOW_HOURS, MAX_WINDOW_HOURS = 1, 72


def fraud_only(df: DataFrame, flag_col: str = "prediction") -> DataFrame:
    """Return the rows where ``flag_col`` is 1."""
    return df.where(is_flagged(flag_col))


def filter_time_window(
    df: DataFrame, hours: int = 24, anchor: str = "earliest"
) -> DataFrame:
    """Return the rows within ``hours`` after the ``earliest`` or before the ``latest`` valid event time.

    Both bounds are inclusive. Valid timestamps sort lexicographically, so the filter uses a string range
    that is pushed down to the Parquet scan to skip files outside the window.
    """
    if not MIN_WINDOW_HOURS <= hours <= MAX_WINDOW_HOURS:
        raise ValueError(
            f"A window has {MIN_WINDOW_HOURS} to {MAX_WINDOW_HOURS} hours, not {hours}"
        )
    if anchor not in ("earliest", "latest"):
        raise ValueError(f"The anchor is 'earliest' or 'latest', not {anchor!r}")
    start, end = df.agg(
        F.min(parse_timestamp_ntz()), F.max(parse_timestamp_ntz())
    ).first()
    if start is None:
        return df.limit(0)
    duration = min(timedelta(hours=hours), end - start)
    start, end = (
        (start, start + duration) if anchor == "earliest" else (end - duration, end)
    )
    return df.where(
        col(EVENT_TIME).between(_format_timestamp(start), _format_timestamp(end))
        & is_valid_timestamp()
    )


def overview_kpis(predictions: DataFrame) -> DataFrame:
    """Return one row with the total count, flagged count, fraud percentage and mean amount (all 0 for empty input)."""
    total = count("*")
    flagged = count_if(is_flagged())
    return predictions.agg(
        total.alias("total_transactions"),
        flagged.alias("fraud_transactions"),
        percent(flagged, total).alias("fraud_rate"),
        coalesce(avg(nan_to_null("amt")), lit(0.0)).alias("avg_transaction_amount"),
    )


def fraud_rate_by(predictions: DataFrame, *group_cols: ColumnOrName) -> DataFrame:
    """Compute the prediction count, flagged count and fraud rate per group, excluding groups with a null key."""
    counts = predictions.groupBy(*group_cols).agg(*flag_counts())
    return counts.dropna().select("*", fraud_rate())


def hourly_fraud_rate(
    predictions: DataFrame, hours: int = 24, anchor: str = "earliest"
) -> DataFrame:
    """Compute hourly counts and fraud rate within the time window, omitting hours with no rows."""
    return fraud_rate_by(
        filter_time_window(predictions, hours, anchor),
        hour_start(parse_timestamp_utc()).alias("hour_start"),
    )


def fraud_rate_by_attributes(
    predictions: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Compute counts and fraud rate for each value of each attribute column in a single scan."""
    require_columns(predictions, attributes)
    string_cols = {name: col(name).cast("string") for name in attributes}
    unpivoted = predictions.select(
        "prediction", unpivot_values(string_cols, "attribute", "attribute_value")
    )
    return fraud_rate_by(unpivoted, "attribute", "attribute_value")


def fraud_rate_by_amount(predictions: DataFrame) -> DataFrame:
    """Compute counts and fraud rate for each amount band, filling empty bands with zeros."""
    banded = predictions.select(amount_band_no("amt").alias("band_no"), "prediction")
    all_bands = values_to_df(
        predictions.sparkSession, "band_no", range(1, len(AMOUNT_BANDS) + 1)
    )
    rates = fraud_rate_by(
        banded.unionByName(all_bands, allowMissingColumns=True), "band_no"
    )
    return rates.select(
        "band_no",
        band_label("band_no", AMOUNT_BANDS).alias("amount_band"),
        *rates.columns[1:],
    )


def dashboard_panels(predictions: DataFrame) -> DataFrame:
    """Compute each model's counts and fraud rate overall and by hour, category and amount band in a single scan."""
    buckets = {
        "overview": lit("all"),
        "hour": when(
            is_valid_timestamp(),
            overlay(EVENT_TIME, lit("00:00"), len("yyyy-MM-dd HH:") + 1),
        ),
        "category": col("category"),
        "amount": amount_band("amt"),
    }
    scored = predictions.where("prediction IS NOT NULL")
    unpivoted = scored.select(
        "model", "prediction", unpivot_values(buckets, "panel", "bucket")
    )
    return fraud_rate_by(unpivoted, "model", "panel", "bucket")


def _format_timestamp(timestamp: datetime) -> str:
    return timestamp.isoformat(sep=" ", timespec="seconds")
