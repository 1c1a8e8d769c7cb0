"""List, search and detail views of stored predictions. Filters are always applied before limits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    desc,
    desc_nulls_last,
    isnan,
    lit,
    when,
)

from txnrisk.functions.times import parse_timestamp_utc
from txnrisk.functions.values import has_text
from txnrisk.functions.verdicts import is_flagged, status
from txnrisk.operators.monitoring import fraud_only as flagged_rows
from txnrisk.operators.monitoring import filter_time_window
from txnrisk.operators.ranking import get_top_n_per_key, get_top_n
from txnrisk.schemas import PREDICTION_KEY

# Unicode-aware, case-insensitive matching; "." matches any character except a line feed.
_PATTERN_FLAGS = "(?iud)"


def status_view(predictions: DataFrame) -> DataFrame:
    """Select the list view columns, including the parsed event timestamp and the prediction status."""
    return predictions.select(
        *PREDICTION_KEY,
        parse_timestamp_utc().alias("event_time"),
        "cc_num",
        "amt",
        "merchant",
        "category",
        status().alias("status"),
    )


def list_transactions(
    predictions: DataFrame,
    limit: int = 1000,
    fraud_only: bool = False,
    hours: int | None = None,
    anchor: str = "earliest",
) -> DataFrame:
    """Return the latest rows with row numbers. The optional time window is anchored after the fraud filter is applied."""
    if fraud_only:
        predictions = flagged_rows(predictions)
    if hours is not None:
        predictions = filter_time_window(predictions, hours, anchor)
    return get_top_n(
        status_view(predictions),
        [desc_nulls_last("event_time"), *PREDICTION_KEY],
        limit,
    )


def search_transactions(
    predictions: DataFrame,
    cc_num: str | None = None,
    merchant: str | None = None,
    amount_min: float | None = None,
    amount_max: float | None = None,
    fraud_only: bool = False,
    limit: int = 100,
) -> DataFrame:
    """Return the latest rows matching all filters, with the total number of matches in ``match_count``.

    ``merchant`` is an unanchored, case-insensitive regular expression. Amount bounds are inclusive.
    Arguments are passed to Spark as literals and never interpolated into SQL.
    """
    matches_df = flagged_rows(predictions) if fraud_only else predictions
    if cc_num is not None:
        matches_df = matches_df.where(col("cc_num") == str(cc_num))
    if amount_min is not None:
        matches_df = matches_df.where((col("amt") >= amount_min) & ~isnan("amt"))
    if amount_max is not None:
        matches_df = matches_df.where(col("amt") <= amount_max)
    if merchant is not None:
        matches_df = matches_df.where(col("merchant").rlike(_PATTERN_FLAGS + merchant))
    return list_transactions(matches_df, limit).withColumn(
        "match_count", matches_df.agg(count("*")).scalar()
    )


def find_most_flagged_card(predictions: DataFrame) -> str | None:
    """Return the card with the most flagged rows, or ``None`` if there is none. Break ties by lowest card number."""
    counts_df = (
        flagged_rows(predictions).where(has_text("cc_num")).groupBy("cc_num").count()
    )
    top_row = counts_df.orderBy(desc("count"), "cc_num").first()
    return top_row.cc_num if top_row else None


def transaction_detail(
    predictions: DataFrame, transaction_id: str | None = None
) -> DataFrame:
    """Return one or all transactions with status and reason, keeping the row whose model name sorts first."""
    if transaction_id is not None:
        predictions = predictions.where(col("transaction_id") == transaction_id)
    reason = when(is_flagged(), concat(lit("Identified by model "), "model"))
    return get_top_n_per_key(predictions, ["transaction_id"], ["model"]).withColumns(
        {"status": status(), "reason": reason}
    )
