"""Business reporting on stored predictions by status, age, time and location."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    collect_set,
    count,
    dayname,
    explode,
    grouping_id,
    hll_union_agg,
    hour,
    inline,
    isnotnull,
    lit,
    month,
    monthname,
    sort_array,
    struct,
    trunc,
    when,
)

from txnrisk.functions import bands
from txnrisk.functions.times import (
    age_at_transaction,
    parse_date,
    event_date,
    parse_timestamp_utc,
    parse_timestamp_ntz,
)
from txnrisk.functions.values import has_text, zero_if_missing
from txnrisk.functions.verdicts import flag_counts, fraud_rate, is_flagged, status
from txnrisk.operators.monitoring import fraud_rate_by
from txnrisk.operators.profiling import (
    distinct_sketch,
    estimate_distinct_count,
    sketch_hash,
)
from txnrisk.operators.reshape import require_columns, unpivot_values
from txnrisk.schemas import PREDICTION_KEY

GRAINS = ("day", "week", "month", "quarter", "year")
DRILL_LEVELS = ("status", "city", "category", "weekday", "day_part")
_TRANSACTION_DIMENSIONS = ("month", "category", "day_part")


def with_report_attributes(predictions: DataFrame) -> DataFrame:
    """Add the report's dimension columns. Each is null if its source timestamp or date cannot be parsed."""
    timestamp_ntz = col("_clock")
    age = age_at_transaction(timestamp_ntz, parse_date("dob"))
    attributes = {
        "status": status(),
        "event_time": parse_timestamp_utc(),
        "month": month(timestamp_ntz),
        "month_name": monthname(timestamp_ntz),
        "weekday": dayname(timestamp_ntz),
        "day_part": bands.day_part(hour(timestamp_ntz)),
        "age_group": bands.age_group("age"),
        "amount_band": bands.amount_band("amt"),
    }
    return (
        predictions.withColumn("_clock", parse_timestamp_ntz())
        .withColumn("age", age)
        .withColumns(attributes)
        .drop("_clock")
    )


def build_report_dataset(predictions: DataFrame) -> DataFrame:
    """Build the BI dataset: one row per prediction, excluding names, addresses and card numbers."""
    time_columns = ("event_time", "month_name", "weekday", "day_part")
    return with_report_attributes(predictions).select(
        *PREDICTION_KEY,
        "status",
        *time_columns,
        "age",
        "age_group",
        "city",
        "category",
        "amt",
        "amount_band",
    )


def amount_by_status(predictions: DataFrame) -> DataFrame:
    """Return the row count and total amount for each status (flagged or valid)."""
    return predictions.groupBy(status().alias("status")).agg(
        count("*").alias("txn_count"), _total_amount()
    )


def fraud_by_age_group(predictions: DataFrame) -> DataFrame:
    """Return counts and fraud rate by the cardholder's age group in the year of the transaction."""
    age_df = predictions.select(
        age_at_transaction(parse_timestamp_ntz(), parse_date("dob")).alias("age"),
        "prediction",
    )
    rates_df = fraud_rate_by(age_df, bands.age_group_no("age").alias("group_no"))
    return rates_df.select(
        "group_no",
        bands.band_label("group_no", bands.AGE_GROUPS).alias("age_group"),
        *rates_df.columns[1:],
    )


def fraud_by_time_of_day(predictions: DataFrame) -> DataFrame:
    """Return counts and fraud rate for each of the four day parts."""
    hour_df = predictions.select(
        hour(parse_timestamp_ntz()).alias("hour"), "prediction"
    )
    rates_df = fraud_rate_by(hour_df, bands.day_part_no("hour").alias("day_part_no"))
    label = bands.band_label("day_part_no", bands.DAY_PARTS).alias("day_part")
    return rates_df.select("day_part_no", label, *rates_df.columns[1:])


def fraud_trend(
    predictions: DataFrame, grains: Sequence[str] = ("day", "week", "month")
) -> DataFrame:
    """Return counts, fraud rate and flagged amount per period. Coarser grains are rolled up from daily totals."""
    flagged_amount = F.sum(
        when(is_flagged(), zero_if_missing("amt")).otherwise(0.0)
    ).alias("fraud_amount")
    daily_df = predictions.groupBy(event_date().alias("day")).agg(
        *flag_counts(), flagged_amount
    )
    periods_df = _aggregate_by_period(
        daily_df, grains, *_sum_columns("total_count", "fraud_count", "fraud_amount")
    )
    return periods_df.select(
        "grain",
        "period_start",
        "total_count",
        "fraud_count",
        fraud_rate(),
        "fraud_amount",
    )


def estimate_affected_cards(
    predictions: DataFrame, grains: Sequence[str] = ("day", "month")
) -> DataFrame:
    """Estimate distinct active and flagged cards per period. Coarser grains merge the daily HyperLogLog sketches."""
    card_hash = sketch_hash(col("cc_num"))
    hash_columns = {
        "active_cards": card_hash,
        "flagged_cards": when(is_flagged(), card_hash),
    }
    daily_df = (
        predictions.where(has_text("cc_num"))
        .withColumns(hash_columns)
        .groupBy(event_date().alias("day"))
        .agg(
            count("*").alias("row_count"),
            *(distinct_sketch(name).alias(name) for name in hash_columns),
        )
    )
    estimates = (
        estimate_distinct_count(hll_union_agg(name)).alias(name)
        for name in hash_columns
    )
    return _aggregate_by_period(
        daily_df, grains, *_sum_columns("row_count"), *estimates
    )


def decomposition_tree(
    predictions: DataFrame,
    months: Sequence[int] | None = None,
    filters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Roll up the row count and total amount for every node of the ``DRILL_LEVELS`` hierarchy.

    ``depth`` distinguishes a subtotal from a null city or category. ``months`` filters by month (1 to 12).
    ``filters`` maps stored columns or report attributes to their required values.
    """
    report_df = with_report_attributes(predictions)
    require_columns(report_df, list(filters or ()))
    report_df = report_df.where(
        isnotnull("month") if months is None else col("month").isin(*months)
    )
    for name, value in (filters or {}).items():
        report_df = report_df.where(col(name).eqNullSafe(value))
    leaves_df = report_df.groupBy(*DRILL_LEVELS).agg(
        count("*").alias("txn_count"), _total_amount()
    )
    depth = (len(DRILL_LEVELS) - bit_count(grouping_id())).alias("depth")
    rollup_df = leaves_df.rollup(*DRILL_LEVELS).agg(
        depth, *_sum_columns("txn_count", "total_amount")
    )
    return rollup_df.select("depth", *DRILL_LEVELS, "txn_count", "total_amount")


def cross_filter_totals(predictions: DataFrame) -> DataFrame:
    """Compute report metrics for every combination of model, month, category and day part; null means all.

    Additive measures are cubed from the finest grain. Each transaction has one row per model, so per-model
    distinct counts equal row counts; only cross-model totals need to count distinct transaction IDs.
    """
    report_df = with_report_attributes(predictions).dropna(
        subset=["prediction", "category", "month"]
    )
    dimensions = ["model", *_TRANSACTION_DIMENSIONS]
    base_cells_df = report_df.groupBy(dimensions).agg(*flag_counts(), _total_amount())
    additive_measures = ("total_count", "fraud_count", "total_amount")
    cube_df = base_cells_df.cube(dimensions).agg(*_sum_columns(*additive_measures))
    combined_df = cube_df.unionByName(
        _count_distinct_transactions(report_df), allowMissingColumns=True
    )
    totals_df = combined_df.groupBy(dimensions).agg(
        *_sum_columns(*additive_measures, "transactions")
    )
    transaction_count = coalesce("transactions", "total_count").alias(
        "transaction_count"
    )
    return totals_df.select(
        *dimensions,
        "total_count",
        "fraud_count",
        fraud_rate(),
        "total_amount",
        transaction_count,
    )


def _count_distinct_transactions(df: DataFrame) -> DataFrame:
    """Return the exact distinct transaction count for each cell of the cube over ``_TRANSACTION_DIMENSIONS``.

    A transaction almost always falls in a single finest-grain cell, and in at most one per model. IDs are
    shuffled once to collect that set of cells. Transactions with the same set contribute to the same counts,
    so only the distinct sets are cubed, which avoids expanding every ID into eight grouping sets.
    """
    cell_set = sort_array(collect_set(struct(*_TRANSACTION_DIMENSIONS))).alias("cells")
    cell_sets_df = (
        df.groupBy("transaction_id")
        .agg(cell_set)
        .groupBy("cells")
        .agg(count("*").alias("transactions"))
    )
    exploded_df = cell_sets_df.select("*", inline("cells"))
    for name in _TRANSACTION_DIMENSIONS:
        exploded_df = exploded_df.withColumn(name, explode(array(name, lit(None))))
    return (
        exploded_df.distinct()
        .groupBy(*_TRANSACTION_DIMENSIONS)
        .agg(*_sum_columns("transactions"))
    )


def _aggregate_by_period(
    daily_df: DataFrame, grains: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    if not grains or not set(grains) <= set(GRAINS):
        raise ValueError(f"Choose grains from {GRAINS}, not {grains}")
    period_starts = {
        grain: col("day") if grain == "day" else trunc("day", grain) for grain in grains
    }
    periods_df = daily_df.select(
        "*", unpivot_values(period_starts, "grain", "period_start")
    ).where("period_start IS NOT NULL")
    return periods_df.groupBy("grain", "period_start").agg(*agg_exprs)


def _total_amount() -> Column:
    return F.sum(zero_if_missing("amt")).alias("total_amount")


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]
