"""Compute amount percentiles, outliers and ratios, overall and per merchant, category or card."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    percentile_approx,
    try_divide,
)

from txnrisk.functions.values import finite_or_null
from txnrisk.operators.lookup import Lookup
from txnrisk.operators.profiling import QUANTILE_ACCURACY, unpivot_numeric_columns
from txnrisk.operators.quantiles import exact_quantiles
from txnrisk.session import run_concurrently


def amount_percentile(
    df: DataFrame, quantile: float = 0.99, output_col: str = "p99"
) -> DataFrame:
    """Return one row with the count of finite amounts and their exact, interpolated percentile."""
    quantiles_df = exact_quantiles(
        unpivot_numeric_columns(df, ["amt"]),
        ["column_no"],
        "value",
        {output_col: quantile},
    )
    return quantiles_df.agg(
        coalesce(F.max("value_count"), lit(0)).alias("amount_count"),
        F.max(output_col).alias(output_col),
    )


def approximate_amount_percentiles(
    df: DataFrame, group_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Estimate percentiles of finite amounts per group, using a sketch that stays small even for large groups."""
    quantiles_df = (
        _filter_valid_amounts(df, group_col)
        .groupBy(group_col)
        .agg(
            count("*").alias("amount_count"),
            percentile_approx("amt", list(quantiles.values()), QUANTILE_ACCURACY).alias(
                "found"
            ),
        )
    )
    percentile_cols = (
        col("found")[index].alias(name) for index, name in enumerate(quantiles)
    )
    return quantiles_df.select(group_col, "amount_count", *percentile_cols)


def find_amount_outliers(
    df: DataFrame, group_col: str = "merchant", quantile: float = 0.99
) -> DataFrame:
    """Return rows whose amount exceeds their group's exact percentile, adding ``group_rows`` and ``cut_off``."""
    valid_df = _filter_valid_amounts(df, group_col)
    quantiles_df = exact_quantiles(valid_df, [group_col], "amt", {"cut_off": quantile})
    threshold_lookup = Lookup(
        quantiles_df.select(
            group_col, col("value_count").alias("group_rows"), "cut_off"
        ),
        [group_col],
        "group_rows",
    )
    return threshold_lookup.join(valid_df, "inner").where("amt > cut_off")


def add_amount_ratios(df: DataFrame, **ratios: str) -> DataFrame:
    """Add ratios of the amount to its group mean. ``ratios`` maps each output column to a grouping column.

    For example, ``vs_card="cc_num"``. Non-finite amounts are ignored, and null keys form one group.
    """
    amount = finite_or_null("amt")

    def build_mean_lookup(key: str) -> Lookup:
        return Lookup(
            df.groupBy(key).agg(avg(amount).alias("_mean"), count("*").alias("_rows")),
            [key],
            "_rows",
        )

    lookups = run_concurrently(
        df.sparkSession, *(partial(build_mean_lookup, key) for key in ratios.values())
    )
    result_df = df
    for name, lookup in zip(ratios, lookups):
        result_df = (
            lookup.join(result_df)
            .withColumn(name, try_divide(amount, "_mean"))
            .drop("_mean", "_rows")
        )
    return result_df


def _filter_valid_amounts(df: DataFrame, group_col: str) -> DataFrame:
    return df.where(isnotnull(group_col) & finite_or_null("amt").isNotNull())
