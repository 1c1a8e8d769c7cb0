"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one task. Here each group starts as a
single value *range*, from its minimum to its maximum. While a range has too many rows for one task, it
is split into histogram buckets, and only buckets containing a target rank are kept as narrower ranges.
Each pass is a scan with a small shuffle; two passes are enough for a trillion uniformly distributed
rows. Only the rows in the final ranges are sorted.

A range is represented by a row with its group's keys and ``value_count``, its bounds (``_low`` and
``_high``), its row count (``_rows``), and the number of preceding rows in the group (``_before``).
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    count_if,
    expr,
    floor,
    greatest,
    when,
)

from txnrisk.operators.lookup import Lookup

MAX_SORTED_ROWS = 250_000
BUCKETS_PER_RANGE = 4096

_RANGE_COLUMNS = ("value_count", "_low", "_high", "_rows", "_before")


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    probabilities: Mapping[str, float],
    also: Mapping[str, Column] | None = None,
    max_sorted_rows: int = MAX_SORTED_ROWS,
    few_groups: bool = False,
) -> DataFrame:
    """Compute ``value_count``, ``minimum``, ``maximum``, the aggregates in ``also`` and exact quantiles per group.

    The quantile for probability p is linearly interpolated at position p * (n - 1) of the n sorted
    values. Values must be finite or null. Nulls are ignored, and all-null groups are omitted.

    Set ``few_groups`` when grouping by a single key with a small, fixed set of values. Each pass then
    filters to the groups that still need splitting, so Spark can skip reading the others.
    """
    if not probabilities or not all(
        0 <= probability <= 1 for probability in probabilities.values()
    ):
        raise ValueError(
            f"Quantiles need fractions from 0 to 1, not {dict(probabilities)}"
        )
    values_df = df.withColumn("_value", col(value_column).cast("double")).where(
        "_value IS NOT NULL"
    )
    agg_exprs = {
        "value_count": count("*"),
        "minimum": F.min("_value"),
        "maximum": F.max("_value"),
        **(also or {}),
    }
    stats_df = values_df.groupBy(*keys).agg(
        *(column.alias(name) for name, column in agg_exprs.items())
    )
    values_df = values_df.select(*keys, "_value")

    needs_split = (col("_rows") > max_sorted_rows) & (col("_low") < col("_high"))
    contains_quantile = _contains_any_quantile(probabilities.values())
    initial_ranges_df = stats_df.selectExpr(
        "*",
        "minimum AS _low",
        "maximum AS _high",
        "value_count AS _rows",
        "0L AS _before",
    )
    measures = {"too_large": count_if(needs_split)}
    if few_groups:
        measures["open_keys"] = collect_set(when(needs_split, col(keys[0])))
    group_lookup = range_lookup = Lookup(
        initial_ranges_df, keys, "value_count", **measures
    )
    while range_lookup.measures["too_large"]:
        pending_df = (
            values_df.where(col(keys[0]).isin(range_lookup.measures["open_keys"]))
            if few_groups
            else values_df
        )
        subranges_df = _split_ranges(
            pending_df, range_lookup.where(needs_split), _histogram_bucket()
        ).where(contains_quantile)
        final_ranges_df = range_lookup.table.where(~needs_split).select(
            *keys, *_RANGE_COLUMNS
        )
        range_lookup = Lookup(
            final_ranges_df.unionByName(subranges_df), keys, "value_count", **measures
        )

    # Split by distinct value, so each range's bounds equal the value at every rank it covers.
    ranked_df = _split_ranges(values_df, range_lookup, col("_value")).where(
        contains_quantile
    )
    combined_df = ranked_df.unionByName(
        group_lookup.table.select(*keys, *agg_exprs), allowMissingColumns=True
    )
    quantiles = (
        _interpolate_quantile(probability).alias(name)
        for name, probability in probabilities.items()
    )
    summary_stats = (
        F.max(name).alias(name) for name in agg_exprs if name != "value_count"
    )
    return combined_df.groupBy(*keys, "value_count").agg(*summary_stats, *quantiles)


def _split_ranges(
    values_df: DataFrame, range_lookup: Lookup, bucket: Column
) -> DataFrame:
    """Split ranges into subranges by ``bucket``, which must be a non-decreasing function of the value."""
    range_keys = [*range_lookup.keys, "value_count", "_before"]
    in_range_df = range_lookup.join(values_df, "inner").where(
        "_value BETWEEN _low AND _high"
    )
    buckets_df = in_range_df.groupBy(*range_keys, bucket.alias("_cell")).agg(
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
        count("*").alias("_rows"),
    )
    cumulative_window = (
        Window.partitionBy(*range_keys)
        .orderBy("_cell")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return buckets_df.withColumn(
        "_before",
        col("_before") + F.sum("_rows").over(cumulative_window) - col("_rows"),
    ).drop("_cell")


def _histogram_bucket() -> Column:
    """Return the equal-width bucket index. Scaling first prevents the range width from overflowing or underflowing."""
    scale = greatest(F.abs("_low"), F.abs("_high"))
    value, low, high = (col(name) / scale for name in ("_value", "_low", "_high"))
    return floor((value - low) / (high - low) * BUCKETS_PER_RANGE)


def _quantile_position(probability: float) -> Column:
    return (col("value_count") - 1) * float(probability)


def _adjacent_ranks(probability: float) -> tuple[Column, Column]:
    position = _quantile_position(probability)
    return floor(position), ceil(position)


def _contains_rank(rank: Column) -> Column:
    return rank.between(col("_before"), expr("_before + _rows - 1"))


def _contains_any_quantile(probabilities: Iterable[float]) -> Column:
    return reduce(
        operator.or_,
        (
            _contains_rank(rank)
            for probability in probabilities
            for rank in _adjacent_ranks(probability)
        ),
    )


def _interpolate_quantile(probability: float) -> Column:
    lower, upper = (
        F.max(when(_contains_rank(rank), col("_low")))
        for rank in _adjacent_ranks(probability)
    )
    return lower + (upper - lower) * (_quantile_position(probability) % 1)
