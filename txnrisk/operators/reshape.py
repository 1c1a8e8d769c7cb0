"""Reshaping helpers that let multiple breakdowns share a single scan and aggregation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, explode, lit, stack

from txnrisk.functions.values import ColumnOrName, as_column


def combine_datasets(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def unpivot_values(
    values: Mapping[str, ColumnOrName], name_column: str, value_column: str
) -> Column:
    """Return a generator column that unpivots each row into one (name, value) row per entry of ``values``."""
    stack_exprs = (
        expr for name, value in values.items() for expr in (lit(name), as_column(value))
    )
    return stack(lit(len(values)), *stack_exprs).alias(name_column, value_column)


def pushdown_barrier(value: Column) -> Column:
    """Wrap an expensive expression in a single-row generator to block predicate pushdown on its result.

    Spark inlines an ordinary expression into every filter pushed below it, but does not inline generators.
    """
    return explode(array(value))


def values_to_df(
    spark: SparkSession, column: str, values: Sequence[str | int]
) -> DataFrame:
    """Create a single-column DataFrame from a fixed list, used to fill in groups missing from the data."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(values))).alias(column)
    )


def with_totals(df: DataFrame, keys: Sequence[str], **totals: str) -> DataFrame:
    """Add per-key sums to each row. ``totals`` maps output names to the columns to sum.

    Key values must come from a fixed, caller-defined set, such as dimension names or the two classes,
    to bound the broadcast size. A window would shuffle all rows for a key into a single task.
    """
    totals_df = df.groupBy(*keys).agg(
        *(F.sum(column).alias(name) for name, column in totals.items())
    )
    return df.join(broadcast(totals_df), list(keys))


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise a ``ValueError`` listing any required columns missing from ``df``."""
    missing_columns = [name for name in columns if name not in df.columns]
    if missing_columns:
        raise ValueError(f"Unknown columns {missing_columns}; choose from {df.columns}")
