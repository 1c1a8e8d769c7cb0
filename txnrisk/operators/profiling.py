"""Profiling for any flat schema: shape, missing values, duplicates, distinct counts and summary statistics."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    map_from_entries,
    percentile_approx,
    posexplode,
    sequence,
    stack,
    stddev_samp,
    struct,
    try_element_at,
    unix_date,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StructField,
    TimestampType,
)

from txnrisk.functions.times import TEMPORAL_TYPES, epoch_seconds
from txnrisk.functions.values import (
    ColumnOrName,
    as_column,
    fingerprint,
    finite_or_null,
    percent,
    value_or_null,
    quoted,
)
from txnrisk.operators.quantiles import exact_quantiles
from txnrisk.operators.reshape import combine_datasets, values_to_df, require_columns
from txnrisk.session import stored

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
# The rank error of an approximate quantile is at most value_count / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000
# HyperLogLog with 2^14 registers: 0.8% standard error, and exact counts at low cardinality.
DISTINCT_SKETCH_BITS = 14

# Typed slot columns for counting distinct values, mapped to the SQL literal that fills an unused slot.
_SLOT_DEFAULTS = {"whole": "0L", "real": "0D", "text": "''"}


def table_shape(df: DataFrame) -> DataFrame:
    """Return each column's position and data type, along with the table's row and column counts."""
    row_count_df = df.agg(count("*").alias("row_count"))
    return row_count_df.select(
        _explode_column_metadata(df.schema.fields),
        "row_count",
        lit(len(df.columns)).alias("column_count"),
    )


def preview_rows(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``.

    If the leading sort keys are integers, they are scanned first to find upper bounds for those rows.
    Filtering on the bounds lets Spark skip irrelevant files when reading the remaining columns.
    """
    integer_keys = list(
        map(
            as_column,
            takewhile(
                lambda name: isinstance(df.schema[name].dataType, IntegralType),
                order_by,
            ),
        )
    )
    upper_bounds = (
        df.select(integer_keys)
        .orderBy(integer_keys)
        .limit(n)
        .agg(*map(F.max, integer_keys))
        .first()
        if integer_keys
        else ()
    )
    for key, upper_bound in zip(integer_keys, upper_bounds):
        df = df.where(key.isNull() | (key <= upper_bound))
    return df.orderBy(*map(as_column, order_by)).limit(n)


def missing_counts(df: DataFrame) -> DataFrame:
    """Count nulls and NaNs per column, omitting columns with no missing values."""
    value_counts = array(*(count(value_or_null(field)) for field in df.schema))
    counts_df = df.agg(count("*").alias("row_count"), value_counts.alias("present"))
    return (
        counts_df.select("*", _explode_column_metadata(df.schema.fields))
        .selectExpr(
            "column_name",
            "row_count - element_at(present, position) AS missing_count",
            "row_count",
        )
        .where("missing_count > 0")
        .withColumn("missing_percent", percent("missing_count", "row_count"))
    )


def duplicate_count(df: DataFrame) -> DataFrame:
    """Return one row with ``row_count`` and ``duplicate_rows`` (excluding first occurrences). NaN counts as null."""
    fingerprint_counts_df = df.groupBy(
        fingerprint(*map(value_or_null, df.schema))
    ).count()
    row_count = coalesce(F.sum("count"), lit(0))
    return fingerprint_counts_df.agg(
        row_count.alias("row_count"), (row_count - count("*")).alias("duplicate_rows")
    )


def distinct_counts(df: DataFrame) -> DataFrame:
    """Return exact value and distinct counts per column, ignoring nulls and NaNs."""
    return _build_column_summary(df, _count_column_values(df)).select(
        "column_name", "value_count", "distinct_count"
    )


def approximate_distinct_counts(df: DataFrame) -> DataFrame:
    """Approximate ``distinct_counts`` with HyperLogLog sketches to avoid shuffling the values."""
    hashed_df = df.select(
        [sketch_hash(value_or_null(field)).alias(field.name) for field in df.schema]
    )
    agg_exprs = [
        struct(
            count(name).alias("value_count"),
            estimate_distinct_count(distinct_sketch(name)).alias("distinct_estimate"),
        )
        for name in map(quoted, hashed_df.columns)
    ]
    return _aggregate_per_column(hashed_df, df.schema.fields, agg_exprs)


def sketch_hash(value: Column) -> Column:
    """Hash a value of any type for ``distinct_sketch``, preserving nulls.

    Select the hash before aggregating. Inside the sketch aggregate it runs in interpreted mode, at twice the cost.
    """
    return when(value.isNotNull(), xxhash64(value))


def distinct_sketch(hashes: ColumnOrName) -> Column:
    """Aggregate non-null hashes into a mergeable HyperLogLog sketch."""
    return hll_sketch_agg(hashes, DISTINCT_SKETCH_BITS)


def estimate_distinct_count(sketch: ColumnOrName) -> Column:
    """Estimate the distinct count from a HyperLogLog sketch."""
    return hll_sketch_estimate(sketch)


def summarize_table(df: DataFrame) -> DataFrame:
    """Return each column's position, type, missing and distinct counts, plus table-level row and duplicate counts."""
    counts_df = _count_column_values(df).unionByName(
        duplicate_count(df), allowMissingColumns=True
    )
    return _build_column_summary(
        df, counts_df, "row_count", "duplicate_rows"
    ).selectExpr(
        "column_name",
        "position",
        "data_type",
        "row_count",
        "row_count - value_count AS missing_count",
        "distinct_count",
        "duplicate_rows",
    )


def describe_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles over each column's finite values.

    Defaults to all numeric and temporal columns. Temporal columns are converted to epoch seconds and get
    a null stddev. ``df`` is read once: the quantile passes scan a materialized copy of the numeric values.
    """
    fields = _numeric_or_temporal_fields(df, columns)
    numeric_df = stored(
        df.select(
            [
                _to_double(field).alias(f"value_{index}")
                for index, field in enumerate(fields)
            ]
        ),
        "numbers",
    )
    column_dfs = (
        numeric_df.selectExpr(f"{index} AS column_no", f"value_{index} AS value")
        for index in range(len(fields))
    )
    values_df = combine_datasets(*column_dfs)
    moments = {"mean": avg("value"), "stddev": stddev_samp("value")}
    stats_df = exact_quantiles(
        values_df, ["column_no"], "value", QUARTILES, also=moments, few_groups=True
    )
    temporal_indices = [
        index
        for index, field in enumerate(fields)
        if isinstance(field.dataType, TEMPORAL_TYPES)
    ]
    all_columns_df = values_to_df(df.sparkSession, "column_no", range(len(fields)))
    return all_columns_df.join(stats_df, "column_no", "left").select(
        get(lit([field.name for field in fields]), "column_no").alias("column_name"),
        coalesce("value_count", lit(0)).alias("value_count"),
        "mean",
        when(~col("column_no").isin(temporal_indices), col("stddev")).alias("stddev"),
        "minimum",
        *QUARTILES,
        "maximum",
    )


def approximate_quartiles(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute each column's exact count, min and max, plus approximate quartiles, in a single scan."""
    fields = _numeric_or_temporal_fields(df, columns)
    numeric_df = df.select([_to_double(field).alias(field.name) for field in fields])
    probabilities = lit(list(QUARTILES.values()))
    agg_exprs = [
        struct(
            count(name).alias("value_count"),
            F.min(name).alias("minimum"),
            percentile_approx(name, probabilities, QUANTILE_ACCURACY).alias(
                "quartiles"
            ),
            F.max(name).alias("maximum"),
        )
        for name in map(quoted, numeric_df.columns)
    ]
    quartiles = (
        col("quartiles")[index].alias(name) for index, name in enumerate(QUARTILES)
    )
    stats_df = _aggregate_per_column(numeric_df, fields, agg_exprs)
    return stats_df.select(
        "column_name", "value_count", "minimum", *quartiles, "maximum"
    )


def unpivot_numeric_columns(
    df: DataFrame, columns: Sequence[str] | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric and temporal columns to (zero-based column_no, value) rows. Values are finite doubles or null."""
    numeric_values = array(*map(_to_double, _numeric_or_temporal_fields(df, columns)))
    return df.select(*keep, posexplode(numeric_values).alias("column_no", "value"))


def is_numeric_or_temporal(field: StructField) -> bool:
    """Return whether the field has a numeric, timestamp or date type."""
    return isinstance(field.dataType, (NumericType, *TEMPORAL_TYPES))


def _numeric_or_temporal_fields(
    df: DataFrame, columns: Sequence[str] | None
) -> list[StructField]:
    require_columns(df, columns or ())
    fields = (
        [df.schema[name] for name in columns]
        if columns
        else list(filter(is_numeric_or_temporal, df.schema))
    )
    if not fields or not all(map(is_numeric_or_temporal, fields)):
        raise ValueError("Statistics need numeric, timestamp or date columns")
    return fields


def _to_double(field: StructField) -> Column:
    if isinstance(field.dataType, TEMPORAL_TYPES):
        return epoch_seconds(field.name, field.dataType).cast("double")
    return finite_or_null(col(quoted(field.name)).cast("double"))


def _explode_column_metadata(fields: Sequence[StructField]) -> Column:
    """Return a generator column that emits one (column_name, position, data_type) row per field."""
    names = lit([field.name for field in fields]).alias("column_name")
    positions = sequence(lit(1), lit(len(fields))).alias("position")
    types = lit([field.dataType.simpleString() for field in fields]).alias("data_type")
    return inline(arrays_zip(names, positions, types))


def _aggregate_per_column(
    df: DataFrame, fields: Sequence[StructField], agg_exprs: Sequence[Column]
) -> DataFrame:
    names = lit([field.name for field in fields])
    aggregated_df = df.agg(map_from_arrays(names, array(*agg_exprs)).alias("measures"))
    return aggregated_df.select(
        explode("measures").alias("column_name", "measure")
    ).select("column_name", "measure.*")


def _count_column_values(df: DataFrame) -> DataFrame:
    """Return (position, value_count, distinct_count) for each column with non-missing values.

    All columns share one aggregation. Each value is cast losslessly into a typed slot. Unused slots
    are filled with constants because Spark's fast aggregation hash map does not support null keys.
    """
    stack_exprs = []
    for position, field in enumerate(df.schema, start=1):
        target_slot, value = _to_typed_slot(field)
        stack_exprs.append(when(value.isNotNull(), position))
        stack_exprs.extend(
            value if slot == target_slot else expr(default)
            for slot, default in _SLOT_DEFAULTS.items()
        )
    slots = list(_SLOT_DEFAULTS)
    values_df = df.select(
        stack(lit(len(df.columns)), *stack_exprs).alias("position", *slots)
    ).where("position IS NOT NULL")
    return (
        values_df.groupBy("position", *slots)
        .count()
        .groupBy("position")
        .agg(F.sum("count").alias("value_count"), count("*").alias("distinct_count"))
    )


def _to_typed_slot(field: StructField) -> tuple[str, Column]:
    value = value_or_null(field)
    if isinstance(field.dataType, IntegralType):
        return "whole", value.cast("bigint")
    if isinstance(field.dataType, TimestampType):
        return "whole", unix_micros(value)
    if isinstance(field.dataType, DateType):
        return "whole", unix_date(value).cast("bigint")
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return "real", value.cast("double")
    return "text", value.cast("string")


def _build_column_summary(
    df: DataFrame, counts_df: DataFrame, *table_metrics: str
) -> DataFrame:
    """Build one row per column of ``df`` from its counts (at most one row per column) and table-level metrics."""
    map_entry = when(
        isnotnull("position"),
        struct("position", struct("value_count", "distinct_count")),
    )
    aggregated_df = counts_df.agg(
        map_from_entries(collect_list(map_entry)).alias("tallies"),
        *(F.max(name).alias(name) for name in table_metrics),
    )
    column_counts = try_element_at("tallies", "position")
    count_exprs = {
        name: coalesce(column_counts[name], lit(0))
        for name in ("value_count", "distinct_count")
    }
    return aggregated_df.select(
        "*", _explode_column_metadata(df.schema.fields)
    ).withColumns(count_exprs)
