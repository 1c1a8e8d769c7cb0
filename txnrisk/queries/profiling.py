"""Profiling and data quality queries for the transaction history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from txnrisk.operators import profiling, repeats
from txnrisk.operators.cleaning import NUMERIC_FIELDS, parse_dates
from txnrisk.operators.reshape import combine_datasets
from txnrisk.plans.profiling import write_profile
from txnrisk.queries import sql_parts as sql
from txnrisk.schemas import (
    DOUBLE,
    HISTORY_TABLES,
    LABEL,
    STANDARD_TABLES,
    TRANSACTION,
    TYPED_TRANSACTION,
)
from txnrisk.session import make_work_path
from txnrisk.sources.datasets import read_standard_tables, get_standard_table_path

CHECKED_TABLES = ("txn_train", "txn_test", "stored_predictions", "stored_alerts")


def profile_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the combined training and test sets: shape, types, missing and distinct counts, and duplicate rows."""
    source_paths = [get_standard_table_path(data_dir, name) for name in HISTORY_TABLES]
    return write_profile(spark, source_paths, make_work_path(spark, "profile"))


_NAN_AS_NULL = ", ".join(
    f"{sql.nan_to_null(f.name)} AS {f.name}"
    for f in TRANSACTION
    if f.dataType == DOUBLE
)
PROFILE_DATASET_SQL = f"""WITH
    typed AS MATERIALIZED (SELECT * EXCLUDE (row_no)
        REPLACE ({sql.TIME} AS trans_date_trans_time, {sql.DOB} AS dob, {_NAN_AS_NULL}) FROM {sql.HISTORY}),
    different AS MATERIALIZED (SELECT count(*) FROM (SELECT DISTINCT * FROM typed))
""" + sql.union_all(
    f"""SELECT '{field.name}' AS column_name, {position} AS position, '{field.dataType.simpleString()}' AS data_type,
        count(*) AS row_count, count(*) - count("{field.name}") AS missing_count,
        count(DISTINCT "{field.name}") AS distinct_count, count(*) - (FROM different) AS duplicate_rows FROM typed"""
    for position, field in enumerate(TYPED_TRANSACTION, 1)
)


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact count, mean, standard deviation, min, max and quartiles of the numeric and date columns."""
    return profiling.describe_columns(parse_dates(_read_history(spark, data_dir)))


_MEASURES = {name: f"{sql.finite(name)}::DOUBLE" for name in NUMERIC_FIELDS}
_DATE_MEASURES = {
    "trans_date_trans_time": f"epoch({sql.TIME})",
    "dob": f"epoch({sql.DOB})",
}
DESCRIBE_COLUMNS_SQL = sql.union_all(
    f"""SELECT '{name}' AS column_name, count(x) AS value_count, avg(x) AS mean,
        {"NULL" if name in _DATE_MEASURES else "stddev_samp(x)"} AS stddev,
        min(x) AS minimum, quantile_cont(x, 0.25) AS p25,
        quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS maximum
    FROM (SELECT {expr} AS x FROM {sql.HISTORY})"""
    for name, expr in (_MEASURES | _DATE_MEASURES).items()
)


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column in the input and output tables, omitting columns that have none."""
    return combine_datasets(
        *(
            profiling.missing_counts(
                read_standard_tables(spark, data_dir, name)
            ).select(lit(name).alias("table_name"), "*")
            for name in CHECKED_TABLES
        )
    )


_NON_MISSING_COUNTS = sql.union_all(
    f"""SELECT '{table}', '{field.name}', count(*),
        count({sql.nan_to_null(field.name) if field.dataType == DOUBLE else sql.column_list([field.name])}) FROM {table}"""
    for table in CHECKED_TABLES
    for field in STANDARD_TABLES[table]
)
MISSING_COUNTS_SQL = f"""
SELECT table_name, column_name, row_count - present AS missing_count, row_count,
    100 * missing_count / row_count AS missing_percent
FROM ({_NON_MISSING_COUNTS}) AS counts(table_name, column_name, row_count, present) WHERE present < row_count"""


def repeated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transaction IDs, distinguishing exact duplicates from conflicting versions."""
    return repeats.repeated_transactions(_read_history(spark, data_dir))


REPEATED_TRANSACTIONS_SQL = f"""
SELECT trans_num, sum(copies)::BIGINT AS row_count, count(*) AS version_count,
    row_count - version_count AS exact_copies,
    count(DISTINCT is_fraud) FILTER (WHERE is_fraud IN (0, 1)) = 2 AS label_conflict
FROM (SELECT {sql.FIELDS}, count(*) AS copies FROM {sql.HISTORY} WHERE trans_num <> '' GROUP BY ALL)
GROUP BY trans_num HAVING row_count > 1"""


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct count of each raw column, as a baseline for the approximate counts."""
    return profiling.distinct_counts(_read_history(spark, data_dir))


DISTINCT_COUNTS_SQL = (
    f"WITH present AS (SELECT * REPLACE ({_NAN_AS_NULL}) FROM {sql.HISTORY})"
    + sql.union_all(
        f"""SELECT '{name}' AS column_name, count("{name}") AS value_count, count(DISTINCT "{name}") AS distinct_count
    FROM present"""
        for name in TRANSACTION.names
    )
)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five transactions of the training set as a preview of the source data."""
    return profiling.preview_rows(
        read_standard_tables(spark, data_dir, "txn_train"), ["row_no"], n=5
    )


PREVIEW_ROWS_SQL = "SELECT * FROM txn_train ORDER BY row_no LIMIT 5"


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each column, for datasets too large to count exactly."""
    return profiling.approximate_distinct_counts(_read_history(spark, data_dir))


def quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of the numeric columns in a single scan, with bounded rank error."""
    columns = [name for name in NUMERIC_FIELDS if name != LABEL]
    return profiling.approximate_quartiles(_read_history(spark, data_dir), columns)


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_standard_tables(spark, data_dir, *HISTORY_TABLES).drop("row_no")
