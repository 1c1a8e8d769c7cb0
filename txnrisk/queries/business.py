"""Queries for the executive report and its drill-downs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import reporting
from txnrisk.plans.reports import refresh_bi_dataset
from txnrisk.queries import sql_parts as sql
from txnrisk.session import make_work_path
from txnrisk.sources.datasets import read_standard_tables, get_standard_table_path

SELECTED_MONTHS = (12, 1)


def amount_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total dollar amount of flagged and of valid transactions."""
    return reporting.amount_by_status(_read_predictions(spark, data_dir))


AMOUNT_BY_STATUS_SQL = f"""
SELECT {sql.STATUS} AS status, count(*) AS txn_count, sum({sql.AMOUNT}) AS total_amount
FROM stored_predictions GROUP BY 1"""


def fraud_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flagged transaction count and fraud rate by cardholder age group."""
    return reporting.fraud_by_age_group(_read_predictions(spark, data_dir))


FRAUD_BY_AGE_GROUP_SQL = f"""
SELECT least(6, greatest(1, ({sql.AGE} - 5) // 10))::INTEGER AS group_no, {sql.AGE_GROUP} AS age_group, {sql.RATES}
FROM stored_predictions WHERE {sql.AGE} IS NOT NULL GROUP BY 1, 2"""


def fraud_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flagged transaction count and fraud rate by time of day (night, morning, afternoon, evening)."""
    return reporting.fraud_by_time_of_day(_read_predictions(spark, data_dir))


FRAUD_BY_TIME_OF_DAY_SQL = f"""
SELECT (hour({sql.TIME}) // 6 + 1)::INTEGER AS day_part_no, {sql.DAY_PART} AS day_part, {sql.RATES}
FROM stored_predictions WHERE {sql.TIME} IS NOT NULL GROUP BY 1, 2"""


def fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical fraud trend by day, week and month."""
    return reporting.fraud_trend(_read_predictions(spark, data_dir))


FRAUD_TREND_SQL = sql.union_all(
    f"""SELECT '{grain}' AS grain, date_trunc('{grain}', {sql.TIME})::DATE AS period_start, {sql.RATES},
        sum(if(prediction = 1, {sql.AMOUNT}, 0)) AS fraud_amount
    FROM stored_predictions WHERE {sql.TIME} IS NOT NULL GROUP BY 2"""
    for grain in ("day", "week", "month")
)


def affected_cards_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of active and flagged cards per day and month."""
    return reporting.estimate_affected_cards(_read_predictions(spark, data_dir))


def decomposition_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every node of the drill-down rollup from status to time of day, for December and January."""
    return reporting.decomposition_tree(
        _read_predictions(spark, data_dir), months=SELECTED_MONTHS
    )


DECOMPOSITION_TREE_SQL = f"""
SELECT (5 - bit_count(grouping(status, city, category, weekday, day_part)))::INTEGER AS depth,
    status, city, category, weekday, day_part, count(*) AS txn_count, sum({sql.AMOUNT}) AS total_amount
FROM (SELECT *, {sql.STATUS} AS status, strftime({sql.TIME}, '%a') AS weekday, {sql.DAY_PART} AS day_part
    FROM stored_predictions WHERE month({sql.TIME}) IN {SELECTED_MONTHS})
GROUP BY ROLLUP (status, city, category, weekday, day_part) HAVING txn_count > 0"""


def cross_filter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-aggregate the report's metrics for every combination of slicers, so visuals can cross-filter instantly."""
    return reporting.cross_filter_totals(_read_predictions(spark, data_dir))


CROSS_FILTER_TOTALS_SQL = f"""
SELECT model, month, category, day_part, {sql.RATES}, sum({sql.AMOUNT}) AS total_amount,
    count(DISTINCT transaction_id) AS transaction_count
FROM (SELECT *, month({sql.TIME})::INTEGER AS month, {sql.DAY_PART} AS day_part FROM stored_predictions
    WHERE {sql.TIME} IS NOT NULL AND category IS NOT NULL AND prediction IS NOT NULL)
GROUP BY CUBE (model, month, category, day_part) HAVING total_count > 0"""


def bi_dataset_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the predictions with the calendar, age and amount dimensions that the report slices by."""
    return refresh_bi_dataset(
        spark,
        get_standard_table_path(data_dir, "stored_predictions"),
        make_work_path(spark, "bi-dataset"),
    )


BI_DATASET_REFRESH_SQL = f"""
SELECT transaction_id, model, {sql.STATUS} AS status, {sql.TIME} AS event_time,
    strftime(event_time, '%b') AS month_name,
    strftime(event_time, '%a') AS weekday, {sql.DAY_PART} AS day_part, {sql.AGE} AS age, {sql.AGE_GROUP} AS age_group,
    city, category, amt, {sql.AMOUNT_BAND} AS amount_band
FROM stored_predictions"""


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_standard_tables(spark, data_dir, "stored_predictions")
