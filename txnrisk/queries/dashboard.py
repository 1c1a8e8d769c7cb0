"""Live dashboard queries over the prediction store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import monitoring, search
from txnrisk.plans import reports
from txnrisk.plans.store import create_store
from txnrisk.queries import sql_parts as sql
from txnrisk.schemas import DOUBLE, PREDICTION, TEXT
from txnrisk.session import make_work_path
from txnrisk.sources.datasets import read_standard_tables, get_standard_table_path

ATTRIBUTES = ("merchant", "cc_num", "city", "state", "job", "gender", "model")
MERCHANT_PATTERN = "café|web.mart"

_FIRST_DAY = f"""(SELECT * FROM stored_predictions
    WHERE {sql.TIME} <= (SELECT min({sql.TIME}) FROM stored_predictions) + INTERVAL 24 HOUR)"""


def _latest_transactions_sql(
    subquery: str, limit: int, count_matches: bool = False
) -> str:
    return f"""
    SELECT (row_number() OVER (ORDER BY {sql.TIME} DESC NULLS LAST, transaction_id, model))::INTEGER AS position,
        transaction_id, model, {sql.TIME} AS event_time, cc_num, amt, merchant, category, {sql.STATUS} AS status
        {", count(*) OVER () AS match_count" if count_matches else ""}
    FROM {subquery} ORDER BY 1 LIMIT {limit}"""


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overview KPIs: transaction count, flagged transaction count, fraud rate and average amount."""
    return monitoring.overview_kpis(_read_predictions(spark, data_dir))


OVERVIEW_KPIS_SQL = f"""
SELECT count(*) AS total_transactions, count(*) FILTER (WHERE prediction = 1) AS fraud_transactions,
    coalesce(100 * fraud_transactions / nullif(total_transactions, 0), 0) AS fraud_rate,
    coalesce(avg({sql.nan_to_null("amt")}), 0) AS avg_transaction_amount
FROM stored_predictions"""


def hourly_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts and fraud rate for the 24 hours starting at the earliest stored transaction."""
    return monitoring.hourly_fraud_rate(_read_predictions(spark, data_dir), hours=24)


HOURLY_FRAUD_RATE_SQL = f"SELECT date_trunc('hour', {sql.TIME}) AS hour_start, {sql.RATES} FROM {_FIRST_DAY} GROUP BY 1"


def fraud_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of transactions flagged in each spending category."""
    return monitoring.fraud_rate_by(_read_predictions(spark, data_dir), "category")


FRAUD_RATE_BY_CATEGORY_SQL = f"""
SELECT category, {sql.RATES} FROM stored_predictions WHERE category IS NOT NULL GROUP BY 1"""


def fraud_rate_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of transactions flagged for each merchant, card, city, state, occupation, gender and model."""
    return monitoring.fraud_rate_by_attributes(
        _read_predictions(spark, data_dir), ATTRIBUTES
    )


FRAUD_RATE_BY_ATTRIBUTE_SQL = sql.union_all(
    f"""SELECT '{name}' AS attribute, {name} AS attribute_value, {sql.RATES}
    FROM stored_predictions WHERE {name} IS NOT NULL GROUP BY {name}"""
    for name in ATTRIBUTES
)


def fraud_rate_by_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of transactions flagged in each of the four amount bands."""
    return monitoring.fraud_rate_by_amount(_read_predictions(spark, data_dir))


FRAUD_RATE_BY_AMOUNT_SQL = f"""SELECT band_no, amount_band, {sql.RATES}
FROM (VALUES (1, 'Less than $100'), (2, '$100-$500'), (3, '$500-$1000'), (4, 'Over $1000'))
    AS bands(band_no, amount_band)
LEFT JOIN stored_predictions ON amount_band = {sql.AMOUNT_BAND} GROUP BY 1, 2"""


def transaction_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 latest transactions in the dashboard's time window, for the overview page."""
    return search.list_transactions(
        _read_predictions(spark, data_dir), limit=100, hours=24
    )


TRANSACTION_FEED_SQL = _latest_transactions_sql(_FIRST_DAY, 100)


def latest_flagged_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 latest flagged transactions in the 72-hour window ending at the most recent one."""
    return search.list_transactions(
        _read_predictions(spark, data_dir),
        limit=50,
        fraud_only=True,
        hours=72,
        anchor="latest",
    )


LATEST_FLAGGED_FEED_SQL = _latest_transactions_sql(
    f"""(SELECT * FROM stored_predictions WHERE prediction = 1
        QUALIFY {sql.TIME} >= max({sql.TIME}) OVER () - INTERVAL 72 HOUR)""",
    50,
)


def search_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search transactions by merchant pattern (cafes and web marts) and amount (100 to 1000 dollars)."""
    predictions = _read_predictions(spark, data_dir)
    return search.search_transactions(
        predictions, merchant=MERCHANT_PATTERN, amount_min=100, amount_max=1000
    )


SEARCH_BY_MERCHANT_SQL = _latest_transactions_sql(
    f"(FROM stored_predictions WHERE regexp_matches(merchant, '{MERCHANT_PATTERN}', 'i') AND amt BETWEEN 100 AND 1000)",
    100,
    count_matches=True,
)


def search_by_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the flagged transactions of the most frequently flagged card."""
    predictions = _read_predictions(spark, data_dir)
    card = search.find_most_flagged_card(predictions)
    return search.search_transactions(
        predictions if card else predictions.limit(0), cc_num=card, fraud_only=True
    )


SEARCH_BY_CARD_SQL = _latest_transactions_sql(
    """(FROM stored_predictions WHERE prediction = 1 AND cc_num = (SELECT cc_num FROM stored_predictions
        WHERE prediction = 1 AND cc_num <> '' GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1))""",
    100,
    count_matches=True,
)


def transaction_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail view of every stored transaction, including the reason for flagged ones."""
    return search.transaction_detail(_read_predictions(spark, data_dir))


TRANSACTION_DETAIL_SQL = f"""
SELECT *, {sql.STATUS} AS status, CASE WHEN prediction = 1 THEN 'Identified by model ' || model END AS reason
FROM stored_predictions QUALIFY model = min(model) OVER (PARTITION BY transaction_id)"""


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the pending writes to a copy of the store, then rebuild and return each model's panels."""
    work_dir = make_work_path(spark, "dashboard")
    create_store(
        spark,
        f"{work_dir}/store",
        start_from=get_standard_table_path(data_dir, "stored_predictions"),
    )
    return reports.refresh_dashboard(
        spark,
        f"{work_dir}/store",
        get_standard_table_path(data_dir, "prediction_writes"),
        work_dir,
    )


DASHBOARD_REFRESH_SQL = f"""SELECT model, panel, bucket, {sql.RATES}
FROM (SELECT model, prediction, unnest(['overview', 'hour', 'category', 'amount']) AS panel,
        unnest(['all', strftime({sql.TIME}, '%Y-%m-%d %H:00:00'), category, {sql.AMOUNT_BAND}]) AS bucket
    FROM {sql.UPDATED_STORE} WHERE prediction IS NOT NULL)
WHERE bucket IS NOT NULL GROUP BY 1, 2, 3"""


def export_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dashboard's time window as a CSV report, and read it back."""
    store_path = get_standard_table_path(data_dir, "stored_predictions")
    return reports.export_window(
        spark, store_path, make_work_path(spark, "report"), hours=24
    )


_EMPTY_AS_NULL = [
    f"""nullif("{f.name}", '') AS "{f.name}" """
    for f in PREDICTION
    if f.dataType == TEXT
]
_NAN_AS_NULL = [
    f"{sql.nan_to_null(field.name)} AS {field.name}"
    for field in PREDICTION
    if field.dataType == DOUBLE
]
EXPORT_REPORT_SQL = (
    f"SELECT * REPLACE ({', '.join(_EMPTY_AS_NULL + _NAN_AS_NULL)}) FROM {_FIRST_DAY}"
)


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_standard_tables(spark, data_dir, "stored_predictions")
