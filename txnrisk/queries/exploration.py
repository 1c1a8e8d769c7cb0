"""Exploratory queries comparing fraudulent and legitimate transactions in the labelled history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.functions.values import finite_or_null
from txnrisk.operators import amounts, exploration
from txnrisk.plans.profiling import write_pattern_report
from txnrisk.queries import sql_parts as sql
from txnrisk.schemas import HISTORY_TABLES
from txnrisk.session import make_work_path
from txnrisk.sources.datasets import read_standard_tables, get_standard_table_path

AGES_AS_OF_YEAR = 2025

_LABELLED = f"(SELECT * FROM {sql.HISTORY} WHERE is_fraud IN (0, 1))"


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and percentage of fraudulent and legitimate transactions."""
    return exploration.class_balance(
        read_standard_tables(spark, data_dir, *HISTORY_TABLES)
    )


CLASS_BALANCE_SQL = f"""
SELECT is_fraud, if(is_fraud = 1, 'Fraud (1)', 'Not Fraud (0)') AS label, count(*) AS txn_count,
    100 * count(*) / sum(count(*)) OVER () AS "percent"
FROM {_LABELLED} GROUP BY is_fraud"""


def fraud_pattern_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exploration job and return each class's distribution by gender, category, hour, weekday and month."""
    source_paths = [get_standard_table_path(data_dir, name) for name in HISTORY_TABLES]
    return write_pattern_report(spark, source_paths, make_work_path(spark, "patterns"))


FRAUD_PATTERN_REPORT_SQL = f"""WITH timed AS (SELECT *, {sql.TIME} AS moment FROM {_LABELLED})
SELECT dimension, bucket, is_fraud, ordinal::INTEGER AS ordinal, count(*) AS txn_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY dimension, is_fraud) AS class_percent
FROM (SELECT 'gender' AS dimension, gender AS bucket, NULL AS ordinal, is_fraud FROM timed
    UNION ALL SELECT 'category', category, NULL, is_fraud FROM timed
    UNION ALL SELECT 'hour', hour(moment)::VARCHAR, hour(moment), is_fraud FROM timed
    UNION ALL SELECT 'weekday', strftime(moment, '%a'), isodow(moment) - 1, is_fraud FROM timed
    UNION ALL SELECT 'month', strftime(moment, '%b'), month(moment), is_fraud FROM timed)
WHERE bucket IS NOT NULL GROUP BY dimension, bucket, is_fraud, ordinal"""


def category_share_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by their share of fraudulent transactions minus their share of legitimate ones."""
    return exploration.rank_categories(
        exploration.category_share_diff(
            read_standard_tables(spark, data_dir, *HISTORY_TABLES)
        )
    )


CATEGORY_SHARE_DIFF_SQL = f"""WITH shares AS (
    SELECT category, is_fraud, count(*) / sum(count(*)) OVER (PARTITION BY is_fraud) AS part
    FROM {_LABELLED} WHERE category IS NOT NULL GROUP BY category, is_fraud)
SELECT category, legit.part AS legit_share, fraud.part AS fraud_share, fraud.part - legit.part AS diff,
    (row_number() OVER (ORDER BY diff DESC, category))::INTEGER AS position
FROM shares AS legit JOIN shares AS fraud USING (category) WHERE legit.is_fraud = 0 AND fraud.is_fraud = 1"""


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of amounts up to $1000 for each class, using the same 25 bins for both."""
    return exploration.amount_histogram(
        read_standard_tables(spark, data_dir, *HISTORY_TABLES)
    )


AMOUNT_HISTOGRAM_SQL = f"""WITH kept AS (
    SELECT is_fraud, min(amt) OVER () AS low, (max(amt) OVER () - low) / 25 AS width,
        if(width = 0, 0, least(floor((amt - low) / width), 24)) AS own_bin
    FROM {_LABELLED} WHERE isfinite(amt) AND amt <= 1000)
SELECT is_fraud, bin::INTEGER AS bin, low + bin * width AS bin_low, low + (bin + 1) * width AS bin_high,
    count(*) FILTER (WHERE own_bin = bin) AS txn_count, 100 * txn_count / count(*) AS class_percent
FROM (SELECT *, unnest(range(25)) AS bin FROM kept) GROUP BY is_fraud, bin, low, width"""


def age_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of cardholder age for fraudulent and legitimate transactions."""
    return exploration.age_density(
        read_standard_tables(spark, data_dir, *HISTORY_TABLES), AGES_AS_OF_YEAR
    )


AGE_DENSITY_SQL = f"""WITH
    ages AS (SELECT is_fraud, {AGES_AS_OF_YEAR} - year({sql.DOB}) AS own FROM {_LABELLED} WHERE own IS NOT NULL),
    curves AS (
        SELECT is_fraud, stddev_samp(own) * pow(count(*), -0.2) AS h, min(own) - 3 * h AS low, max(own) + 3 * h AS high
        FROM ages GROUP BY is_fraud HAVING count(DISTINCT own) > 1)
SELECT is_fraud, point_no::INTEGER AS point_no, age,
    avg(exp(-pow((age - own) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
FROM (SELECT *, low + (high - low) * point_no / 199 AS age FROM (SELECT *, unnest(range(200)) AS point_no FROM curves))
JOIN ages USING (is_fraud) GROUP BY ALL"""


def feature_class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class summary statistics for the main model features."""
    return exploration.feature_class_profile(
        read_standard_tables(spark, data_dir, "txn_train")
    )


FEATURE_CLASS_PROFILE_SQL = f"""
WITH given AS (SELECT *, avg({sql.finite("amt")}) OVER (PARTITION BY category) AS mean_amt FROM txn_train)
""" + sql.union_all(
    f"""SELECT '{name}' AS feature, is_fraud, count(*) AS value_count, avg(x) AS mean, stddev_samp(x) AS stddev,
        quantile_cont(x, 0.5) AS median
    FROM (SELECT is_fraud, {sql.FEATURES[name]}::DOUBLE AS x FROM given)
    WHERE is_fraud IN (0, 1) AND x IS NOT NULL GROUP BY is_fraud"""
    for name in exploration.PROFILED_FEATURES
)


def train_test_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the distribution shift between the training and test sets."""
    return exploration.distribution_shift(
        *(read_standard_tables(spark, data_dir, name) for name in HISTORY_TABLES)
    )


TRAIN_TEST_SHIFT_SQL = f"""
SELECT dimension, bucket, count(*) FILTER (WHERE NOT later) AS train_count, count(*) FILTER (WHERE later) AS test_count,
    coalesce(train_count / nullif(sum(train_count) OVER (PARTITION BY dimension), 0), 0) AS train_share,
    coalesce(test_count / nullif(sum(test_count) OVER (PARTITION BY dimension), 0), 0) AS test_share,
    test_share - train_share AS diff
FROM (SELECT later, unnest(['category', 'merchant', 'gender', 'state', 'hour']) AS dimension,
        unnest([category, merchant, gender, state, hour({sql.TIME})::VARCHAR]) AS bucket
    FROM (SELECT *, false AS later FROM txn_train UNION ALL SELECT *, true FROM txn_test))
WHERE bucket IS NOT NULL GROUP BY dimension, bucket"""


def amount_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 99th percentile of amounts, used as the outlier threshold."""
    return amounts.amount_percentile(
        read_standard_tables(spark, data_dir, *HISTORY_TABLES)
    )


AMOUNT_PERCENTILE_SQL = f"""
SELECT count(*) AS amount_count, quantile_cont(amt, 0.99) AS p99 FROM {sql.HISTORY} WHERE isfinite(amt)"""


def amount_percentile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and 99th percentile of amounts for each merchant."""
    history = read_standard_tables(spark, data_dir, *HISTORY_TABLES)
    return amounts.approximate_amount_percentiles(
        history, "merchant", {"p50": 0.5, "p99": 0.99}
    )


def amount_outliers_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose amount exceeds the exact 99th percentile for their merchant."""
    return amounts.find_amount_outliers(
        read_standard_tables(spark, data_dir, "txn_train"), "merchant", 0.99
    ).selectExpr(
        "row_no",
        "trans_num",
        "merchant",
        "amt",
        "is_fraud",
        "group_rows AS merchant_rows",
        "cut_off AS merchant_p99",
    )


AMOUNT_OUTLIERS_BY_MERCHANT_SQL = """WITH cut_offs AS (
    SELECT merchant, count(*) AS merchant_rows, list(amt ORDER BY amt) AS sorted,
        99 * (merchant_rows - 1) AS hundredths,
        sorted[hundredths // 100 + 1] AS below, sorted[(hundredths + 99) // 100 + 1] AS above,
        below + (above - below) * (hundredths % 100) / 100 AS merchant_p99
    FROM txn_train WHERE isfinite(amt) GROUP BY merchant)
SELECT row_no, trans_num, merchant, amt, is_fraud, merchant_rows, merchant_p99
FROM txn_train JOIN cut_offs USING (merchant) WHERE isfinite(amt) AND amt > merchant_p99"""


def amount_vs_group_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of each amount to the mean for its category, merchant and card."""
    ratio_keys = {
        "vs_category": "category",
        "vs_merchant": "merchant",
        "vs_card": "cc_num",
    }
    df = read_standard_tables(spark, data_dir, "txn_train").select(
        "row_no", finite_or_null("amt").alias("amt"), *ratio_keys.values()
    )
    return amounts.add_amount_ratios(df, **ratio_keys).select(
        "row_no", "amt", *ratio_keys
    )


AMOUNT_VS_GROUP_AVG_SQL = f"""
SELECT row_no, amt, amt / nullif(avg(amt) OVER (PARTITION BY category), 0) AS vs_category,
    amt / nullif(avg(amt) OVER (PARTITION BY merchant), 0) AS vs_merchant,
    amt / nullif(avg(amt) OVER (PARTITION BY cc_num), 0) AS vs_card
FROM (SELECT * REPLACE ({sql.finite("amt")} AS amt) FROM txn_train)"""
