"""Shared DuckDB SQL fragments for the query modules. Not used by any Spark job."""

from __future__ import annotations

from collections.abc import Iterable

from txnrisk.schemas import DOUBLE, PREDICTION, TEXT, TRANSACTION


def column_list(names: Iterable[str]) -> str:
    return ", ".join(f'"{name}"' for name in names)


def union_all(queries: Iterable[str]) -> str:
    return "\nUNION ALL ".join(queries)


def parse_timestamp(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    is_valid_format = f"regexp_full_match({expr}, '{pattern}') AND {expr} >= '0001'"
    return f"(CASE WHEN {is_valid_format} THEN try_cast({expr} AS TIMESTAMP) END)"


def parse_date(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d"
    return f"(CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr} >= '0001' THEN try_cast({expr} AS DATE) END)"


def finite(expr: str) -> str:
    return f"(CASE WHEN isfinite({expr}::DOUBLE) THEN {expr} END)"


def nan_to_null(expr: str) -> str:
    return f"(CASE WHEN NOT isnan({expr}::DOUBLE) THEN {expr} END)"


def zero_if_missing(expr: str) -> str:
    return f"coalesce({nan_to_null(expr)}, 0)"


def count_if(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def confusion_counts(label: str, is_flagged: str) -> str:
    return f"""{count_if(f"{label} = 1 AND {is_flagged}")} AS tp, {count_if(f"{label} = 0 AND {is_flagged}")} AS fp,
        {count_if(f"{label} = 1 AND NOT {is_flagged}")} AS fn, {count_if(f"{label} = 0 AND NOT {is_flagged}")} AS tn"""


TIME = parse_timestamp("trans_date_trans_time")
DOB = parse_date("dob")
AMOUNT = zero_if_missing("amt")
FIELDS = column_list(TRANSACTION.names)
PREDICTION_COLUMNS = column_list(PREDICTION.names)
CLEANED_NUMBERS = ", ".join(
    f"{zero_if_missing(f.name)} AS {f.name}" for f in TRANSACTION if f.dataType != TEXT
)

HISTORY = "(SELECT * FROM txn_train UNION ALL SELECT * FROM txn_test)"
SERVABLE = f"coalesce(trans_num <> '' AND {TIME} IS NOT NULL, false)"
TRAINABLE = f"is_fraud IN (0, 1) AND {SERVABLE}"
LABELS = """(SELECT trans_num AS transaction_id, arg_max(is_fraud, row_no) AS label
    FROM txn_test WHERE is_fraud IN (0, 1) GROUP BY 1)"""

RATES = f"""count(prediction) AS total_count, {count_if("prediction = 1")} AS fraud_count,
    coalesce(100 * fraud_count / nullif(total_count, 0), 0) AS fraud_rate"""
PRECISION_AND_RECALL = (
    'tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall'
)
STATUS = "(CASE WHEN prediction = 1 THEN 'FRAUD' ELSE 'VALID' END)"
AGE = f"(year({TIME}) - year({DOB}))::INTEGER"
AGE_GROUP = f"""(CASE WHEN {AGE} < 25 THEN 'under 25' WHEN {AGE} < 35 THEN '25-34' WHEN {AGE} < 45 THEN '35-44'
    WHEN {AGE} < 55 THEN '45-54' WHEN {AGE} < 65 THEN '55-64' WHEN {AGE} >= 65 THEN '65 and over' END)"""
DAY_PART = f"(['night', 'morning', 'afternoon', 'evening'][hour({TIME}) // 6 + 1])"
AMOUNT_BAND = f"""(CASE WHEN {AMOUNT} > 1000 THEN 'Over $1000' WHEN {AMOUNT} > 500 THEN '$500-$1000'
    WHEN {AMOUNT} > 100 THEN '$100-$500' WHEN {AMOUNT} > 0 THEN 'Less than $100' END)"""

LATEST_WRITES = f"""(SELECT {PREDICTION_COLUMNS} FROM prediction_writes WHERE transaction_id <> '' AND model <> ''
    QUALIFY row_number() OVER (PARTITION BY transaction_id, model ORDER BY write_seq DESC) = 1)"""
UPDATED_STORE = f"""(SELECT * FROM {LATEST_WRITES} UNION ALL
    SELECT {PREDICTION_COLUMNS} FROM stored_predictions ANTI JOIN {LATEST_WRITES} USING (transaction_id, model))"""

ALERT_COLUMNS = rf"""regexp_replace(md5(length(model) || ':' || model || ':' || transaction_id),
        '(.{{8}})(.{{4}}).(.{{3}}).(.{{3}})(.{{12}})', '\1-\2-3\3-8\4-\5') AS alert_id,
    transaction_id, model, trans_date_trans_time, cc_num, {AMOUNT} AS amt, merchant,
    CASE WHEN {AMOUNT} > 1000 THEN 'HIGH_VALUE_FRAUD' ELSE 'SUSPECTED_FRAUD' END AS alert_type,
    0.8 + least(0.2, {AMOUNT} / 10000) AS risk_score, 'NEW' AS status"""


def _message_field(name: str) -> str:
    json_type = f"json_type(body, '$.{name}')"
    expr = f"(body ->> '$.{name}')"
    sql_type = TRANSACTION[name].dataType
    if sql_type == TEXT:
        return f'{expr} AS "{name}"'
    is_valid_type = f"{json_type} IN ('BIGINT', 'UBIGINT')"
    if sql_type == DOUBLE:
        is_valid_type += (
            f" OR {json_type} = 'DOUBLE' OR {expr} IN ('NaN', 'Infinity', '-Infinity')"
        )
    return f'CASE WHEN {is_valid_type} THEN try_cast({expr} AS {sql_type.simpleString()}) END AS "{name}"'


MESSAGES = f"""(SELECT msg_partition, msg_offset, make_timestamp(epoch_us(sent_at)) AS sent_at, msg_value,
        body IS NOT NULL AS is_object, {", ".join(map(_message_field, TRANSACTION.names))}
    FROM (SELECT *, if(json_valid(msg_value) AND regexp_matches(msg_value, '^\\s*[{{]'), msg_value, NULL) AS body
        FROM txn_messages))"""
VALID_MESSAGES = (
    f"(SELECT *, trans_num AS transaction_id FROM {MESSAGES} WHERE {SERVABLE})"
)
NEWEST_FIRST = "ORDER BY sent_at DESC, msg_partition DESC, msg_offset DESC"
LATEST_MESSAGES = f"(FROM {VALID_MESSAGES} QUALIFY row_number() OVER (PARTITION BY trans_num {NEWEST_FIRST}) = 1)"

_HAVERSINE_TERM = """pow(sin(radians(merch_lat - lat) / 2), 2)
    + cos(radians(lat)) * cos(radians(merch_lat)) * pow(sin(radians(merch_long - long) / 2), 2)"""
FIELD_FEATURES = (
    "amt",
    "lat",
    "long",
    "city_pop",
    "unix_time",
    "merch_lat",
    "merch_long",
)
# ``amt_vs_category_avg`` requires a ``mean_amt`` column.
FEATURES = {name: finite(name) for name in FIELD_FEATURES} | {
    "trans_date": f"epoch({TIME})::BIGINT",
    "hour": f"hour({TIME})::INTEGER",
    "day_of_week": f"(dayofweek({TIME}) + 1)::INTEGER",
    "month": f"month({TIME})::INTEGER",
    "age": AGE,
    "distance": f"""(CASE WHEN isfinite(lat + long + merch_lat + merch_long)
        THEN 2 * 6371 * asin(sqrt(greatest(0, least(1, {_HAVERSINE_TERM})))) END)""",
    "amt_vs_category_avg": f"({finite('amt')} / nullif(mean_amt, 0))",
}
ALL_INPUTS = (
    f"[{', '.join(f'coalesce({feature}, 0)::DOUBLE' for feature in FEATURES.values())}]"
)
FIELD_INPUTS = f"[{', '.join(f'{zero_if_missing(name)}::DOUBLE' for name in FIELD_FEATURES)}, 0, 0, 0, 0, 0, 0, 0]"


def scoring(source_sql: str, features_expr: str, model_condition: str = "true") -> str:
    """Build a WITH clause that scores ``source_sql`` with the saved models matching ``model_condition``.

    Trees are traversed recursively. The CTEs include ``scored`` (one row per input row and model, with
    ``features``, ``probability`` and ``verdict``) and ``leaves`` (each tree's weighted output for each
    ``case_no`` in ``scored``).
    """
    return f"""WITH RECURSIVE
    cases AS MATERIALIZED (
        SELECT *, row_number() OVER () AS case_no, {features_expr} AS features
        FROM (SELECT given.*, saved.model, intercept, coefficients, coalesce(means.mean_amt, overall_mean) AS mean_amt
            FROM {source_sql} AS given JOIN saved_models AS saved ON {model_condition}
            LEFT JOIN (SELECT model, unnest(category_means, max_depth := 2) FROM saved_models) AS means
                ON means.model = saved.model AND means.category = given.category)),
    tree_nodes AS MATERIALIZED (
        SELECT model, tree_no, tree.tree_weight, generate_subscripts(tree.nodes, 1) - 1 AS node_no,
            unnest(tree.nodes, max_depth := 2)
        FROM (SELECT model, generate_subscripts(trees, 1) AS tree_no, unnest(trees) AS tree FROM saved_models)),
    visits AS (
        SELECT case_no, features, model, tree_no, node_no FROM cases JOIN tree_nodes USING (model) WHERE node_no = 0
        UNION ALL
        SELECT case_no, features, model, tree_no, if(features[input_no + 1] <= threshold, left_no, right_no)
        FROM visits JOIN tree_nodes USING (model, tree_no, node_no) WHERE input_no >= 0),
    leaves AS MATERIALIZED (
        SELECT case_no, tree_no, tree_weight * leaf_value AS output
        FROM visits JOIN tree_nodes USING (model, tree_no, node_no) WHERE input_no < 0),
    scored AS (
        SELECT *, intercept + coalesce(tree_sum, 0)
                + coalesce(list_sum(list_transform(coefficients, lambda weight, i: weight * features[i])), 0) AS raw,
            CASE model WHEN 'RF' THEN raw WHEN 'LR' THEN 1 / (1 + exp(-raw)) ELSE 1 / (1 + exp(-2 * raw)) END
                AS probability,
            (probability > 0.5 AND NOT isnan(probability))::INTEGER AS verdict
        FROM cases LEFT JOIN (SELECT case_no, sum(output) AS tree_sum FROM leaves GROUP BY 1) USING (case_no))"""


# Project ``scored`` to the prediction store schema.
SCORED_PREDICTIONS = f"""SELECT {PREDICTION_COLUMNS}
FROM (SELECT * REPLACE ({CLEANED_NUMBERS}), verdict AS prediction FROM scored)"""
