"""Queries that ingest, validate, clean and publish transaction files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import cleaning, deliveries
from txnrisk.operators.messages import parse_transactions
from txnrisk.plans import ingest
from txnrisk.queries import sql_parts as sql
from txnrisk.schemas import TEXT, TRANSACTION, TYPED_TRANSACTION
from txnrisk.session import make_work_path
from txnrisk.sources.csv_files import read_transactions_csv, write_transactions_csv
from txnrisk.sources.datasets import read_standard_tables, get_standard_table_path
from txnrisk.sources.topics import FolderTopic


def _cast_sql(expr: str, sql_type: str) -> str:
    if sql_type in ("int", "bigint", "double"):
        pattern = (
            r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
            if sql_type == "double"
            else r"[+-]?\d+"
        )
        return f"(CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS {sql_type}) END)"
    return {
        "timestamp": sql.parse_timestamp(expr),
        "date": sql.parse_date(expr),
        "string": expr,
    }[sql_type]


_RAW_FIELDS = {
    name: f"fields[{position} + has_index::INTEGER]"
    for position, name in enumerate(TRANSACTION.names, 1)
}
_TYPED_FIELDS = ", ".join(
    f'{_cast_sql(_RAW_FIELDS[f.name], f.dataType.simpleString())} AS "{f.name}"'
    for f in TYPED_TRANSACTION
)
_VALIDATED_LINES = rf"""WITH
    split AS MATERIALIZED (
        SELECT *, list_transform(
            list_transform(regexp_extract_all(',' || line_text, ',(\s*(?:"(?:[^"]|"")*"?)?[^,]*)', 1),
                lambda field: regexp_replace(field, '^\s+|\s+$', '', 'g')),
            lambda field: nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        ) AS fields FROM txn_csv_lines),
    headers AS (
        SELECT file_name, line_no AS header_no, fields AS header_names, starts_with(line_text, ',') AS has_index
        FROM split
        QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) = 1),
    checked AS (
        SELECT *,
            {_TYPED_FIELDS},
            CASE WHEN regexp_full_match(line_text, '\s*') THEN 'blank'
                WHEN len(fields) <> len(header_names) THEN 'wrong_width'
                WHEN {" OR ".join(f'({expr} IS NOT NULL AND "{name}" IS NULL)' for name, expr in _RAW_FIELDS.items())}
                THEN 'bad_value' ELSE 'good' END AS outcome
        FROM split JOIN headers USING (file_name) WHERE line_no > header_no)"""


def ingest_transactions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the source CSV files into a typed table, quarantining invalid lines."""
    table_path = f"{make_work_path(spark, 'ingest')}/transactions"
    return ingest.ingest_csv(
        spark, get_standard_table_path(data_dir, "txn_csv_lines"), table_path
    )


INGEST_TRANSACTIONS_CSV_SQL = f"""{_VALIDATED_LINES}
SELECT file_name, line_no, {sql.FIELDS} FROM checked WHERE outcome = 'good'"""


def csv_files_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training set to CSV, the input format of every batch job, and read it back."""
    csv_dir = make_work_path(spark, "csv-files")
    write_transactions_csv(read_standard_tables(spark, data_dir, "txn_train"), csv_dir)
    return read_transactions_csv(spark, csv_dir, multi_line=True).drop("row_no")


_TRIMMED_TEXTS = ", ".join(
    rf"""nullif(regexp_replace("{f.name}", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS "{f.name}" """
    for f in TRANSACTION
    if f.dataType == TEXT
)
CSV_FILES_ROUND_TRIP_SQL = (
    f"SELECT * EXCLUDE (row_no) REPLACE ({_TRIMMED_TEXTS}) FROM txn_train"
)


def quarantined_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV lines that ingestion would quarantine, with the reason, so they can be fixed upstream."""
    return deliveries.select_invalid_lines(
        deliveries.validate_lines(_lines(spark, data_dir))
    ).drop("detail")


QUARANTINED_CSV_LINES_SQL = f"""{_VALIDATED_LINES}
SELECT file_name, line_no, line_text, outcome AS reason FROM checked WHERE outcome IN ('wrong_width', 'bad_value')"""


def csv_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each source file's lines by validation outcome, to help decide whether to load it."""
    return deliveries.audit_files(_lines(spark, data_dir))


CSV_LOAD_AUDIT_SQL = f"""{_VALIDATED_LINES}
SELECT file_name, has_index, count(outcome) AS data_lines,
    count(*) FILTER (WHERE outcome = 'blank') AS blank_lines,
    count(*) FILTER (WHERE outcome = 'wrong_width') AS wrong_width_lines,
    count(*) FILTER (WHERE outcome = 'bad_value') AS bad_value_lines,
    count(*) FILTER (WHERE outcome = 'good') AS good_lines,
    min(line_no) FILTER (WHERE outcome IN ('wrong_width', 'bad_value')) AS first_bad_line
FROM headers LEFT JOIN checked USING (file_name, has_index) GROUP BY ALL"""


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each source file's column types from its values to detect schema drift."""
    return deliveries.infer_types(_lines(spark, data_dir))


_TYPE_INFERENCE_CASES = " ".join(
    f"WHEN count({_cast_sql('content', sql_type)}) = count(content) THEN '{sql_type}'"
    for sql_type in ("int", "bigint", "double", "date", "timestamp")
)
INFER_CSV_SCHEMA_SQL = f"""{_VALIDATED_LINES}
SELECT file_name, place::INTEGER AS position, coalesce(title, if(place = 1, '_c0', '')) AS column_name,
    CASE WHEN count(content) = 0 THEN 'string' {_TYPE_INFERENCE_CASES} ELSE 'string' END AS inferred_type,
    count(content) AS value_count
FROM (SELECT file_name, unnest(header_names) AS title, generate_subscripts(header_names, 1) AS place FROM headers)
LEFT JOIN (SELECT file_name, unnest(fields) AS content, generate_subscripts(fields, 1) AS place
    FROM checked WHERE len(fields) = len(header_names)) USING (file_name, place)
GROUP BY file_name, place, title"""


def clean_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the streaming job's numeric cleaning to the training set and count the imputed values per row."""
    return cleaning.clean_numeric(
        read_standard_tables(spark, data_dir, "txn_train"), count_as="filled_count"
    )


_FILLED_COUNT = " + ".join(
    f"({sql.nan_to_null(name)} IS NULL)::INTEGER" for name in cleaning.NUMERIC_FIELDS
)
CLEAN_NUMERIC_SQL = f"SELECT * REPLACE ({sql.CLEANED_NUMBERS}), {_FILLED_COUNT} AS filled_count FROM txn_train"


def combine_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the training and test sets and write them as one table with parsed timestamps and dates."""
    source_paths = {
        name: get_standard_table_path(data_dir, f"txn_{name}")
        for name in ("train", "test")
    }
    return ingest.combine_files(spark, source_paths, make_work_path(spark, "combined"))


COMBINE_DATASETS_SQL = f"""SELECT * REPLACE ({sql.TIME} AS trans_date_trans_time, {sql.DOB} AS dob)
FROM (SELECT 'train' AS source, * FROM txn_train UNION ALL SELECT 'test', * FROM txn_test)"""


def publish_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the test set to a topic, then read and parse the messages as the scoring job would."""
    topic = FolderTopic(make_work_path(spark, "topic"))
    ingest.publish_file(spark, get_standard_table_path(data_dir, "txn_test"), topic)
    return parse_transactions(topic.read(spark)).select("msg_value", *TRANSACTION.names)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_standard_tables(spark, data_dir, "txn_csv_lines")
