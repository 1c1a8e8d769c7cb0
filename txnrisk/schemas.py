"""Schemas for all of the library's input and output records."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
TIMESTAMP, DATE = TimestampType(), DateType()


def build_schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Merge ``base_schemas`` and append ``fields``. A repeated name keeps its position and takes the last type."""
    field_types = {
        field.name: field.dataType for schema in base_schemas for field in schema
    } | fields
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


EVENT_TIME = "trans_date_trans_time"
LABEL = "is_fraud"

# A raw transaction from a file or message, with the event time and date of birth as strings.
TRANSACTION = build_schema(
    trans_date_trans_time=TEXT,
    cc_num=TEXT,
    merchant=TEXT,
    category=TEXT,
    amt=DOUBLE,
    first=TEXT,
    last=TEXT,
    gender=TEXT,
    street=TEXT,
    city=TEXT,
    state=TEXT,
    zip=INT,
    lat=DOUBLE,
    long=DOUBLE,
    city_pop=INT,
    job=TEXT,
    dob=TEXT,
    trans_num=TEXT,
    unix_time=BIGINT,
    merch_lat=DOUBLE,
    merch_long=DOUBLE,
    is_fraud=INT,
)
TYPED_TRANSACTION = build_schema(TRANSACTION, trans_date_trans_time=TIMESTAMP, dob=DATE)
NUMBERED_TRANSACTION = build_schema(build_schema(row_no=BIGINT), TRANSACTION)

LINE_KEY = ("file_name", "line_no")
CSV_LINE = build_schema(file_name=TEXT, line_no=BIGINT, line_text=TEXT)

# A message's position in its topic. Sorting by these columns orders messages from oldest to newest.
MESSAGE_POSITION = build_schema(
    sent_at=TIMESTAMP, msg_partition=BIGINT, msg_offset=BIGINT
)
MESSAGE_ORDER = tuple(MESSAGE_POSITION.names)
MESSAGE = build_schema(MESSAGE_POSITION, msg_value=TEXT)

# One model's prediction for one transaction. The label is never stored with it.
PREDICTION_KEY = ("transaction_id", "model")
PREDICTION = build_schema(
    build_schema(transaction_id=TEXT, model=TEXT),
    StructType(
        [field for field in TRANSACTION if field.name not in ("trans_num", LABEL)]
    ),
    prediction=INT,
)
PREDICTION_WRITE = build_schema(build_schema(write_seq=BIGINT), PREDICTION)
SCORE = build_schema(
    transaction_id=TEXT,
    model=TEXT,
    features=ArrayType(DOUBLE),
    probability=DOUBLE,
    prediction=INT,
)

ALERT = build_schema(
    alert_id=TEXT,
    transaction_id=TEXT,
    model=TEXT,
    trans_date_trans_time=TEXT,
    cc_num=TEXT,
    amt=DOUBLE,
    merchant=TEXT,
    alert_type=TEXT,
    risk_score=DOUBLE,
    status=TEXT,
)
# The serving database's alert table omits the model and event time columns.
STORED_ALERT = StructType(
    [field for field in ALERT if field.name not in ("model", EVENT_TIME)]
)
NOTIFICATION = build_schema(transaction_id=TEXT, model=TEXT, subject=TEXT, body=TEXT)

# ``probability`` lists the legitimate class first and fraud second.
HOLDOUT_SCORE = build_schema(
    model=TEXT, is_fraud=INT, prediction=DOUBLE, probability=ArrayType(DOUBLE)
)

TREE_NODE = build_schema(
    input_no=INT, threshold=DOUBLE, left_no=INT, right_no=INT, leaf_value=DOUBLE
)
SAVED_MODEL = build_schema(
    model=TEXT,
    input_cols=ArrayType(TEXT),
    intercept=DOUBLE,
    coefficients=ArrayType(DOUBLE),
    trees=ArrayType(build_schema(tree_weight=DOUBLE, nodes=ArrayType(TREE_NODE))),
    category_means=ArrayType(build_schema(category=TEXT, mean_amt=DOUBLE)),
    overall_mean=DOUBLE,
)

STANDARD_TABLES = {
    "txn_train": NUMBERED_TRANSACTION,
    "txn_test": NUMBERED_TRANSACTION,
    "txn_csv_lines": CSV_LINE,
    "txn_messages": MESSAGE,
    "stored_predictions": PREDICTION,
    "prediction_writes": PREDICTION_WRITE,
    "stored_alerts": STORED_ALERT,
    "holdout_scores": HOLDOUT_SCORE,
    "saved_models": SAVED_MODEL,
}
# The labelled training set, and the out-of-time test set that is replayed to the topic.
HISTORY_TABLES = ("txn_train", "txn_test")
