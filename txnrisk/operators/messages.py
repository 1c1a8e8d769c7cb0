"""Serialization and validation of topic messages, encoded as one flat JSON object per transaction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    current_timestamp,
    expr,
    from_json,
    get,
    isnotnull,
    lit,
    monotonically_increasing_id,
    sha1,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from txnrisk.operators.cleaning import format_dates, unservable_reason
from txnrisk.operators.keyed import row_id_columns
from txnrisk.operators.reshape import pushdown_barrier
from txnrisk.schemas import DOUBLE, EVENT_TIME, MESSAGE, TEXT, TRANSACTION, build_schema

ALL_FIELDS = tuple(TRANSACTION.names)
REJECTED_MESSAGE = build_schema(
    StructType([MESSAGE[name] for name in ("msg_partition", "msg_offset", "sent_at")]),
    reason=TEXT,
    msg_value=TEXT,
)

# Numbers as Spark's JSON parser normalizes them in string fields, and the raw tokens that this may alter.
_NORMALIZED_NUMBER_PATTERN = r'^(-?\d+\.\d+(E-?\d+)?|0|"(NaN|-?Infinity)")$'
_RAW_NUMBER_PATTERN = r"(-?\d[-+.\deE]*|NaN|-?Infinity)"


def encode_transactions(transactions: DataFrame) -> DataFrame:
    """Serialize each row as a message with a publish timestamp. Null fields are written as JSON null.

    Offsets are unique and increase from 0 in delivery order, but are not consecutive. This preserves
    the order of multiple versions of a transaction.
    """
    order_cols = row_id_columns(transactions)
    return format_dates(
        transactions.orderBy(order_cols) if order_cols else transactions
    ).select(
        current_timestamp().alias("sent_at"),
        lit(0).cast("bigint").alias("msg_partition"),
        monotonically_increasing_id().alias("msg_offset"),
        to_json(struct(*TRANSACTION.names), {"ignoreNullFields": "false"}).alias(
            "msg_value"
        ),
    )


def parse_transactions(
    messages: DataFrame, fields: Sequence[str] = ALL_FIELDS
) -> DataFrame:
    """Parse the given transaction ``fields`` from ``msg_value`` without cleaning them, and add an ``is_object`` flag.

    A missing or mistyped value nulls only that field. If the payload is not exactly one JSON object,
    all fields are null. Malformed messages are never dropped and never raise an error.
    """
    schema = StructType([TRANSACTION[name] for name in fields])
    with_digest = messages.withColumn("_seal", sha1("msg_value"))
    with_values = with_digest.withColumn(
        "_values", pushdown_barrier(_parse_with_sentinels(schema))
    )
    is_single_value = expr(
        "size(_values) = 3 AND get(_values, 0)._seal = _seal AND get(_values, 2)._seal = _seal"
    )
    parsed = with_values.select(
        *messages.columns, when(is_single_value, get("_values", 1)).alias("_body")
    )
    return parsed.select(
        *messages.columns,
        isnotnull("_body").alias("is_object"),
        *map(_strict_field_value, schema),
    )


def validate_messages(
    messages: DataFrame, fields: Sequence[str] = ALL_FIELDS
) -> DataFrame:
    """Parse messages and add a rejection ``reason``: ``malformed``, ``no_id``, ``no_time``, or null if valid.

    The transaction ID and event time are always parsed in addition to ``fields``. Only rejected messages
    keep their raw payload, which halves the batch size.
    """
    parsed = parse_transactions(
        messages,
        [name for name in ALL_FIELDS if name in (*fields, "trans_num", EVENT_TIME)],
    )
    validated = parsed.withColumn(
        "reason", when(col("is_object"), unservable_reason()).otherwise("malformed")
    )
    return validated.withColumn(
        "msg_value", when(isnotnull("reason"), col("msg_value"))
    ).drop("is_object")


def filter_valid_messages(validated: DataFrame) -> DataFrame:
    """Return the messages that passed validation and can be scored."""
    return validated.where("reason IS NULL")


def rejected_messages(validated: DataFrame) -> DataFrame:
    """Return the messages that failed validation, with their rejection reason and raw payload."""
    return validated.where("reason IS NOT NULL").select(REJECTED_MESSAGE.names)


def _parse_with_sentinels(schema: StructType) -> Column:
    """Parse the payload wrapped in a JSON array of ``[sentinel, payload, sentinel]``.

    On its own, ``from_json`` ignores content after the first object and does not distinguish malformed JSON
    from a mistyped field. The sentinels are the first and third elements only if exactly one complete JSON
    value lies between them. They contain the payload's hash, so the payload cannot forge them.
    """
    wrapped_json = expr(
        """concat('{"values":[{"_seal":"', _seal, '"},', msg_value, ',{"_seal":"', _seal, '"}]}')"""
    )
    envelope_schema = build_schema(values=ArrayType(build_schema(schema, _seal=TEXT)))
    return from_json(wrapped_json, envelope_schema, {"allowSingleQuotes": "false"})[
        "values"
    ]


def _strict_field_value(field: StructField) -> Column:
    """Extract a field, undoing the parser's coercions. The raw payload is searched only for rare ambiguous values."""
    value = f"_body.`{field.name}`"
    key_pattern = rf'"{field.name}"\s*:\s*'
    if field.dataType == TEXT:
        # The parser normalizes 12.50 to 12.5, which could make distinct IDs collide, and rounds long card numbers.
        raw_token = (
            f"regexp_extract(msg_value, r'(?s)^.*{key_pattern}{_RAW_NUMBER_PATTERN}')"
        )
        is_same_number = f"""try_cast({raw_token} AS double) = try_cast(btrim({value}, '"') AS double)"""
        value = f"IF({value} RLIKE r'{_NORMALIZED_NUMBER_PATTERN}' AND {is_same_number}, {raw_token}, {value})"
    elif field.dataType == DOUBLE:
        # The parser also accepts variants such as "+INF" as infinity; treat those as null.
        is_valid_literal = (
            f"""msg_value RLIKE r'{key_pattern}("-?Infinity"|{_RAW_NUMBER_PATTERN})'"""
        )
        value = f"IF(abs({value}) = double('Infinity') AND NOT {is_valid_literal}, NULL, {value})"
    return expr(value).alias(field.name)
