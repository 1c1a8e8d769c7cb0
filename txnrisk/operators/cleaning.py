"""Clean transactions, convert their dates, and validate them for scoring and training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import DateType, NumericType

from txnrisk.functions.times import (
    TIMESTAMP_TYPES,
    parse_date,
    epoch_seconds,
    parse_timestamp_utc,
    is_valid_timestamp,
    format_epoch_seconds,
)
from txnrisk.functions.values import has_text, is_binary, value_or_null
from txnrisk.schemas import EVENT_TIME, LABEL, TRANSACTION

NUMERIC_FIELDS = tuple(
    field.name for field in TRANSACTION if isinstance(field.dataType, NumericType)
)


def clean_numeric(
    df: DataFrame, columns: Sequence[str] = NUMERIC_FIELDS, count_as: str | None = None
) -> DataFrame:
    """Fill null and NaN with 0 in the numeric ``columns`` present in ``df``, including the label.

    If ``count_as`` is set, add a column of that name with the number of imputed values per row.
    """
    fields = [field for field in df.schema if field.name in columns]
    if count_as:
        missing_flags = (value_or_null(field).isNull().cast("int") for field in fields)
        df = df.withColumn(count_as, sum(missing_flags, lit(0)))
    return df.na.fill(0, [field.name for field in fields])


def parse_dates(df: DataFrame) -> DataFrame:
    """Parse the event time as a UTC timestamp and ``dob`` as a date. Unparseable values become null."""
    return df.withColumns({EVENT_TIME: parse_timestamp_utc(), "dob": parse_date("dob")})


def format_dates(df: DataFrame) -> DataFrame:
    """Reverse ``parse_dates`` so typed tables can be published, scored or trained on. String columns are unchanged."""
    column_types = {field.name: field.dataType for field in df.schema}
    formatted_cols = {}
    if isinstance(column_types.get(EVENT_TIME), TIMESTAMP_TYPES):
        formatted_cols[EVENT_TIME] = format_epoch_seconds(
            epoch_seconds(EVENT_TIME, column_types[EVENT_TIME])
        )
    if isinstance(column_types.get("dob"), DateType):
        formatted_cols["dob"] = col("dob").cast("string")
    return df.withColumns(formatted_cols) if formatted_cols else df


def is_servable() -> Column:
    """Check whether a transaction has the ID and valid timestamp required for scoring."""
    return has_text("trans_num") & is_valid_timestamp()


def is_trainable() -> Column:
    """Check whether a transaction can be scored and has a binary label."""
    return is_binary(LABEL) & is_servable()


def unservable_reason() -> Column:
    """Return the first failed check (``no_id`` or ``no_time``), or null for a servable transaction."""
    return when(~has_text("trans_num"), "no_id").when(~is_valid_timestamp(), "no_time")
