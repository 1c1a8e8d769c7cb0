"""Strict timestamp and date parsing, and date arithmetic.

Event times are UTC. Nothing here depends on the session time zone: calendar fields are extracted from
timezone-naive timestamps, and instants are parsed with an explicit time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    hour,
    lit,
    minute,
    pmod,
    second,
    timestamp_add,
    timestamp_seconds,
    to_date,
    unix_date,
    unix_seconds,
    when,
    year,
)
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

from txnrisk.functions.values import ColumnOrName, as_column
from txnrisk.schemas import EVENT_TIME

# Timestamp and date formats used in files and messages.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"

# A regex check followed by a cast is as strict as parsing with a format string, and about twice as fast.
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"

TIMESTAMP_TYPES = (TimestampType, TimestampNTZType)
TEMPORAL_TYPES = (*TIMESTAMP_TYPES, DateType)
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def parse_timestamp_ntz(text: ColumnOrName = EVENT_TIME) -> Column:
    """Parse a timezone-naive timestamp. Return null unless it is valid and exactly matches ``TIME_FORMAT``."""
    text = as_column(text)
    return when(text.rlike(_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_timestamp_utc(text: ColumnOrName = EVENT_TIME) -> Column:
    """Parse a UTC timestamp. Return null unless it is valid and exactly matches ``TIME_FORMAT``."""
    text = as_column(text)
    return when(text.rlike(_TIME_PATTERN), concat(text, lit("Z")).try_cast("timestamp"))


def is_valid_timestamp(text: ColumnOrName = EVENT_TIME) -> Column:
    """Check whether the string is a valid timestamp that exactly matches ``TIME_FORMAT``."""
    return parse_timestamp_ntz(text).isNotNull()


def parse_date(text: ColumnOrName) -> Column:
    """Parse a date. Return null unless it is valid and exactly matches ``DATE_FORMAT``."""
    text = as_column(text)
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def event_date(text: ColumnOrName = EVENT_TIME) -> Column:
    """Return the date of a timestamp string, or null if it cannot be parsed."""
    return parse_timestamp_ntz(text).cast("date")


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    seconds = unix_seconds(timestamp)
    return timestamp_seconds(seconds - pmod(seconds, lit(SECONDS_PER_HOUR)))


def epoch_seconds(value: ColumnOrName, data_type: DataType) -> Column:
    """Convert a timestamp or date to whole Unix epoch seconds. Timezone-naive values are treated as UTC."""
    if isinstance(data_type, TimestampType):
        return unix_seconds(value)
    midnight_seconds = unix_date(to_date(value)).cast("bigint") * SECONDS_PER_DAY
    if isinstance(data_type, DateType):
        return midnight_seconds
    return (
        midnight_seconds
        + hour(value) * SECONDS_PER_HOUR
        + minute(value) * 60
        + second(value)
    )


def format_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Format Unix epoch seconds as a ``TIME_FORMAT`` string in UTC."""
    return timestamp_add("SECOND", seconds, expr("TIMESTAMP_NTZ '1970-01-01'")).cast(
        "string"
    )


def age_at_transaction(event_time: ColumnOrName, dob: ColumnOrName) -> Column:
    """Return the event year minus the birth year, ignoring month and day."""
    return year(event_time) - year(dob)


def age_as_of(dob: ColumnOrName, as_of_year: int) -> Column:
    """Return ``as_of_year`` minus the birth year. The year is explicit to keep reports reproducible."""
    return lit(as_of_year) - year(dob)
