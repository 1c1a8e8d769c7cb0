"""CSV line parsing and strict type validation.

``from_csv`` needs the field count up front and casts leniently (it accepts ``1d`` as a double).
Input files are validated against their own header, so lines are split with a regex instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
)
from pyspark.sql.types import DataType

from txnrisk.functions.times import parse_date, parse_timestamp_utc
from txnrisk.functions.values import ColumnOrName, as_column
from txnrisk.schemas import BIGINT, DATE, DOUBLE, INT, TEXT, TIMESTAMP

# Bit flag for each inferable type, in order of precedence.
TYPE_BITS = {INT: 1, BIGINT: 2, DOUBLE: 4, DATE: 8, TIMESTAMP: 16}

# A comma and whitespace, then the field: an optional quoted part and the rest, excluding trailing whitespace.
_FIELD_PATTERN = r',\s*+((?:"(?:[^"]++|"")*+"?+)?+(?:[^,]*[^,\s])?)'
_INTEGER_PATTERN = r"\A[+-]?\d++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def is_blank(line: ColumnOrName) -> Column:
    """Check whether the line is empty or contains only whitespace."""
    return ~as_column(line).rlike(r"\S")


def split_fields(line: ColumnOrName) -> Column:
    """Split a line into an array of trimmed, unquoted fields. Empty fields become null."""
    return transform(
        regexp_extract_all(concat(lit(","), line), lit(_FIELD_PATTERN), 1), _unquote
    )


def try_cast_strict(text: Column, data_type: DataType) -> Column:
    """Cast a string to ``data_type``, returning null unless it exactly matches the type's format."""
    if data_type == TEXT:
        return text
    if data_type == TIMESTAMP:
        return parse_timestamp_utc(text)
    if data_type == DATE:
        return parse_date(text)
    pattern = {
        INT: _INTEGER_PATTERN,
        BIGINT: _INTEGER_PATTERN,
        DOUBLE: _DECIMAL_PATTERN,
    }[data_type]
    return when(text.rlike(pattern), text.try_cast(data_type.simpleString()))


def castable_types_mask(text: Column) -> Column:
    """Return a ``TYPE_BITS`` bitmask of the types that ``try_cast_strict`` can cast the string to.

    Ranges are checked on a decimal because an overflowing cast incurs the cost of a Java exception,
    and every card number overflows 32 bits.
    """
    decimal_value = text.try_cast("decimal(38, 0)")
    integer_mask = (
        when(
            decimal_value.between(-(2**31), 2**31 - 1),
            _types_to_mask(INT, BIGINT, DOUBLE),
        )
        .when(
            decimal_value.between(-(2**63), 2**63 - 1), _types_to_mask(BIGINT, DOUBLE)
        )
        .otherwise(_types_to_mask(DOUBLE))
    )
    return (
        when(text >= "A", _types_to_mask())
        .when(text.rlike(_INTEGER_PATTERN), integer_mask)
        .when(text.rlike(_DECIMAL_PATTERN), _types_to_mask(DOUBLE))
        .when(parse_date(text).isNotNull(), _types_to_mask(DATE))
        .when(parse_timestamp_utc(text).isNotNull(), _types_to_mask(TIMESTAMP))
        .otherwise(_types_to_mask())
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    return when(is_quoted, when(field != '""', unquoted)).when(field != "", field)


def _types_to_mask(*types: DataType) -> int:
    return sum(TYPE_BITS[data_type] for data_type in types)
