"""Column helpers for null handling, safe division and basic id and label validation."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nanvl, try_divide, when, xxhash64
from pyspark.sql.types import DoubleType, FloatType, StructField

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a name to a Column, treating dots and spaces literally. A Column is returned unchanged."""
    return col(quoted(value)) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark treats it as a single identifier."""
    return "`" + name.replace("`", "``") + "`"


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null. Apply this before comparisons, because Spark orders NaN above infinity."""
    return nanvl(value, lit(None))


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite floating-point values with null."""
    return when(F.abs(value) < math.inf, as_column(value))


def zero_if_missing(value: ColumnOrName) -> Column:
    """Return the value as a double, replacing null and NaN with 0."""
    return coalesce(nan_to_null(value), lit(0.0))


def value_or_null(field: StructField) -> Column:
    """Return the column for a field of any type, replacing NaN with null."""
    column = as_column(field.name)
    return (
        nan_to_null(column)
        if isinstance(field.dataType, (DoubleType, FloatType))
        else column
    )


def fingerprint(*values: ColumnOrName) -> list[Column]:
    """Return two 64-bit hashes to use instead of the full row when only row equality matters.

    They shuffle a twentieth of the data of a full transaction. The probability of any collision among a
    trillion distinct rows is about 1e-15. Hashing skips nulls, so null indicators are hashed as well.
    """
    columns = [as_column(value) for value in values]
    hash_inputs = [*columns, *(column.isNull() for column in columns)]
    return [
        xxhash64(lit(seed), *hash_inputs).alias(f"fingerprint_{seed}")
        for seed in (1, 2)
    ]


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``100 * numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return safe_divide(as_column(numerator) * 100.0, denominator)


def has_text(text: ColumnOrName) -> Column:
    """Check whether the string is neither null nor empty. Never returns null, so it is safe to negate."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def is_binary(flag: ColumnOrName) -> Column:
    """Check whether a label or prediction is 0 or 1. Never returns null, so it is safe to negate."""
    flag = as_column(flag)
    return flag.isNotNull() & flag.isin(0, 1)
