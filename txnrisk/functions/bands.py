"""Bucketed dimensions for dashboards and reports. Each band has a 1-based number and a label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, when

from txnrisk.functions.values import ColumnOrName, as_column, nan_to_null

# Labels in display order, with inclusive upper bounds. The last band has no upper bound.
AMOUNT_BANDS = ("Less than $100", "$100-$500", "$500-$1000", "Over $1000")
AMOUNT_BAND_UPPER_BOUNDS = (100, 500, 1000)
AGE_GROUPS = ("under 25", "25-34", "35-44", "45-54", "55-64", "65 and over")
AGE_GROUP_UPPER_BOUNDS = (24, 34, 44, 54, 64)
DAY_PARTS = ("night", "morning", "afternoon", "evening")
DAY_PART_UPPER_BOUNDS = (5, 11, 17)


def amount_band_no(amount: ColumnOrName) -> Column:
    """Return the amount band number, or null for missing or non-positive amounts. Exactly 100 is in band 1."""
    amount = nan_to_null(amount)
    return when(amount > 0, _band_no(amount, AMOUNT_BAND_UPPER_BOUNDS))


def age_group_no(age: ColumnOrName) -> Column:
    """Return the age group number for an age in whole years."""
    return _band_no(as_column(age), AGE_GROUP_UPPER_BOUNDS)


def day_part_no(hour: ColumnOrName) -> Column:
    """Return the day part number (1-4) for an hour from 0 to 23."""
    return _band_no(as_column(hour), DAY_PART_UPPER_BOUNDS)


def band_label(band_no: ColumnOrName, labels: Sequence[str]) -> Column:
    """Look up the label for a 1-based band number."""
    return get(lit(list(labels)), as_column(band_no) - 1)


def amount_band(amount: ColumnOrName) -> Column:
    """Return the band label for an amount."""
    return band_label(amount_band_no(amount), AMOUNT_BANDS)


def age_group(age: ColumnOrName) -> Column:
    """Return the group label for an age."""
    return band_label(age_group_no(age), AGE_GROUPS)


def day_part(hour: ColumnOrName) -> Column:
    """Return the day part label for an hour."""
    return band_label(day_part_no(hour), DAY_PARTS)


def _band_no(value: Column, upper_bounds: Sequence[int]) -> Column:
    band = when(value <= upper_bounds[0], 1)
    for band_no, upper_bound in enumerate(upper_bounds[1:], start=2):
        band = band.when(value <= upper_bound, band_no)
    return band.when(value > upper_bounds[-1], len(upper_bounds) + 1)
