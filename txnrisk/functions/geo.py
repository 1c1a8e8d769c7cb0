"""Geospatial distance functions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, lit, nanvl, radians, sin, sqrt

from txnrisk.functions.values import ColumnOrName, finite_or_null

EARTH_RADIUS_KM = 6371.0


def haversine_km(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Return the great-circle distance in km, or null unless all four coordinates (in degrees) are finite."""
    phi1, lambda1, phi2, lambda2 = (
        radians(finite_or_null(degrees)) for degrees in (lat1, lon1, lat2, lon2)
    )
    haversine_term = _haversine(phi2 - phi1) + cos(phi1) * cos(phi2) * _haversine(
        lambda2 - lambda1
    )
    # Floating-point error can push the term just outside [0, 1], where sqrt or asin returns NaN.
    half_angle = nanvl(asin(sqrt(F.abs(haversine_term))), lit(math.pi / 2))
    return half_angle * (2 * EARTH_RADIUS_KM)


def _haversine(angle: Column) -> Column:
    return F.pow(sin(angle / 2), 2)
