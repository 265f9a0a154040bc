"""Geographic column expressions.

All functions build native Spark column expressions, so they stay inside
whole-stage code generation and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres (IUGG mean radius of the sphere).
EARTH_RADIUS_M = 6371008.8
# Statute miles per metre, as used by the published report.
MILES_PER_METRE = 0.00062137
# Statute miles per nautical mile, to turn miles per hour into knots.
MILES_PER_NAUTICAL_MILE = 1.150779


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def valid_latitude(lat: str | Column) -> Column:
    """True when the latitude is non-null and within [-90, 90]; NaN is out."""
    lat = _c(lat)
    return lat.isNotNull() & (lat >= -90.0) & (lat <= 90.0)


def valid_longitude(lon: str | Column) -> Column:
    """True when the longitude is non-null and within [-180, 180]; NaN is out."""
    lon = _c(lon)
    return lon.isNotNull() & (lon >= -180.0) & (lon <= 180.0)


def valid_point(lon: str | Column, lat: str | Column) -> Column:
    """True when both coordinates are present and in range; (0, 0) is valid."""
    return valid_longitude(lon) & valid_latitude(lat)


def wkt_point(lon: str | Column, lat: str | Column) -> Column:
    """``POINT(lon lat)`` with six decimals each; null for an invalid point."""
    lon, lat = _c(lon), _c(lat)
    return F.when(valid_point(lon, lat), F.format_string("POINT(%.6f %.6f)", lon, lat))


def haversine_metres(lon1, lat1, lon2, lat2) -> Column:
    """Great-circle distance on a sphere of radius ``EARTH_RADIUS_M``.

    Null when any coordinate is null or out of range. The haversine term is
    clamped to 1 with ``when`` rather than ``least``, because ``least`` skips
    nulls and would turn a missing coordinate into half the globe.
    """
    lon1, lat1, lon2, lat2 = _c(lon1), _c(lat1), _c(lon2), _c(lat2)
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = phi2 - phi1
    dlmb = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    h = F.when(h > 1.0, F.lit(1.0)).otherwise(h)
    dist = F.lit(2.0 * EARTH_RADIUS_M) * F.asin(F.sqrt(h))
    return F.when(valid_point(lon1, lat1) & valid_point(lon2, lat2), dist)


def distance_miles(lon1, lat1, lon2, lat2) -> Column:
    """Great-circle distance in statute miles, null for invalid points."""
    return haversine_metres(lon1, lat1, lon2, lat2) * F.lit(MILES_PER_METRE)
