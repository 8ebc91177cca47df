"""Great-circle distance on a spherical earth."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean earth radius in kilometres used for all distances.
EARTH_RADIUS_KM = 6371.0088


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Haversine distance in km between two points given in degrees."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_c(lon2)) - F.radians(_c(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def rounded_haversine_km(lat1, lon1, lat2, lon2, digits: int = 6) -> Column:
    """Haversine distance rounded to ``digits`` decimals, the form used for ranking."""
    return F.round(haversine_km(lat1, lon1, lat2, lon2), digits)
