"""Column expressions: typed reading of raw text, calendar parts, geodesy and JSON payloads."""

from mobility_lake.functions.readers import (
    read_bool,
    read_date,
    read_double,
    read_int,
    read_list,
    read_timestamp,
)
from mobility_lake.functions.geo import EARTH_RADIUS_KM, haversine_km

__all__ = [
    "read_bool",
    "read_date",
    "read_double",
    "read_int",
    "read_list",
    "read_timestamp",
    "EARTH_RADIUS_KM",
    "haversine_km",
]
