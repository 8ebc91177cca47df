"""The raw zone as landed tables.

Each raw input is a table of text columns, one Parquet dataset per input under a root
folder (``<root>/<name>.parquet``). Landing keeps every value as it was written; typing is
the jobs' work (see ``mobility_lake.functions.readers``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The raw inputs and the columns each job relies on.
RAW_TABLES = {
    "trip_rows": (
        "source_file", "duration_sec", "start_time", "end_time", "start_station_id",
        "start_station_name", "start_station_latitude", "start_station_longitude",
        "end_station_id", "end_station_name", "end_station_latitude",
        "end_station_longitude", "bike_id", "user_type", "bike_share_for_all_trip",
        "rental_access_method",
    ),
    "station_rows": (
        "source_file", "station_id", "name", "short_name", "external_id", "has_kiosk",
        "rental_methods", "capacity", "region_id", "station_type", "lat", "lon",
        "weather_station_id",
    ),
    "region_rows": ("source_file", "region_id", "name"),
    "weather_sites": ("weather_station_id", "name", "lat", "lon", "elevation_m"),
    "weather_rows": (
        "source_file", "date", "temperature", "temperature_min", "temperature_max",
        "precipitation", "winddirection", "windspeed", "pressure", "station",
    ),
    "weather_payloads": (
        "fetch_id", "station", "start_date", "end_date", "fetched_at", "http_status", "body",
    ),
    "nearby_payloads": ("fetch_id", "station_id", "lat", "lon", "fetched_at", "body"),
    "feed_payloads": ("fetch_id", "feed_name", "fetched_at", "body"),
    "landed_files": ("path", "dataset", "size_bytes", "modified_at", "header"),
}


# Types of the columns that are not landed as text; every other raw column is a string.
_TYPED_COLUMNS = {
    ("weather_sites", "lat"): T.DoubleType(),
    ("weather_sites", "lon"): T.DoubleType(),
    ("weather_sites", "elevation_m"): T.IntegerType(),
    ("weather_payloads", "fetch_id"): T.LongType(),
    ("weather_payloads", "fetched_at"): T.TimestampNTZType(),
    ("weather_payloads", "http_status"): T.IntegerType(),
    ("nearby_payloads", "fetch_id"): T.LongType(),
    ("nearby_payloads", "station_id"): T.LongType(),
    ("nearby_payloads", "lat"): T.DoubleType(),
    ("nearby_payloads", "lon"): T.DoubleType(),
    ("nearby_payloads", "fetched_at"): T.TimestampNTZType(),
    ("feed_payloads", "fetch_id"): T.LongType(),
    ("feed_payloads", "fetched_at"): T.TimestampNTZType(),
    ("landed_files", "size_bytes"): T.LongType(),
    ("landed_files", "modified_at"): T.TimestampNTZType(),
}


def raw_schema(name: str) -> T.StructType:
    """Declared schema of a raw table, so reads skip inferring it from file footers."""
    return T.StructType([T.StructField(c, _TYPED_COLUMNS.get((name, c), T.StringType()))
                         for c in RAW_TABLES[name]])


def raw_path(raw_dir: str, name: str) -> str:
    """Path of one raw table under the raw zone root."""
    return f"{raw_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """One raw input table of the zone rooted at ``raw_dir``."""
    if name not in RAW_TABLES:
        raise KeyError(f"unknown raw table {name!r}")
    return spark.read.schema(raw_schema(name)).parquet(raw_path(raw_dir, name))


def validate_raw(spark: SparkSession, raw_dir: str, names) -> None:
    """Fail early, before any write, when an input is missing or lacks a needed column."""
    problems = []
    for name in names:
        try:
            cols = set(spark.read.parquet(raw_path(raw_dir, name)).columns)
        except Exception as exc:  # an unreadable input is reported, not hidden
            problems.append(f"{name}: unreadable ({type(exc).__name__})")
            continue
        missing = [c for c in RAW_TABLES[name] if c not in cols]
        if missing:
            problems.append(f"{name}: missing columns {missing}")
    if problems:
        raise ValueError("raw zone is not usable: " + "; ".join(problems))
