"""Typing raw rows into the star schema's fact and dimension tables.

All functions are lazy DataFrame transformations; writing is left to the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobility_lake.functions.calendar import calendar_parts
from mobility_lake.functions.readers import (
    read_bool,
    read_date,
    read_double,
    read_int,
    read_list,
    read_timestamp,
)
from mobility_lake.sources.lake import STATIONS, TRIPS, WEATHERS

TRIP_COLUMNS = TRIPS.columns
READINGS = ("temperature", "temperature_min", "temperature_max", "precipitation",
            "winddirection", "windspeed", "pressure")


def typed_trip_columns(extra: tuple[str, ...] = ()) -> list:
    """The seven fact columns read from raw text, plus ``extra`` raw columns as given."""
    return [
        read_int("duration_sec").alias("duration_sec"),
        read_timestamp("start_time").alias("start_time"),
        read_timestamp("end_time").alias("end_time"),
        read_int("start_station_id").alias("start_station_id"),
        read_int("end_station_id").alias("end_station_id"),
        read_int("bike_id").alias("bike_id"),
        F.col("user_type"),
        *[F.col(c) for c in extra],
    ]


def trips(trip_rows: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Trips: raw trip rows whose start and end station ids both read as ints.

    Raw nulls are filtered before typing so the scan can push them down; repeated raw rows
    stay, one trip per occurrence.
    """
    prefiltered = trip_rows.where(
        F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull()
    )
    typed = prefiltered.select(*typed_trip_columns(extra))
    return typed.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())


def time_dimension(trips_df: DataFrame, role: str, distinct: bool = True) -> DataFrame:
    """Start- or end-time dimension: one row per distinct non-null time with calendar parts.

    Times are dealt out by range, which brings equal ones together and leaves each task with few
    months to write. So only bare times are shuffled, and only once.
    """
    ts = f"{role}_time"
    times = trips_df.select(ts).where(F.col(ts).isNotNull())
    if distinct:
        times = times.repartitionByRange(ts).distinct()
    return times.select(ts, *calendar_parts(ts, role))


def _latest_file_rows(station_rows: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Station rows with an int id, each tagged with its file's landing time."""
    files = landed_files.select(F.col("path").alias("source_file"), "modified_at")
    return (
        station_rows.where(F.col("station_id").isNotNull())
        .withColumn("sid", read_int("station_id"))
        .where(F.col("sid").isNotNull())
        .join(files, "source_file", "left")
    )


def station_dimension(station_rows: DataFrame, landed_files: DataFrame) -> DataFrame:
    """One row per station id: the row of the latest-landed file (ties: larger path), typed.

    ``max_by`` over a (modified_at, path) ordering is a plain aggregate, so it combines
    map-side before the shuffle; the manifest join is left to adaptive execution, which
    broadcasts it only when its measured size is small.
    """
    tagged = _latest_file_rows(station_rows, landed_files)
    raw_cols = ["short_name", "external_id", "has_kiosk", "rental_methods", "capacity",
                "region_id", "station_type", "name", "lon", "lat", "weather_station_id"]
    latest = tagged.groupBy("sid").agg(
        F.max_by(F.struct(*raw_cols), F.struct("modified_at", "source_file")).alias("r")
    )
    return latest.select(
        F.col("r.short_name").alias("station_short_name"),
        F.col("r.external_id").alias("station_external_id"),
        read_bool("r.has_kiosk").alias("station_has_kiosk"),
        read_list("r.rental_methods").alias("station_rental_methods"),
        read_int("r.capacity").alias("station_capacity"),
        read_int("r.region_id").alias("station_region_id"),
        F.col("r.station_type").alias("station_type"),
        F.col("r.name").alias("station_name"),
        read_double("r.lon").alias("station_longitude"),
        F.col("sid").alias("station_id"),
        read_double("r.lat").alias("station_latitude"),
        F.col("r.weather_station_id").alias("weather_station_id"),
    ).select(*STATIONS.columns)


def weather_dimension(weather_rows: DataFrame) -> DataFrame:
    """One row per (station, date): each reading the mean of the key's non-null values."""
    typed = weather_rows.select(
        read_date("date").alias("date"),
        *[read_double(c).alias(c) for c in READINGS],
        F.col("station"),
    ).where(F.col("date").isNotNull())
    return (
        typed.groupBy("station", "date")
        .agg(*[F.avg(c).alias(c) for c in READINGS])
        .select(*WEATHERS.columns)
    )


def region_dimension(region_rows: DataFrame) -> DataFrame:
    """One row per int region id; differing names resolve to the smallest in code-point order."""
    return (
        region_rows.select(read_int("region_id").alias("region_id"), F.col("name"))
        .where(F.col("region_id").isNotNull())
        .groupBy("region_id")
        .agg(F.min("name").alias("region_name"))
    )
