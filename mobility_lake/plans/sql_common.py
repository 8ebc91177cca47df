"""Shared pieces of the DuckDB reference statements.

They restate the read rules in DuckDB SQL over the raw tables registered as views under
their own names, so each job's result can be checked by an engine that shares no code
with it.
"""

from __future__ import annotations


def sql_int(x: str) -> str:
    """Int read rule."""
    return f"TRY_CAST(NULLIF(regexp_extract({x}, '^\\s*([+-]?[0-9]+)(\\.0*)?\\s*$', 1), '') AS INTEGER)"


def sql_ts(x: str) -> str:
    """Timestamp read rule (wall clock)."""
    return (f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} "
            f"[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?') THEN TRY_CAST({x} AS TIMESTAMP) END")


def sql_double(x: str) -> str:
    """Double read rule."""
    return (f"CASE WHEN regexp_full_match({x}, '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') "
            f"THEN TRY_CAST(trim({x}) AS DOUBLE) END")


def sql_date(x: str) -> str:
    """Date read rule."""
    return f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({x} AS DATE) END"


def sql_bool(x: str) -> str:
    """Bool read rule."""
    return f"CASE lower(trim({x})) WHEN 'true' THEN true WHEN 'false' THEN false END"


def sql_list(x: str) -> str:
    """List read rule (single-quoted list text)."""
    return f"CASE WHEN trim({x}) LIKE '[%' THEN CAST(json(replace({x}, '''', '\"')) AS VARCHAR[]) END"


# Trips: typed trip rows whose start and end ids both read.
TRIPS_CTE = f"""
typed_trip_rows AS (
  SELECT {sql_int('duration_sec')} AS duration_sec,
         {sql_ts('start_time')} AS start_time,
         {sql_ts('end_time')} AS end_time,
         {sql_int('start_station_id')} AS start_station_id,
         {sql_int('end_station_id')} AS end_station_id,
         {sql_int('bike_id')} AS bike_id,
         user_type,
         rental_access_method
  FROM trip_rows
),
trips AS (
  SELECT * FROM typed_trip_rows
  WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
)"""

# Station dimension: latest-landed row per int station id (ties: larger path).
STATIONS_CTE = f"""
station_tagged AS (
  SELECT s.*, {sql_int('s.station_id')} AS sid, f.modified_at,
         row_number() OVER (PARTITION BY {sql_int('s.station_id')}
                            ORDER BY f.modified_at DESC NULLS LAST, s.source_file DESC) AS rn
  FROM station_rows s LEFT JOIN landed_files f ON f.path = s.source_file
  WHERE {sql_int('s.station_id')} IS NOT NULL
),
stations AS (
  SELECT short_name AS station_short_name, external_id AS station_external_id,
         {sql_bool('has_kiosk')} AS station_has_kiosk,
         {sql_list('rental_methods')} AS station_rental_methods,
         {sql_int('capacity')} AS station_capacity,
         {sql_int('region_id')} AS station_region_id,
         station_type, name AS station_name,
         {sql_double('lon')} AS station_longitude,
         sid AS station_id,
         {sql_double('lat')} AS station_latitude,
         weather_station_id
  FROM station_tagged WHERE rn = 1
)"""

# Weather dimension: mean of non-null readings per (station, date).
WEATHER_CTE = f"""
weather_typed AS (
  SELECT {sql_date('date')} AS date,
         {sql_double('temperature')} AS temperature,
         {sql_double('temperature_min')} AS temperature_min,
         {sql_double('temperature_max')} AS temperature_max,
         {sql_double('precipitation')} AS precipitation,
         {sql_double('winddirection')} AS winddirection,
         {sql_double('windspeed')} AS windspeed,
         {sql_double('pressure')} AS pressure,
         station
  FROM weather_rows
),
weathers AS (
  SELECT date, avg(temperature) AS temperature, avg(temperature_min) AS temperature_min,
         avg(temperature_max) AS temperature_max, avg(precipitation) AS precipitation,
         avg(winddirection) AS winddirection, avg(windspeed) AS windspeed,
         avg(pressure) AS pressure, station
  FROM weather_typed WHERE date IS NOT NULL GROUP BY station, date
)"""

# Region dimension.
REGIONS_CTE = f"""
regions AS (
  SELECT {sql_int('region_id')} AS region_id, min(name) AS region_name
  FROM region_rows WHERE {sql_int('region_id')} IS NOT NULL
  GROUP BY 1
)"""


def with_ctes(*ctes: str, body: str) -> str:
    """A statement of the given common table expressions followed by ``body``."""
    return "WITH " + ",".join(ctes) + "\n" + body
