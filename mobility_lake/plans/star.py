"""Joins over the star schema and the reports built on them.

Each job types the raw rows it needs (trips, station dimension, weather and regions)
and joins them; see ``operators.star`` for the join strategy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobility_lake import session
from mobility_lake.operators import cube, star
from mobility_lake.plans.lake import build_regions, build_stations, build_trips, build_weathers
from mobility_lake.plans.sql_common import (
    REGIONS_CTE,
    STATIONS_CTE,
    TRIPS_CTE,
    WEATHER_CTE,
    sql_date,
    with_ctes,
)
from mobility_lake.sources import files, lake

WEATHER_START, WEATHER_END = "2019-01-01", "2020-03-31"

TRAFFIC_SETS = (
    ("start_region_name", "end_region_name", "start_year", "start_month"),
    ("start_station_id", "start_dayofweek", "start_hour"),
    ("start_region_name", "start_hour", "precipitation_class", "temperature_band"),
)


def trips_with_stations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every trip with its start and end station details."""
    return star.trips_with_stations(build_trips(spark, raw_dir), build_stations(spark, raw_dir))


def stations_with_regions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every station with its region name."""
    return star.stations_with_regions(build_stations(spark, raw_dir), build_regions(spark, raw_dir))


def trips_with_calendar(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every trip with the calendar parts of its start and end time."""
    return star.trips_with_calendar(build_trips(spark, raw_dir))


def trips_with_weather(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every trip with the weather at its start station on its start day."""
    return star.trips_with_weather(build_trips(spark, raw_dir), build_stations(spark, raw_dir),
                                   build_weathers(spark, raw_dir))


def trips_by_weather(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Trips by the day's rain class and temperature band at the start station."""
    return star.trips_by_weather(build_trips(spark, raw_dir), build_stations(spark, raw_dir),
                                 build_weathers(spark, raw_dir))


def trips_by_region_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Trips by start region and month."""
    return star.trips_by_region_month(build_trips(spark, raw_dir), build_stations(spark, raw_dir),
                                      build_regions(spark, raw_dir))


def daily_ridership_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Trips per region and day with region subtotals and a grand total."""
    return star.daily_ridership_rollup(build_trips(spark, raw_dir), build_stations(spark, raw_dir))


def traffic_by(spark: SparkSession, raw_dir: str, sets: Sequence[Sequence[str]] = TRAFFIC_SETS) -> DataFrame:
    """Trips by any station, time, region and weather attributes, several sets of them in one run."""
    return cube.traffic_by(build_trips(spark, raw_dir), build_stations(spark, raw_dir), build_regions(spark, raw_dir),
                           build_weathers(spark, raw_dir), sets)


def weather_station_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Bike stations and trips served by each weather station id."""
    return star.weather_station_coverage(build_trips(spark, raw_dir), build_stations(spark, raw_dir))


def unknown_station_ids(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Station ids used by trips but absent from the station dimension."""
    return star.unknown_station_ids(build_trips(spark, raw_dir), build_stations(spark, raw_dir))


def stations_without_trips(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stations no trip starts or ends at."""
    return star.stations_without_trips(build_trips(spark, raw_dir), build_stations(spark, raw_dir))


def station_utilization(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly departures per dock and day for each station."""
    return star.station_utilization(build_trips(spark, raw_dir), build_stations(spark, raw_dir))


def trip_distance_speed(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Trips between located stations with straight-line distance and average speed."""
    return star.trip_distance_speed(build_trips(spark, raw_dir), build_stations(spark, raw_dir))


def station_coordinates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each station's coordinates."""
    return build_stations(spark, raw_dir).select(
        "station_id", F.col("station_longitude").alias("lon"),
        F.col("station_latitude").alias("lat"))


def weather_range(spark: SparkSession, raw_dir: str, start: str = WEATHER_START,
                  end: str = WEATHER_END) -> DataFrame:
    """Weather rows of the weather stations in use, within the date range."""
    return star.weather_range(build_weathers(spark, raw_dir), build_stations(spark, raw_dir), start, end)


def weather_gaps(spark: SparkSession, raw_dir: str, start: str = WEATHER_START,
                 end: str = WEATHER_END) -> DataFrame:
    """Days in the range without any weather reading, per weather station."""
    from mobility_lake.sources.raw import read_raw

    return star.weather_gaps(read_raw(spark, raw_dir, "weather_rows"), start, end)


NODE_SCHEMA = lake.schema_of((("station_id", "int"), ("station_name", "string"),
                              ("latitude", "double"), ("longitude", "double"),
                              ("out_trips", "bigint"), ("in_trips", "bigint")))
EDGE_SCHEMA = lake.schema_of((("src", "int"), ("dst", "int"), ("trips", "bigint")))


def route_graph_nodes(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write stations as graph nodes (CSV with header); return them as read back."""
    path = out_dir or session.work_dir(spark, raw_dir, "route_graph") + "/nodes"
    files.write_csv(star.graph_nodes(build_trips(spark, raw_dir), build_stations(spark, raw_dir)), path)
    return files.read_exported_csv(spark, path, NODE_SCHEMA)


def route_graph_edges(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write routes as weighted directed edges (CSV with header); return them as read back."""
    from mobility_lake.operators.traffic import route_edges

    path = out_dir or session.work_dir(spark, raw_dir, "route_graph") + "/edges"
    files.write_csv(route_edges(build_trips(spark, raw_dir)), path)
    return files.read_exported_csv(spark, path, EDGE_SCHEMA)


# --- reference statements --------------------------------------------------------------

_HAVERSINE = """(2 * 6371.0088 * asin(least(1.0, sqrt(
    pow(sin(radians({lat2} - {lat1}) / 2), 2)
    + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)))))"""


def sql_haversine(lat1, lon1, lat2, lon2) -> str:
    """Haversine distance in km as a DuckDB expression over four column names."""
    return _HAVERSINE.format(lat1=lat1, lon1=lon1, lat2=lat2, lon2=lon2)


TRIPS_WITH_STATIONS_SQL = with_ctes(TRIPS_CTE, STATIONS_CTE, body="""
SELECT t.duration_sec, t.start_time, t.end_time, t.start_station_id, t.end_station_id, t.bike_id, t.user_type,
       s.station_name, s.station_latitude, s.station_longitude, s.station_region_id, s.station_capacity,
       e.station_name, e.station_latitude, e.station_longitude, e.station_region_id, e.station_capacity
FROM trips t LEFT JOIN stations s ON s.station_id = t.start_station_id
             LEFT JOIN stations e ON e.station_id = t.end_station_id""")

STATIONS_WITH_REGIONS_SQL = with_ctes(STATIONS_CTE, REGIONS_CTE, body="""
SELECT s.*, r.region_name FROM stations s LEFT JOIN regions r ON r.region_id = s.station_region_id""")

_PARTS = """CAST(year({t}) AS INTEGER), CAST(month({t}) AS INTEGER), CAST(dayofyear({t}) AS INTEGER),
       CAST(day({t}) AS INTEGER), CAST(week({t}) AS INTEGER), CAST(dayofweek({t}) + 1 AS INTEGER),
       CAST(hour({t}) AS INTEGER)"""

TRIPS_WITH_CALENDAR_SQL = with_ctes(TRIPS_CTE, body=f"""
SELECT duration_sec, start_time, end_time, start_station_id, end_station_id, bike_id, user_type,
       {_PARTS.format(t='start_time')}, {_PARTS.format(t='end_time')}
FROM trips""")

TRIPS_WITH_WEATHER_SQL = with_ctes(TRIPS_CTE, STATIONS_CTE, WEATHER_CTE, body="""
SELECT t.duration_sec, t.start_time, t.end_time, t.start_station_id, t.end_station_id, t.bike_id, t.user_type,
       w.temperature, w.temperature_min, w.temperature_max, w.precipitation, w.winddirection,
       w.windspeed, w.pressure
FROM trips t LEFT JOIN stations s ON s.station_id = t.start_station_id
LEFT JOIN weathers w ON w.station = s.weather_station_id AND s.weather_station_id <> 'na'
                     AND w.date = CAST(t.start_time AS DATE)""")

TRIPS_BY_WEATHER_SQL = with_ctes(TRIPS_CTE, STATIONS_CTE, WEATHER_CTE, body="""
SELECT CASE WHEN w.precipitation > 0 THEN 'rain' WHEN w.precipitation = 0 THEN 'dry' ELSE 'unknown' END
         AS precipitation_class,
       CAST(floor(w.temperature / 5) * 5 AS INTEGER) AS temperature_band, count(*) AS trips
FROM trips t LEFT JOIN stations s ON s.station_id = t.start_station_id
LEFT JOIN weathers w ON w.station = s.weather_station_id AND s.weather_station_id <> 'na'
                     AND w.date = CAST(t.start_time AS DATE)
GROUP BY 1, 2""")

TRIPS_BY_REGION_MONTH_SQL = with_ctes(TRIPS_CTE, STATIONS_CTE, REGIONS_CTE, body="""
SELECT s.station_region_id AS region_id, r.region_name, CAST(year(t.start_time) AS INTEGER) AS year,
       CAST(month(t.start_time) AS INTEGER) AS month, count(*) AS trips
FROM trips t LEFT JOIN stations s ON s.station_id = t.start_station_id
LEFT JOIN regions r ON r.region_id = s.station_region_id
WHERE t.start_time IS NOT NULL GROUP BY 1, 2, 3, 4""")

DAILY_RIDERSHIP_ROLLUP_SQL = with_ctes(TRIPS_CTE, STATIONS_CTE, body="""
SELECT CASE grouping(region_id, ride_date) WHEN 0 THEN 'region_day' WHEN 1 THEN 'region' ELSE 'total' END AS level,
       region_id, ride_date, count(*) AS trips
FROM (SELECT s.station_region_id AS region_id, CAST(t.start_time AS DATE) AS ride_date
      FROM trips t LEFT JOIN stations s ON s.station_id = t.start_station_id
      WHERE t.start_time IS NOT NULL)
GROUP BY ROLLUP (region_id, ride_date)""")

TRAFFIC_BY_SQL = with_ctes(TRIPS_CTE, STATIONS_CTE, REGIONS_CTE, WEATHER_CTE, body="""
, facts AS (
  SELECT rs.region_name AS a, re.region_name AS b, CAST(year(t.start_time) AS INTEGER) AS y,
         CAST(month(t.start_time) AS INTEGER) AS m, t.start_station_id AS s,
         CAST(dayofweek(t.start_time) + 1 AS INTEGER) AS d, CAST(hour(t.start_time) AS INTEGER) AS h,
         CASE WHEN w.precipitation > 0 THEN 'rain' WHEN w.precipitation = 0 THEN 'dry' ELSE 'unknown' END AS p,
         CAST(floor(w.temperature / 5) * 5 AS INTEGER) AS c
  FROM trips t LEFT JOIN stations s ON s.station_id = t.start_station_id
  LEFT JOIN stations e ON e.station_id = t.end_station_id
  LEFT JOIN regions rs ON rs.region_id = s.station_region_id
  LEFT JOIN regions re ON re.region_id = e.station_region_id
  LEFT JOIN weathers w ON w.station = s.weather_station_id AND s.weather_station_id <> 'na'
                       AND w.date = CAST(t.start_time AS DATE))
SELECT 'start_region_name,end_region_name,start_year,start_month' AS attributes, a AS start_region_name,
       b AS end_region_name, y AS start_year, m AS start_month, NULL AS start_station_id, NULL AS start_dayofweek,
       NULL AS start_hour, NULL AS precipitation_class, NULL AS temperature_band, count(*) AS trips
FROM facts GROUP BY a, b, y, m
UNION ALL SELECT 'start_station_id,start_dayofweek,start_hour', NULL, NULL, NULL, NULL, s, d, h, NULL, NULL, count(*)
FROM facts GROUP BY s, d, h
UNION ALL SELECT 'start_region_name,start_hour,precipitation_class,temperature_band', a, NULL, NULL, NULL, NULL, NULL,
       h, p, c, count(*)
FROM facts GROUP BY a, h, p, c""")

WEATHER_STATION_COVERAGE_SQL = with_ctes(TRIPS_CTE, STATIONS_CTE, body="""
SELECT s.weather_station_id, count(*) AS stations, CAST(coalesce(sum(n), 0) AS BIGINT) AS trips
FROM stations s LEFT JOIN (SELECT start_station_id, count(*) AS n FROM trips GROUP BY 1) c
  ON c.start_station_id = s.station_id
GROUP BY 1""")

UNKNOWN_STATION_IDS_SQL = with_ctes(TRIPS_CTE, STATIONS_CTE, body="""
SELECT role, station_id, count(*) AS trips FROM (
  SELECT 'start' AS role, start_station_id AS station_id FROM trips
  UNION ALL SELECT 'end', end_station_id FROM trips)
WHERE station_id NOT IN (SELECT station_id FROM stations)
GROUP BY 1, 2""")

STATIONS_WITHOUT_TRIPS_SQL = with_ctes(TRIPS_CTE, STATIONS_CTE, body="""
SELECT station_id, station_name FROM stations
WHERE station_id NOT IN (SELECT start_station_id FROM trips UNION SELECT end_station_id FROM trips)""")

STATION_UTILIZATION_SQL = with_ctes(TRIPS_CTE, STATIONS_CTE, body="""
SELECT d.station_id, d.year, d.month, d.departures, s.station_capacity AS capacity,
       CASE WHEN s.station_capacity > 0 THEN d.departures /
            (s.station_capacity * day(last_day(make_date(d.year, d.month, 1)))) END AS departures_per_dock_day
FROM (SELECT start_station_id AS station_id, CAST(year(start_time) AS INTEGER) AS year,
             CAST(month(start_time) AS INTEGER) AS month, count(*) AS departures
      FROM trips WHERE start_time IS NOT NULL GROUP BY 1, 2, 3) d
LEFT JOIN stations s ON s.station_id = d.station_id""")

TRIP_DISTANCE_SPEED_SQL = with_ctes(TRIPS_CTE, STATIONS_CTE, body=f"""
SELECT t.duration_sec, t.start_time, t.end_time, t.start_station_id, t.end_station_id, t.bike_id, t.user_type,
       {sql_haversine('s.station_latitude', 's.station_longitude', 'e.station_latitude', 'e.station_longitude')} AS distance_km,
       CASE WHEN t.duration_sec > 0 THEN
         {sql_haversine('s.station_latitude', 's.station_longitude', 'e.station_latitude', 'e.station_longitude')}
         / (t.duration_sec / 3600.0) END AS speed_kmh
FROM trips t JOIN stations s ON s.station_id = t.start_station_id
JOIN stations e ON e.station_id = t.end_station_id
WHERE s.station_latitude IS NOT NULL AND s.station_longitude IS NOT NULL
  AND e.station_latitude IS NOT NULL AND e.station_longitude IS NOT NULL""")

STATION_COORDINATES_SQL = with_ctes(STATIONS_CTE, body="""
SELECT station_id, station_longitude AS lon, station_latitude AS lat FROM stations""")

WEATHER_RANGE_SQL = with_ctes(STATIONS_CTE, WEATHER_CTE, body="""
SELECT * FROM weathers
WHERE date BETWEEN DATE '2019-01-01' AND DATE '2020-03-31'
  AND station IN (SELECT weather_station_id FROM stations
                  WHERE weather_station_id IS NOT NULL AND weather_station_id <> 'na')""")

ROUTE_GRAPH_NODES_SQL = with_ctes(TRIPS_CTE, STATIONS_CTE, body="""
SELECT coalesce(s.station_id, c.station_id) AS station_id, s.station_name, s.station_latitude AS latitude,
       s.station_longitude AS longitude, coalesce(c.out_trips, 0) AS out_trips, coalesce(c.in_trips, 0) AS in_trips
FROM stations s FULL OUTER JOIN (
  SELECT station_id, CAST(sum(o) AS BIGINT) AS out_trips, CAST(sum(i) AS BIGINT) AS in_trips FROM (
    SELECT start_station_id AS station_id, 1 AS o, 0 AS i FROM trips
    UNION ALL SELECT end_station_id, 0, 1 FROM trips) GROUP BY 1) c
ON c.station_id = s.station_id""")

ROUTE_GRAPH_EDGES_SQL = with_ctes(TRIPS_CTE, body="""
SELECT start_station_id AS src, end_station_id AS dst, count(*) AS trips FROM trips GROUP BY 1, 2""")

WEATHER_GAPS_SQL = f"""
WITH present AS (
  SELECT DISTINCT station, {sql_date('date')} AS date FROM weather_rows WHERE {sql_date('date')} IS NOT NULL),
days AS (
  SELECT s.station, CAST(d.date AS DATE) AS date
  FROM (SELECT DISTINCT station FROM present) s,
       (SELECT unnest(generate_series(DATE '2019-01-01', DATE '2020-03-31', INTERVAL 1 DAY)) AS date) d)
SELECT station, date FROM days
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.station = days.station AND p.date = days.date)"""
