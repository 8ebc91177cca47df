"""Station enrichment: nearest weather stations, and gathering their daily readings.

Replaces a per-station remote lookup and per-station history downloads with Spark jobs
over stored catalogue and payload tables: an exact grid-accelerated nearest-neighbour
join (``operators.nearest``) and a flatten-filter-deduplicate of the payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobility_lake import session
from mobility_lake.operators import gaps, nearest, payloads
from mobility_lake.plans.lake import build_stations, build_weathers
from mobility_lake.plans.sql_common import STATIONS_CTE, WEATHER_CTE, with_ctes
from mobility_lake.plans.feeds import _WEATHER_ELEMENTS as _WEATHER_ELEMENTS_CTE
from mobility_lake.plans.star import sql_haversine
from mobility_lake.operators.dimensions import READINGS as _READINGS
from mobility_lake.sources import lake
from mobility_lake.sources.raw import read_raw

WEATHER_START, WEATHER_END = "2019-01-01", "2020-03-31"


def _points(spark, raw_dir):
    return build_stations(spark, raw_dir).select(
        "station_id", F.col("station_latitude").alias("lat"), F.col("station_longitude").alias("lon"))


def _sites(spark, raw_dir):
    return read_raw(spark, raw_dir, "weather_sites").select(
        "weather_station_id", F.col("lat").cast("double"), F.col("lon").cast("double"))


def nearest_weather_station(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Nearest weather station of each located bike station, with its distance."""
    return nearest.nearest_site(_points(spark, raw_dir), _sites(spark, raw_dir))


def nearby_weather_stations(spark: SparkSession, raw_dir: str, k: int = 5) -> DataFrame:
    """The k nearest weather stations of each located bike station, ranked."""
    return nearest.nearest_sites(_points(spark, raw_dir), _sites(spark, raw_dir), k).select(
        "station_id", "rank", "weather_station_id", "distance_km")


def assign_weather_stations(stations: DataFrame, nearest_df: DataFrame) -> DataFrame:
    """Stations with ``weather_station_id`` set to their nearest site, 'na' when unlocated."""
    ids = nearest_df.select("station_id", F.col("weather_station_id").alias("_nearest"))
    return stations.join(ids, "station_id", "left").withColumn(
        "weather_station_id", F.coalesce("_nearest", F.lit("na"))).select(*lake.STATIONS.columns)


def gather_weather(weather_payloads: DataFrame, assigned: DataFrame, start: str, end: str) -> DataFrame:
    """Latest payload readings per (site, date) for the sites in use, dated in [start, end]."""
    in_use = assigned.where(F.col("weather_station_id") != "na") \
        .select(F.col("weather_station_id").alias("station")).distinct()
    elements = payloads.weather_elements(weather_payloads).join(in_use, "station", "left_semi") \
        .where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return payloads.latest_weather_elements(elements).select(*lake.WEATHERS.columns)


def assemble_weather(spark: SparkSession, raw_dir: str, start: str = WEATHER_START,
                     end: str = WEATHER_END, out_dir: str | None = None) -> DataFrame:
    """Assign nearest weather stations, write the enriched stations apart from the raw
    station files, then write and return the gathered daily readings."""
    base = out_dir or session.work_dir(spark, raw_dir, "assembled")
    stations = build_stations(spark, raw_dir)
    assigned = assign_weather_stations(stations, nearest.nearest_site(_points(spark, raw_dir), _sites(spark, raw_dir)))
    lake.write_table(assigned, base + "/stations_enriched", lake.STATIONS)
    enriched = lake.read_table(spark, base + "/stations_enriched", lake.STATIONS)
    weather = gather_weather(read_raw(spark, raw_dir, "weather_payloads"), enriched, start, end)
    lake.write_table(weather, base + "/weathers", lake.WEATHERS)
    return lake.read_table(spark, base + "/weathers", lake.WEATHERS)


def weather_gap_fill(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every weather station's daily readings, completed from the nearest stations that have them."""
    return gaps.fill_weather_gaps(build_weathers(spark, raw_dir), read_raw(spark, raw_dir, "weather_sites"))


# --- reference statements (brute force over all pairs, fine for a check) ----------------

_PAIRS = with_ctes(STATIONS_CTE, body=f"""
SELECT station_id, weather_station_id, distance_km,
       CAST(row_number() OVER (PARTITION BY station_id ORDER BY distance_km, weather_station_id) AS INTEGER) AS rank
FROM (SELECT s.station_id, w.weather_station_id,
             round({sql_haversine('s.station_latitude', 's.station_longitude', 'w.lat', 'w.lon')}, 6) AS distance_km
      FROM stations s, weather_sites w
      WHERE s.station_latitude IS NOT NULL AND s.station_longitude IS NOT NULL
        AND w.lat IS NOT NULL AND w.lon IS NOT NULL)""")

NEAREST_WEATHER_STATION_SQL = f"SELECT station_id, weather_station_id, distance_km FROM ({_PAIRS}) WHERE rank = 1"

NEARBY_WEATHER_STATIONS_SQL = f"SELECT station_id, rank, weather_station_id, distance_km FROM ({_PAIRS}) WHERE rank <= 5"

ASSEMBLE_WEATHER_SQL = with_ctes(STATIONS_CTE, body=f"""
, nearest AS (
  SELECT DISTINCT weather_station_id AS station FROM (
    SELECT s.station_id, w.weather_station_id,
           row_number() OVER (PARTITION BY s.station_id ORDER BY
             round({sql_haversine('s.station_latitude', 's.station_longitude', 'w.lat', 'w.lon')}, 6),
             w.weather_station_id) AS rn
    FROM stations s, weather_sites w
    WHERE s.station_latitude IS NOT NULL AND s.station_longitude IS NOT NULL
      AND w.lat IS NOT NULL AND w.lon IS NOT NULL) WHERE rn = 1
),
{_WEATHER_ELEMENTS_CTE}
SELECT date, {', '.join(_READINGS)}, station FROM (
  SELECT *, row_number() OVER (PARTITION BY station, date ORDER BY fetched_at DESC, fetch_id DESC, pos DESC) AS rn
  FROM weather_elements
  WHERE date BETWEEN DATE '2019-01-01' AND DATE '2020-03-31'
    AND station IN (SELECT station FROM nearest))
WHERE rn = 1""").replace("\n, nearest AS", ",\nnearest AS", 1)

WEATHER_GAP_FILL_SQL = with_ctes(WEATHER_CTE, body=f"""
, known AS (SELECT station, date, name, value FROM weathers UNPIVOT (value FOR name IN ({', '.join(_READINGS)}))),
near AS (
  SELECT a.weather_station_id AS station, b.weather_station_id AS donor,
         round({sql_haversine('a.lat', 'a.lon', 'b.lat', 'b.lon')}, 6) AS km
  FROM weather_sites a JOIN weather_sites b ON a.weather_station_id <> b.weather_station_id
  WHERE a.lat IS NOT NULL AND a.lon IS NOT NULL AND b.lat IS NOT NULL AND b.lon IS NOT NULL),
taken AS (
  SELECT station, date, name, value FROM (
    SELECT n.station, k.date, k.name, k.value,
           row_number() OVER (PARTITION BY n.station, k.date, k.name ORDER BY n.km, n.donor) AS place
    FROM near n JOIN known k ON k.station = n.donor) WHERE place = 1),
grid AS (
  SELECT i.station, CAST(d.date AS DATE) AS date
  FROM (SELECT weather_station_id AS station FROM weather_sites UNION SELECT station FROM weathers) i,
       (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS date FROM weathers) d)
SELECT g.date, {', '.join(f"coalesce(any_value(w.{r}), max(t.value) FILTER (t.name = '{r}')) AS {r}" for r in _READINGS)}, g.station,
       list_filter([{', '.join(f"CASE WHEN any_value(w.{r}) IS NULL AND max(t.value) FILTER (t.name = '{r}') IS NOT NULL THEN '{r}' END" for r in _READINGS)}],
                   lambda x: x IS NOT NULL) AS filled
FROM grid g LEFT JOIN weathers w ON w.station = g.station AND w.date = g.date
LEFT JOIN taken t ON t.station = g.station AND t.date = g.date
GROUP BY g.station, g.date""")
