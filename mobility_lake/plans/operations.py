"""Jobs for running the stations: where riders find no bike or no dock, and which bikes to move."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mobility_lake.operators import rebalancing, stockouts, traffic
from mobility_lake.plans.lake import build_stations, build_trips
from mobility_lake.plans.sql_common import sql_int
from mobility_lake.sources.raw import raw_path


def station_stockouts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Minutes that each station was seen, stood empty and stood full, per day."""
    return stockouts.station_stockouts(spark.read.parquet(raw_path(raw_dir, "station_status")))


def station_rebalancing_plan(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Truck moves per day, from stations that gained bikes to the nearest ones that lost some."""
    return rebalancing.rebalancing_plan(traffic.station_daily_flow(build_trips(spark, raw_dir)), build_stations(spark, raw_dir))


STATION_STOCKOUTS_SQL = f"""
WITH readings AS (
  SELECT {sql_int('station_id')} AS station_id, fetched_at, arg_max({{'b': num_bikes_available, 'd': num_docks_available}}, status_id) AS now
  FROM station_status WHERE {sql_int('station_id')} IS NOT NULL AND fetched_at IS NOT NULL GROUP BY 1, 2),
spans AS (
  SELECT *, lead(fetched_at) OVER (PARTITION BY station_id ORDER BY fetched_at) AS until FROM readings),
days AS (
  SELECT *, unnest(generate_series(date_trunc('day', fetched_at), date_trunc('day', until), INTERVAL 1 DAY)) AS day
  FROM spans WHERE until IS NOT NULL),
held AS (
  SELECT station_id, CAST(day AS DATE) AS date, now,
         date_diff('microsecond', greatest(fetched_at, day), least(until, day + INTERVAL 1 DAY)) / 6e7 AS minutes
  FROM days)
SELECT station_id, date, sum(minutes) AS minutes_seen, coalesce(sum(minutes) FILTER (now.b = 0), 0) AS minutes_empty,
       coalesce(sum(minutes) FILTER (now.d = 0), 0) AS minutes_full
FROM held WHERE minutes > 0 GROUP BY 1, 2"""
