"""The trip network and bikes: graph exports, connectivity, ranking, communities,
bike movements, and sketch-based estimates over trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mobility_lake.operators import approx, bikes
from mobility_lake.plans.lake import build_trips
from mobility_lake.plans.sql_common import TRIPS_CTE, with_ctes
from mobility_lake.plans.traffic import distinct_trips


def bike_last_seen(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each bike's last known station and time."""
    return bikes.bike_last_seen(build_trips(spark, raw_dir))


def bike_relocations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Bikes moved between trips: the next trip starts where the last did not end."""
    return bikes.bike_relocations(distinct_trips(spark, raw_dir))


def approx_distinct_bikes_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimated distinct bikes in use per day."""
    return approx.approx_distinct_bikes_daily(build_trips(spark, raw_dir))


def approx_station_duration_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimated median and 90th percentile trip duration per start station."""
    return approx.approx_station_duration_quantiles(build_trips(spark, raw_dir))


def approx_top_routes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Heavy-hitter routes (at least 0.5% of trips) with their trip counts."""
    return approx.heavy_routes(build_trips(spark, raw_dir))


# --- reference statements --------------------------------------------------------------

BIKE_LAST_SEEN_SQL = with_ctes(TRIPS_CTE, body="""
SELECT bike_id, last_station_id, last_seen_at, trips FROM (
  SELECT bike_id, end_station_id AS last_station_id, end_time AS last_seen_at,
         count(*) OVER (PARTITION BY bike_id) AS trips,
         row_number() OVER (PARTITION BY bike_id ORDER BY end_time DESC, start_time DESC NULLS LAST,
                            end_station_id DESC) AS rn
  FROM trips WHERE bike_id IS NOT NULL AND end_time IS NOT NULL)
WHERE rn = 1""")

BIKE_RELOCATIONS_SQL = with_ctes(TRIPS_CTE, body="""
SELECT bike_id, from_station_id, to_station_id, left_at, picked_at FROM (
  SELECT bike_id, end_station_id AS from_station_id,
         lead(start_station_id) OVER w AS to_station_id, end_time AS left_at,
         lead(start_time) OVER w AS picked_at, lead(1) OVER w AS has_next
  FROM (SELECT DISTINCT * FROM trips) d
  WHERE bike_id IS NOT NULL AND start_time IS NOT NULL
  WINDOW w AS (PARTITION BY bike_id ORDER BY start_time, end_time NULLS LAST,
               start_station_id NULLS LAST, end_station_id NULLS LAST))
WHERE has_next IS NOT NULL AND from_station_id IS DISTINCT FROM to_station_id""")


def route_graph_components(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stations grouped into networks connected by trips."""
    from mobility_lake.operators.graph import connected_components

    return connected_components(build_trips(spark, raw_dir))


def station_pagerank(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stations ranked by weighted PageRank over trips."""
    from mobility_lake.operators.graph import pagerank

    return pagerank(build_trips(spark, raw_dir))


def station_communities(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Communities of stations that mostly trade trips among themselves."""
    from mobility_lake.operators.graph import modular_communities

    return modular_communities(build_trips(spark, raw_dir))


ROUTE_GRAPH_COMPONENTS_SQL = with_ctes(TRIPS_CTE, body="""
, edges AS (
  SELECT DISTINCT start_station_id AS a, end_station_id AS b FROM trips
  UNION SELECT end_station_id, start_station_id FROM trips
)
SELECT station_id, min(component) AS component_id FROM (
  WITH RECURSIVE reach(station_id, component) AS (
    SELECT a, a FROM edges
    UNION SELECT e.b, r.component FROM reach r JOIN edges e ON e.a = r.station_id)
  SELECT * FROM reach)
GROUP BY station_id""").replace("\n, edges AS", ",\nedges AS", 1)
