"""Traffic questions over trips: routes, hours, durations, stations and raw-row oddities.

Each job reads the raw trip rows, types them (see ``operators.dimensions.trips``) and runs
one report from ``operators.traffic``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobility_lake.operators import dimensions as dims
from mobility_lake.operators import traffic
from mobility_lake.plans.sql_common import TRIPS_CTE, sql_double, sql_int, sql_ts, with_ctes
from mobility_lake.sources.raw import RAW_TABLES, read_raw


def _trips(spark: SparkSession, raw_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return dims.trips(read_raw(spark, raw_dir, "trip_rows"), extra)


def popular_routes(spark: SparkSession, raw_dir: str, n: int = 20) -> DataFrame:
    """The 20 most popular directed routes between stations."""
    return traffic.popular_routes(_trips(spark, raw_dir), n)


def busiest_hours(spark: SparkSession, raw_dir: str, n: int = 20) -> DataFrame:
    """Hours of the day ranked by trips started."""
    return traffic.busiest_hours(_trips(spark, raw_dir), n)


def longest_trips(spark: SparkSession, raw_dir: str, n: int = 5) -> DataFrame:
    """The five longest trips by recorded duration (compared as numbers)."""
    return traffic.longest_trips(_trips(spark, raw_dir), n)


def missing_station_hotspots(spark: SparkSession, raw_dir: str, n: int = 20) -> DataFrame:
    """Most frequent start coordinates of trips without a start station."""
    return traffic.missing_station_hotspots(read_raw(spark, raw_dir, "trip_rows"), n)


def missing_station_count(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Number of raw trip rows without a start station."""
    return traffic.missing_station_count(read_raw(spark, raw_dir, "trip_rows"))


def distinct_trips(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Trips with repeats removed over the seven fact columns plus the access method."""
    return _trips(spark, raw_dir, ("rental_access_method",)).distinct()


def distinct_trip_flags(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct values of the low-income-programme flag over all raw trip rows."""
    return read_raw(spark, raw_dir, "trip_rows").select(
        F.col("bike_share_for_all_trip").alias("value")
    ).distinct()


def known_access_method(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Trips whose rental access method is known (not null, not the text 'null')."""
    return traffic.known_access_method(_trips(spark, raw_dir, ("rental_access_method",)))


def trips_missing_station(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw trip rows lacking a start or end station, flagged by side, for inspection."""
    rows = read_raw(spark, raw_dir, "trip_rows").select(*RAW_TABLES["trip_rows"])
    flagged = rows.select(
        "*",
        dims.read_int("start_station_id").isNull().alias("missing_start"),
        dims.read_int("end_station_id").isNull().alias("missing_end"),
    )
    return flagged.where(F.col("missing_start") | F.col("missing_end"))


def trips_by_weekday_hour(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Trips by day of week (Sunday 1), hour of day and user type."""
    return traffic.trips_by_weekday_hour(_trips(spark, raw_dir))


def popular_routes_by_month(spark: SparkSession, raw_dir: str, n: int = 10) -> DataFrame:
    """The ten most popular directed routes of each month."""
    return traffic.popular_routes_by_month(_trips(spark, raw_dir), n)


def route_duration_stats(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Duration statistics per directed route."""
    return traffic.route_duration_stats(_trips(spark, raw_dir))


def round_trip_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each start station's share of trips that return to it."""
    return traffic.round_trip_share(_trips(spark, raw_dir))


def user_mix_by_station(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each start station's mix of subscribers and casual customers."""
    return traffic.user_mix_by_station(_trips(spark, raw_dir))


def station_daily_flow(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Departures, arrivals and net flow per station and day."""
    return traffic.station_daily_flow(_trips(spark, raw_dir))


def duration_mismatch(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Trips whose recorded duration disagrees with their times by more than a second."""
    return traffic.duration_mismatch(_trips(spark, raw_dir))


def late_trip_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Trip rows that landed in a later month's file than their start month."""
    return traffic.late_trip_rows(read_raw(spark, raw_dir, "trip_rows"))


# --- reference statements --------------------------------------------------------------

POPULAR_ROUTES_SQL = with_ctes(TRIPS_CTE, body="""
SELECT start_station_id, end_station_id, count(*) AS count FROM trips
GROUP BY 1, 2 ORDER BY count DESC, 1, 2 LIMIT 20""")

BUSIEST_HOURS_SQL = with_ctes(TRIPS_CTE, body="""
SELECT CAST(hour(start_time) AS INTEGER) AS start_hour, count(*) AS count FROM trips
WHERE start_time IS NOT NULL GROUP BY 1 ORDER BY count DESC, 1 LIMIT 20""")

LONGEST_TRIPS_SQL = with_ctes(TRIPS_CTE, body="""
SELECT duration_sec, start_time, end_time, start_station_id, end_station_id, bike_id, user_type
FROM trips WHERE duration_sec IS NOT NULL
ORDER BY duration_sec DESC, start_time NULLS LAST, end_time NULLS LAST,
         start_station_id NULLS LAST, end_station_id NULLS LAST, bike_id NULLS LAST,
         user_type NULLS LAST
LIMIT 5""")

MISSING_STATION_HOTSPOTS_SQL = f"""
SELECT {sql_double('start_station_latitude')} AS start_station_latitude,
       {sql_double('start_station_longitude')} AS start_station_longitude,
       count(*) AS count
FROM trip_rows WHERE {sql_int('start_station_id')} IS NULL
GROUP BY 1, 2 ORDER BY count DESC, 1 NULLS LAST, 2 NULLS LAST LIMIT 20"""

MISSING_STATION_COUNT_SQL = f"""
SELECT count(*) FILTER (WHERE {sql_int('start_station_id')} IS NULL) AS count FROM trip_rows"""

DISTINCT_TRIPS_SQL = with_ctes(TRIPS_CTE, body="SELECT DISTINCT * FROM trips")

DISTINCT_TRIP_FLAGS_SQL = "SELECT DISTINCT bike_share_for_all_trip AS value FROM trip_rows"

KNOWN_ACCESS_METHOD_SQL = with_ctes(TRIPS_CTE, body="""
SELECT * FROM trips WHERE rental_access_method IS NOT NULL AND rental_access_method <> 'null'""")

TRIPS_MISSING_STATION_SQL = f"""
SELECT *, {sql_int('start_station_id')} IS NULL AS missing_start,
          {sql_int('end_station_id')} IS NULL AS missing_end
FROM trip_rows
WHERE {sql_int('start_station_id')} IS NULL OR {sql_int('end_station_id')} IS NULL"""

TRIPS_BY_WEEKDAY_HOUR_SQL = with_ctes(TRIPS_CTE, body="""
SELECT CAST(dayofweek(start_time) + 1 AS INTEGER) AS dayofweek,
       CAST(hour(start_time) AS INTEGER) AS hour, user_type, count(*) AS trips
FROM trips WHERE start_time IS NOT NULL GROUP BY 1, 2, 3""")

POPULAR_ROUTES_BY_MONTH_SQL = with_ctes(TRIPS_CTE, body="""
SELECT year, month, rank, start_station_id, end_station_id, trips FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY year, month
                 ORDER BY trips DESC, start_station_id, end_station_id) AS INTEGER) AS rank
  FROM (SELECT CAST(year(start_time) AS INTEGER) AS year, CAST(month(start_time) AS INTEGER) AS month,
               start_station_id, end_station_id, count(*) AS trips
        FROM trips WHERE start_time IS NOT NULL GROUP BY 1, 2, 3, 4))
WHERE rank <= 10""")

ROUTE_DURATION_STATS_SQL = with_ctes(TRIPS_CTE, body="""
SELECT start_station_id, end_station_id, count(*) AS trips,
       min(duration_sec) AS min_sec, max(duration_sec) AS max_sec,
       avg(duration_sec) AS mean_sec,
       CAST(quantile_disc(duration_sec, 0.5) AS INTEGER) AS median_sec
FROM trips GROUP BY 1, 2""")

ROUND_TRIP_SHARE_SQL = with_ctes(TRIPS_CTE, body="""
SELECT start_station_id, count(*) AS trips,
       count(*) FILTER (WHERE end_station_id = start_station_id) AS round_trips,
       (count(*) FILTER (WHERE end_station_id = start_station_id)) / count(*) AS share
FROM trips GROUP BY 1""")

USER_MIX_BY_STATION_SQL = with_ctes(TRIPS_CTE, body="""
SELECT start_station_id, count(*) AS trips,
       count(*) FILTER (WHERE user_type = 'Subscriber') AS subscriber_trips,
       count(*) FILTER (WHERE user_type = 'Customer') AS customer_trips,
       (count(*) FILTER (WHERE user_type = 'Customer')) / count(*) AS customer_share
FROM trips GROUP BY 1""")

STATION_DAILY_FLOW_SQL = with_ctes(TRIPS_CTE, body="""
SELECT station_id, date, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(sum(arr) - sum(dep) AS BIGINT) AS net
FROM (SELECT start_station_id AS station_id, CAST(start_time AS DATE) AS date, 1 AS dep, 0 AS arr
      FROM trips WHERE start_time IS NOT NULL
      UNION ALL
      SELECT end_station_id, CAST(end_time AS DATE), 0, 1 FROM trips WHERE end_time IS NOT NULL)
GROUP BY 1, 2""")

DURATION_MISMATCH_SQL = with_ctes(TRIPS_CTE, body="""
SELECT duration_sec, start_time, end_time, start_station_id, end_station_id, bike_id, user_type,
       (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS elapsed_sec
FROM trips
WHERE duration_sec IS NOT NULL AND start_time IS NOT NULL AND end_time IS NOT NULL
  AND abs((epoch_us(end_time) - epoch_us(start_time)) / 1e6 - duration_sec) > 1""")

LATE_TRIP_ROWS_SQL = f"""
SELECT source_file, start_time, start_station_id, bike_id,
       CAST(file_months - (year(start_time) * 12 + month(start_time)) AS INTEGER) AS months_late
FROM (SELECT source_file, {sql_ts('start_time')} AS start_time,
             {sql_int('start_station_id')} AS start_station_id, {sql_int('bike_id')} AS bike_id,
             CASE WHEN regexp_matches(regexp_extract(source_file, '([^/]*)$', 1), '^[0-9]{{6}}')
                  THEN CAST(substr(regexp_extract(source_file, '([^/]*)$', 1), 1, 4) AS INTEGER) * 12
                     + CAST(substr(regexp_extract(source_file, '([^/]*)$', 1), 5, 2) AS INTEGER) END AS file_months
      FROM trip_rows)
WHERE start_time IS NOT NULL AND file_months IS NOT NULL
  AND file_months - (year(start_time) * 12 + month(start_time)) > 0"""


def station_hourly_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mean departures per station, weekday and hour over the station's active span."""
    return traffic.station_hourly_profile(_trips(spark, raw_dir))


STATION_HOURLY_PROFILE_SQL = with_ctes(TRIPS_CTE, body="""
, t AS (
  SELECT start_station_id AS station_id, CAST(start_time AS DATE) AS day,
         CAST(dayofweek(start_time) + 1 AS INTEGER) AS dayofweek, CAST(hour(start_time) AS INTEGER) AS hour
  FROM trips WHERE start_time IS NOT NULL),
spans AS (SELECT station_id, min(day) AS a, max(day) AS b FROM t GROUP BY 1),
days AS (
  SELECT station_id, CAST(dayofweek(d) + 1 AS INTEGER) AS dayofweek, count(*) AS days
  FROM (SELECT station_id, unnest(generate_series(a, b, INTERVAL 1 DAY)) AS d FROM spans) GROUP BY 1, 2),
counts AS (SELECT station_id, dayofweek, hour, count(*) AS departures FROM t GROUP BY 1, 2, 3)
SELECT d.station_id, d.dayofweek, h.hour, d.days, coalesce(c.departures, 0) AS departures,
       coalesce(c.departures, 0) / d.days AS mean_departures
FROM days d CROSS JOIN (SELECT CAST(unnest(range(24)) AS INTEGER) AS hour) h
LEFT JOIN counts c ON c.station_id = d.station_id AND c.dayofweek = d.dayofweek AND c.hour = h.hour""").replace(
    "\n, t AS (", ",\nt AS (", 1)
