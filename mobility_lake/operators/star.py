"""Star-schema joins: trips with stations, calendar parts, regions and weather.

Joins to the station, region and weather dimensions are left joins on their keys, so a
trip never disappears because a dimension lacks its key. No side is hinted as broadcast:
dimensions grow with the data, so adaptive execution measures the built side at run time
and broadcasts it only under ``spark.sql.autoBroadcastJoinThreshold``; otherwise it runs a
sort-merge join whose skewed partitions (a hot start station) it splits.

Where a report only needs counts per key, the trips are aggregated per key first and the
small aggregate is joined, instead of joining every trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobility_lake.functions.calendar import calendar_parts
from mobility_lake.functions.geo import haversine_km
from mobility_lake.operators.dimensions import READINGS, TRIP_COLUMNS

STATION_DETAILS = ("station_name", "station_latitude", "station_longitude",
                   "station_region_id", "station_capacity")


def _role_stations(stations: DataFrame, role: str, details=STATION_DETAILS) -> DataFrame:
    return stations.select(
        F.col("station_id").alias(f"{role}_station_id"),
        *[F.col(c).alias(f"{role}_{c}") for c in details],
    )


def trips_with_stations(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Trips plus start and end station details (null where the station is unknown)."""
    out = trips.join(_role_stations(stations, "start"), "start_station_id", "left")
    out = out.join(_role_stations(stations, "end"), "end_station_id", "left")
    return out.select(
        *TRIP_COLUMNS,
        *[f"{r}_{c}" for r in ("start", "end") for c in STATION_DETAILS],
    )


def trips_with_calendar(trips: DataFrame) -> DataFrame:
    """Trips plus the calendar parts of both times.

    The parts are a pure function of the time, so they are computed on each trip rather
    than joined from the time dimensions: the same values, without a shuffle.
    """
    return trips.select(*TRIP_COLUMNS, *calendar_parts("start_time", "start"),
                        *calendar_parts("end_time", "end"))


def stations_with_regions(stations: DataFrame, regions: DataFrame) -> DataFrame:
    """Stations plus their region name (null when the region is null or unknown)."""
    r = regions.select(F.col("region_id").alias("station_region_id"), "region_name")
    return stations.join(r, "station_region_id", "left").select(*stations.columns, "region_name")


def trips_with_weather(trips: DataFrame, stations: DataFrame, weathers: DataFrame) -> DataFrame:
    """Trips plus the readings of the start station's weather station on the start day."""
    site = stations.select(
        F.col("station_id").alias("start_station_id"),
        F.when(F.col("weather_station_id") != "na", F.col("weather_station_id")).alias("_site"),
    )
    w = weathers.select(F.col("station").alias("_site"), F.col("date").alias("_day"), *READINGS)
    return (
        trips.join(site, "start_station_id", "left")
        .withColumn("_day", F.to_date("start_time"))
        .join(w, ["_site", "_day"], "left")
        .select(*TRIP_COLUMNS, *READINGS)
    )


def trips_by_weather(trips: DataFrame, stations: DataFrame, weathers: DataFrame) -> DataFrame:
    """Trips by the start day's rain class and 5-degree temperature band at the start station.

    Trips are first counted per (start station, day), so the weather join touches one row
    per station-day instead of one per trip; every trip lands in exactly one class.
    """
    per_day = trips.groupBy("start_station_id", F.to_date("start_time").alias("_day")).agg(
        F.count(F.lit(1)).alias("n"))
    site = stations.select(
        F.col("station_id").alias("start_station_id"),
        F.when(F.col("weather_station_id") != "na", F.col("weather_station_id")).alias("_site"),
    )
    w = weathers.select(F.col("station").alias("_site"), F.col("date").alias("_day"),
                        "precipitation", "temperature")
    joined = per_day.join(site, "start_station_id", "left").join(w, ["_site", "_day"], "left")
    precip = F.col("precipitation")
    cls = F.when(precip > 0, "rain").when(precip == 0, "dry").otherwise("unknown")
    band = (F.floor(F.col("temperature") / 5) * 5).cast("int")
    return joined.groupBy(cls.alias("precipitation_class"), band.alias("temperature_band")) \
        .agg(F.sum("n").cast("bigint").alias("trips"))


def start_region(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Trips with the start station's region id (null when unknown)."""
    s = stations.select(F.col("station_id").alias("start_station_id"),
                        F.col("station_region_id").alias("region_id"))
    return trips.join(s, "start_station_id", "left")


def trips_by_region_month(trips: DataFrame, stations: DataFrame, regions: DataFrame) -> DataFrame:
    """Trips by start region and calendar month, with the region name."""
    t = trips.where(F.col("start_time").isNotNull()).select(
        "start_station_id", F.year("start_time").cast("int").alias("year"),
        F.month("start_time").cast("int").alias("month"),
    )
    # Count per start station first: the join then touches one row per station and month.
    per_station = t.groupBy("start_station_id", "year", "month").agg(F.count(F.lit(1)).alias("n"))
    with_region = start_region(per_station, stations)
    counts = with_region.groupBy("region_id", "year", "month").agg(F.sum("n").cast("bigint").alias("trips"))
    return counts.join(regions, "region_id", "left").select("region_id", "region_name", "year", "month", "trips")


def daily_ridership_rollup(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Trips per region and day, with per-region subtotals and a grand total (a rollup)."""
    t = trips.where(F.col("start_time").isNotNull()).select(
        "start_station_id", F.to_date("start_time").alias("ride_date"))
    per_station = t.groupBy("start_station_id", "ride_date").agg(F.count(F.lit(1)).alias("n"))
    with_region = start_region(per_station, stations)
    rolled = with_region.rollup("region_id", "ride_date").agg(
        F.sum("n").cast("bigint").alias("trips"), F.grouping_id().alias("_g"))
    level = (F.when(F.col("_g") == 0, "region_day").when(F.col("_g") == 1, "region").otherwise("total"))
    return rolled.select(level.alias("level"), "region_id", "ride_date", "trips")


def weather_station_coverage(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Per weather station id of the station dimension: stations assigned and trips starting there."""
    per_station = trips.groupBy(F.col("start_station_id").alias("station_id")).agg(
        F.count(F.lit(1)).alias("n"))
    joined = stations.select("station_id", "weather_station_id").join(per_station, "station_id", "left")
    return joined.groupBy("weather_station_id").agg(
        F.count(F.lit(1)).alias("stations"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("trips"),
    )


def trip_endpoints(trips: DataFrame) -> DataFrame:
    """Trip counts per (role, station_id): one partial row per task and key."""
    sides = trips.select(F.explode(F.array(
        F.struct(F.lit("start").alias("role"), F.col("start_station_id").alias("station_id")),
        F.struct(F.lit("end").alias("role"), F.col("end_station_id").alias("station_id")),
    )).alias("s")).select("s.*")
    return sides.groupBy("role", "station_id").agg(F.count(F.lit(1)).alias("trips"))


def unknown_station_ids(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Station ids used by trips (per role) that the station dimension lacks, with trip counts."""
    known = stations.select("station_id")
    return trip_endpoints(trips).join(known, "station_id", "left_anti").select("role", "station_id", "trips")


def stations_without_trips(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Stations no trip starts or ends at."""
    used = trip_endpoints(trips).select("station_id")
    return stations.join(used, "station_id", "left_anti").select("station_id", "station_name")


def station_utilization(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Monthly departures per station, per dock and day of the month."""
    t = trips.where(F.col("start_time").isNotNull()).select(
        F.col("start_station_id").alias("station_id"),
        F.year("start_time").cast("int").alias("year"),
        F.month("start_time").cast("int").alias("month"),
    )
    dep = t.groupBy("station_id", "year", "month").agg(F.count(F.lit(1)).alias("departures"))
    cap = stations.select("station_id", F.col("station_capacity").alias("capacity"))
    days = F.dayofmonth(F.last_day(F.make_date("year", "month", F.lit(1))))
    return dep.join(cap, "station_id", "left").withColumn(
        "departures_per_dock_day",
        F.when(F.col("capacity") > 0, F.col("departures") / (F.col("capacity") * days)),
    ).select("station_id", "year", "month", "departures", "capacity", "departures_per_dock_day")


def trip_distance_speed(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Trips between stations with known coordinates, plus distance and average speed."""
    located = stations.where(F.col("station_latitude").isNotNull() & F.col("station_longitude").isNotNull())
    s = located.select(F.col("station_id").alias("start_station_id"),
                       F.col("station_latitude").alias("_slat"), F.col("station_longitude").alias("_slon"))
    e = located.select(F.col("station_id").alias("end_station_id"),
                       F.col("station_latitude").alias("_elat"), F.col("station_longitude").alias("_elon"))
    joined = trips.join(s, "start_station_id", "inner").join(e, "end_station_id", "inner")
    dist = haversine_km("_slat", "_slon", "_elat", "_elon")
    speed = F.when(F.col("duration_sec") > 0, F.col("distance_km") / (F.col("duration_sec") / F.lit(3600.0)))
    return joined.withColumn("distance_km", dist).withColumn("speed_kmh", speed).select(
        *TRIP_COLUMNS, "distance_km", "speed_kmh")


def weather_range(weathers: DataFrame, stations: DataFrame, start: str, end: str) -> DataFrame:
    """Weather rows of the weather stations in use, dated within [start, end]."""
    in_use = stations.where(F.col("weather_station_id").isNotNull() & (F.col("weather_station_id") != "na")) \
        .select(F.col("weather_station_id").alias("station")).distinct()
    return weathers.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))) \
        .join(in_use, "station", "left_semi").select(*weathers.columns)


def graph_nodes(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Stations and trip endpoints as graph nodes with out- and in-degree in trips."""
    ends = trip_endpoints(trips).groupBy("station_id").agg(
        F.sum(F.when(F.col("role") == "start", F.col("trips")).otherwise(0)).cast("bigint").alias("out_trips"),
        F.sum(F.when(F.col("role") == "end", F.col("trips")).otherwise(0)).cast("bigint").alias("in_trips"),
    )
    s = stations.select("station_id", "station_name", F.col("station_latitude").alias("latitude"),
                        F.col("station_longitude").alias("longitude"))
    return s.join(ends, "station_id", "full_outer").select(
        "station_id", "station_name", "latitude", "longitude",
        F.coalesce("out_trips", F.lit(0)).alias("out_trips"),
        F.coalesce("in_trips", F.lit(0)).alias("in_trips"),
    )


def weather_gaps(weather_rows: DataFrame, start: str, end: str) -> DataFrame:
    """(station, date) pairs in [start, end] without any reading row, per weather station.

    Stations are those with at least one readable date. Each station's calendar is
    generated with ``sequence`` (one row per station and day, growing with stations and
    range only) and the present days are removed with an anti-join.
    """
    from mobility_lake.functions.readers import read_date

    present = weather_rows.select("station", read_date("date").alias("date")).where(F.col("date").isNotNull())
    stations = present.select("station").distinct()
    days = stations.select("station", F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date")))
                           .alias("date"))
    return days.join(present.distinct(), ["station", "date"], "left_anti")
