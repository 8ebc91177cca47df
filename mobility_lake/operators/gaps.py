"""Completing daily weather from the nearest stations that have what is missing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobility_lake.operators.dimensions import READINGS
from mobility_lake.operators.nearest import nearest_sites
from mobility_lake.session import ensure_checkpoint_dir

FIRST_NEIGHBOURS = 8


def _by_reading(rows: DataFrame) -> DataFrame:
    """(station, date, reading, value) of each of the seven readings."""
    values = F.array(*(F.struct(F.lit(name).alias("reading"), F.col(name).alias("value")) for name in READINGS))
    return rows.select("station", "date", F.explode(values).alias("_r")).select("station", "date", "_r.*")


def _nearest_values(missing: DataFrame, values: DataFrame, sites: DataFrame) -> DataFrame:
    """The missing readings with the value of the nearest site that has one for that day.

    Most gaps are closed by one of the few nearest sites. What is left is looked for among four times as
    many, and so on, so no gap is compared with all sites unless it must be.
    """
    donors = sites.join(values.select(F.col("station").alias("weather_station_id")).distinct(), "weather_station_id", "left_semi").checkpoint()
    missing = missing.join(values.select("date", "reading").distinct(), ["date", "reading"], "left_semi").checkpoint()
    found, k, n_donors = [], FIRST_NEIGHBOURS, donors.count()
    while not missing.isEmpty():
        points = sites.withColumnRenamed("weather_station_id", "station").join(missing.select("station").distinct(), "station", "left_semi")
        near = nearest_sites(points, donors, k, point_id="station").select("station", "rank", F.col("weather_station_id").alias("donor"))
        known = values.withColumnRenamed("station", "donor")
        hits = missing.join(near, "station").join(known, ["donor", "date", "reading"])
        hits = hits.groupBy("station", "date", "reading").agg(F.min_by("value", "rank").alias("value")).checkpoint()
        found.append(hits)
        if k >= n_donors:
            break
        missing, k = missing.join(hits, ["station", "date", "reading"], "left_anti").checkpoint(), 4 * k
    return reduce(DataFrame.unionByName, found, missing.withColumn("value", F.lit(None).cast("double")).limit(0))


def fill_weather_gaps(weathers: DataFrame, weather_sites: DataFrame) -> DataFrame:
    """A row per weather station and day, with missing readings taken from the nearest station that has them.

    The days run from the first to the last of ``weathers``. Every reading stands alone, and only own
    readings are passed on. Stations without coordinates keep theirs, but neither give nor take.
    ``filled`` names the readings that come from elsewhere.
    """
    ensure_checkpoint_dir(weathers.sparkSession)
    weathers = weathers.where("station is not null and date is not null").checkpoint()
    sites = weather_sites.where("lat is not null and lon is not null").select("weather_station_id", "lat", "lon")
    stations = weathers.select("station").union(weather_sites.select("weather_station_id")).where("station is not null").distinct()
    first, last = weathers.agg(F.min("date"), F.max("date")).first()
    days = stations.withColumn("date", F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))))
    rows = days.join(weathers, ["station", "date"], "left")

    located = sites.select(F.col("weather_station_id").alias("station"))
    readings = _by_reading(rows.join(located, "station", "left_semi")).checkpoint()
    found = _nearest_values(readings.where("value is null").drop("value"), readings.where("value is not null"), sites)
    taken = found.groupBy("station", "date").agg(F.map_from_entries(F.collect_list(F.struct("reading", "value"))).alias("taken"))
    rows = rows.join(taken, ["station", "date"], "left")
    names = [F.when(F.col(name).isNull() & F.col("taken")[name].isNotNull(), F.lit(name)) for name in READINGS]
    return rows.select("date", *(F.coalesce(F.col(name), F.col("taken")[name]).alias(name) for name in READINGS), "station", F.array_compact(F.array(*names)).alias("filled"))
