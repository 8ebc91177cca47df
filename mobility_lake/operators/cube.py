"""Trips counted by any attributes of the trip, its stations, their regions, its times and its weather."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobility_lake.functions.calendar import CALENDAR_PARTS, calendar_parts
from mobility_lake.operators.dimensions import READINGS, TRIP_COLUMNS
from mobility_lake.operators.star import STATION_DETAILS

WEATHER_CLASSES = ("precipitation_class", "temperature_band")
ENDS = ("start", "end")

ATTRIBUTES = frozenset((
    *TRIP_COLUMNS, *READINGS, *WEATHER_CLASSES, *(f"{end}_region_name" for end in ENDS),
    *(f"{end}_{part}" for end in ENDS for part in CALENDAR_PARTS), *(f"{end}_{detail}" for end in ENDS for detail in STATION_DETAILS),
))


def _checked(sets: Sequence[Sequence[str]]) -> list[tuple[str, ...]]:
    """The different sets of attributes, in order."""
    for names in sets:
        unknown = [n for n in names if n not in ATTRIBUTES]
        if unknown or not names or len(set(names)) < len(names):
            raise ValueError(f"not a set of trip attributes: {list(names)}" + (f"; unknown: {unknown}" if unknown else ""))
    return list(dict.fromkeys(map(tuple, sets)))


def _precipitation_class() -> Column:
    return F.when(F.col("precipitation") > 0, "rain").when(F.col("precipitation") == 0, "dry").otherwise("unknown")


def traffic_by(trips: DataFrame, stations: DataFrame, regions: DataFrame, weathers: DataFrame,
               sets: Sequence[Sequence[str]]) -> DataFrame:
    """Count trips by each of several sets of attributes, in one scan of the trips.

    ``ATTRIBUTES`` lists what can be asked for. Returns ``attributes`` (the set's names joined by
    commas), a column per attribute that any set names (null where a set lacks it), and ``trips``.
    Null is a value of its own, so every set's trips add up to the number of all trips.

    Trips are first counted by the columns that the wanted attributes depend on. Stations, regions and
    weather are joined to these partial counts, which all sets then add up. A hot station costs each
    task one row per combination of its values.
    """
    sets = _checked(sets)
    wanted = list(dict.fromkeys(name for names in sets for name in names))
    weather = [n for n in wanted if n in READINGS or n in WEATHER_CLASSES]
    details = {end: [n for n in wanted if n == f"{end}_region_name" or n.removeprefix(f"{end}_") in STATION_DETAILS and n.startswith(end)] for end in ENDS}

    parts = [c for end in ENDS for c, part in zip(calendar_parts(f"{end}_time", end), CALENDAR_PARTS) if f"{end}_{part}" in wanted]
    keys = [F.col(c) for c in TRIP_COLUMNS if c in wanted]
    keys += [F.col(f"{end}_station_id").alias(f"_{end}") for end in ENDS if details[end] or (end == "start" and weather)]
    keys += [F.to_date("start_time").alias("_day")] if weather else []
    counts = trips.groupBy(*keys, *parts).agg(F.count(F.lit(1)).alias("_trips"))

    located = stations.join(regions.select(F.col("region_id").alias("station_region_id"), "region_name"), "station_region_id", "left")
    for end in ENDS:
        site = [F.when(F.col("weather_station_id") != "na", F.col("weather_station_id")).alias("_site")] if end == "start" and weather else []
        if details[end] or site:
            named = [F.col(n.removeprefix(f"{end}_")).alias(n) for n in details[end]]
            counts = counts.join(located.select(F.col("station_id").alias(f"_{end}"), *named, *site), f"_{end}", "left")
    if weather:
        readings = weathers.select(F.col("station").alias("_site"), F.col("date").alias("_day"), *READINGS)
        counts = counts.join(readings, ["_site", "_day"], "left")
        counts = counts.withColumn("precipitation_class", _precipitation_class())
        counts = counts.withColumn("temperature_band", (F.floor(F.col("temperature") / 5) * 5).cast("int"))

    kinds = {f.name: f.dataType for f in counts.schema.fields}
    rows = [F.struct(F.lit(",".join(names)).alias("attributes"), *((F.col(n) if n in names else F.lit(None).cast(kinds[n])).alias(n) for n in wanted)) for names in sets]
    spread = counts.select(F.explode(F.array(*rows)).alias("_row"), "_trips").select("_row.*", "_trips")
    return spread.groupBy("attributes", *wanted).agg(F.sum("_trips").alias("trips"))
