"""Flattening stored payloads into rows: station feeds, catalogues, weather history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mobility_lake.functions import payloads as P
from mobility_lake.functions.readers import read_bool, read_date, read_double, read_int
from mobility_lake.operators.dimensions import READINGS


def station_feed(feed_payloads: DataFrame) -> DataFrame:
    """One row per station element of each station-information snapshot.

    ``pos`` (the element's place in its snapshot) is kept for callers that must let a
    later element win; the typed columns follow the read rules.
    """
    parsed = feed_payloads.where(F.col("feed_name") == "station_information").select(
        "fetch_id", "fetched_at", P.parse("body", P.STATION_INFO_SCHEMA)["data"]["stations"].alias("st"))
    exploded = parsed.select("fetch_id", "fetched_at", F.posexplode("st").alias("pos", "s"))
    return exploded.select(
        "fetch_id", "fetched_at",
        read_int("s.station_id").alias("station_id"),
        F.col("s.name").alias("name"),
        F.col("s.short_name").alias("short_name"),
        F.col("s.external_id").alias("external_id"),
        read_bool("s.has_kiosk").alias("has_kiosk"),
        F.col("s.rental_methods").alias("rental_methods"),
        read_int("s.capacity").alias("capacity"),
        read_int("s.region_id").alias("region_id"),
        F.col("s.station_type").alias("station_type"),
        read_double("s.lat").alias("lat"),
        read_double("s.lon").alias("lon"),
        "pos",
    )


def feed_catalogue(feed_payloads: DataFrame, lang: str = "en") -> DataFrame:
    """Feeds a catalogue snapshot publishes for ``lang``: one row per (fetch, feed)."""
    parsed = feed_payloads.where(F.col("feed_name") == "gbfs").select(
        "fetch_id", F.try_element_at(P.parse("body", P.CATALOGUE_SCHEMA)["data"], F.lit(lang)).alias("l"))
    return parsed.select("fetch_id", F.inline(F.col("l.feeds"))).select(
        "fetch_id", F.lit(lang).alias("lang"), "name", "url")


def weather_elements(weather_payloads: DataFrame) -> DataFrame:
    """One row per element of each daily-history payload: station, date, readings.

    ``pos`` keeps the element's place in its payload as a final tie-break.
    """
    parsed = weather_payloads.select(
        "fetch_id", "fetched_at", "station",
        P.parse("body", P.DAILY_WEATHER_SCHEMA)["data"].alias("d"))
    exploded = parsed.select("fetch_id", "fetched_at", "station", F.posexplode("d").alias("pos", "e"))
    return exploded.select(
        "fetch_id", "fetched_at", "station",
        read_date("e.date").alias("date"),
        *[read_double(f"e.{r}").alias(r) for r in READINGS],
        "pos",
    )


def weather_feed(weather_payloads: DataFrame) -> DataFrame:
    """One row per day element of each daily-history payload."""
    return weather_elements(weather_payloads).drop("pos")


def first_nearby_station(nearby_payloads: DataFrame) -> DataFrame:
    """The first listed nearby weather station per lookup, or 'na'."""
    first = F.try_element_at(P.parse("body", P.NEARBY_SCHEMA)["data"], F.lit(1))
    return nearby_payloads.select("fetch_id", "station_id",
                                  F.coalesce(first["id"], F.lit("na")).alias("weather_station_id"))


def weather_payload_health(weather_payloads: DataFrame) -> DataFrame:
    """Per weather station: fetches, and how many were usable, empty or failed."""
    n = P.data_array_size("body")
    return weather_payloads.groupBy("station").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(n > 0).alias("usable"),
        F.count_if(n == 0).alias("empty"),
        F.count_if(n.isNull()).alias("failed"),
    )


def latest_weather_elements(elements: DataFrame) -> DataFrame:
    """Per (station, date): the element of the latest fetch (ties: larger fetch id, later element)."""
    e = elements.where(F.col("date").isNotNull())
    order = F.struct("fetched_at", "fetch_id", "pos")
    return e.groupBy("station", "date").agg(
        F.max_by(F.struct(*READINGS), order).alias("r")
    ).select("date", *[F.col(f"r.{c}").alias(c) for c in READINGS], "station")


def station_history(feed_rows: DataFrame) -> DataFrame:
    """Versions of station attributes over successive snapshots (type-2 history).

    Per station, a snapshot starts a new version when any tracked attribute differs from
    the previous snapshot listing the station (nulls compare equal). The windows are
    partitioned by station, so each task holds one station's snapshots at a time.
    """
    attrs = ["name", "capacity", "has_kiosk", "rental_methods", "region_id"]
    rows = feed_rows.where(F.col("station_id").isNotNull())
    # A station listed twice in one snapshot: the later element wins.
    per_snapshot = rows.groupBy("station_id", "fetch_id", "fetched_at").agg(
        F.max_by(F.struct(*attrs), F.col("pos")).alias("a")).select(
        "station_id", "fetch_id", "fetched_at", *[F.col(f"a.{c}").alias(c) for c in attrs])
    w = Window.partitionBy("station_id").orderBy("fetched_at", "fetch_id")
    prev = F.lag(F.struct(*attrs)).over(w)
    changed = per_snapshot.withColumn("_prev", prev).withColumn(
        "_new", F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(F.struct(*attrs)))
    versions = changed.where("_new").select("station_id", *attrs, F.col("fetched_at").alias("valid_from"),
                                            "fetch_id")
    wv = Window.partitionBy("station_id").orderBy("valid_from", "fetch_id")
    return versions.withColumn("valid_to", F.lead("valid_from").over(wv)).select(
        "station_id", *attrs, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))
