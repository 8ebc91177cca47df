"""Payload jobs: feed snapshots, catalogues, weather history, nearby lookups, and the
merges and history built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobility_lake import session
from mobility_lake.functions.readers import read_bool, read_double, read_int, read_list
from mobility_lake.operators import payloads
from mobility_lake.operators.dimensions import READINGS
from mobility_lake.plans.lake import build_weathers
from mobility_lake.plans.sql_common import WEATHER_CTE, sql_bool, sql_double, sql_int, sql_list, with_ctes
from mobility_lake.sources import lake
from mobility_lake.sources.raw import read_raw


def station_feed(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Station-information snapshots flattened to one row per station per snapshot."""
    return payloads.station_feed(read_raw(spark, raw_dir, "feed_payloads")).drop("pos")


def feed_catalogue(spark: SparkSession, raw_dir: str, lang: str = "en") -> DataFrame:
    """Feeds a public feed catalogue publishes for one language."""
    return payloads.feed_catalogue(read_raw(spark, raw_dir, "feed_payloads"), lang)


def weather_feed(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily-history payloads flattened to one row per station and day returned."""
    return payloads.weather_feed(read_raw(spark, raw_dir, "weather_payloads"))


def first_nearby_station(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The service's first-listed nearby weather station per lookup, or 'na'."""
    return payloads.first_nearby_station(read_raw(spark, raw_dir, "nearby_payloads"))


def weather_payload_health(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per weather station: fetches, and how many were usable, empty or failed."""
    return payloads.weather_payload_health(read_raw(spark, raw_dir, "weather_payloads"))


HISTORY_SCHEMA = lake.schema_of((
    ("station_id", "int"), ("name", "string"), ("capacity", "int"), ("has_kiosk", "boolean"),
    ("rental_methods", "array<string>"), ("region_id", "int"), ("valid_from", "timestamp_ntz"),
    ("valid_to", "timestamp_ntz"), ("is_current", "boolean")))


def station_history(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the change history of station attributes from feed snapshots; return it."""
    path = out_dir or session.work_dir(spark, raw_dir, "station_history")
    rows = payloads.station_feed(read_raw(spark, raw_dir, "feed_payloads"))
    payloads.station_history(rows).write.mode("overwrite").parquet(path)
    return spark.read.schema(HISTORY_SCHEMA).parquet(path)


# --- merges ----------------------------------------------------------------------------

_STATION_ATTRS = [c for c in lake.STATIONS.columns if c not in ("station_id", "weather_station_id")]


def _station_records(station_rows: DataFrame, landed_files: DataFrame, feed_payloads: DataFrame) -> DataFrame:
    """All station records, typed alike, with an ordering key: (time, from-files, path, fetch)."""
    files = landed_files.select(F.col("path").alias("source_file"), "modified_at")
    from_files = station_rows.join(files, "source_file", "left").select(
        read_int("station_id").alias("station_id"),
        F.col("short_name").alias("station_short_name"),
        F.col("external_id").alias("station_external_id"),
        read_bool("has_kiosk").alias("station_has_kiosk"),
        read_list("rental_methods").alias("station_rental_methods"),
        read_int("capacity").alias("station_capacity"),
        read_int("region_id").alias("station_region_id"),
        F.col("station_type"),
        F.col("name").alias("station_name"),
        read_double("lon").alias("station_longitude"),
        read_double("lat").alias("station_latitude"),
        F.col("weather_station_id"),
        F.struct(F.col("modified_at").alias("t"), F.lit(1).alias("src"),
                 F.col("source_file").alias("path"), F.lit(None).cast("bigint").alias("fetch")).alias("_order"),
    )
    feed = payloads.station_feed(feed_payloads).select(
        "station_id",
        F.col("short_name").alias("station_short_name"),
        F.col("external_id").alias("station_external_id"),
        F.col("has_kiosk").alias("station_has_kiosk"),
        F.col("rental_methods").alias("station_rental_methods"),
        F.col("capacity").alias("station_capacity"),
        F.col("region_id").alias("station_region_id"),
        "station_type",
        F.col("name").alias("station_name"),
        F.col("lon").alias("station_longitude"),
        F.col("lat").alias("station_latitude"),
        F.lit(None).cast("string").alias("weather_station_id"),
        F.struct(F.col("fetched_at").alias("t"), F.lit(0).alias("src"),
                 F.lit(None).cast("string").alias("path"), F.col("fetch_id").alias("fetch")).alias("_order"),
    )
    return from_files.unionByName(feed).where(F.col("station_id").isNotNull())


def merge_stations(records: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Latest record per station id; ``existing`` rows stand only where no record exists."""
    if existing is not None:
        low = F.struct(F.lit(None).cast("timestamp_ntz").alias("t"), F.lit(-1).alias("src"),
                       F.lit(None).cast("string").alias("path"), F.lit(None).cast("bigint").alias("fetch"))
        records = records.unionByName(existing.withColumn("_order", low))
    latest = records.groupBy("station_id").agg(
        F.max_by(F.struct(*_STATION_ATTRS), F.col("_order")).alias("a"),
        F.max_by(F.col("weather_station_id"),
                 F.when(F.col("weather_station_id").isNotNull(), F.col("_order"))).alias("weather_station_id"),
    )
    return latest.select(*[F.col(f"a.{c}").alias(c) for c in _STATION_ATTRS], "station_id",
                         "weather_station_id").select(*lake.STATIONS.columns)


def stations_merge(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the station dimension from station files and feed snapshots; latest wins.

    The merged table is materialised to the checkpoint folder before it replaces the
    target, because the target itself is one of the merge inputs.
    """
    path = out_dir or session.work_dir(spark, raw_dir, "merged") + "/stations"
    records = _station_records(read_raw(spark, raw_dir, "station_rows"),
                               read_raw(spark, raw_dir, "landed_files"),
                               read_raw(spark, raw_dir, "feed_payloads"))
    existing = lake.read_table(spark, path, lake.STATIONS) if lake.path_exists(spark, path) else None
    merged = merge_stations(records, existing)
    session.ensure_checkpoint_dir(spark)
    lake.write_table(merged.checkpoint(eager=True), path, lake.STATIONS)
    return lake.read_table(spark, path, lake.STATIONS)


def merge_weather(dimension: DataFrame, elements: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Per (station, date): the latest payload element if any, else the dimension row."""
    def order(t, f, p, src):
        return F.struct(t.alias("t"), f.alias("f"), p.alias("p"), F.lit(src).alias("src"))

    none_ts, none_id = F.lit(None).cast("timestamp_ntz"), F.lit(None).cast("bigint")
    parts = [
        elements.where(F.col("date").isNotNull()).select(
            "station", "date", *READINGS,
            order(F.col("fetched_at"), F.col("fetch_id"), F.col("pos").cast("bigint"), 2).alias("_o")),
        dimension.select("station", "date", *READINGS, order(none_ts, none_id, none_id, 1).alias("_o")),
    ]
    if existing is not None:
        parts.append(existing.select("station", "date", *READINGS, order(none_ts, none_id, none_id, 0).alias("_o")))
    allrows = parts[0]
    for p in parts[1:]:
        allrows = allrows.unionByName(p)
    # Rank: any payload element beats the dimension, which beats an earlier merge result.
    rank = F.struct(F.col("_o.src").alias("s"), F.col("_o.t"), F.col("_o.f"), F.col("_o.p"))
    merged = allrows.groupBy("station", "date").agg(F.max_by(F.struct(*READINGS), rank).alias("r"))
    return merged.select("date", *[F.col(f"r.{c}").alias(c) for c in READINGS], "station")


def weather_merge(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge payload readings into the weather dimension; newer fetches replace older values."""
    path = out_dir or session.work_dir(spark, raw_dir, "merged") + "/weathers"
    elements = payloads.weather_elements(read_raw(spark, raw_dir, "weather_payloads"))
    existing = lake.read_table(spark, path, lake.WEATHERS) if lake.path_exists(spark, path) else None
    merged = merge_weather(build_weathers(spark, raw_dir), elements, existing)
    session.ensure_checkpoint_dir(spark)
    lake.write_table(merged.checkpoint(eager=True), path, lake.WEATHERS)
    return lake.read_table(spark, path, lake.WEATHERS)


# --- reference statements --------------------------------------------------------------

def _num(x: str) -> str:
    return (f"CASE WHEN regexp_full_match(CAST({x} AS VARCHAR), '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') "
            f"THEN TRY_CAST(trim(CAST({x} AS VARCHAR)) AS DOUBLE) END")


_WEATHER_ELEMENTS = f"""
weather_elements AS (
  SELECT fetch_id, fetched_at, station, pos,
         CASE WHEN regexp_full_match(e->>'date', '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(e->>'date' AS DATE) END AS date,
         {', '.join(f"{_num("e->>'" + r + "'")} AS {r}" for r in READINGS)}
  FROM (SELECT fetch_id, fetched_at, station,
               unnest(range(CAST(json_array_length(body::JSON->'data') AS BIGINT))) AS pos,
               unnest(CAST(body::JSON->'data' AS JSON[])) AS e
        FROM weather_payloads
        WHERE json_valid(body) AND json_type(body::JSON->'data') = 'ARRAY')
)"""

WEATHER_FEED_SQL = with_ctes(_WEATHER_ELEMENTS, body=f"""
SELECT fetch_id, fetched_at, station, date, {', '.join(READINGS)} FROM weather_elements""")

FIRST_NEARBY_STATION_SQL = """
SELECT fetch_id, station_id,
       coalesce(CASE WHEN json_valid(body) THEN body::JSON->'data'->0->>'id' END, 'na') AS weather_station_id
FROM nearby_payloads"""

WEATHER_PAYLOAD_HEALTH_SQL = """
SELECT station, count(*) AS fetches,
       count(*) FILTER (WHERE t = 'ARRAY' AND n > 0) AS usable,
       count(*) FILTER (WHERE t = 'ARRAY' AND n = 0) AS empty,
       count(*) FILTER (WHERE t IS DISTINCT FROM 'ARRAY') AS failed
FROM (SELECT station,
             CASE WHEN json_valid(body) THEN json_type(body::JSON->'data') END AS t,
             CASE WHEN json_valid(body) AND json_type(body::JSON->'data') = 'ARRAY'
                  THEN json_array_length(body::JSON->'data') END AS n
      FROM weather_payloads)
GROUP BY station"""

FEED_CATALOGUE_SQL = """
SELECT fetch_id, 'en' AS lang, f->>'name' AS name, f->>'url' AS url
FROM (SELECT fetch_id, unnest(CAST(body::JSON->'data'->'en'->'feeds' AS JSON[])) AS f
      FROM feed_payloads WHERE feed_name = 'gbfs' AND json_valid(body)
        AND json_type(body::JSON->'data'->'en'->'feeds') = 'ARRAY')"""

WEATHER_MERGE_SQL = with_ctes(WEATHER_CTE, _WEATHER_ELEMENTS, body=f"""
SELECT date, {', '.join(READINGS)}, station FROM (
  SELECT *, row_number() OVER (PARTITION BY station, date ORDER BY src DESC, fetched_at DESC NULLS LAST,
                                fetch_id DESC NULLS LAST, pos DESC NULLS LAST) AS rn
  FROM (SELECT station, date, {', '.join(READINGS)}, 2 AS src, fetched_at, fetch_id, pos
        FROM weather_elements WHERE date IS NOT NULL
        UNION ALL
        SELECT station, date, {', '.join(READINGS)}, 1, NULL, NULL, NULL FROM weathers))
WHERE rn = 1""")

_FEED_STATIONS = f"""
feed_elements AS (
  SELECT fetch_id, fetched_at,
         unnest(range(CAST(json_array_length(body::JSON->'data'->'stations') AS BIGINT))) AS pos,
         unnest(CAST(body::JSON->'data'->'stations' AS JSON[])) AS s
  FROM feed_payloads
  WHERE feed_name = 'station_information' AND json_valid(body)
    AND json_type(body::JSON->'data'->'stations') = 'ARRAY'
),
feed_stations AS (
  SELECT fetch_id, fetched_at,
         {sql_int("(s->>'station_id')")} AS station_id,
         s->>'name' AS name, s->>'short_name' AS short_name, s->>'external_id' AS external_id,
         {sql_bool("(s->>'has_kiosk')")} AS has_kiosk,
         TRY_CAST(s->'rental_methods' AS VARCHAR[]) AS rental_methods,
         {sql_int("(s->>'capacity')")} AS capacity,
         {sql_int("(s->>'region_id')")} AS region_id,
         s->>'station_type' AS station_type,
         {sql_double("(s->>'lat')")} AS lat,
         {sql_double("(s->>'lon')")} AS lon,
         pos
  FROM feed_elements
)"""

STATION_FEED_SQL = with_ctes(_FEED_STATIONS, body="""
SELECT fetch_id, fetched_at, station_id, name, short_name, external_id, has_kiosk, rental_methods,
       capacity, region_id, station_type, lat, lon
FROM feed_stations""")

STATION_HISTORY_SQL = with_ctes(_FEED_STATIONS, body="""
SELECT station_id, name, capacity, has_kiosk, rental_methods, region_id, valid_from,
       lead(valid_from) OVER (PARTITION BY station_id ORDER BY valid_from, fetch_id) AS valid_to,
       lead(valid_from) OVER (PARTITION BY station_id ORDER BY valid_from, fetch_id) IS NULL AS is_current
FROM (
  SELECT *, fetched_at AS valid_from FROM (
    SELECT *,
           lag(fetch_id) OVER w IS NULL
           OR lag(name) OVER w IS DISTINCT FROM name OR lag(capacity) OVER w IS DISTINCT FROM capacity
           OR lag(has_kiosk) OVER w IS DISTINCT FROM has_kiosk
           OR lag(rental_methods) OVER w IS DISTINCT FROM rental_methods
           OR lag(region_id) OVER w IS DISTINCT FROM region_id AS is_new
    FROM (SELECT * FROM (
            SELECT *, row_number() OVER (PARTITION BY station_id, fetch_id ORDER BY pos DESC) AS rn
            FROM feed_stations WHERE station_id IS NOT NULL) WHERE rn = 1)
    WINDOW w AS (PARTITION BY station_id ORDER BY fetched_at, fetch_id))
  WHERE is_new)""")

STATIONS_MERGE_SQL = "WITH " + _FEED_STATIONS + f""",
records AS (
  SELECT {sql_int('s.station_id')} AS station_id, s.short_name AS station_short_name,
         s.external_id AS station_external_id, {sql_bool('s.has_kiosk')} AS station_has_kiosk,
         {sql_list('s.rental_methods')} AS station_rental_methods, {sql_int('s.capacity')} AS station_capacity,
         {sql_int('s.region_id')} AS station_region_id, s.station_type, s.name AS station_name,
         {sql_double('s.lon')} AS station_longitude, {sql_double('s.lat')} AS station_latitude,
         s.weather_station_id, f.modified_at AS t, 1 AS src, s.source_file AS path, CAST(NULL AS BIGINT) AS fetch_no
  FROM station_rows s LEFT JOIN landed_files f ON f.path = s.source_file
  UNION ALL
  SELECT station_id, short_name, external_id, has_kiosk, rental_methods, capacity, region_id, station_type,
         name, lon, lat, NULL, fetched_at, 0, NULL, fetch_id
  FROM feed_stations
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station_id
                               ORDER BY t DESC NULLS LAST, src DESC, path DESC NULLS LAST, fetch_no DESC NULLS LAST) AS rn
  FROM records WHERE station_id IS NOT NULL
),
wsid AS (
  SELECT station_id, weather_station_id FROM (
    SELECT station_id, weather_station_id,
           row_number() OVER (PARTITION BY station_id ORDER BY t DESC NULLS LAST, path DESC NULLS LAST) AS rn
    FROM records WHERE station_id IS NOT NULL AND src = 1 AND weather_station_id IS NOT NULL) WHERE rn = 1
)
SELECT r.station_short_name, r.station_external_id, r.station_has_kiosk, r.station_rental_methods,
       r.station_capacity, r.station_region_id, r.station_type, r.station_name, r.station_longitude,
       r.station_id, r.station_latitude, w.weather_station_id
FROM ranked r LEFT JOIN wsid w ON w.station_id = r.station_id WHERE r.rn = 1"""


def weather_station_freshness(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per weather station: latest day in the CSV readings, latest day returned by the
    history service, and when it was last fetched, to find stale sources."""
    csv = build_weathers(spark, raw_dir).groupBy("station").agg(F.max("date").alias("last_csv_date"))
    elements = payloads.weather_elements(read_raw(spark, raw_dir, "weather_payloads"))
    api = elements.groupBy("station").agg(F.max("date").alias("last_payload_date"))
    fetched = read_raw(spark, raw_dir, "weather_payloads").groupBy("station") \
        .agg(F.max("fetched_at").alias("last_fetched_at"))
    sites = read_raw(spark, raw_dir, "weather_sites").select(F.col("weather_station_id").alias("station"))
    keys = sites.unionByName(csv.select("station")).unionByName(fetched.select("station")).distinct()
    return keys.join(csv, "station", "left").join(api, "station", "left").join(fetched, "station", "left") \
        .select("station", "last_csv_date", "last_payload_date", "last_fetched_at")


WEATHER_STATION_FRESHNESS_SQL = with_ctes(WEATHER_CTE, _WEATHER_ELEMENTS, body="""
SELECT k.station, c.last_csv_date, a.last_payload_date, f.last_fetched_at
FROM (SELECT weather_station_id AS station FROM weather_sites
      UNION SELECT station FROM weathers UNION SELECT station FROM weather_payloads) k
LEFT JOIN (SELECT station, max(date) AS last_csv_date FROM weathers GROUP BY 1) c ON c.station = k.station
LEFT JOIN (SELECT station, max(date) AS last_payload_date FROM weather_elements GROUP BY 1) a ON a.station = k.station
LEFT JOIN (SELECT station, max(fetched_at) AS last_fetched_at FROM weather_payloads GROUP BY 1) f ON f.station = k.station""")
