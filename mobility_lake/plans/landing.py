"""Landing-zone jobs: manifest, file shapes, header checks, counts, key checks, quarantine."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobility_lake import session
from mobility_lake.functions.readers import read_date, read_int
from mobility_lake.operators import landing
from mobility_lake.operators.quality import QualityCheckFailed, quarantine_trip_rows
from mobility_lake.operators.traffic import tag_source
from mobility_lake.plans.lake import build_regions, build_stations, build_trips
from mobility_lake.plans.sql_common import (
    REGIONS_CTE,
    STATIONS_CTE,
    TRIPS_CTE,
    sql_date,
    sql_int,
    sql_ts,
    with_ctes,
)
from mobility_lake.sources import files
from mobility_lake.sources.raw import RAW_TABLES, raw_path, read_raw

# Files a complete landing of the original dataset holds: the monthly trip files plus the
# station, weather and region files. Pass ``expected`` for another landing.
EXPECTED_FILE_COUNT = 18


def file_manifest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every landed file with its object key, folder and size."""
    return landing.file_manifest(read_raw(spark, raw_dir, "landed_files"))


def _dataset_tables(spark, raw_dir, datasets=None):
    return {ds: read_raw(spark, raw_dir, t) for ds, t in landing.DATASET_TABLES.items()
            if datasets is None or ds in datasets}


def load_raw_tables(spark: SparkSession, landing_root: str, raw_dir: str) -> DataFrame:
    """Load the CSV files of a landing folder into raw tables, each file by its own header.

    The folder holds one sub-folder per dataset. Each becomes a table of text columns at
    ``raw_dir``, next to the manifest of the files, so every other job can start from there. Returns
    all rows as read back: ``dataset``, ``source_file`` and the texts in the order of the raw
    table's columns.
    """
    session.ensure_checkpoint_dir(spark)
    manifest = files.list_landed_files(spark, landing_root).checkpoint(eager=True)
    manifest.write.mode("overwrite").parquet(raw_path(raw_dir, "landed_files"))
    loaded = []
    for dataset, table in landing.DATASET_TABLES.items():
        columns = [c for c in RAW_TABLES[table] if c != "source_file"]
        rows = files.read_landed_csv(spark, landing_root, manifest, dataset, columns)
        rows.write.mode("overwrite").parquet(raw_path(raw_dir, table))
        back = tag_source(read_raw(spark, raw_dir, table), "dataset", dataset)
        loaded.append(back.select("dataset", "source_file", F.array(*columns).alias("fields")))
    return reduce(DataFrame.union, loaded)


def file_shapes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Data rows and columns of every landed file."""
    return landing.file_shapes(read_raw(spark, raw_dir, "landed_files"), _dataset_tables(spark, raw_dir))


def total_trip_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sum of data rows over the landed trip files."""
    files = read_raw(spark, raw_dir, "landed_files").where(F.col("dataset") == "trip_data")
    shapes = landing.file_shapes(files, _dataset_tables(spark, raw_dir, {"trip_data"}))
    return shapes.agg(F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"))


def check_headers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each landed file's header against the columns its build job needs."""
    return landing.check_headers(read_raw(spark, raw_dir, "landed_files"))


def raw_row_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows of every raw input table."""
    return landing.row_counts({n: read_raw(spark, raw_dir, n) for n in RAW_TABLES})


def raw_zone_check(spark: SparkSession, raw_dir: str, expected: int = EXPECTED_FILE_COUNT) -> DataFrame:
    """Report whether the landing holds the expected number of files; also kept under ``reports``."""
    check = landing.file_count_check(read_raw(spark, raw_dir, "landed_files"), expected)
    report = spark.createDataFrame(check.collect(), check.schema)
    report.write.mode("overwrite").parquet(session.work_dir(spark, raw_dir, "reports") + "/raw_zone_check")
    return report


def require_raw_zone(spark: SparkSession, raw_dir: str, expected: int = EXPECTED_FILE_COUNT) -> DataFrame:
    """Gate between upload and load: the report of ``raw_zone_check``, or an error if it did not pass."""
    report = raw_zone_check(spark, raw_dir, expected)
    row = report.first()
    if not row["passed"]:
        raise QualityCheckFailed(f"landing zone holds {row['actual']} files, expected {expected}")
    return report


def trip_rows_quarantine(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write raw trip rows failing validation, with reasons, to a quarantine folder."""
    path = out_dir or session.work_dir(spark, raw_dir, "quarantine") + "/trip_rows"
    rows = read_raw(spark, raw_dir, "trip_rows").select(*RAW_TABLES["trip_rows"])
    quarantine_trip_rows(rows).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def check_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Counts of missing, repeated and orphan keys in raw and curated data."""
    station_rows = read_raw(spark, raw_dir, "station_rows")
    weather_rows = read_raw(spark, raw_dir, "weather_rows")
    sites = read_raw(spark, raw_dir, "weather_sites")
    trips = build_trips(spark, raw_dir)
    stations = build_stations(spark, raw_dir)
    regions = build_regions(spark, raw_dir)

    sid = read_int("station_id")
    null_ids = station_rows.agg(F.count_if(sid.isNull()).alias("v"))
    per_file = station_rows.where(sid.isNotNull()).groupBy("source_file", sid.alias("sid")).count()
    repeated_in_file = per_file.agg(F.sum(F.col("count") - 1).alias("v"))
    wdate = read_date("date")
    per_day = weather_rows.where(wdate.isNotNull()).groupBy("station", wdate.alias("d")).count()
    weather_repeated = per_day.agg(F.sum(F.col("count") - 1).alias("v"))

    known = stations.select("station_id")
    ends = trips.select(F.explode(F.array(
        F.struct(F.lit("start").alias("role"), F.col("start_station_id").alias("station_id")),
        F.struct(F.lit("end").alias("role"), F.col("end_station_id").alias("station_id")))).alias("e")
    ).select("e.*").groupBy("role", "station_id").count()
    orphans = ends.join(known, "station_id", "left_anti").groupBy("role").agg(F.sum("count").alias("v"))
    start_orphan = orphans.where(F.col("role") == "start").select("v")
    end_orphan = orphans.where(F.col("role") == "end").select("v")

    region_orphan = (stations.where(F.col("station_region_id").isNotNull())
                     .join(regions, stations.station_region_id == regions.region_id, "left_anti")
                     .agg(F.count(F.lit(1)).alias("v")))
    site_ids = sites.select(F.col("weather_station_id").alias("wsid"))
    weather_orphan = (stations.where(F.col("weather_station_id").isNotNull() & (F.col("weather_station_id") != "na"))
                      .join(site_ids, F.col("weather_station_id") == F.col("wsid"), "left_anti")
                      .agg(F.count(F.lit(1)).alias("v")))

    checks = [
        ("station_id_null", null_ids), ("station_id_repeated_in_file", repeated_in_file),
        ("weather_key_repeated", weather_repeated), ("trip_start_orphan", start_orphan),
        ("trip_end_orphan", end_orphan), ("station_region_orphan", region_orphan),
        ("station_weather_orphan", weather_orphan),
    ]
    parts = [df.agg(F.coalesce(F.sum("v"), F.lit(0)).cast("bigint").alias("violations"))
             .select(F.lit(name).alias("check_name"), "violations") for name, df in checks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("violations") == 0)


# --- reference statements --------------------------------------------------------------

FILE_MANIFEST_SQL = """
SELECT array_to_string(list_slice(string_split(path, '/'), -2, -1), '/') AS key,
       CASE WHEN contains(path, '/') THEN string_split(path, '/')[-2] END AS dataset,
       size_bytes AS bytes
FROM landed_files"""

FILE_SHAPES_SQL = """
SELECT f.path AS file, coalesce(c.n, 0) AS n_rows,
       CAST(CASE WHEN f.header IS NULL THEN 0 ELSE len(string_split(f.header, ',')) END AS INTEGER) AS n_columns
FROM landed_files f LEFT JOIN (
  SELECT 'trip_data' AS dataset, source_file, count(*) AS n FROM trip_rows GROUP BY 2
  UNION ALL SELECT 'station_data', source_file, count(*) FROM station_rows GROUP BY 2
  UNION ALL SELECT 'weather_data', source_file, count(*) FROM weather_rows GROUP BY 2
  UNION ALL SELECT 'region_data', source_file, count(*) FROM region_rows GROUP BY 2) c
ON c.source_file = f.path AND c.dataset = f.dataset"""

TOTAL_TRIP_ROWS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_rows FROM trip_rows
WHERE source_file IN (SELECT path FROM landed_files WHERE dataset = 'trip_data')"""

CHECK_HEADERS_SQL = """
SELECT path AS file, cols AS columns,
       list_filter(want, lambda c: NOT list_contains(cols, c)) AS missing,
       list_filter(cols, lambda c: NOT list_contains(want, c)) AS extra,
       len(list_filter(want, lambda c: NOT list_contains(cols, c))) = 0 AS passed
FROM (SELECT path, CASE WHEN header IS NULL THEN []::VARCHAR[] ELSE string_split(header, ',') END AS cols,
             CASE dataset
               WHEN 'trip_data' THEN ['duration_sec', 'start_time', 'end_time', 'start_station_id',
                                      'end_station_id', 'bike_id', 'user_type']
               WHEN 'station_data' THEN ['station_id', 'name', 'short_name', 'external_id', 'has_kiosk',
                                         'rental_methods', 'capacity', 'region_id', 'station_type', 'lat',
                                         'lon', 'weather_station_id']
               WHEN 'weather_data' THEN ['date', 'temperature', 'temperature_min', 'temperature_max',
                                         'precipitation', 'winddirection', 'windspeed', 'pressure', 'station']
               WHEN 'region_data' THEN ['region_id', 'name']
               ELSE []::VARCHAR[] END AS want
      FROM landed_files)"""

RAW_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS n_rows FROM {n}" for n in RAW_TABLES)

RAW_ZONE_CHECK_SQL = """
SELECT count(DISTINCT path) AS actual, 18 AS expected, count(DISTINCT path) = 18 AS passed FROM landed_files"""

TRIP_ROWS_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT *, list_filter([
      CASE WHEN {sql_int('start_station_id')} IS NULL THEN 'start_station_missing' END,
      CASE WHEN {sql_int('end_station_id')} IS NULL THEN 'end_station_missing' END,
      CASE WHEN {sql_ts('start_time')} IS NULL THEN 'bad_start_time' END,
      CASE WHEN {sql_ts('end_time')} IS NULL THEN 'bad_end_time' END,
      CASE WHEN {sql_int('duration_sec')} IS NULL OR {sql_int('duration_sec')} < 1 THEN 'bad_duration' END,
      CASE WHEN {sql_int('bike_id')} IS NULL THEN 'bad_bike_id' END,
      CASE WHEN {sql_ts('end_time')} < {sql_ts('start_time')} THEN 'end_before_start' END], lambda x: x IS NOT NULL)
    AS reasons
  FROM trip_rows)
WHERE len(reasons) > 0"""

CHECK_KEYS_SQL = with_ctes(TRIPS_CTE, STATIONS_CTE, REGIONS_CTE, body=f"""
SELECT check_name, CAST(coalesce(violations, 0) AS BIGINT) AS violations, coalesce(violations, 0) = 0 AS passed FROM (
  SELECT 'station_id_null' AS check_name, count(*) FILTER (WHERE {sql_int('station_id')} IS NULL) AS violations
  FROM station_rows
  UNION ALL SELECT 'station_id_repeated_in_file', sum(n - 1) FROM (
    SELECT count(*) AS n FROM station_rows WHERE {sql_int('station_id')} IS NOT NULL
    GROUP BY source_file, {sql_int('station_id')})
  UNION ALL SELECT 'weather_key_repeated', sum(n - 1) FROM (
    SELECT count(*) AS n FROM weather_rows WHERE {sql_date('date')} IS NOT NULL GROUP BY station, {sql_date('date')})
  UNION ALL SELECT 'trip_start_orphan', count(*) FROM trips
    WHERE start_station_id NOT IN (SELECT station_id FROM stations)
  UNION ALL SELECT 'trip_end_orphan', count(*) FROM trips
    WHERE end_station_id NOT IN (SELECT station_id FROM stations)
  UNION ALL SELECT 'station_region_orphan', count(*) FROM stations
    WHERE station_region_id IS NOT NULL AND station_region_id NOT IN (SELECT region_id FROM regions)
  UNION ALL SELECT 'station_weather_orphan', count(*) FROM stations
    WHERE weather_station_id IS NOT NULL AND weather_station_id <> 'na'
      AND weather_station_id NOT IN (SELECT weather_station_id FROM weather_sites))""")
