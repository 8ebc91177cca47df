"""Building and checking the curated star schema.

Six tables come out of the raw zone: ``trips`` (partitioned by start station),
``start_time`` and ``end_time`` (partitioned by year and month), ``stations``,
``weathers`` and ``regions``. Each job writes its table, replacing earlier output, and
returns the table as read back. ``build_lake`` runs all six in one application and
reports their row counts; ``lake_quality_check`` checks a lake already written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mobility_lake import session
from mobility_lake.operators import dimensions as dims
from mobility_lake.operators.quality import REPORT_SCHEMA, QualityCheckFailed, count_tables, require_passed
from mobility_lake.plans.sql_common import (
    REGIONS_CTE,
    STATIONS_CTE,
    TRIPS_CTE,
    WEATHER_CTE,
    with_ctes,
)
from mobility_lake.sources import lake
from mobility_lake.sources.raw import read_raw, validate_raw

BUILD_INPUTS = ("trip_rows", "station_rows", "weather_rows", "region_rows", "landed_files")


def _lake(spark: SparkSession, raw_dir: str, lake_dir: str | None) -> str:
    return lake_dir or session.lake_dir(spark, raw_dir)


def _tables(spark: SparkSession, raw_dir: str, lake_dir: str | None) -> str:
    """Where a single-table job writes by default: apart from the lake ``build_lake``
    writes, so one job's rewrite never replaces files another job's result still reads."""
    return lake_dir or session.work_dir(spark, raw_dir, "tables")


# --- table builders (lazy) -------------------------------------------------------------

def build_trips(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed trips of the raw zone (both station ids readable), not written."""
    return dims.trips(read_raw(spark, raw_dir, "trip_rows"))


def build_stations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The station dimension of the raw zone (latest-landed row per id), not written."""
    return dims.station_dimension(
        read_raw(spark, raw_dir, "station_rows"), read_raw(spark, raw_dir, "landed_files")
    )


def build_weathers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The daily weather dimension of the raw zone, not written."""
    return dims.weather_dimension(read_raw(spark, raw_dir, "weather_rows"))


def build_regions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The region dimension of the raw zone, not written."""
    return dims.region_dimension(read_raw(spark, raw_dir, "region_rows"))


# --- jobs ------------------------------------------------------------------------------

def trips_table(spark: SparkSession, raw_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Write the trips fact table partitioned by start station; return it as read back."""
    path = lake.table_path(_tables(spark, raw_dir, lake_dir), lake.TRIPS)
    lake.write_table(build_trips(spark, raw_dir), path, lake.TRIPS)
    return lake.read_table(spark, path, lake.TRIPS)


def _time_table(spark, raw_dir, lake_dir, layout, role, trips_df=None):
    path = lake.table_path(_tables(spark, raw_dir, lake_dir), layout)
    source = trips_df if trips_df is not None else build_trips(spark, raw_dir)
    lake.write_table(dims.time_dimension(source, role), path, layout, rebalance=False)
    return lake.read_table(spark, path, layout)


def start_time_table(spark: SparkSession, raw_dir: str, lake_dir: str | None = None,
                     trips_df: DataFrame | None = None) -> DataFrame:
    """Write the start-time dimension (one row per distinct start time), by year and month."""
    return _time_table(spark, raw_dir, lake_dir, lake.START_TIME, "start", trips_df)


def end_time_table(spark: SparkSession, raw_dir: str, lake_dir: str | None = None,
                   trips_df: DataFrame | None = None) -> DataFrame:
    """Write the end-time dimension (one row per distinct end time), by year and month."""
    return _time_table(spark, raw_dir, lake_dir, lake.END_TIME, "end", trips_df)


def stations_table(spark: SparkSession, raw_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Write the station dimension: one typed row per station id, latest landed file wins."""
    path = lake.table_path(_tables(spark, raw_dir, lake_dir), lake.STATIONS)
    lake.write_table(build_stations(spark, raw_dir), path, lake.STATIONS)
    return lake.read_table(spark, path, lake.STATIONS)


def weather_table(spark: SparkSession, raw_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Write the daily weather dimension: one row per weather station and day."""
    path = lake.table_path(_tables(spark, raw_dir, lake_dir), lake.WEATHERS)
    lake.write_table(build_weathers(spark, raw_dir), path, lake.WEATHERS)
    return lake.read_table(spark, path, lake.WEATHERS)


def regions_table(spark: SparkSession, raw_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Write the region dimension: one row per region id."""
    path = lake.table_path(_tables(spark, raw_dir, lake_dir), lake.REGIONS)
    lake.write_table(build_regions(spark, raw_dir), path, lake.REGIONS)
    return lake.read_table(spark, path, lake.REGIONS)


def write_lake_from(spark: SparkSession, raw: dict[str, DataFrame], lake_dir: str) -> dict[str, Exception]:
    """Write all six tables from raw tables given as DataFrames (``trip_rows``,
    ``station_rows``, ``weather_rows``, ``region_rows``, ``landed_files``). The time
    dimensions derive from the written trips table, so raw trip rows are typed once.

    A table that can't be written doesn't stop the others. Returns the errors by table name."""
    trips_path = lake.table_path(lake_dir, lake.TRIPS)
    failed: dict[str, Exception] = {}

    def written_trips() -> DataFrame:
        if lake.TRIPS.name in failed:
            raise failed[lake.TRIPS.name]
        return lake.read_table(spark, trips_path, lake.TRIPS)

    tables = [
        (lake.TRIPS, lambda: dims.trips(raw["trip_rows"])),
        (lake.START_TIME, lambda: dims.time_dimension(written_trips(), "start")),
        (lake.END_TIME, lambda: dims.time_dimension(written_trips(), "end")),
        (lake.STATIONS, lambda: dims.station_dimension(raw["station_rows"], raw["landed_files"])),
        (lake.WEATHERS, lambda: dims.weather_dimension(raw["weather_rows"])),
        (lake.REGIONS, lambda: dims.region_dimension(raw["region_rows"])),
    ]
    for layout, rows in tables:
        try:
            lake.write_table(rows(), lake.table_path(lake_dir, layout), layout, rebalance=layout not in (lake.START_TIME, lake.END_TIME))
        except Exception as error:  # reported with the row counts, then raised
            failed[layout.name] = error
    return failed


def write_lake(spark: SparkSession, raw_dir: str, lake_dir: str) -> dict[str, Exception]:
    """Write all six tables from the raw zone at ``raw_dir``; returns the errors by table name."""
    return write_lake_from(spark, {n: read_raw(spark, raw_dir, n) for n in BUILD_INPUTS}, lake_dir)


def build_lake_from_landing(spark: SparkSession, landing_root: str, lake_dir: str,
                            raise_on_failure: bool = True) -> DataFrame:
    """Build the lake straight from a landing folder of CSV files.

    The folder holds one sub-folder per dataset (``trip_data``, ``station_data``,
    ``weather_data``, ``region_data``). It is listed into a manifest (sizes, times,
    header lines), each dataset is read with its files grouped by header so columns
    match by name, and the six tables are written and checked as in ``build_lake``.
    """
    from mobility_lake.operators.landing import DATASET_TABLES
    from mobility_lake.sources import files

    session.ensure_checkpoint_dir(spark)
    manifest = files.list_landed_files(spark, landing_root).checkpoint(eager=True)
    raw = {table: files.read_landed_csv(spark, landing_root, manifest, ds) for ds, table in DATASET_TABLES.items()}
    raw["landed_files"] = manifest
    return check_lake(spark, lake_dir, raise_on_failure, write_lake_from(spark, raw, lake_dir))


def read_lake_tables(spark: SparkSession, lake_dir: str) -> list[tuple[str, DataFrame | None]]:
    """The six tables of a lake, None for a table whose folder is missing."""
    out = []
    for layout in lake.LAKE_TABLES:
        path = lake.table_path(lake_dir, layout)
        df = lake.read_table(spark, path, layout) if lake.path_exists(spark, path) else None
        out.append((layout.name, df))
    return out


def check_lake(spark: SparkSession, lake_dir: str, raise_on_failure: bool = True,
               failed: dict[str, Exception] | None = None) -> DataFrame:
    """Report the row count of each of the six tables; raise after reporting if any is empty.

    A table in ``failed`` (its last write broke off) counts as empty, whatever its folder holds.

    The report is written to ``<lake>/_reports/lake_check`` before any error is raised,
    so a failed check leaves its findings behind.
    """
    failed = failed or {}
    tables = [(name, None if name in failed else df) for name, df in read_lake_tables(spark, lake_dir)]
    rows = count_tables(spark, tables).collect()
    report = spark.createDataFrame(rows, REPORT_SCHEMA)
    report.write.mode("overwrite").parquet(f"{lake_dir.rstrip('/')}/_reports/lake_check")
    if raise_on_failure:
        try:
            require_passed(rows, "lake check")
        except QualityCheckFailed as error:
            raise error from next(iter(failed.values()), None)
    return report


def build_lake(spark: SparkSession, raw_dir: str, lake_dir: str | None = None,
               raise_on_failure: bool = True) -> DataFrame:
    """Validate the raw zone, rebuild all six tables, read them back and report counts."""
    target = _lake(spark, raw_dir, lake_dir)
    validate_raw(spark, raw_dir, BUILD_INPUTS)
    return check_lake(spark, target, raise_on_failure, write_lake(spark, raw_dir, target))


def lake_quality_check(spark: SparkSession, raw_dir: str, lake_dir: str | None = None,
                       raise_on_failure: bool = True) -> DataFrame:
    """Check the lake built from ``raw_dir``. Only a lake that was never built is built first; a
    table missing from an existing lake is a failure."""
    target = _lake(spark, raw_dir, lake_dir)
    failed = {} if lake.path_exists(spark, target) else write_lake(spark, raw_dir, target)
    return check_lake(spark, target, raise_on_failure, failed)


# --- reference statements --------------------------------------------------------------

TRIPS_TABLE_SQL = with_ctes(TRIPS_CTE, body="""
SELECT duration_sec, start_time, end_time, start_station_id, end_station_id, bike_id, user_type
FROM trips""")

START_TIME_TABLE_SQL = with_ctes(TRIPS_CTE, body="""
SELECT DISTINCT start_time,
       CAST(year(start_time) AS INTEGER) AS start_year,
       CAST(month(start_time) AS INTEGER) AS start_month,
       CAST(dayofyear(start_time) AS INTEGER) AS start_dayofyear,
       CAST(day(start_time) AS INTEGER) AS start_dayofmonth,
       CAST(week(start_time) AS INTEGER) AS start_week,
       CAST(dayofweek(start_time) + 1 AS INTEGER) AS start_dayofweek,
       CAST(hour(start_time) AS INTEGER) AS start_hour
FROM trips WHERE start_time IS NOT NULL""")

END_TIME_TABLE_SQL = with_ctes(TRIPS_CTE, body="""
SELECT DISTINCT end_time,
       CAST(year(end_time) AS INTEGER) AS end_year,
       CAST(month(end_time) AS INTEGER) AS end_month,
       CAST(dayofyear(end_time) AS INTEGER) AS end_dayofyear,
       CAST(day(end_time) AS INTEGER) AS end_dayofmonth,
       CAST(week(end_time) AS INTEGER) AS end_week,
       CAST(dayofweek(end_time) + 1 AS INTEGER) AS end_dayofweek,
       CAST(hour(end_time) AS INTEGER) AS end_hour
FROM trips WHERE end_time IS NOT NULL""")

STATIONS_TABLE_SQL = with_ctes(STATIONS_CTE, body="SELECT * FROM stations")

WEATHER_TABLE_SQL = with_ctes(WEATHER_CTE, body="SELECT * FROM weathers")

REGIONS_TABLE_SQL = with_ctes(REGIONS_CTE, body="SELECT * FROM regions")

_COUNTS = with_ctes(TRIPS_CTE, STATIONS_CTE, WEATHER_CTE, REGIONS_CTE, body="""
SELECT table_name, n_rows, n_rows > 0 AS passed FROM (
  SELECT 'trips' AS table_name, count(*) AS n_rows FROM trips
  UNION ALL SELECT 'start_time', count(DISTINCT start_time) FROM trips
  UNION ALL SELECT 'end_time', count(DISTINCT end_time) FROM trips
  UNION ALL SELECT 'stations', count(*) FROM stations
  UNION ALL SELECT 'weathers', count(*) FROM weathers
  UNION ALL SELECT 'regions', count(*) FROM regions)""")

BUILD_LAKE_SQL = _COUNTS
LAKE_QUALITY_CHECK_SQL = _COUNTS
