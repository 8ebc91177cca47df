"""The landing zone: manifest of landed files, their shapes, headers and counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns each build job needs, per landed dataset, in the order the jobs use them.
EXPECTED_COLUMNS = {
    "trip_data": ["duration_sec", "start_time", "end_time", "start_station_id",
                  "end_station_id", "bike_id", "user_type"],
    "station_data": ["station_id", "name", "short_name", "external_id", "has_kiosk",
                     "rental_methods", "capacity", "region_id", "station_type", "lat", "lon",
                     "weather_station_id"],
    "weather_data": ["date", "temperature", "temperature_min", "temperature_max",
                     "precipitation", "winddirection", "windspeed", "pressure", "station"],
    "region_data": ["region_id", "name"],
}

# Raw table holding the rows of each landed dataset.
DATASET_TABLES = {
    "trip_data": "trip_rows",
    "station_data": "station_rows",
    "weather_data": "weather_rows",
    "region_data": "region_rows",
}


def object_key(path: Column | str) -> Column:
    """``folder/file``: the last two parts of a path."""
    p = F.col(path) if isinstance(path, str) else path
    return F.substring_index(p, "/", -2)


def file_manifest(landed_files: DataFrame) -> DataFrame:
    """Every landed file as (key = folder/file, dataset = its folder if it has one, bytes)."""
    key = object_key("path")
    return landed_files.select(
        key.alias("key"),
        F.when(F.contains("path", F.lit("/")), F.substring_index(key, "/", 1)).alias("dataset"),
        F.col("size_bytes").alias("bytes"),
    )


def header_columns(header: Column | str) -> Column:
    """Column names of a header line; an empty array for a missing header."""
    h = F.col(header) if isinstance(header, str) else header
    return F.when(h.isNull(), F.array().cast("array<string>")).otherwise(F.split(h, ",", -1))


def rows_per_file(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """(dataset, file, n_rows) over the raw tables; grouped per table before the union."""
    parts = [
        df.groupBy(F.col("source_file").alias("file")).agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("dataset", F.lit(ds))
        for ds, df in raw_tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def file_shapes(landed_files: DataFrame, raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Data rows and header columns of every landed file; zero for empty files."""
    counts = rows_per_file(raw_tables)
    files = landed_files.select(F.col("path").alias("file"), "dataset", "header")
    return files.join(counts, ["file", "dataset"], "left").select(
        "file",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.when(F.col("header").isNull(), F.lit(0))
        .otherwise(F.size(F.split("header", ",", -1))).cast("int").alias("n_columns"),
    )


def check_headers(landed_files: DataFrame, expected: dict[str, list[str]] = EXPECTED_COLUMNS) -> DataFrame:
    """Each file's header columns with the expected ones it misses and the extra ones."""
    exp = F.create_map(*[x for ds, cols in expected.items()
                         for x in (F.lit(ds), F.array(*[F.lit(c) for c in cols]))])
    want = F.coalesce(exp[F.col("dataset")], F.array().cast("array<string>"))
    cols = header_columns("header")
    return landed_files.select(
        F.col("path").alias("file"),
        cols.alias("columns"),
        F.filter(want, lambda c: ~F.array_contains(cols, c)).alias("missing"),
        F.filter(cols, lambda c: ~F.array_contains(want, c)).alias("extra"),
    ).withColumn("passed", F.size("missing") == 0)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count, repeats included."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(n).alias("table_name"), "n_rows")
             for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def file_count_check(landed_files: DataFrame, expected: int) -> DataFrame:
    """Landed file count against the expected count, as one report row."""
    return landed_files.agg(F.count_distinct("path").alias("actual")).select(
        "actual", F.lit(expected).cast("int").alias("expected"),
        (F.col("actual") == F.lit(expected)).alias("passed"))
