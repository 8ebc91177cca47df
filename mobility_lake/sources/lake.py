"""The curated lake: declared table layouts, writes that replace, reads with the schema.

Each table is described once (columns, types, partition keys, folder). Writes shuffle on
the partition keys with a ``rebalance`` hint first, so each task writes few files and a
hot key (one station can start a tenth of all trips) is split across tasks by adaptive
execution instead of landing in one. Reads go through the table root with the declared
schema, so partition columns are kept, partition filters prune folders, and an empty
partitioned table still has a schema.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "array<string>": T.ArrayType(T.StringType()),
}


def schema_of(columns: tuple[tuple[str, str], ...]) -> T.StructType:
    """StructType of ``(name, type name)`` pairs; type names as in Spark SQL."""
    return T.StructType([T.StructField(n, _TYPES[t], True) for n, t in columns])


@dataclass(frozen=True)
class TableLayout:
    name: str
    fields: tuple[tuple[str, str], ...]
    partition_by: tuple[str, ...] = ()

    @property
    def schema(self) -> T.StructType:
        return schema_of(self.fields)

    @property
    def columns(self) -> list[str]:
        return [n for n, _ in self.fields]


def _time_fields(p: str) -> tuple[tuple[str, str], ...]:
    parts = ("year", "month", "dayofyear", "dayofmonth", "week", "dayofweek", "hour")
    return ((f"{p}_time", "timestamp_ntz"),) + tuple((f"{p}_{x}", "int") for x in parts)


TRIP_FIELDS = (
    ("duration_sec", "int"), ("start_time", "timestamp_ntz"), ("end_time", "timestamp_ntz"),
    ("start_station_id", "int"), ("end_station_id", "int"), ("bike_id", "int"),
    ("user_type", "string"),
)
STATION_FIELDS = (
    ("station_short_name", "string"), ("station_external_id", "string"),
    ("station_has_kiosk", "boolean"), ("station_rental_methods", "array<string>"),
    ("station_capacity", "int"), ("station_region_id", "int"), ("station_type", "string"),
    ("station_name", "string"), ("station_longitude", "double"), ("station_id", "int"),
    ("station_latitude", "double"), ("weather_station_id", "string"),
)
WEATHER_FIELDS = (
    ("date", "date"), ("temperature", "double"), ("temperature_min", "double"),
    ("temperature_max", "double"), ("precipitation", "double"), ("winddirection", "double"),
    ("windspeed", "double"), ("pressure", "double"), ("station", "string"),
)

TRIPS = TableLayout("trips", TRIP_FIELDS, ("start_station_id",))
START_TIME = TableLayout("start_time", _time_fields("start"), ("start_year", "start_month"))
END_TIME = TableLayout("end_time", _time_fields("end"), ("end_year", "end_month"))
STATIONS = TableLayout("stations", STATION_FIELDS)
WEATHERS = TableLayout("weathers", WEATHER_FIELDS)
REGIONS = TableLayout("regions", (("region_id", "int"), ("region_name", "string")))

LAKE_TABLES = (TRIPS, START_TIME, END_TIME, STATIONS, WEATHERS, REGIONS)


def table_path(lake: str, layout: TableLayout | str) -> str:
    """Folder of a table under the lake root."""
    name = layout if isinstance(layout, str) else layout.name
    return f"{lake.rstrip('/')}/{name}"


def write_table(df: DataFrame, path: str, layout: TableLayout | None = None,
                partition_by: tuple[str, ...] | None = None, mode: str = "overwrite", rebalance: bool = True) -> None:
    """Write ``df`` as Parquet at ``path``, replacing earlier output by default.

    Columns are put in the layout's order. With partition keys, rows are first rebalanced
    on the keys so files per partition stay few while skewed keys are still split. Rows that
    already stand in order of the keys need no ``rebalance``.
    """
    keys = tuple(partition_by if partition_by is not None else (layout.partition_by if layout else ()))
    if layout is not None:
        df = df.select(*layout.columns)
    writer_df = df.hint("rebalance", *keys) if keys and rebalance else df
    writer = writer_df.write.mode(mode).option("compression", "snappy")
    if keys:
        writer = writer.partitionBy(*keys)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, layout: TableLayout) -> DataFrame:
    """Read a table through its root with its declared schema, columns in layout order."""
    return spark.read.schema(layout.schema).parquet(path).select(*layout.columns)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
