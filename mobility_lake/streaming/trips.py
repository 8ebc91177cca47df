"""Streaming ingest of raw trip rows, and hourly departures as a continuously updated table.

Both read the raw trip rows as a file stream and keep their progress in a checkpoint
folder, so a stopped query restarts where it left off. ``availableNow`` processes what
has arrived and stops, which suits scheduled runs; a long-running deployment passes
another trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobility_lake import session
from mobility_lake.functions.calendar import truncate_ntz
from mobility_lake.operators.dimensions import trips as typed_trips
from mobility_lake.plans.sql_common import TRIPS_CTE, with_ctes
from mobility_lake.sources import lake
from mobility_lake.sources.raw import raw_path, raw_schema

# Each station's rows of a micro-batch are spread over this many writers, so a hot
# station does not make one task write a large share of the batch.
STATION_SPREAD = 4


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def raw_trip_stream(spark: SparkSession, raw_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw trip rows as a stream, with the declared raw schema.

    A trip-rows folder is watched for new Parquet files; a single trip-rows file is
    watched through its folder, filtered to that file name.
    """
    path = raw_path(raw_dir, "trip_rows")
    reader = spark.readStream.schema(raw_schema("trip_rows"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def start_trip_ingest(spark: SparkSession, raw_dir: str, table_dir: str, checkpoint_dir: str,
                      trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Start the ingest query: typed trips appended to a table partitioned by start station.

    The file sink commits each micro-batch through its own log, and the source offsets
    are in the checkpoint, so a restart neither loses nor repeats rows.
    """
    trips = typed_trips(raw_trip_stream(spark, raw_dir, max_files_per_trigger))
    spread = F.pmod(F.xxhash64("start_time", "bike_id", "end_time"), F.lit(STATION_SPREAD))
    out = trips.repartition("start_station_id", spread).select(*lake.TRIPS.columns)
    return (out.writeStream.format("parquet").outputMode("append")
            .partitionBy("start_station_id")
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**(trigger or {"availableNow": True}))
            .start(table_dir))


def trips_stream_ingest(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest raw trip rows as a stream into the trips table; return the table."""
    base = out_dir or session.work_dir(spark, raw_dir, "stream_ingest")
    q = start_trip_ingest(spark, raw_dir, base + "/trips", base + "/_checkpoint")
    q.awaitTermination()
    return lake.read_table(spark, base + "/trips", lake.TRIPS)


DEPARTURES_FIELDS = (("start_station_id", "int"), ("window_start", "timestamp_ntz"),
                     ("departures", "bigint"), ("batch_id", "bigint"))


def _write_increment(increments_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("start_station_id", "window_start").agg(
            F.count(F.lit(1)).alias("departures"))
        # A replayed batch rewrites only its own folder, so a restart never double counts.
        counts.write.mode("overwrite").parquet(f"{increments_dir}/batch_id={batch_id}")
    return write


def start_hourly_departures(spark: SparkSession, raw_dir: str, state_dir: str, trigger: dict | None = None,
                            max_files_per_trigger: int | None = None):
    """Start the query that appends per-batch departure counts per station and hour.

    Counting per micro-batch and summing at read time keeps no streaming state, so no
    watermark is needed and a late row is counted in its own hour whenever it arrives.
    """
    trips = typed_trips(raw_trip_stream(spark, raw_dir, max_files_per_trigger)).where(F.col("start_time").isNotNull())
    keyed = trips.select("start_station_id", truncate_ntz("start_time", "hour").alias("window_start"))
    return (keyed.writeStream.foreachBatch(_write_increment(state_dir + "/increments"))
            .option("checkpointLocation", state_dir + "/_checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
            .start())


def _snapshots(spark: SparkSession, state_dir: str) -> list[tuple[int, str]]:
    """Complete compacted snapshots as (batch id covered, folder), oldest first.

    Each compaction attempt writes its own folder ``<batch id>-<attempt>``; only folders
    with ``_SUCCESS`` count, so an attempt that stopped half way is ignored.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(state_dir + "/compacted")
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    done = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        head = name.split("-", 1)[0]
        if head.isdigit() and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            done.append((int(head), f"{state_dir}/compacted/{name}"))
    return sorted(done)


def _latest_snapshot(spark: SparkSession, state_dir: str) -> tuple[int, str] | tuple[None, None]:
    snaps = _snapshots(spark, state_dir)
    return snaps[-1] if snaps else (None, None)


def hourly_departures_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current departures per station and hour: the newest compacted snapshot plus the
    per-batch counts after it (read with a partition filter on the batch id), summed."""
    schema = lake.schema_of(DEPARTURES_FIELDS)
    upto, folder = _latest_snapshot(spark, state_dir)
    inc = spark.read.schema(schema).parquet(state_dir + "/increments")
    parts = [inc.where(F.col("batch_id") > upto) if upto is not None else inc]
    if upto is not None:
        snap = spark.read.schema(lake.schema_of(DEPARTURES_FIELDS[:3])).parquet(folder)
        parts.append(snap.withColumn("batch_id", F.lit(upto).cast("bigint")))
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return rows.groupBy("start_station_id", "window_start").agg(
        F.sum("departures").cast("bigint").alias("departures"))


def compact_hourly_departures(spark: SparkSession, state_dir: str) -> int | None:
    """Fold all per-batch counts so far into a new snapshot folder under ``compacted``.

    Readers switch to a snapshot only once it is complete (``_SUCCESS``), so a compaction
    that stops half way changes nothing; the next attempt writes a folder of its own.
    Existing folders are never rewritten. Returns the last batch id covered.
    """
    import uuid

    inc = spark.read.schema(lake.schema_of(DEPARTURES_FIELDS)).parquet(state_dir + "/increments")
    upto = inc.agg(F.max("batch_id")).first()[0]
    prev, folder = _latest_snapshot(spark, state_dir)
    if upto is None or upto == prev:
        return upto
    cols = ["start_station_id", "window_start", "departures"]
    covered = inc.where(F.col("batch_id") <= upto).select(*cols)
    if prev is not None:
        covered = inc.where((F.col("batch_id") > prev) & (F.col("batch_id") <= upto)).select(*cols) \
            .unionByName(spark.read.parquet(folder).select(*cols))
    covered.groupBy("start_station_id", "window_start").agg(F.sum("departures").cast("bigint").alias("departures")) \
        .write.mode("errorifexists").parquet(f"{state_dir}/compacted/{upto}-{uuid.uuid4().hex}")
    return upto


def hourly_departures_stream(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count departures per station and hour over the trip stream; return the table."""
    base = out_dir or session.work_dir(spark, raw_dir, "hourly_departures")
    start_hourly_departures(spark, raw_dir, base).awaitTermination()
    return hourly_departures_table(spark, base)



# Reference statement: departures per start station and hour over all trips.
HOURLY_DEPARTURES_SQL = with_ctes(TRIPS_CTE, body="""
SELECT start_station_id, date_trunc('hour', start_time) AS window_start, count(*) AS departures
FROM trips WHERE start_time IS NOT NULL
GROUP BY 1, 2""")
