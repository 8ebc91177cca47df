"""Streams over a trip-rows folder that grows between runs, one file per micro-batch."""

import os
import tempfile

from pyspark.sql import functions as F

from mobility_lake.operators.dimensions import trips as typed_trips
from mobility_lake.sources import lake
from mobility_lake.sources.raw import read_raw
from mobility_lake.streaming import trips as streams
from tests.conftest import assert_same_rows


def _arrive(spark, raw, zone, files):
    """Land the rows of the given source files as new Parquet files of the trip-rows folder."""
    target = os.path.join(zone, "trip_rows.parquet")
    for name in files:
        raw.where(F.col("source_file") == name).coalesce(1).write.mode("append").parquet(target)


def _landed(spark, sf001, scratch):
    zone = tempfile.mkdtemp(prefix="zone-", dir=scratch)
    raw = read_raw(spark, sf001, "trip_rows")
    names = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    return zone, raw, names


def test_hourly_departures_over_arrivals_and_restarts(spark, sf001, scratch):
    zone, raw, names = _landed(spark, sf001, scratch)
    state = tempfile.mkdtemp(prefix="state-", dir=scratch)
    half = len(names) // 2
    _arrive(spark, raw, zone, names[:half])
    streams.start_hourly_departures(spark, zone, state, max_files_per_trigger=1).awaitTermination()
    # A restart with nothing new adds nothing; later files, with their late rows, add to it.
    streams.start_hourly_departures(spark, zone, state, max_files_per_trigger=1).awaitTermination()
    first = streams.compact_hourly_departures(spark, state)
    _arrive(spark, raw, zone, names[half:])
    streams.start_hourly_departures(spark, zone, state, max_files_per_trigger=1).awaitTermination()
    before = sorted(map(tuple, streams.hourly_departures_table(spark, state).collect()), key=str)
    second = streams.compact_hourly_departures(spark, state)
    assert second > first
    assert streams.compact_hourly_departures(spark, state) == second
    got = streams.hourly_departures_table(spark, state)
    assert sorted(map(tuple, got.collect()), key=str) == before
    t = typed_trips(raw).where(F.col("start_time").isNotNull())
    want = t.groupBy("start_station_id", F.date_trunc("hour", "start_time").alias("window_start")).count()
    assert_same_rows(got, want.collect())
    batches = [d for d in os.listdir(os.path.join(state, "increments")) if d.startswith("batch_id=")]
    assert len(batches) >= len(names)


def test_ingest_over_arrivals_and_restarts(spark, sf001, scratch):
    zone, raw, names = _landed(spark, sf001, scratch)
    base = tempfile.mkdtemp(prefix="ingest-", dir=scratch)
    half = len(names) // 2
    _arrive(spark, raw, zone, names[:half])
    streams.start_trip_ingest(spark, zone, base + "/trips", base + "/_cp", max_files_per_trigger=2).awaitTermination()
    _arrive(spark, raw, zone, names[half:])
    streams.start_trip_ingest(spark, zone, base + "/trips", base + "/_cp", max_files_per_trigger=2).awaitTermination()
    streams.start_trip_ingest(spark, zone, base + "/trips", base + "/_cp").awaitTermination()
    got = lake.read_table(spark, base + "/trips", lake.TRIPS)
    assert_same_rows(got, typed_trips(raw).collect())
