"""Rebuilds, incremental loads and streams: reruns, splits, interruptions and restarts."""

import tempfile

import pytest
from pyspark.sql import functions as F
from mobility_lake.plans import incremental, lake
from mobility_lake.sources import lake as layouts
from mobility_lake.streaming import trips as streams
from tests.conftest import assert_same_rows


def _fresh(scratch):
    return tempfile.mkdtemp(prefix="run-", dir=scratch)


def test_build_lake_twice_gives_same_tables(spark, sf001, scratch):
    out = _fresh(scratch)
    first = [tuple(r) for r in lake.build_lake(spark, sf001, out).collect()]
    snapshot = {t.name: sorted(map(tuple, layouts.read_table(spark, f"{out}/{t.name}", t).collect()), key=str)
                for t in layouts.LAKE_TABLES}
    second = [tuple(r) for r in lake.build_lake(spark, sf001, out).collect()]
    assert first == second and all(r[2] for r in first)
    for t in layouts.LAKE_TABLES:
        again = sorted(map(tuple, layouts.read_table(spark, f"{out}/{t.name}", t).collect()), key=str)
        assert again == snapshot[t.name], t.name


def test_trips_partitioned_by_start_station(spark, sf001, scratch):
    out = _fresh(scratch)
    lake.trips_table(spark, sf001, out)
    import os

    folders = [d for d in os.listdir(f"{out}/trips") if d.startswith("start_station_id=")]
    assert folders
    df = layouts.read_table(spark, f"{out}/trips", layouts.TRIPS).where(F.col("start_station_id") == 58)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(start_station_id" in plan


def test_stream_ingest_restart_changes_nothing(spark, sf001, scratch):
    base = _fresh(scratch)
    first = streams.trips_stream_ingest(spark, sf001, base)
    n = first.count()
    again = streams.trips_stream_ingest(spark, sf001, base)
    assert again.count() == n
    assert_same_rows(again, lake.build_trips(spark, sf001).collect())


def test_hourly_departures_restart_does_not_double_count(spark, sf001, scratch):
    base = _fresh(scratch)
    first = sorted(map(tuple, streams.hourly_departures_stream(spark, sf001, base).collect()), key=str)
    again = sorted(map(tuple, streams.hourly_departures_stream(spark, sf001, base).collect()), key=str)
    assert first == again
    total = sum(r[2] for r in first)
    assert total == lake.build_trips(spark, sf001).where(F.col("start_time").isNotNull()).count()
