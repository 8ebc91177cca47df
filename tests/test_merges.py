"""Merges and histories: a second run over the same input changes nothing."""

import os
import tempfile

from pyspark.sql import functions as F

from mobility_lake.plans import enrichment, feeds
from mobility_lake.plans.lake import build_stations


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_second_station_merge_changes_nothing(spark, sf001, scratch):
    out = tempfile.mkdtemp(prefix="merge-", dir=scratch) + "/stations"
    first = _rows(feeds.stations_merge(spark, sf001, out))
    assert _rows(feeds.stations_merge(spark, sf001, out)) == first
    assert len(first) == len({r[9] for r in first})


def test_second_weather_merge_changes_nothing(spark, sf001, scratch):
    out = tempfile.mkdtemp(prefix="merge-", dir=scratch) + "/weathers"
    first = _rows(feeds.weather_merge(spark, sf001, out))
    assert _rows(feeds.weather_merge(spark, sf001, out)) == first


def test_station_history_rerun_is_identical(spark, sf001, scratch):
    out = tempfile.mkdtemp(prefix="history-", dir=scratch)
    first = _rows(feeds.station_history(spark, sf001, out))
    assert _rows(feeds.station_history(spark, sf001, out)) == first
    # Exactly one current version per station, and versions do not overlap.
    current = [r for r in first if r[8]]
    assert len(current) == len({r[0] for r in first})
    for r in first:
        assert r[7] is None or r[7] > r[6]


def test_assembled_stations_written_apart(spark, sf001, scratch):
    out = tempfile.mkdtemp(prefix="assembled-", dir=scratch)
    weather = enrichment.assemble_weather(spark, sf001, out_dir=out)
    assert os.path.isdir(os.path.join(out, "stations_enriched"))
    enriched = spark.read.parquet(os.path.join(out, "stations_enriched"))
    assert enriched.count() == build_stations(spark, sf001).count()
    unlocated = enriched.where(F.col("station_latitude").isNull() | F.col("station_longitude").isNull())
    assert unlocated.where(F.col("weather_station_id") != "na").count() == 0
    sites = {r[0] for r in enriched.select("weather_station_id").distinct().collect()} - {"na"}
    assert {r[0] for r in weather.select("station").distinct().collect()} <= sites
