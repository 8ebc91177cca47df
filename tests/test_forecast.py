"""The week ahead: a row per station and hour, and closer than the seasonal mean over eight weeks."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from mobility_lake.operators.forecast import next_week
from mobility_lake.plans import lake
from tests.conftest import data_root


def squared_error(forecast, week):
    both = forecast.join(week, ["station_id", "hour_start"], "left")
    return both.agg(F.sum((F.col("departures") - F.coalesce("n", F.lit(0))) ** 2)).first()[0]


def test_closer_than_the_seasonal_mean_over_eight_weeks(spark):
    trips = lake.build_trips(spark, os.path.join(data_root(), "sf0.1")).where("start_time is not null").select("start_station_id", "start_time").checkpoint()
    first, last = trips.agg(F.min(F.to_date("start_time")), F.max(F.to_date("start_time"))).first()
    ours = means = 0
    for k in range(1, 9):
        cut = last - dt.timedelta(7 * k)
        before = trips.where(F.to_date("start_time") <= cut)
        week = trips.where(F.date_diff(F.to_date("start_time"), F.lit(cut)).between(1, 7))
        week = week.groupBy(F.col("start_station_id").alias("station_id"), F.expr("make_timestamp_ntz(year(start_time), month(start_time), day(start_time), hour(start_time), 0, 0)").alias("hour_start")).agg(F.count("*").alias("n"))
        forecast = next_week(before).checkpoint()
        slot = lambda time: (F.dayofweek(time).alias("d"), F.hour(time).alias("h"))
        own = before.groupBy(F.col("start_station_id").alias("station_id"), *slot("start_time")).agg((F.count("*") / (((cut - first).days + 1) / 7)).alias("mean"))
        mean = forecast.select("station_id", "hour_start", *slot("hour_start")).join(own, ["station_id", "d", "h"], "left").withColumn("departures", F.coalesce("mean", F.lit(0.0)))
        ours, means = ours + squared_error(forecast, week), means + squared_error(mean, week)
    print("squared error, ours and the mean's:", ours, means)
    assert ours < means


def test_every_station_gets_each_hour_once(spark):
    # Made-up trips: one a day at 8 from station 1, a single one from station 2.
    at = lambda day, hour: dt.datetime(2019, 5, 1, hour, 10) + dt.timedelta(day)
    rows = [(1, at(day, 8)) for day in range(28)] + [(2, at(3, 9)), (2, None)]
    got = next_week(spark.createDataFrame(rows, "start_station_id int, start_time timestamp_ntz")).collect()
    hours = [dt.datetime(2019, 5, 29) + dt.timedelta(hours=i) for i in range(168)]
    assert sorted((r.station_id, r.hour_start) for r in got) == [(s, h) for s in (1, 2) for h in hours]
    for r in got:
        assert r.departures >= 0
        if r.station_id == 1:
            assert r.departures == pytest.approx(float(r.hour_start.hour == 8), abs=0.2)


def test_a_few_days_and_no_trips(spark):
    trips = spark.createDataFrame([(1, dt.datetime(2019, 5, 1, 8))], "start_station_id int, start_time timestamp_ntz")
    assert next_week(trips).count() == 168
    assert next_week(trips.limit(0)).collect() == []
