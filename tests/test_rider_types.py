"""Rider types on trips whose type was hidden, and on odd trips."""

import datetime as dt
import os

from pyspark.sql import functions as F

from mobility_lake.operators.rider_types import fill_rider_types
from mobility_lake.plans import models

TRIPS = "trip_id long, start_time timestamp_ntz, duration_sec int, start_station_id string, end_station_id string, user_type string"


def test_errs_less_than_the_commonest_type(spark, sf01):
    trips = spark.read.parquet(os.path.join(sf01, "rider_trips.parquet"))
    hidden = F.pmod(F.xxhash64("trip_id", F.lit(5)), F.lit(10)) == 0
    found = fill_rider_types(trips.withColumn("user_type", F.when(~hidden, F.col("user_type"))))
    both = found.join(trips.where(hidden).select("trip_id", F.col("user_type").alias("real")), "trip_id").where("real is not null")
    r = both.agg(F.avg((F.col("user_type") != F.col("real")).cast("int")).alias("errors"), F.avg("probability").alias("sure"),
                 F.mode("real").alias("common"), F.count(F.lit(1)).alias("n")).first()
    commonest = both.where(F.col("real") != r.common).count() / r.n
    assert r.n > 400 and r.errors <= commonest * 2 / 3
    assert abs(r.sure - (1 - r.errors)) < 0.05


def test_every_untyped_trip_gets_a_known_type(spark, sf001):
    trips = spark.read.parquet(os.path.join(sf001, "rider_trips.parquet"))
    got = models.rider_type_fill(spark, sf001).collect()
    assert sorted(r.trip_id for r in got) == sorted(r.trip_id for r in trips.where("user_type is null").collect())
    assert {r.user_type for r in got} <= {"Subscriber", "Customer"} and all(0 <= r.probability <= 1 for r in got)


def test_odd_trips(spark):
    # Made-up trips: three types told apart by duration, then untyped ones with missing and unseen values.
    at = dt.datetime(2020, 3, 2, 8)
    typed = [(i, at + dt.timedelta(hours=i % 50), 100 + 1000 * (i % 3), str(i % 7), str(i % 5), "abc"[i % 3]) for i in range(600)]
    odd = [(1000, at, 100, "new", "0", None), (1001, at, 2100, "0", None, None), (1002, at, None, "0", "0", None)]
    got = {r.trip_id: r.user_type for r in fill_rider_types(spark.createDataFrame(typed + odd, TRIPS)).collect()}
    assert got.keys() == {1000, 1001, 1002} and got[1000] == "a" and got[1001] == "c" and got[1002] in "abc"
    one = fill_rider_types(spark.createDataFrame(typed[:1] + odd, TRIPS)).collect()
    assert {(r.user_type, r.probability) for r in one} == {("a", 1.0)} and len(one) == 3
    assert fill_rider_types(spark.createDataFrame(odd, TRIPS)).collect() == []
