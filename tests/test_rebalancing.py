"""Truck moves against a plain version, and the totals they must keep."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from mobility_lake.operators.rebalancing import rebalancing_plan
from mobility_lake.plans import operations, traffic
from mobility_lake.plans.lake import build_stations


def _km(a, b):
    p, q = map(math.radians, (a[0], b[0]))
    half = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return round(2 * 6371.0088 * math.asin(min(1, math.sqrt(half))), 6)


def _plain(net, places):
    spare = {s: n for s, n in net.items() if n > 0 and s in places}
    moves = {}
    for need, to in sorted((n, s) for s, n in net.items() if n < 0 and s in places):
        while need < 0 and any(spare.values()):
            _, _, giver = min((_km(places[to], places[s]), -n, s) for s, n in spare.items() if n)
            bikes = min(-need, spare[giver])
            moves[giver, to] = bikes
            need, spare[giver] = need + bikes, spare[giver] - bikes
    return moves


def test_plan_equals_plain_version(spark):
    # Made-up stations on a coarse grid, so that many distances and needs tie; some lack coordinates.
    rng = random.Random(4)
    places = {i: (rng.randrange(5) / 8, rng.randrange(5) / 8) for i in range(1, 40)}
    stations = spark.createDataFrame([(i, *p) for i, p in places.items()] + [(40, None, 1.0), (41, 1.0, None)], "station_id int, station_latitude double, station_longitude double")
    days = {dt.date(2020, 1, d): {s: rng.randrange(-6, 7) for s in rng.sample(range(1, 44), 30)} for d in range(1, 13)}
    days[dt.date(2020, 2, 1)] = {1: 5, 2: 3}
    flow = spark.createDataFrame([(day, s, n) for day, net in days.items() for s, n in net.items()], "date date, station_id int, net long")
    got = {(r.date, r.from_station_id, r.to_station_id): r.bikes for r in rebalancing_plan(flow, stations).collect()}
    assert got == {(day, *pair): n for day, net in days.items() for pair, n in _plain(net, places).items()}
    assert rebalancing_plan(flow.limit(0), stations).collect() == []


def test_bikes_add_up_to_need_or_spare(spark, sf001):
    plan = operations.station_rebalancing_plan(spark, sf001)
    located = build_stations(spark, sf001).where("station_latitude is not null and station_longitude is not null")
    flow = traffic.station_daily_flow(spark, sf001).join(located, "station_id", "left_semi")
    least = flow.groupBy("date").agg(F.least(F.sum(F.greatest("net", F.lit(0))), F.sum(F.greatest(-F.col("net"), F.lit(0)))).alias("n"))
    got = {r.date: r.n for r in plan.groupBy("date").agg(F.sum("bikes").alias("n")).collect()}
    assert got and got == {r.date: r.n for r in least.where("n > 0").collect()}
    assert plan.where("abs(bike_km - bikes * distance_km) > 1e-9 or bikes <= 0").isEmpty()
