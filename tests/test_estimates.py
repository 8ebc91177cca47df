"""Sketch-based estimates stay within their stated error of the exact answers."""

from pyspark.sql import functions as F

from mobility_lake.plans import network
from mobility_lake.plans.lake import build_trips


def test_distinct_bikes_within_five_percent(spark, sf01):
    trips = build_trips(spark, sf01)
    exact = {r[0]: r[1] for r in trips.where(F.col("start_time").isNotNull() & F.col("bike_id").isNotNull())
             .groupBy(F.to_date("start_time")).agg(F.countDistinct("bike_id")).collect()}
    got = {r[0]: r[1] for r in network.approx_distinct_bikes_daily(spark, sf01).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_duration_quantiles_within_rank_error(spark, sf01):
    trips = build_trips(spark, sf01).where(F.col("duration_sec").isNotNull())
    values = {}
    for r in trips.select("start_station_id", "duration_sec").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in network.approx_station_duration_quantiles(spark, sf01).collect():
        v = sorted(values[r["start_station_id"]])
        n = len(v)
        assert r["trips"] == n
        for q, got in ((0.5, r["p50_sec"]), (0.9, r["p90_sec"])):
            lo = v.index(got) + 1
            hi = n - v[::-1].index(got)
            assert lo - 0.01 * n <= q * n + 1e-9 and hi + 0.01 * n >= q * n - 1e-9, (r, q)


def test_heavy_routes(spark, sf01):
    trips = build_trips(spark, sf01)
    n = trips.count()
    exact = {(r[0], r[1]): r[2] for r in trips.groupBy("start_station_id", "end_station_id").count().collect()}
    got = {(r[0], r[1]): r[2] for r in network.approx_top_routes(spark, sf01).collect()}
    for pair, c in exact.items():
        if c >= 0.005 * n:
            assert pair in got
        if c < 0.0025 * n:
            assert pair not in got
    assert all(abs(got[p] - exact[p]) <= 0.0005 * n for p in got)
