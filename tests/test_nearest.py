"""Exact k-nearest sites against a brute-force search, including poles and the antimeridian."""

import math
import random

import pytest

from mobility_lake.functions.geo import EARTH_RADIUS_KM
from mobility_lake.operators.nearest import nearest_site, nearest_sites


def _hav(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1] - a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return round(2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(h))), 6)


def _brute(points, sites, k):
    out = {}
    for pid, plat, plon in points:
        if plat is None or plon is None:
            continue
        cand = sorted((_hav((plat, plon), (slat, slon)), sid) for sid, slat, slon in sites
                      if slat is not None and slon is not None)
        out[pid] = [(sid, d) for d, sid in cand[:k]]
    return out


def _frames(spark, points, sites):
    p = spark.createDataFrame(points, "station_id int, lat double, lon double")
    s = spark.createDataFrame(sites, "weather_station_id string, lat double, lon double")
    return p, s


def _random_world(seed, n_points, n_sites, cluster=False):
    rng = random.Random(seed)

    def pt():
        if cluster:
            return (38 + rng.random() * 0.5, -120.7 + rng.random() * 0.5)
        return (rng.uniform(-90, 90), rng.uniform(-180, 180))

    points = [(i, *pt()) for i in range(n_points)]
    # Made-up edge cases: poles, both sides of the antimeridian, a null coordinate.
    points += [(10_000, 89.99, 10.0), (10_001, -89.99, -170.0), (10_002, 0.0, 179.999),
               (10_003, 0.0, -179.999), (10_004, None, 5.0)]
    sites = [(f"S{i:04d}", *pt()) for i in range(n_sites)]
    sites += [("EDGE_E", 0.5, 179.9), ("EDGE_W", -0.5, -179.9), ("NULL", None, 3.0)]
    return points, sites


@pytest.mark.parametrize("seed,n_sites,k,cluster", [(1, 40, 1, False), (2, 40, 5, False), (3, 7, 5, True),
                                                     (4, 3, 5, True), (5, 200, 3, False)])
def test_knn_matches_brute_force(spark, seed, n_sites, k, cluster):
    points, sites = _random_world(seed, 60, n_sites, cluster)
    p, s = _frames(spark, points, sites)
    got = {}
    for r in nearest_sites(p, s, k).collect():
        got.setdefault(r["station_id"], []).append((r["rank"], r["weather_station_id"], r["distance_km"]))
    want = _brute(points, sites, k)
    assert set(got) == set(want)
    for pid, rows in got.items():
        rows.sort()
        assert [r[0] for r in rows] == list(range(1, len(rows) + 1))
        assert [(r[1], r[2]) for r in rows] == want[pid], pid


def test_ties_go_to_smallest_id(spark):
    # Two sites at the same distance from the point; the smaller id wins.
    p, s = _frames(spark, [(1, 0.0, 0.0)], [("B", 0.0, 1.0), ("A", 0.0, -1.0), ("C", 5.0, 5.0)])
    rows = nearest_site(p, s).collect()
    assert [(r["station_id"], r["weather_station_id"]) for r in rows] == [(1, "A")]


def test_fewer_sites_than_k(spark):
    p, s = _frames(spark, [(1, 10.0, 10.0), (2, -10.0, 100.0)], [("A", 0.0, 0.0), ("B", 1.0, 1.0)])
    rows = nearest_sites(p, s, 5).collect()
    assert sorted((r["station_id"], r["rank"]) for r in rows) == [(1, 1), (1, 2), (2, 1), (2, 2)]


def test_no_cross_join_in_plan(spark):
    p, s = _frames(spark, [(1, 10.0, 10.0)], [("A", 10.1, 10.1)])
    df = nearest_sites(p, s, 1)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
