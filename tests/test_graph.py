"""Graph algorithms against small brute-force versions."""

import random

import numpy as np
import pytest

from mobility_lake.operators.graph import connected_components, modular_communities, pagerank

# Made-up trips as (start, end) pairs: two triangles, a chain, self-loops and a sink.
EDGES = [(1, 2), (2, 3), (3, 1), (1, 1), (2, 1), (10, 11), (11, 12), (12, 13), (13, 14),
         (20, 21), (21, 22), (22, 20), (20, 20), (5, 6), (6, 6), (30, 31)]


def _trips(spark, edges):
    return spark.createDataFrame(edges, "start_station_id int, end_station_id int")


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {x for e in edges for x in e}
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def _pagerank(edges, d=0.85):
    ids = sorted({x for e in edges for x in e})
    ix = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    w = np.zeros((n, n))
    for a, b in edges:
        w[ix[a], ix[b]] += 1
    out = w.sum(1)
    r = np.full(n, 1 / n)
    for _ in range(2000):
        dang = r[out == 0].sum()
        contrib = (r[out > 0, None] * w[out > 0] / out[out > 0, None]).sum(0)
        r = (1 - d) / n + d * (contrib + dang / n)
    return dict(zip(ids, r))


def test_connected_components(spark):
    got = {r[0]: r[1] for r in connected_components(_trips(spark, EDGES)).collect()}
    assert got == _components(EDGES)


def test_long_chain_components(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    got = {r[0]: r[1] for r in connected_components(_trips(spark, chain)).collect()}
    assert set(got.values()) == {100} and len(got) == 61


def test_pagerank_matches_dense_solution(spark):
    want = _pagerank(EDGES)
    got = {r[0]: r[1] for r in pagerank(_trips(spark, EDGES)).collect()}
    assert set(got) == set(want)
    assert max(abs(got[k] - want[k]) for k in want) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9


def _modularity(edges, group):
    w = sum(a != b for a, b in edges)
    ends = [x for a, b in edges if a != b for x in (a, b)]
    inside = sum(a != b and group[a] == group[b] for a, b in edges) / w
    return inside - sum((sum(group[x] == g for x in ends) / (2 * w)) ** 2 for g in set(group.values()))


@pytest.mark.parametrize("seed", [1, 2])
def test_communities_do_not_hang_on_station_ids(spark, seed):
    # Made-up network: four groups of 25 stations under shuffled ids; one trip in six leaves its group.
    rng = random.Random(seed)
    ids = rng.sample(range(1000), 100)
    edges = []
    for _ in range(4000):
        a = rng.randrange(100)
        edges.append((ids[a], ids[rng.randrange(100) if rng.random() < 0.2 else a // 25 * 25 + rng.randrange(25)]))
    got = {r.station_id: r.community_id for r in modular_communities(_trips(spark, edges)).collect()}
    assert got == {x: min(ids[i // 25 * 25 : i // 25 * 25 + 25]) for i, x in enumerate(ids)}


def test_communities_of_a_small_network(spark):
    rows = modular_communities(_trips(spark, EDGES + [(40, 40)])).collect()
    got = {r.station_id: r.community_id for r in rows}
    parts = _components(EDGES + [(40, 40)])
    # Weakest demand on the search: it never joins separate networks and is no worse than these.
    assert all(parts[c] == parts[s] for s, c in got.items()) and set(got) == set(parts)
    assert _modularity(EDGES, got) >= _modularity(EDGES, parts) - 1e-9
    assert {r.station_id: r.inner_share for r in rows}[40] is None
    assert modular_communities(_trips(spark, EDGES).limit(0)).collect() == []
