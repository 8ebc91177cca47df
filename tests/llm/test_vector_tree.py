"""Nearest vectors against brute force: recall on clusters, and exact results on small tables."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from mobility_lake.llm.vector_tree import VISIT_ROWS, Tree, nearest_vectors, visited

KIND = "vec_id long, embedding array<float>"


def brute_force(rows, query_id, vector, k=10):
    near = [(float(np.sqrt(((np.float64(v) - np.float64(vector)) ** 2).sum())), i) for i, v in rows if i != query_id]
    return [(i, s) for s, i in sorted(near)[:k]]


def test_recall_and_scores(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(30, 16))
    points = (centres[rng.integers(0, 30, 6000)] + rng.normal(size=(6000, 16)) * 0.7).astype(np.float32)
    points[1000:3000] = points[5]  # a third of all rows are one vector
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    table = spark.createDataFrame(rows, KIND).repartition(4)
    found = {}
    for r in nearest_vectors(table, table.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    for i in range(0, 6000, 50):
        want = brute_force(rows, i, points[i])
        assert len(found[i]) == 10 and all(abs(s - np.sqrt(((points[v].astype(float) - points[i]) ** 2).sum())) < 1e-12 for v, s in found[i])
        hits += len({v for v, _ in want} & {v for v, _ in found[i]})
    assert hits >= 0.9 * 1200
    assert [v for v, _ in found[1000]] == [5, *range(1001, 1010)]


def test_odd_vectors_and_few_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [1.0, 0.0]), (4, None), (5, [0.0, 0.0]), (6, [nan, 1.0]), (7, [inf, 1.0]), (8, [None, 1.0]), (9, [1.0]), (None, [1.0, 1.0]), (1, [1.0, 0.0])]
    table = spark.createDataFrame(rows, KIND)
    got = sorted((r.query_id, r["rank"], r.vec_id, round(r.score, 6)) for r in nearest_vectors(table, table).collect())
    assert got == [(1, 1, 3, 0.0), (1, 2, 2, 1.414214), (2, 1, 1, 1.414214), (2, 2, 3, 1.414214), (3, 1, 1, 0.0), (3, 2, 2, 1.414214)]
    assert nearest_vectors(table.limit(0), table).collect() == []
    assert nearest_vectors(table, table.limit(0)).collect() == []


def test_visits_come_in_small_batches():
    points = np.random.default_rng(3).normal(size=(2000, 4))
    tree = Tree(points)
    queries = pa.RecordBatch.from_pydict({"vec_id": range(2000), "embedding": points.tolist()})
    batches = list(visited(queries, tree, len(tree.leaf), {}, -1))
    assert max(b.num_rows for b in batches) <= VISIT_ROWS
    assert sum(b.num_rows for b in batches) == 2000 * len(tree.leaf) > 2 * VISIT_ROWS
