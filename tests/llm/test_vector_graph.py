"""Near-duplicate vectors against a comparison of all pairs."""

from __future__ import annotations

import math

import numpy as np

from mobility_lake.llm import vector_graph
from mobility_lake.llm.vector_graph import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, node string"


def expected(ids, rows, least=0.95):
    rows = np.array(rows, float)
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = unit @ unit.T >= least
    label = np.arange(len(ids))
    while True:
        new = np.array([label[x].min() for x in linked])
        if (new == label).all():
            break
        label = new
    first = {x: min(ids[i] for i in np.flatnonzero(label == x)) for x in set(label.tolist())}
    return {i: (int(x.sum()) - 1, first[y]) for i, x, y in zip(ids, linked, label.tolist())}


def found(spark, ids, rows):
    frame = spark.createDataFrame([(i, r, "x") for i, r in zip(ids, rows)], SCHEMA).repartition(4)
    out = near_duplicate_vectors(frame).collect()
    assert all(r.kept == (r.vec_id == r.component_id) for r in out)
    return {r.vec_id: (r.n_links, r.component_id) for r in out}


def clustered(n, groups, size, noise, seed=0):
    rng = np.random.default_rng(seed)
    rows = [rng.normal(size=(n, 24))]
    for _ in range(groups):
        rows.append(rng.normal(size=24) + noise * rng.normal(size=(size, 24)))
    rows = np.vstack(rows).astype(np.float32)
    return rng.permutation(len(rows)).tolist(), rows.tolist()


def test_one_shard_finds_all_links(spark):
    ids, rows = clustered(300, 12, 20, 0.15)
    assert found(spark, ids, rows) == expected(ids, rows)


def test_many_shards_with_a_group_larger_than_a_shard(spark, monkeypatch):
    monkeypatch.setattr(vector_graph, "SHARD_ROWS", 120)
    monkeypatch.setattr(vector_graph, "FIT_ROWS", 300)
    ids, rows = clustered(700, 30, 6, 0.12, seed=1)
    more, copies = clustered(0, 1, 500, 0.08, seed=2)
    ids, rows = ids + [len(ids) + i for i in more], rows + copies
    want, got = expected(ids, rows), found(spark, ids, rows)
    assert all(got[i][0] <= want[i][0] for i in ids)
    assert sum(got[i][0] for i in ids) >= 0.95 * sum(want[i][0] for i in ids)
    assert sum(got[i] == want[i] for i in ids) >= 0.95 * len(ids)


def test_odd_vectors_copies_and_no_rows(spark):
    rows = [
        (1, [1.0, 0.0], "a"), (2, [2.0, 0.0], "a"), (3, [1.0, 0.0], "a"), (3, [1.0, 0.0], "a"), (4, None, "a"), (5, [0.0, 0.0], "a"), (6, [1.0, None], "a"),
        (7, [math.nan, 1.0], "a"), (8, [math.inf, 1.0], "a"), (9, [1.0], "a"), (10, [], "a"), (None, [0.0, 3.0], "a"), (11, [0.0, 1.0], "a"), (12, [-1.0, 0.0], "a"),
    ]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = sorted(map(tuple, near_duplicate_vectors(frame).collect()), key=str)
    alone = [(i, 0, i, True) for i in (4, 5, 6, 7, 8, 9, 10, 12)]
    want = [(1, 3, 1, True), (2, 3, 1, False), (3, 3, 1, False), (3, 3, 1, False), (None, 1, 11, False), (11, 1, 11, True)]
    assert got == sorted(want + alone, key=str)
    assert near_duplicate_vectors(frame.limit(0)).collect() == []
