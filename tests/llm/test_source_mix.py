"""Source mixing: targets by a plain water-filling loop, and what the mix takes of each source."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from mobility_lake.llm.source_mix import mix_plan, mix_sources


def targets(sizes):
    """Share the total by weight; fix sources above three times their size and share again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    full = {}
    while True:
        rest = [s for s in names if s not in full]
        left = sum(sizes.values()) - sum(full.values())
        share = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        over = [s for s in rest if share[s] > 3 * sizes[s]]
        if not over:
            return full | share
        full |= {s: 3 * sizes[s] for s in over}


@pytest.fixture(scope="module")
def rows():
    """Sources from a few words to most of the corpus, with repeated rows, nulls and empty texts."""
    rng = random.Random(1)
    rows = []
    for source, n in (("a", 2000), ("b", 30), ("c", 3), (None, 200), ("Z", 400), ("é", 0)):
        rows += [(len(rows) + i, source, " ".join("w" * rng.randrange(1, 60))) for i in range(n)]
    return rows + rows[:20] + [(9000, "a", None), (9001, "é", ""), (None, "b", "x y"), (None, "b", "x y")]


def test_each_source_comes_near_its_target(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(6)
    plan = mix_plan(docs).collect()
    assert sum(r.copies for r in plan) == len(rows)
    sizes, taken, got, largest = Counter(), Counter(), {}, defaultdict(int)
    for _, source, text in rows:
        sizes[source] += len((text or "").split())
    for r in plan:
        taken[r.source] += r["size"] * r.copies * r.times
        largest[r.source] = max(largest[r.source], r["size"] * r.copies)
        got[r.source] = r.target
        assert 0 <= r.times <= 3 and r.source_size == sizes[r.source]
    want = targets(sizes)
    for source, target in want.items():
        assert got[source] == pytest.approx(target)
        assert abs(taken[source] - target) <= largest[source] + 1e-6
    assert sum(taken.values()) <= sum(sizes.values())
    again = {(r.row_key, r.times) for r in mix_plan(docs.repartition(3)).collect()}
    assert again == {(r.row_key, r.times) for r in plan}


def test_mixed_rows_follow_the_plan(spark, rows):
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, source string, text string, times int")
    expected = Counter()
    for r in mix_plan(docs).collect():
        expected[(r.doc_id, r.source)] += r.times * r.copies
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    assert Counter((r.doc_id, r.source) for r in mixed.collect()) == +expected
    assert mix_sources(docs.limit(0)).collect() == []
