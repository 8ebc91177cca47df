"""Shingle similarity groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from mobility_lake.llm.ngram_join import _texts_of, keep_one_of_each_group, similar_groups


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or {tuple(words)}


def brute_force(rows):
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    first = {}
    for (doc_id, _), g in zip(rows, group):
        first[g] = min(first.get(g, doc_id), doc_id)
    return sorted((doc_id, len(s), first[g]) for (doc_id, _), s, g in zip(rows, sets, group))


@pytest.fixture(scope="module")
def rows():
    """Texts made up for the test: chains of edits, exact copies, short and empty texts."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)] + ["Éa", "ÉA", "the"]
    texts = [None, None, "", " \n\t", "one", "One", "a b c", "A b  c", "c b a", "a b c d", "same " * 40, "same " * 60]
    for size in (12, 60, 200):
        for _ in range(6):
            words = rng.choices(vocabulary, k=size)
            texts.append(" ".join(words))
            for _ in range(rng.randrange(1, 14)):
                words = words[:] if rng.random() < 0.5 else texts[-1].split(" ")
                words[rng.randrange(size)] = rng.choice(vocabulary)
                texts.append(" ".join(words))
    shared = " ".join(rng.choices(vocabulary, k=50))  # a passage that many documents hold
    texts += [shared + " " + " ".join(rng.choices(vocabulary, k=30)) for _ in range(25)]
    texts += texts[20:24]
    rng.shuffle(texts)
    return [(100 + i, text) for i, text in enumerate(texts)]


def test_groups_match_brute_force(spark, rows):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, node string, size int")
    got = similar_groups(docs.repartition(5)).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == brute_force(rows)
    firsts = [r.component_id for r in got if r.is_first]
    assert len(firsts) == len(set(firsts)) and set(firsts) == {r.component_id for r in got}


def test_null_ids_repeated_rows_and_empty_table(spark):
    text = "a b c d e f g"
    docs = spark.createDataFrame([(None, text), (7, text), (7, text), (7, "x y"), (None, None)], "doc_id long, text string")
    got = sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in similar_groups(docs).collect())
    assert got == [("7", 1, "7"), ("7", 3, "7"), ("7", 3, "7"), ("None", 0, "None"), ("None", 3, "7")]
    assert sum(r.is_first for r in similar_groups(docs).collect()) == 3
    assert similar_groups(docs.limit(0)).collect() == []
    assert sorted((str(r.doc_id), str(r.text)) for r in keep_one_of_each_group(docs).collect()) == [("7", text), ("7", "x y"), ("None", "None")]


def test_only_texts_of_pairs_are_moved(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in (*range(100), 3)] + [(None, "text 3")], "doc_id long, text string")
    nodes = docs.distinct().selectExpr("coalesce(doc_id, -1) as node", "struct(doc_id is null as none, doc_id, xxhash64(text) as text_key) as doc")
    texts = _texts_of(spark.createDataFrame([(3, 7), (-1, 3)], "a long, b long"), docs, nodes)
    assert sorted(map(tuple, texts.collect())) == [(-1, "text 3"), (3, "text 3"), (7, "text 7")]
    plan = texts._jdf.queryExecution().sparkPlan().toString()
    assert "LeftSemi, BuildRight" in plan and "BroadcastHashJoin" in plan


def test_large_texts_that_differ_are_not_moved(spark, monkeypatch):
    """Made-up texts of 3,000 words: a near copy is compared whole, half a copy is turned down before."""
    from mobility_lake.llm import ngram_join

    words = [f"w{i}" for i in range(6000)]
    near = [*words[:2900], *words[5900:]]
    half = [*words[:1500], *words[3000:4500]]
    docs = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate((words[:3000], near, half))], "doc_id long, text string")
    moved = []

    def texts_of(pairs, docs, nodes):
        texts = _texts_of(pairs, docs, nodes)
        moved.extend(row.text for row in texts.collect())
        return texts

    monkeypatch.setattr(ngram_join, "_texts_of", texts_of)
    assert sorted((r.doc_id, r.component_id) for r in similar_groups(docs).collect()) == [(0, 0), (1, 0), (2, 2)]
    assert " ".join(near) in moved and " ".join(half) not in moved
