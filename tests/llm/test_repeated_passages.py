"""Passage removal against a plain dictionary of all windows, on texts made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np

from mobility_lake.llm.repeated_passages import remove_repeated_passages
from mobility_lake.llm.words import find_words


def plain(texts, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = {i + k for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for k in range(window)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        out.append((len(w), len(gone), kept, hashlib.sha256(kept.encode()).hexdigest()))
    return out


def test_same_words_go_as_in_plain_version(spark):
    rng = random.Random(8)
    vocabulary = ["a", "b", "é", "The", "the"] + [f"w{i}" for i in range(40)]
    passages = [rng.choices(vocabulary, k=k) for k in (33, 34, 35, 36, 37, 50, 90, 200) for _ in range(3)]
    texts = [None, "", " \n ", "one", "same " * 34, "same " * 36, "x y " * 40]
    for _ in range(150):
        words = rng.choices(vocabulary, k=rng.randrange(0, 60))
        for _ in range(rng.randrange(3)):
            part = rng.choice(passages)
            at = rng.randrange(len(part))
            words += (part if rng.random() < 0.5 else part[at:]) + rng.choices(vocabulary, k=rng.randrange(30))
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    texts += texts[10:15]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, starts string")
    for window in (35, 6):
        got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text, r.kept_sha256) for r in remove_repeated_passages(docs.repartition(4), window).collect()}
        assert [got[i] for i in range(len(texts))] == plain(texts, window)


def test_repeated_rows_and_empty_table(spark):
    text = " ".join(map(str, range(40)))
    docs = spark.createDataFrame([(None, text), (None, text), (3, "a b")], "doc_id long, text string")
    assert sorted((r.n_words, r.n_removed) for r in remove_repeated_passages(docs).collect()) == [(2, 0), (40, 40), (40, 40)]
    assert remove_repeated_passages(docs.limit(0)).collect() == []


def test_windows_that_agree_in_half_their_hash_stay(spark):
    names = [f"w{i}" for i in range(300_000)]
    data = np.frombuffer(" ".join(names).encode(), np.uint8)
    least = names[int(np.argmin(find_words(data, np.array([0, len(data)])).runs(1)[1]))]
    texts = [f"before {least} after {name}" for name in names if name != least]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    hashes = find_words(data, np.cumsum([0, *map(len, texts)])).runs(4)[1].astype(np.uint32)
    order = np.argsort(hashes, kind="stable")
    at = int(np.flatnonzero(np.diff(hashes[order]) == 0)[0])
    docs = spark.createDataFrame([(i, texts[order[at + i]]) for i in range(2)], "doc_id long, text string")
    assert [r.n_removed for r in remove_repeated_passages(docs, 4).collect()] == [0, 0]
