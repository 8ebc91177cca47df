"""Importance resampling against a plain version that works on whole texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from mobility_lake.llm.target_resampling import resample_to_target


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [zlib.crc32(f.encode()) % 10000 for f in words + [" ".join(p) for p in zip(words, words[1:])]]


def expected(docs, target, percent=25, min_words=20, seed=7):
    s, t = Counter(), Counter()
    for _, text in docs:
        s.update(features(text)[1])
    for text in target:
        t.update(features(text)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000))))
    rows, able = [], []
    for doc_id, text in docs:
        words, found = features(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
        if len(words) >= min_words:
            able.append(rows[-1])
    able.sort(key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    for rank, row in enumerate(able[: percent * len(able) // 100], 1):
        row[4] = rank
    return rows


def as_set(rows):
    return Counter(map(tuple, rows))


def corpus():
    rng = random.Random(3)
    words = ["Über", "tram", "don't", "a1", "x" * 200, "日本語", "stop\x00go", "TRAM", "_", "line-7", *("w%d" % i for i in range(50))]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(60)))) for i in range(300)]
    return docs + [(1000, None), (1001, ""), (1002, "--- ..."), (None, " ".join(words)), (-5, "tram " * 30_000)]


def test_ranks_equal_the_plain_version(spark):
    docs, target = corpus(), ["tram stop w1 w2", None, "w3 w4 w3 w4"]
    frame = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, score int, row int").repartition(5)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = resample_to_target(frame, wanted)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert as_set(got.collect()) == as_set(expected(docs, target))
    assert resample_to_target(frame.limit(0), wanted).collect() == []
    assert sum(r.rank is not None for r in resample_to_target(frame, wanted.limit(0), percent=100).collect()) == len([d for d in docs if len(features(d[1])[0]) >= 20])


def test_repeated_rows_fill_the_draw_exactly(spark):
    docs = [(7, "one two three " * 10)] * 40 + [(8, "four five six " * 10)] * 3
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    ranks = sorted(r.rank for r in resample_to_target(frame, frame.select("text"), percent=50).collect() if r.rank)
    assert ranks == list(range(1, 22))
