"""Language identification: slopes against finite differences, and held-out accuracy."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from mobility_lake.llm.language_id import Network, identify_languages, learn_languages


def test_slopes_match_finite_differences():
    network = Network(["a", "b", "c"])
    network.weights = [w.astype(np.float64) for w in network.weights]
    rng = np.random.default_rng(0)
    codes, label = rng.integers(0, 5, (6, 4)), np.array([0, 1, 2, 1])
    _, slopes = network.slopes(codes, label)
    for weight, slope in zip(network.weights, slopes):
        for at in [(0, 0), (weight.shape[0] - 1, weight.shape[1] - 1), (min(3, weight.shape[0] - 1), 1)]:
            losses = []
            for step in (0.01, -0.02):
                weight[at] += step
                losses.append(network.slopes(codes, label)[0])
            weight[at] += 0.01
            assert (losses[0] - losses[1]) / 0.02 == pytest.approx(slope[at], abs=2e-5)


def test_held_out_accuracy_and_odd_texts(spark, sf01):
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    network = learn_languages(docs.where(~held_out))
    found = identify_languages(docs, network).join(docs.where(held_out).select("doc_id", "lang"), "doc_id").collect()
    assert len(found) > 200 and np.mean([r.lang == r.lang_pred for r in found]) > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 _ ! \u00bd \u00b2"), (None, "the end of the thing"), (5, "é")], "doc_id long, text string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(odd, network).collect()}
    assert got[1] == got[2] == got[3] == ("und", 0.0) and got[None][0] == "en" and got[5][0] in network.labels
    assert learn_languages(docs.limit(0)) is None
    assert {r.lang_pred for r in identify_languages(odd, None).collect()} == {"und"}
