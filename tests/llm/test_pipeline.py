"""The corpus pipeline on documents made up for the test."""

from __future__ import annotations

import os
import random
import uuid

import pytest

import corpus_pipeline
from mobility_lake.llm.piece_matching import decode_pieces

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")

KIND = "doc_id long, text string, lang string, source string, n_chars long"


def document(rng):
    words = "river market evening travel window garden simple letter number bridge morning doctor planet yellow winter people music story".split()
    sentence = lambda: " ".join(rng.choices(words, k=rng.randrange(12, 20))).capitalize() + " " + "".join(rng.choices("abcdefghij", k=8)) + "."
    return [sentence() for _ in range(12)]


def test_near_copies_leave_one_document_and_no_stubs(spark, scratch):
    rng = random.Random(1)
    rows, whole = [], {}
    for i in range(30):
        lines = document(rng)
        whole[i] = "\n".join(lines)
        rows.append((i, whole[i], "en", "web", len(whole[i])))
        if i < 15:  # one new sentence, all others as in the first
            copy = "\n".join([*lines[:5], document(rng)[0], *lines[6:]])
            rows.append((100 + i, copy, "en", "web", len(copy)))
    rows += [(200, None, None, None, None), (201, "", "en", None, 0), rows[0]]
    folder = f"{scratch}/{uuid.uuid4().hex}"
    spark.createDataFrame(rows, KIND).write.parquet(f"{folder}/documents.parquet")
    encoded = corpus_pipeline.run(spark, folder)
    texts = {r.doc_id: r.text for r in decode_pieces(encoded, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).collect() if r.text}
    assert texts == whole


def test_every_stage_takes_an_empty_table(spark, scratch):
    folder = f"{scratch}/{uuid.uuid4().hex}"
    spark.createDataFrame([], KIND).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
