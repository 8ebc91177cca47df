"""Piece matching against the SentencePiece library, and round trips."""

from __future__ import annotations

import os
import random
import time

import numpy as np
import pytest
import sentencepiece

from mobility_lake.llm.piece_matching import PieceEncoder, decode_pieces, encode_pieces

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def test_ids_equal_the_librarys_and_decode_to_the_text(spark):
    rng = random.Random(9)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    parts = ["the", "international", "Übergrößen", "naïve", "漢字かな交じり文", "x1y", "3.14159", "…", "'s", "🙂", "<s>", "</s>", "<0x41>", "ㅋ", "\x00", "▁a"]
    texts = [None, "", " ", "   ", "\n", " a", "a ", "a▁b", "aaaa" * 30, "x" * 3000, " " * 300]  # made up for the test
    for _ in range(400):
        word = "".join(rng.choices("etaoinshrdlu", k=rng.randrange(1, 20)))
        texts.append("".join(rng.choice([" ", " ", "  ", "\n", "\t", ""]) + rng.choice([*parts, word]) for _ in range(rng.randrange(50))))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(5, "again", 1)], "doc_id long, text string, piece_ids int")
    encoded = encode_pieces(docs.where("piece_ids = 0").repartition(3), path)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    got = {r.doc_id: r.piece_ids for r in encoded.collect()}
    for i, text in enumerate(texts):
        assert got[i] == library.encode(text or ""), repr(text)
    back = {r.doc_id: r.text for r in decode_pieces(encoded, path).collect()}
    assert back == {i: (t or "").replace("▁", " ") for i, t in enumerate(texts)}
    assert decode_pieces(encode_pieces(docs.limit(0), path), path).collect() == []


def test_long_text_without_spaces_equals_the_library_and_stays_quick():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, encoder, rng = sentencepiece.SentencePieceProcessor(model_file=path), PieceEncoder(path), random.Random(9)
    for letters, size in (("abcdeinorst", 100_000), ("日本語東京の文é", 60_000), ("0aA/+=", 20_000), ("aaab", 5_000)):
        text = "".join(rng.choices(letters, k=size))
        data = np.frombuffer(text.encode(), np.uint8)
        began = time.monotonic()
        _, ids = encoder.encode(data, np.array([0, len(data)]))
        assert time.monotonic() - began < 20
        assert ids.tolist() == model.encode(text)
