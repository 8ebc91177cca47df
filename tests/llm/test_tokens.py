"""Token counts and token files against the tokenizer library run on each text."""

from __future__ import annotations

import os
import random
import uuid
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from mobility_lake.llm.token_counts import count_tokens
from mobility_lake.llm.token_files import read_document, read_token_files, write_token_files

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts from words, odd white space, contractions and special strings."""
    rng = random.Random(6)
    parts = ["the", "don't", "Über", "naïve", "漢字", "x1y", "3.14", "…", "'s", "'", "é", "🙂", "<|endoftext|>", "a" * 50]
    gaps = [" ", " ", " ", " ", "  ", "\n", " \n ", "\t", "\r\n", " ", "  ", "    ", "\x0b", "\x85", "\x1c", ""]
    texts = [None, "", " ", "\n\n  ", " a", "a ", "a  ", "<|endoftext|>", " 漢"]
    for i in range(400):
        common = gaps if i % 3 else gaps[:8]
        texts.append("".join(rng.choice(common) + rng.choice(parts[:12] if i % 2 else parts) for _ in range(rng.randrange(60))))
    return texts + texts[10:30]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_and_cache(spark, scratch, texts, name):
    library = Tokenizer.from_file(file(name))
    want = {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)}
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, content int")
    cache = f"{scratch}/{uuid.uuid4().hex}"
    for part in (docs.where("doc_id < 200"), docs, docs.limit(0)):
        got = count_tokens(part, file(name), cache)
        ids = [r.doc_id for r in part.collect()]
        assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in got.collect()} == {i: want[i] for i in ids}
        stored = spark.read.parquet(cache).collect()
        assert len(stored) == len({r.content for r in stored})  # nothing is encoded twice
    assert len(stored) == len({t or "" for t in texts})


def test_files_give_back_all_ids(spark, scratch, texts):
    library = Tokenizer.from_file(file("byte_bpe_50k.json"))
    rows = [(None, "no id")] + [(3 * i - 50, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    files = write_token_files(docs, file("byte_bpe_50k.json"), f"{scratch}/{uuid.uuid4().hex}")
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in read_token_files(files).collect()}
    start, want = 0, {}
    for doc_id, text in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want[doc_id] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert got == want
    first = min(files.collect(), key=lambda r: r.start)
    assert read_document(first.path, 0).tolist() == [*library.encode("no id").ids, 0]
    empty = write_token_files(docs.limit(0), file("byte_bpe_50k.json"), f"{scratch}/{uuid.uuid4().hex}")
    assert read_token_files(empty).collect() == []
