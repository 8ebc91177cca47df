"""Token alignment against a plain version that compares all tokens of a text with each other."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from mobility_lake.llm.token_alignment import align_tokenizers, merge_ends


def paths():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def spans(ids, words):
    at, out = 0, []
    for i, word in zip(ids, words):
        out.append((i, at, at + len(word)))
        at += len(word)
    return out


def expected(docs):
    a_path, b_path = paths()
    a, b = Tokenizer.from_file(a_path), sentencepiece.SentencePieceProcessor(model_file=b_path)
    a.encode_special_tokens = True
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(x): x for x in plain} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in plain)}
    found, counts = [], Counter()
    for doc_id, text in docs:
        one, two, links = [], [], []
        if text:
            ids = a.encode(" " + text, add_special_tokens=False).ids
            one = spans(ids, [bytes(letters[c] for c in a.id_to_token(i)) for i in ids])
            ids = b.encode(text)
            two = spans(ids, [bytes([i - 3]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids])
            joined = b"".join(bytes([i - 3]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids)
            if joined != (" " + text).encode():
                one, two = [], []
            links = [(x[0], y[0]) for x in one for y in two if x[1] < y[2] and y[1] < x[2]]
        counts.update(links)
        cuts = sorted({x[2] for x in one} & {y[2] for y in two})
        groups = []
        for low, high in zip([0, *cuts], cuts):
            groups.append("|".join(",".join(str(x[0]) for x in side if low < x[2] <= high) for side in (one, two)))
        found.append((doc_id, one, two, groups, links))
    most = {}
    for (_, y), n in counts.items():
        most[y] = max(n, most.get(y, 0))
    return Counter(
        (doc_id, len(one), len(two), len(groups), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for doc_id, one, two, groups, links in found
    )


def test_alignment_equals_the_plain_version(spark):
    rng = random.Random(5)
    words = ["tokenization", "  ", "Straße", "日本語の文", "<|endoftext|>", "</s>", "\n\n", "3.14159", "\t", "🚲", "it's", "x" * 40, "\x00", "<0x41>"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 40)))) for i in range(60)]
    docs += [(100, None), (101, ""), (102, "a▁b"), (103, " "), (None, "null id"), (1, docs[1][1]), (104, "tram " * 300)]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, slice int").repartition(4)
    got = align_tokenizers(frame, *paths())
    assert Counter(map(tuple, got.collect())) == expected(docs)
    assert align_tokenizers(frame.limit(0), *paths()).collect() == []


@pytest.mark.parametrize("work", [1, 2, 7, 1000])
def test_pieces_of_any_size_give_the_same_merge(work):
    rng = np.random.default_rng(work)
    for _ in range(30):
        a, b = (np.unique(np.append(rng.integers(1, 60, rng.integers(0, 40)), 60)) for _ in range(2))
        link_a, link_b, last_a, last_b = merge_ends(a, b, work)
        starts = [np.concatenate([[0], x[:-1]]) for x in (a, b)]
        links = [(i, j) for i in range(len(a)) for j in range(len(b)) if starts[0][i] < b[j] and starts[1][j] < a[i]]
        assert sorted(zip(link_a, link_b)) == links
        assert a[last_a].tolist() == b[last_b].tolist() == sorted(set(a) & set(b))
