"""Align the tokens of two tokenizers over the same texts.

Both token sequences of a text cover the same bytes, so aligning them is merging two sorted lists of
token ends. Every end in the merged list stands for one pair of overlapping tokens, and where both
lists have the same end, a group of tokens closes that covers the same stretch of text on both sides.

Method: merge-path partitioning. Diagonals cut the merge into pieces of equal work. A binary search
along each diagonal finds how far either list has come there, so that all pieces can be merged side
by side, whatever the lengths of the texts. Groups that cross pieces are put together afterwards by
counting the ends of groups over all pieces.

How often two token ids are linked is counted over the whole corpus. Each slice of texts counts its
own pairs first, so a frequent pair costs a row a slice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, functions as F

from mobility_lake.llm.piece_matching import FrugalPieceIds, piece_texts, small_slices
from mobility_lake.llm.tables import stored, text_of
from mobility_lake.llm.token_ids import TextEncoder

PIECE_WORK = 256
SLICE_BYTES = 1 << 19
JOINED_IDS = 1 << 15
COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def merge_ends(a: np.ndarray, b: np.ndarray, work: int = PIECE_WORK) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(A token, B token) of every overlap, and of every place where both lists have an end.

    ``a`` and ``b`` hold the tokens' ends, rising, and finish with the same end.
    """
    total = len(a) + len(b)
    diagonal = np.arange(0, total, work)
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        before = open_ & (a[np.minimum(middle, len(a) - 1)] <= b[np.maximum(diagonal - 1 - middle, 0)])
        low, high = np.where(before, middle + 1, low), np.where(open_ & ~before, middle, high)

    i, j = low, diagonal - low
    at_a, at_b = np.empty((2, len(diagonal), work), np.int64)
    kind = np.zeros((len(diagonal), work), np.int8)  # 0: past the end, 1: overlap, 2: common end
    for step in range(work):
        if diagonal[-1] + step >= total:  # the last piece is shorter
            i, j = i[: len(diagonal) - 1], j[: len(diagonal) - 1]
        n = len(i)
        from_a = a[np.minimum(i, len(a) - 1)] <= b[j]
        from_a &= i < len(a)
        closes = ~from_a & (i > 0) & (a[i - 1] == b[j])
        at_a[:n, step], at_b[:n, step], kind[:n, step] = i - closes, j, 1 + closes
        i, j = i + from_a, j + ~from_a
    link, close = kind == 1, kind == 2
    return at_a[link], at_b[link], at_a[close], at_b[close]


class Vocabulary:
    """The bytes of each token id, end to end."""

    def __init__(self, tokens: list[bytes]):
        self.size = np.array([len(t) for t in tokens])
        self.first = np.cumsum(self.size) - self.size
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def join(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of a sequence of ids; some thousand ids at a time, to save memory."""
        parts = [np.zeros(0, np.uint8)]
        for part in np.split(ids, range(JOINED_IDS, len(ids), JOINED_IDS)):
            size = self.size[part]
            ends = np.cumsum(size)
            parts.append(self.data[np.repeat(self.first[part] - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)])
        return np.concatenate(parts)


class PlainTextEncoder(FrugalPieceIds, TextEncoder):
    """Encodes strings of special tokens like any other text, some thousand pieces at a time to save memory."""

    def __init__(self, path: str):
        super().__init__(path)
        self.tokenizer.encode_special_tokens = True

    def _library(self, texts: list[str]) -> list[list[int]]:
        return [ids for at in range(0, len(texts), 2000) for ids in super(PlainTextEncoder, self)._library(texts[at : at + 2000])]


class Aligner:
    """Tokenizes slices of text with a byte-level BPE file (A) and a SentencePiece model (B), and aligns them."""

    def __init__(self, a_path: str, b_path: str):
        self.a = PlainTextEncoder(a_path)
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_path)
        byte_of = {letter: byte for byte, letter in self.a.letters.items()}
        names = [self.a.tokenizer.id_to_token(i) or "" for i in range(self.a.tokenizer.get_vocab_size())]
        self.a_words = Vocabulary([bytes(byte_of.get(c, 0x3F) for c in name) for name in names])
        self.b_words = Vocabulary(piece_texts(b_path))
        # The ids as they are written in a text of groups: each with the sign after it, inside or at the end of its side.
        signs = [(len(names), ",|"), (self.b.get_piece_size(), ",;")]
        self.written = Vocabulary([f"{i}{sign}".encode() for n, both in signs for i in range(n) for sign in both])

    def _tokens(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(ids of A, ids of B, number of each in every text), of texts that both cover exactly."""
        filled = np.diff(bounds) > 0
        raw = data.tobytes()
        found = iter(self.b.encode([raw[i:j].decode() for i, j in zip(bounds[:-1][filled], bounds[1:][filled])], num_threads=1))
        lists = [next(found) if full else [] for full in filled]
        b_count = np.array([len(x) for x in lists], np.int64)
        b = np.fromiter((i for ids in lists for i in ids), np.int64, int(b_count.sum()))

        data = np.insert(data, bounds[:-1][filled], 0x20)  # both begin with a space
        bounds = bounds + np.concatenate([[0], np.cumsum(filled)])
        a_count, a = self.a.encode(data, bounds)
        good = filled
        for ids, count, words in ((a, a_count, self.a_words), (b, b_count, self.b_words)):
            text, first = words.join(ids), np.concatenate([[0], np.cumsum(words.size[ids])])[np.concatenate([[0], np.cumsum(count)])]
            if len(text) == len(data) and (first == bounds).all():
                wrong = np.unique(np.searchsorted(bounds, np.flatnonzero(text != data), "right") - 1)
            else:
                wrong = [d for d in range(len(count)) if not np.array_equal(text[first[d] : first[d + 1]], data[bounds[d] : bounds[d + 1]])]
            good = good & ~np.isin(np.arange(len(count)), wrong)
        a, b = a[np.repeat(good, a_count)].astype(np.int64), b[np.repeat(good, b_count)]
        return a, b, a_count * good, b_count * good

    def _digests(self, a, b, last_a, last_b, to_doc) -> list[str]:
        """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
        closed_a, closed_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        closed_a[last_a], closed_b[last_b] = 1, 1
        group_a, group_b = np.cumsum(closed_a) - closed_a, np.cumsum(closed_b) - closed_b
        item = np.empty(len(a) + len(b), np.int64)
        item[np.arange(len(a)) + np.concatenate([[0], last_b + 1])[group_a]] = 2 * a + closed_a
        item[np.arange(len(b)) + (last_a + 1)[group_b]] = 2 * (len(self.a_words.size) + b) + closed_b
        text = self.written.join(item).tobytes()
        ends = np.concatenate([[0], np.cumsum(self.written.size[item])])[to_doc].tolist()
        return [hashlib.sha256(text[i : j - 1]).hexdigest() if j > i else "" for i, j in zip(ends, ends[1:])]

    def align(self, data: np.ndarray, bounds: np.ndarray) -> tuple[dict[str, np.ndarray], list[str], np.ndarray, np.ndarray]:
        """(counts of each text, digests of its groups, A id and B id of every link in text order)."""
        a, b, n_a, n_b = self._tokens(data, bounds)
        to_a, to_b = (np.concatenate([[0], np.cumsum(n)]) for n in (n_a, n_b))
        if not len(a):
            none = np.zeros(len(n_a), np.int64)
            return dict.fromkeys(COUNTS, none), [""] * len(n_a), a, b
        link_a, link_b, last_a, last_b = merge_ends(np.cumsum(self.a_words.size[a]), np.cumsum(self.b_words.size[b]))
        per_doc = lambda tokens: np.diff(np.searchsorted(tokens, to_a))
        counts = dict(zip(COUNTS, (n_a, n_b, per_doc(last_a), per_doc(link_a))))
        return counts, self._digests(a, b, last_a, last_b, to_a + to_b), a[link_a], b[link_b]


_aligners: dict[tuple[str, str], Aligner] = {}


def _aligner(a_path: str, b_path: str) -> Aligner:
    if (a_path, b_path) not in _aligners:
        _aligners[a_path, b_path] = Aligner(a_path, b_path)
    return _aligners[a_path, b_path]


def _one_list(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _aligned_slices(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """One row a slice of texts: its documents, its different id pairs with their counts, and which pair each link is."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _aligner(a_path, b_path)
        for batch in batches:
            for ids, data, bounds in small_slices(batch, SLICE_BYTES):
                counts, digests, a, b = tokens.align(data, bounds)
                pairs, which, n = np.unique((a << 32) | b, return_inverse=True, return_counts=True)
                facts = pa.StructArray.from_arrays([ids, *(pa.array(counts[c]) for c in COUNTS), pa.array(digests)], ["doc_id", *COUNTS, "groups_sha256"])
                known = pa.StructArray.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])
                yield pa.RecordBatch.from_arrays(
                    [_one_list(facts), _one_list(known), pa.array([which.astype(np.uint32).tobytes()], pa.binary())], ["docs", "pairs", "links"]
                )

    kind = ", ".join([f"doc_id: {docs.schema['doc_id'].dataType.simpleString()}", *(f"{c}: bigint" for c in COUNTS), "groups_sha256: string"])
    return docs.mapInArrow(align, f"docs array<struct<{kind}>>, pairs array<struct<pair: bigint, n: bigint>>, links binary")


def align_tokenizers(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each text, and how usual their links are.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``a_path`` is a byte-level BPE
    file of the ``tokenizers`` library and ``b_path`` a SentencePiece model, at the same place on every
    machine. A gets the text with a space before it, as B adds one itself. Strings of special tokens
    inside a text are ordinary text.

    Returns per row ``doc_id``, the number of tokens (``n_a``, ``n_b``), of groups between common ends
    (``n_groups``) and of pairs of overlapping tokens (``n_links``); ``n_best``, the links whose id pair
    is the most frequent in the corpus for its B id, ties included; ``count_sum``, the corpus-wide
    counts of its links' id pairs, added up; and ``groups_sha256``, a digest of the groups' ids.

    Null and empty texts, and texts that one of the tokenizers doesn't reproduce byte by byte, have no
    tokens: zeros and an empty digest. Repeated rows stay and count each time.
    """
    aligned = _aligned_slices(text_of(docs, "doc_id", "text"), a_path, b_path)
    aligned = stored(aligned.withColumn("slice", F.monotonically_increasing_id()), "aligned")

    pairs = aligned.select("slice", F.posexplode("pairs").alias("spot", "found")).select("slice", "spot", "found.pair", "found.n")
    totals = pairs.groupBy("pair").agg(F.sum("n").alias("total")).withColumn("b", F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)))
    totals = stored(totals, "pair-counts")
    totals = totals.join(totals.groupBy("b").agg(F.max("total").alias("most")), "b")
    answers = pairs.join(totals, "pair").select(F.col("slice").alias("of"), "spot", "total", (F.col("total") == F.col("most")).alias("best"))

    def add(own: pa.Table, known: pa.Table) -> pa.Table:
        facts = pa.Table.from_struct_array(own["docs"].combine_chunks().flatten())
        order = np.argsort(known["spot"].to_numpy())
        links = np.frombuffer(own["links"][0].as_py(), np.uint32)
        ends = np.concatenate([[0], np.cumsum(facts["n_links"].to_numpy())])
        sums = []
        for column in ("best", "total"):
            values = known[column].to_numpy().astype(np.int64)[order]
            sums.append(np.diff(np.concatenate([[0], np.cumsum(values[links])])[ends]))
        columns = [*(facts[c] for c in ("doc_id", *COUNTS)), *map(pa.array, sums), facts["groups_sha256"]]
        return pa.table(columns, ["doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256"])

    kind = ", ".join([f"doc_id {docs.schema['doc_id'].dataType.simpleString()}", *(f"{c} bigint" for c in (*COUNTS, "n_best", "count_sum")), "groups_sha256 string"])
    both = aligned.select("slice", "docs", "links").groupBy("slice").cogroup(answers.groupBy("of"))
    return both.applyInArrow(add, kind)
