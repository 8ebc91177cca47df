"""Draw the documents that look most like a target set, by importance resampling.

Every text is a bag of its words and pairs of neighbouring words, hashed into buckets. A bucket's
gain says how much more often the target set uses it than the corpus does. A document's weight is
the mean gain of its bag, looked up in an array of gains. Adding Gumbel noise that depends only on
the document and a seed, and taking the highest scores, draws without replacement in proportion to
the exponential of the weights.

Scores are stored. The score that parts drawn documents from the rest is found by bisection, one
exact count a step; documents tied at it are parted by bisecting their ids in the same way. Only the
drawn rows are then dealt out by range of score and numbered.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from mobility_lake.llm.tables import partitions, stored, text_of
from mobility_lake.llm.words import Words, find_words, slices

BUCKETS = 10_000
MIN_WORDS = 20
NOISE_SCALE = 1000  # gains, weights and scores are in thousandths

# Letters are folded to lower case; everything but ASCII letters, digits and non-ASCII bytes parts words.
_FOLD = np.full(256, 0x20, np.uint8)
for _kept in (range(ord("0"), ord("9") + 1), range(ord("a"), ord("z") + 1), range(0x80, 0x100)):
    _FOLD[_kept] = _kept
_FOLD[ord("A") : ord("Z") + 1] = range(ord("a"), ord("z") + 1)

_STEP = np.array([zlib.crc32(bytes([b]), 0xFFFFFFFF) ^ 0xFFFFFFFF for b in range(256)], np.uint32)
_LONG = 64  # bytes of a word that are taken together with those of all other words


def _add_bytes(crc: np.ndarray, data: np.ndarray) -> np.ndarray:
    """The CRC-32 states after one more byte each."""
    return _STEP[(crc ^ data) & np.uint32(0xFF)] ^ (crc >> np.uint32(8))


def span_crcs(data: np.ndarray, start: np.ndarray, end: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
    """CRC-32 of every span of bytes, or of ``before``'s texts (given by their CRC-32) and the span."""
    order = np.argsort(start - end, kind="stable")  # longest first
    start, size = start[order], (end - start)[order]
    crc = np.full(len(start), 0xFFFFFFFF, np.uint32) if before is None else ~before[order]
    for at in range(min(int(size[0]), _LONG) if len(size) else 0):
        n = int(np.searchsorted(-size, -at))
        crc[:n] = _add_bytes(crc[:n], data[start[:n] + at])
    for i in range(int(np.searchsorted(-size, -_LONG))):
        crc[i] = ~np.uint32(zlib.crc32(data[start[i] + _LONG : start[i] + size[i]], int(~crc[i])))
    found = np.empty_like(crc)
    found[order] = ~crc
    return found


def text_features(texts: pa.Array) -> Iterator[tuple[Words, np.ndarray, np.ndarray]]:
    """(words, document, bucket) of the features of each slice of texts."""
    for _, _, data, bounds in slices(texts):
        words = find_words(_FOLD[data], bounds)
        owner = np.repeat(np.arange(len(bounds) - 1), words.counts)
        single = span_crcs(words.data, words.start, words.end)
        first = np.flatnonzero(owner[1:] == owner[:-1])
        spaced = ~_add_bytes(~single[first], np.full(len(first), 0x20, np.uint8))
        pair = span_crcs(words.data, words.start[first + 1], words.end[first + 1], spaced)
        yield words, np.concatenate([owner, owner[first]]), (np.concatenate([single, pair]) % BUCKETS).astype(np.int64)


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all ``text`` fall in each bucket: one row a task and bucket is summed."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, _, bucket in text_features(batch.column("text")):
                total += np.bincount(bucket, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    total = np.zeros(BUCKETS, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row.bucket] = row.n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's smoothed share of the target's features to that of the corpus's."""
    all_corpus, all_target = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    ratios = (float((t + 1) * all_corpus) / float((s + 1) * all_target) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(NOISE_SCALE * math.log(r)) for r in ratios], np.int64)


def _weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every row."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for words, doc, bucket in text_features(batch.column("text")):
                n = np.bincount(doc, minlength=len(words.counts))
                total = np.bincount(doc, gains[bucket], len(words.counts)).astype(np.int64)
                ids = batch.column("doc_id").slice(row, len(n))
                row += len(n)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(words.counts), pa.array(n), pa.array(total // np.maximum(n, 1))], ["doc_id", "n_words", "n_features", "weight"]
                )

    return docs.mapInArrow(weigh, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def _noise(seed: int) -> Column:
    """Gumbel noise that depends on the seed and the doc_id only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-NOISE_SCALE * F.log(-F.log(share))).cast("long")


def _bisect(rows: DataFrame, column: str, wanted: int) -> tuple[int, int]:
    """The least value that at least ``wanted`` rows don't exceed, and how many rows are below it."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    below = 0
    while low < high:
        middle = (low + high) // 2
        n = rows.where(F.col(column) <= middle).count()
        if n >= wanted:
            high = middle
        else:
            low, below = middle + 1, n
    return low, below


def _drawn(rows: DataFrame, wanted: int) -> Column:
    """Which ``rows`` are the first ``wanted`` by ``place``, then ``key``, then ``row``."""
    ahead, tied = F.lit(False), F.lit(True)
    for column in ("place", "key", "row"):
        if wanted <= 0:
            break
        cut, below = _bisect(rows.where(tied), column, wanted)
        ahead = ahead | (tied & (F.col(column) < cut))
        tied, wanted = tied & (F.col(column) == cut), wanted - below
        if rows.where(tied).count() == wanted:
            return ahead | tied
    return ahead


def resample_to_target(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = MIN_WORDS, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents, preferring those that read like the texts of ``target``.

    ``docs`` has ``doc_id`` (an integer) and ``text``, ``target`` has ``text``; other columns are
    ignored. Documents of fewer than ``min_words`` words are never drawn and don't count towards the
    percentage. Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row;
    ``rank`` counts the drawn ones from 1 by falling score, ties by doc_id (null last), and is null
    for the others.

    Null, empty and wordless texts have no features and weight 0. Repeated rows are documents of
    their own with equal scores; which of them is drawn at the cut is arbitrary. An empty target gives
    nearly even weights, and an empty table an empty result.
    """
    docs = text_of(docs, "doc_id", "text")
    gains = bucket_gains(bucket_counts(docs), bucket_counts(text_of(target, "text")))
    scored = _weights(docs.withColumn("doc_id", F.col("doc_id").cast("long")), gains)
    scored = scored.withColumn("score", F.col("weight") + _noise(seed))
    # ``place`` and ``key`` sort as the ranks do; ``row`` tells equal rows apart once they are stored.
    scored = scored.select("*", (-F.col("score")).alias("place"), F.coalesce("doc_id", F.lit(2**63 - 1)).alias("key"), F.monotonically_increasing_id().alias("row"))
    scored = stored(scored, "scores")

    able = scored.where(F.col("n_words") >= min_words)
    drawn = F.coalesce((F.col("n_words") >= min_words) & _drawn(able, percent * able.count() // 100), F.lit(False))
    order = ("place", "key", "row")
    ranges = scored.where(drawn).repartitionByRange(partitions(docs), *order).sortWithinPartitions(*order)
    ranges = stored(ranges.withColumn("spot", F.monotonically_increasing_id()), "drawn")  # the range, then the place in it
    part = F.shiftright("spot", 33)
    sizes = ranges.groupBy(part.alias("part")).count()
    earlier = sizes.select("part", (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("earlier"))  # a row a range
    ranked = ranges.withColumn("part", part).join(earlier, "part")
    ranked = ranked.withColumn("rank", F.col("earlier") + F.col("spot").bitwiseAND(F.lit((1 << 33) - 1)) + 1)
    columns = ("doc_id", "n_features", "weight", "score")
    return ranked.select(*columns, "rank").union(scored.where(~drawn).select(*columns, F.lit(None).cast("long")))
