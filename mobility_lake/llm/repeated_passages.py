"""Remove word passages that occur more than once in a corpus.

Method: level-wise doubling. Short runs are looked up first; only those that repeat are extended to
twice their length, and only windows whose every tested part repeated are compared at full length.

Which short runs to look up follows from the text alone: of each window, the run with the smallest
hash (its anchor). Equal windows have equal anchors, so nothing is missed, while only about one
word in fourteen starts an anchor. Equal parts and equal windows also meet in the bucket of their
anchor, where a row carries all that a stretch of documents has for it, packed as arrays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from mobility_lake.llm.tables import partitions, stored
from mobility_lake.llm.words import Words, find_words, slices, span_hashes

WINDOW = 35
RIGHT, LEFT = 1, 2
PACK_BYTES = 8 << 20
# An anchor's position rides in the low bits of its hash while the smallest is sought.
_PLACE_BITS = np.uint64(28)


def _anchors(words: Words, window: int, short: int) -> tuple[np.ndarray, np.ndarray]:
    """(window start, anchor start) of every window of ``window`` words; anchors have ``short``."""
    n = len(words.hashes)
    start, _ = words.runs(window)
    if not len(start):
        return start, start
    at, hashes = words.runs(short)
    least = np.full(n, np.uint64(2**64 - 1))
    least[at] = (hashes >> _PLACE_BITS << _PLACE_BITS) | at.astype(np.uint64)
    span, reach = 1, window - short + 1
    while span < reach:  # the smallest of the next ``span`` values, doubled up to ``reach``
        step = min(span, reach - span)
        least[: n - step] = np.minimum(least[: n - step], least[step:])
        span += step
    return start, (least[start] & np.uint64((1 << int(_PLACE_BITS)) - 1)).astype(np.int64)


def _bucketed(anchor_hash: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of rows by bucket, the buckets present, and where each begins."""
    bucket = ((anchor_hash >> np.uint64(40)) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    found, at = np.unique(bucket[order], return_index=True)
    return order, found, np.append(at, len(order))


def _packed(buckets: np.ndarray, cuts: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    blobs = [pa.array([x[i:j].tobytes() for i, j in zip(cuts, cuts[1:])], pa.binary()) for x in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array(buckets, pa.int32()), *blobs], ["bucket", *columns])


def _unpacked(table: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table[column].to_pylist()), kind)


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs at least twice."""
    _, back, times = np.unique(keys, return_inverse=True, return_counts=True)
    return times[back] > 1


def _by_row(rows: np.ndarray, **values: np.ndarray) -> pa.Table:
    """One row per document with its values packed."""
    order = np.argsort(rows, kind="stable")
    found, at = np.unique(rows[order], return_index=True)
    cuts = np.append(at, len(order))
    packed = {name: pa.array([x[order[i:j]].tobytes() for i, j in zip(cuts, cuts[1:])], pa.binary()) for name, x in values.items()}
    return pa.table({"row_key": pa.array(found, pa.int64()), **packed})


def _repeated_anchors(docs: DataFrame, window: int, short: int, buckets: int) -> DataFrame:
    """(row_key, places, sides): anchors that repeat, and on which sides they do at twice the length."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("row_key").to_numpy()
            for row, _, data, bounds in slices(batch.column("text")):
                words = find_words(data, bounds)
                place = np.unique(_anchors(words, window, short)[1])
                if not len(place):
                    continue
                doc = np.searchsorted(words.first, place, "right") - 1
                anchor = span_hashes(words.hashes, place, place + short)
                # Where a document ends before twice the length, what there is stands for it.
                right = span_hashes(words.hashes, place, np.minimum(place + 2 * short, words.first[doc + 1]))
                left = span_hashes(words.hashes, np.maximum(place - short, words.first[doc]), place + short)
                order, found, cuts = _bucketed(anchor, buckets)
                columns = {
                    "anchors": anchor, "rights": right.astype(np.uint32), "lefts": left.astype(np.uint32),
                    "rows": keys[row + doc], "places": (place - words.first[doc]).astype(np.int32),
                }
                yield _packed(found, cuts, {name: x[order] for name, x in columns.items()})

    def match(table: pa.Table) -> pa.Table:
        anchor, rows, places = _unpacked(table, "anchors", np.uint64), _unpacked(table, "rows", np.int64), _unpacked(table, "places", np.int32)
        again = np.flatnonzero(_repeats(anchor))
        anchor, rows, places = anchor[again], rows[again], places[again]
        sides = np.zeros(len(again), np.uint8)
        for side, column in ((RIGHT, "rights"), (LEFT, "lefts")):
            sides[_repeats(anchor + _unpacked(table, column, np.uint32)[again])] |= side
        some = sides > 0
        return _by_row(rows[some], places=places[some], sides=sides[some])

    packed = docs.mapInArrow(emit, "bucket int, anchors binary, rights binary, lefts binary, rows binary, places binary")
    found = packed.groupBy("bucket").applyInArrow(match, "row_key bigint, places binary, sides binary")
    return found.groupBy("row_key").agg(F.collect_list(F.struct("places", "sides")).alias("anchors"))


def _repeated_windows(docs: DataFrame, window: int, short: int, buckets: int) -> DataFrame:
    """(row_key, starts): windows that repeat at full length, among those with repeated anchors.

    ``docs`` carries each document's repeated anchors. Windows that share an anchor are
    consecutive, so they travel as one entry with a hash each.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, anchors = batch.column("row_key").to_numpy(), batch.column("anchors")
            for row, to, data, bounds in slices(batch.column("text")):
                words = find_words(data, bounds)
                sides = np.zeros(len(words.hashes) + 1, np.uint8)
                for i, found in enumerate(anchors.slice(row, to - row).to_pylist()):
                    for part in found:
                        sides[words.first[i] + np.frombuffer(part["places"], np.int32)] = np.frombuffer(part["sides"], np.uint8)
                start, anchor = _anchors(words, window, short)
                offset = anchor - start
                fits = sides[anchor] > 0
                fits &= (offset + 2 * short > window) | (sides[anchor] & RIGHT > 0)
                fits &= (offset < short) | (sides[anchor] & LEFT > 0)
                start, anchor = start[fits], anchor[fits]
                if not len(start):
                    continue
                new = np.ones(len(start), bool)
                new[1:] = (anchor[1:] != anchor[:-1]) | (start[1:] != start[:-1] + 1)
                head = np.flatnonzero(new)
                size = np.diff(np.append(head, len(start)))
                doc = np.searchsorted(words.first, start[head], "right") - 1
                gram = span_hashes(words.hashes, anchor[head], anchor[head] + short)
                hashes = span_hashes(words.hashes, start, start + window)
                order, found, cuts = _bucketed(gram, buckets)
                ends = np.concatenate([[0], np.cumsum(size[order])])
                spread = np.repeat(head[order] - ends[:-1], size[order]) + np.arange(len(start))
                entries = {
                    "anchors": gram[order], "rows": keys[row + doc][order],
                    "starts": (start[head] - words.first[doc]).astype(np.int32)[order], "sizes": size.astype(np.int32)[order],
                }
                packed = _packed(found, cuts, entries)
                blobs = [hashes[spread[ends[i] : ends[j]]].tobytes() for i, j in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays([*packed.columns, pa.array(blobs, pa.binary())], [*packed.schema.names, "hashes"])

    def match(table: pa.Table) -> pa.Table:
        size = _unpacked(table, "sizes", np.int32)
        first = np.concatenate([[0], np.cumsum(size)])
        again = _repeats(_unpacked(table, "hashes", np.uint64))
        start = np.repeat(_unpacked(table, "starts", np.int32) - first[:-1], size) + np.arange(first[-1])
        return _by_row(np.repeat(_unpacked(table, "rows", np.int64), size)[again], starts=start[again].astype(np.int32))

    packed = docs.mapInArrow(emit, "bucket int, anchors binary, rows binary, starts binary, sizes binary, hashes binary")
    found = packed.groupBy("bucket").applyInArrow(match, "row_key bigint, starts binary")
    return found.groupBy("row_key").agg(F.collect_list("starts").alias("starts"))


def _without(docs: DataFrame, window: int) -> DataFrame:
    """Join the words outside repeated windows with single spaces."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, to, data, bounds in slices(batch.column("text")):
                words = find_words(data, bounds)
                change = np.zeros(len(words.hashes) + 1, np.int64)
                for i, found in enumerate(batch.column("starts").slice(row, to - row).to_pylist()):
                    for part in found or ():
                        start = words.first[i] + np.frombuffer(part, np.int32)
                        np.add.at(change, start, 1)
                        np.add.at(change, start + window, -1)
                kept = np.cumsum(change[:-1]) == 0
                start, size = words.start[kept], (words.end - words.start)[kept] + 1
                ends = np.cumsum(size)
                place = np.repeat(start - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)
                out = np.append(data, np.uint8(0x20))[place]
                out[ends - 1] = 0x20
                n_kept = np.concatenate([[0], np.cumsum(kept)])[words.first]
                cuts = np.concatenate([[0], ends])[n_kept]
                raw = out.tobytes()
                texts = [raw[i : max(i, j - 1)] for i, j in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(row, to - row), pa.array(words.counts, pa.int64()),
                        pa.array(words.counts - np.diff(n_kept), pa.int64()), pa.array([t.decode() for t in texts], pa.string()),
                        pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string()),
                    ],
                    ["doc_id", "n_words", "n_removed", "kept_text", "kept_sha256"],
                )

    kind = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words bigint, n_removed bigint, kept_text string, kept_sha256 string"
    return docs.select("doc_id", "text", "starts").mapInArrow(clean, kind)


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every word covered by a run of ``window`` words that also starts anywhere else.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Runs lie within one document
    and are judged on the texts as given; the other occurrence may be in the same document and may
    overlap. All occurrences go, the first one too. ``window`` is at least 4.

    Returns a row per input row: ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (kept words
    joined by single spaces) and its ``kept_sha256``. A null text has no words. Repeated rows are
    occurrences of each other. An empty table gives an empty result.
    """
    short, buckets = -(-window // 4), 4 * partitions(docs)
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    anchors = stored(_repeated_anchors(docs.select("row_key", "text"), window, short, buckets), "anchors")
    marked = docs.select("row_key", "text").join(anchors, "row_key")
    windows = stored(_repeated_windows(marked, window, short, buckets), "windows")
    return _without(docs.join(windows, "row_key", "left"), window)
