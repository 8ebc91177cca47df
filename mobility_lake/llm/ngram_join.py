"""Similarity join of documents on the Jaccard similarity of their word shingles.

Method: adaptive multi-match prefixes. All shingles stand in one global order, rare ones first.
Two sets that are similar enough share at least ``m`` shingles among the first ``p + m - 1`` of
each, where ``p`` is the usual prefix length, for any ``m``. Each document picks its own ``m``:
where its first shingles are frequent, a longer prefix with more required matches costs less
than verifying all who share one. Two documents are compared when their prefixes share as many
shingles as the smaller of their two numbers.

The order comes from counts of hashed shingles over all documents, in a table of fixed size. It
affects only the cost: any order gives the same links.

Groups of copies stay cheap without dropping anything. Documents with equal shingle sets are one
node. Long posting lists first link neighbours in a few shuffled orders; later only pairs that
are not connected yet are compared, because a link inside a group can't change it.

Before any texts travel, pairs are held against odd sketches: bit i of a set's sketch says whether
an odd number of its shingles fall in class i. Two sketches never differ in more bits than the sets
differ in shingles, so pairs that differ too much are turned down without losing a link. In a short
sketch all large sets look alike, so they have a second one that grows with the set. It is read only for
pairs that the short one leaves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from mobility_lake.llm.components import connected_groups
from mobility_lake.llm.tables import partitions, stored, text_of
from mobility_lake.llm.words import Words, find_words, mix, slices

COUNT_BITS = 20
COUNT_PARTS = 64
MAX_MATCHES = 16
VERIFY_COST = 50
ORDERS = 4
LINK_ROUNDS = 2
SKETCH_LONGS = 8


def shingle_sets(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(document, hash) of every distinct shingle, by document; short documents have one shingle."""
    start, hashes = words.runs(length)
    owner = np.searchsorted(words.first, start, "right") - 1
    short = np.flatnonzero((words.counts > 0) & (words.counts < length))
    if len(short):
        whole = [mix(words.hashes[words.first[d] : words.first[d + 1]] * np.uint64(2) + np.uint64(1)) for d in short]
        tails = np.array([np.bitwise_xor.reduce(mix(w + np.arange(1, len(w) + 1, dtype=np.uint64))) for w in whole])
        owner, hashes = np.concatenate([owner, short]), np.concatenate([hashes, tails])
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    return owner[new], hashes[new]


def _shingle_counts(docs: DataFrame, length: int) -> np.ndarray:
    """How many documents hold a shingle of each hash class, over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            for _, _, data, bounds in slices(batch.column(0)):
                _, hashes = shingle_sets(find_words(data, bounds, lower=True), length)
                total += np.bincount((hashes >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=len(total))
        parts = [part.tobytes() for part in np.split(total, COUNT_PARTS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(COUNT_PARTS), pa.int32()), pa.array(parts, pa.binary())], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["part", "counts"]
        )

    kind = "part int, counts binary"
    summed = docs.select("text").mapInArrow(count, kind).repartition(COUNT_PARTS, "part").mapInArrow(add, kind)
    total = np.zeros((COUNT_PARTS, (1 << COUNT_BITS) // COUNT_PARTS), np.int64)
    for row in summed.collect():  # 8 MB, whatever the input
        total[row.part] = np.frombuffer(row.counts, np.int64)
    return total.reshape(-1)


def _prefixes(owner, hashes, sizes, counts, numerator, denominator):
    """Each document's chosen number of matches, and the (document, shingle) rows of its prefix."""
    often = counts[(hashes >> np.uint64(64 - COUNT_BITS)).astype(np.int64)]
    order = np.lexsort((hashes, often, owner))
    hashes, often = hashes[order], often[order].astype(np.float64)
    first = np.concatenate([[0], np.cumsum(sizes)])
    shortest = sizes - -(-numerator * sizes // denominator) + 1
    sums = np.concatenate([[0.0], np.cumsum(often)])
    need, best = np.ones(len(sizes), np.int64), np.full(len(sizes), np.inf)
    for m in range(1, MAX_MATCHES + 1):
        to = np.minimum(shortest + m - 1, sizes)
        shared = sums[first[:-1] + to] - sums[first[:-1]]
        cost = to + shared * (1 + VERIFY_COST / m)
        better = (cost < best) & ((m == 1) | (shortest + m - 1 <= sizes))
        need[better], best[better] = m, cost[better]
    length = np.where(sizes > 0, np.minimum(shortest + need - 1, sizes), 0)
    rank = np.arange(len(hashes)) - np.repeat(first[:-1], sizes)
    return need, np.repeat(np.arange(len(sizes)), sizes)[rank < np.repeat(length, sizes)], hashes[rank < np.repeat(length, sizes)]


def _nodes(owner: np.ndarray, hashes: np.ndarray, n_docs: int) -> tuple[np.ndarray, np.ndarray]:
    """Size of each document's shingle set, and a digest that equal sets share (0: empty)."""
    sizes = np.bincount(owner, minlength=n_docs)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes))])
    first = np.concatenate([[0], np.cumsum(sizes)])
    digest = mix(sums[first[1:]] - sums[first[:-1]] + sizes.astype(np.uint64)) | np.uint64(1)
    return sizes, np.where(sizes > 0, digest, np.uint64(0)).view(np.int64)


def _sketches(owner: np.ndarray, hashes: np.ndarray, longs: np.ndarray) -> pa.Array:
    """The odd sketch of each document's shingle set, as so many ``longs`` (0 or a power of two)."""
    first = np.concatenate([[0], np.cumsum(longs)])
    wanted = longs[owner] > 0
    owner, hashes = owner[wanted], hashes[wanted]
    place = 64 * first[owner] + (hashes % (64 * longs[owner]).astype(np.uint64)).astype(np.int64)
    odd = (np.bincount(place, minlength=64 * first[-1]) & 1).astype(np.uint8)
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(np.packbits(odd).view(np.int64)))


def _long_sketches(owner: np.ndarray, hashes: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Sketches with one to two bits a shingle of the sets that are too large for the short ones."""
    longs = 1 << np.ceil(np.log2(np.maximum(sizes, 64) / 64)).astype(np.int64)
    return _sketches(owner, hashes, np.where(longs > SKETCH_LONGS // 2, longs, 0))


def _describe(docs: DataFrame, length: int, similarity: tuple[int, int], counts) -> DataFrame:
    """Per document: its node, set size, required matches and sketches."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, to, data, bounds in slices(batch.column("text")):
                owner, hashes = shingle_sets(find_words(data, bounds, lower=True), length)
                sizes, node = _nodes(owner, hashes, to - row)
                need, _, _ = _prefixes(owner, hashes, sizes, counts.value, *similarity)
                ids = [batch.column(i).slice(row, to - row) for i in range(2)]
                sketches = [_sketches(owner, hashes, np.full(to - row, SKETCH_LONGS)), _long_sketches(owner, hashes, sizes)]
                yield pa.RecordBatch.from_arrays(
                    [*ids, pa.array(node), pa.array(sizes), pa.array(need), *sketches],
                    ["doc_id", "text_key", "node", "size", "need", "sketch", "long_sketch"],
                )

    kind = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_key bigint, node bigint, size bigint, need bigint, sketch array<bigint>, long_sketch array<bigint>"
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(describe, kind)


def _postings(docs: DataFrame, length: int, similarity: tuple[int, int], counts) -> DataFrame:
    """(token, node) of every prefix shingle that at least two nodes share.

    Rows travel packed: one row carries all that a stretch of documents has for one bucket of
    hashes, 12 bytes a shingle. There are several buckets to a shuffle partition, so that a
    bucket stays small when the session's partitions suit its data.
    """
    buckets = 4 * partitions(docs)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, bounds in slices(batch.column(0), 8 << 20):
                kept = []
                for a in _spans(bounds, 1 << 20):
                    part = bounds[a[0] : a[1] + 1]
                    owner, hashes = shingle_sets(find_words(data[part[0] : part[-1]], part - part[0], lower=True), length)
                    sizes, node = _nodes(owner, hashes, a[1] - a[0])
                    _, owner, hashes = _prefixes(owner, hashes, sizes, counts.value, *similarity)
                    kept.append((hashes, node[owner]))
                hashes, nodes = (np.concatenate(x) for x in zip(*kept))
                tokens = (hashes & np.uint64(0xFFFFFFFF)).astype(np.uint32)
                bucket = ((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                found, at = np.unique(bucket[order], return_index=True)
                cuts = [*at, len(order)]
                packed = [[x[order[i:j]].tobytes() for i, j in zip(cuts, cuts[1:])] for x in (tokens, nodes)]
                yield pa.RecordBatch.from_arrays([pa.array(found), *(pa.array(x, pa.binary()) for x in packed)], ["bucket", "tokens", "nodes"])

    def match(table: pa.Table) -> pa.Table:
        tokens = np.concatenate([np.frombuffer(x, np.uint32) for x in table["tokens"].to_pylist()])
        nodes = np.concatenate([np.frombuffer(x, np.int64) for x in table["nodes"].to_pylist()])
        order = np.lexsort((nodes, tokens))
        tokens, nodes = tokens[order], nodes[order]
        new = np.ones(len(tokens), bool)
        new[1:] = (tokens[1:] != tokens[:-1]) | (nodes[1:] != nodes[:-1])  # copies count once
        tokens, nodes = tokens[new], nodes[new]
        same = np.concatenate([[False], tokens[1:] == tokens[:-1], [False]])
        shared = same[1:] | same[:-1]
        token = tokens[shared].astype(np.int64) + (int(table["bucket"][0].as_py()) << 32)
        return pa.table({"token": token, "node": nodes[shared]})

    packed = docs.select("text").mapInArrow(emit, "bucket int, tokens binary, nodes binary")
    return packed.groupBy("bucket").applyInArrow(match, "token bigint, node bigint")


def _spans(bounds: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    row = 0
    while row < len(bounds) - 1:
        to = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, "right")) - 1)
        yield row, to
        row = to


def _texts_of(pairs: DataFrame, docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, text) of the nodes in ``pairs``.

    The wanted rows are picked by their keys before any text is moved.
    """
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = stored(nodes.join(ends, "node").select("node", F.xxhash64("doc.doc_id", "doc.text_key").alias("row_key")), "wanted")
    rows = docs.select(F.xxhash64("doc_id", F.xxhash64("text")).alias("row_key"), "text")
    rows = rows.join(wanted.select("row_key"), "row_key", "left_semi")
    return rows.join(wanted, "row_key").select("node", "text").dropDuplicates(["node"])


def _still_near(pairs: DataFrame, nodes: DataFrame, similarity: tuple[int, int]) -> DataFrame:
    """The pairs (a, b) whose long sketches leave room for the wanted similarity, or that lack one."""
    numerator, denominator = similarity
    for end in "ab":
        pairs = pairs.join(nodes.select(F.col("node").alias(end), F.col("size").alias(f"size_{end}"), F.col("long_sketch").alias(f"long_{end}")), end)
    shared = pairs.withColumn("longs", F.least(F.size("long_a"), F.size("long_b")))
    # Sets of similar size have sketches of one length, or one of twice the other: its halves are then laid together.
    one, two = (f"if(size(long_{end}) = 2 * longs, zip_with(slice(long_{end}, 1, longs), slice(long_{end}, longs + 1, longs), (x, y) -> x ^ y), long_{end})" for end in "ab")
    differ = f"aggregate(zip_with({one}, {two}, (x, y) -> bit_count(x ^ y)), 0, (s, d) -> s + d)"
    near = f"{denominator + numerator} * {differ} <= {denominator - numerator} * (size_a + size_b)"
    return shared.where(f"longs = 0 or greatest(size(long_a), size(long_b)) > 2 * longs or {near}").select("a", "b")


def _similar(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, length: int, similarity: tuple[int, int]) -> DataFrame:
    """The pairs (a, b) of nodes whose shingle sets are similar enough, compared whole."""
    numerator, denominator = similarity
    pairs = stored(_still_near(pairs, nodes, similarity), "pairs")
    texts = _texts_of(pairs, docs, nodes)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for i in range(0, batch.num_rows, 64):
                part = batch.slice(i, 64)
                both = pa.chunked_array([part.column("text_a"), part.column("text_b")])
                sets = []
                for _, _, data, bounds in slices(both):
                    owner, hashes = shingle_sets(find_words(data, bounds, lower=True), length)
                    sets += np.split(hashes, np.searchsorted(owner, np.arange(1, len(bounds) - 1)))
                for x, y in zip(sets[: part.num_rows], sets[part.num_rows :]):
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    good.append(denominator * common >= numerator * (len(x) + len(y) - common))
            keep = pa.array(good, pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column("a").filter(keep), batch.column("b").filter(keep)], ["a", "b"])

    first = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b").mapInArrow(verify, "a bigint, b bigint")


def _labelled(postings: DataFrame, links: DataFrame | None) -> tuple[DataFrame, DataFrame | None]:
    """Postings with the group each node belongs to so far, without lists that one group fills."""
    if links is None:
        return postings.withColumn("label", F.col("node")), None
    labels = connected_groups(links)
    joined = postings.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    mixed = joined.groupBy("token").agg(F.min("label").alias("x"), F.max("label").alias("y")).where("x < y").select("token")
    return joined.join(mixed, "token", "left_semi"), labels


def similar_groups(docs: DataFrame, shingle: int = 5, similarity: tuple[int, int] = (80, 100)) -> DataFrame:
    """Group the documents linked by similar word shingles.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Words are lower-cased (A-Z).
    A document's set holds its distinct runs of ``shingle`` words, or its whole word sequence
    when it has fewer. Two documents link when intersection / union is at least ``similarity``
    (a fraction given as two integers).

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    doc_id reachable by links; null if all those ids are null), ``is_first`` (true for one row of
    each group, the one to keep) and ``text_key`` (xxhash64 of the text). Null, empty and wordless texts have no shingles and
    link with nothing. Repeated rows are separate members of the same group, and an empty table
    gives an empty result.
    """
    docs = text_of(docs, "doc_id", "text")
    counts = _shingle_counts(docs, shingle)
    counts = docs.sparkSession.sparkContext.broadcast(np.maximum(counts - int(counts.mean()), 0).astype(np.int32))
    members = stored(_describe(docs, shingle, similarity, counts), "members")
    nodes = members.where("size > 0").groupBy("node").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_key")).alias("doc"),
        F.first("size").alias("size"), F.first("need").alias("need"), F.first("sketch").alias("sketch"),
        F.first("long_sketch").alias("long_sketch"),
    )
    nodes = stored(nodes, "nodes")
    postings = stored(_postings(docs, shingle, similarity, counts), "postings")

    links = labels = None
    for turn in range(LINK_ROUNDS):
        rows, labels = _labelled(postings, links)
        spot = F.xxhash64("node", F.pmod("token", F.lit(ORDERS)), F.lit(turn))
        line = "partition by token order by spot, node"
        near = rows.withColumn("spot", spot).selectExpr(
            "node", "label", f"lag(node) over ({line}) as other", f"lag(label) over ({line}) as other_label"
        )
        pairs = near.where("label <> other_label").select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()
        pairs = pairs.join(_facts(nodes, "a"), "a").join(_facts(nodes, "b"), "b").where(_may_link(similarity)).select("a", "b")
        found = _similar(pairs, docs, nodes, shingle, similarity)
        links = stored(found if labels is None else found.union(_as_links(labels)), "similar")

    rows, labels = _labelled(postings, links)
    one = rows.select("token", F.col("node").alias("a"), F.col("label").alias("label_a")).join(_facts(nodes, "a"), "a")
    two = rows.select("token", F.col("node").alias("b"), F.col("label").alias("label_b")).join(_facts(nodes, "b"), "b")
    pairs = one.join(two, "token").where("a < b and label_a <> label_b").where(_may_link(similarity))
    pairs = pairs.groupBy("a", "b").agg(F.count("*").alias("shared"), F.first(F.least("need_a", "need_b")).alias("need"))
    links = _similar(pairs.where("shared >= need").select("a", "b"), docs, nodes, shingle, similarity).union(_as_links(labels))

    labels = connected_groups(stored(links, "similar"))
    groups = nodes.select("node", "doc").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    firsts = groups.groupBy("label").agg(F.min("doc").alias("first"))
    groups = groups.join(firsts, "label").select("node", "first")
    joined = members.join(groups, "node", "left")
    # One row of a group is the one to keep, also where rows repeat.
    kept = F.row_number().over(_same_row()) == 1
    is_head = F.col("first").isNull() | (F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key")))
    heads = joined.where(is_head).withColumn("is_first", F.col("first").isNull() | kept)
    rest = joined.where(~is_head).withColumn("is_first", F.lit(False))
    return heads.union(rest).select(
        "doc_id", F.col("size").alias("n_shingles"), F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
        "is_first", "text_key",
    )


def _same_row():
    from pyspark.sql import Window

    return Window.partitionBy("doc_id", "text_key").orderBy("node")


def _facts(nodes: DataFrame, end: str) -> DataFrame:
    """What a pair's check needs to know of its end ``a`` or ``b``."""
    return nodes.select(F.col("node").alias(end), *(F.col(c).alias(f"{c}_{end}") for c in ("size", "need", "sketch")))


def _may_link(similarity: tuple[int, int]) -> str:
    """Whether sizes and sketches of sets a and b leave room for the wanted similarity."""
    numerator, denominator = similarity
    differ = " + ".join(f"bit_count(sketch_a[{i}] ^ sketch_b[{i}])" for i in range(SKETCH_LONGS))
    sizes = f"{denominator} * least(size_a, size_b) >= {numerator} * greatest(size_a, size_b)"
    return f"{sizes} and {denominator + numerator} * ({differ}) <= {denominator - numerator} * (size_a + size_b)"


def _as_links(labels: DataFrame) -> DataFrame:
    return labels.where("node <> label").select(F.col("node").alias("a"), F.col("label").alias("b"))


def keep_one_of_each_group(docs: DataFrame, shingle: int = 5, similarity: tuple[int, int] = (80, 100)) -> DataFrame:
    """``docs`` with one row of each group of similar documents: the one with the smallest doc_id.

    Documents without words all stay. Of rows equal in doc_id and text one stays.
    """
    groups = similar_groups(docs, shingle, similarity)
    heads = groups.where("is_first").select(F.xxhash64("doc_id", "text_key").alias("group_head"))
    rows = docs.withColumn("group_row", F.xxhash64("doc_id", F.xxhash64("text")))
    kept = rows.join(heads, F.col("group_row") == F.col("group_head"), "left_semi")
    worded = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    # Each row is its own group where there are no words.
    spread = F.when(worded, 0).otherwise(F.monotonically_increasing_id())
    return kept.withColumn("group_spread", spread).dropDuplicates(["group_row", "group_spread"]).select(*(f"`{c}`" for c in docs.columns))
