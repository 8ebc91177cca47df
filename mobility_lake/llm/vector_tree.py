"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample and every vector is filed in one of its leaves. A search
walks the tree best bin first: a priority queue holds the branches seen so far by the distance of
their centres, and the nearest is opened next. How many leaves a search visits is calibrated on
sampled queries with known neighbours, by widening until the wanted recall is reached.

The visits of all queries then become rows that meet the leaves' vectors in a join, so the search
is spread over the cluster. Of equal vectors only the first few ids can ever be among the nearest;
the others are left out, and what remains of a large leaf is searched in blocks.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from mobility_lake.llm.tables import stored

SAMPLE_ROWS = 20_000
BRANCHES = 8
LEAF_ROWS = 64
CALIBRATION_QUERIES = 200
RECALL = 0.97
BLOCK_ROWS = 4096
VISIT_ROWS = 10_000
QUERY_ROWS = 256
ROUNDING = 1e-12


class Tree:
    """Centres of a k-means hierarchy: node i has the children ``children[i]``; leaves have none."""

    def __init__(self, rows: np.ndarray, seed: int = 0):
        self.rng = np.random.default_rng(seed)
        self.centres, self.children, self.leaf = [rows.mean(axis=0)], [[]], {}
        self._split(0, rows)
        self.centres = np.array(self.centres)
        self.leaf = {node: i for i, node in enumerate(n for n, below in enumerate(self.children) if not below)}

    def _split(self, node: int, rows: np.ndarray) -> None:
        if len(rows) <= LEAF_ROWS:
            return
        centres = rows[self.rng.choice(len(rows), BRANCHES, replace=False)]
        for _ in range(12):
            near = ((rows**2).sum(1)[:, None] - 2 * rows @ centres.T + (centres**2).sum(1)).argmin(axis=1)
            centres = np.array([rows[near == i].mean(axis=0) if (near == i).any() else centres[i] for i in range(BRANCHES)])
        used = [i for i in range(BRANCHES) if (near == i).any()]
        if len(used) < 2:  # all rows alike
            return
        for i in used:
            self.centres.append(centres[i])
            self.children.append([])
            self.children[node].append(len(self.centres) - 1)
            self._split(len(self.centres) - 1, rows[near == i])

    def file(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row, by the nearest centre at every level."""
        node = np.zeros(len(rows), np.int64)
        pending = [0]
        while pending:
            at = pending.pop()
            here = np.flatnonzero(node == at)
            below = np.array(self.children[at], np.int64)
            if len(below) and len(here):
                centres = self.centres[below]
                node[here] = below[((centres**2).sum(1) - 2 * rows[here] @ centres.T).argmin(axis=1)]
                pending += below.tolist()
        return np.array([self.leaf[n] for n in node.tolist()], np.int64)

    def visits(self, row: np.ndarray) -> Iterator[int]:
        """Leaves in best-bin-first order."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            below = self.children[node]
            if not below:
                yield self.leaf[node]
            for child, distance in zip(below, ((self.centres[below] - row) ** 2).sum(axis=1) if below else ()):
                heapq.heappush(queue, (float(distance), child))


def calibrate(tree: Tree, rows: np.ndarray, k: int, recall: float = RECALL) -> int:
    """Leaves to visit so that sampled queries find ``recall`` of their ``k`` nearest sampled rows."""
    leaf = tree.file(rows)
    places = []
    for i in range(min(CALIBRATION_QUERIES, len(rows))):
        distance = ((rows - rows[i]) ** 2).sum(axis=1)
        distance[i] = np.inf
        nearest = np.argsort(distance)[: min(k, len(rows) - 1)]
        place = {x: at for at, x in enumerate(tree.visits(rows[i]))}
        places += [place[x] for x in leaf[nearest].tolist()]
    return int(np.quantile(places, recall, method="higher")) + 1 if places else 1


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def visited(batch: pa.RecordBatch, tree: Tree, width: int, filled: dict[int, int], enough: int) -> Iterator[pa.RecordBatch]:
    """Each query of ``batch`` once for every leaf it visits: ``width`` leaves, or until more than ``enough`` rows are seen.

    A query can have hundreds of visits, each with its vector, so they come in small batches.
    """

    def rows(leaves: list[int], source: list[int]) -> pa.RecordBatch:
        part = batch.take(pa.array(source, pa.int64()))
        return pa.RecordBatch.from_arrays([pa.array(leaves, pa.int64()), *part.columns], ["leaf", *part.schema.names])

    leaves, source = [], []
    for i, row in enumerate(_matrix(batch.column("embedding")) if batch.num_rows else ()):
        seen = 0
        for n, leaf in enumerate(tree.visits(row)):
            if n >= width and seen > enough:
                break
            if len(leaves) == VISIT_ROWS:
                yield rows(leaves, source)
                leaves, source = [], []
            seen += filled.get(leaf, 0)
            leaves.append(leaf)
            source.append(i)
    yield rows(leaves, source)


def nearest_rows(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, points: np.ndarray, k: int) -> Iterator[tuple]:
    """(query id, query, places of its ``k`` nearest points, their exact distances) of every query.

    One matrix product gives all distances nearly. Only points that rounding could put among the
    nearest are measured exactly.
    """
    squares = (points**2).sum(axis=1)
    for at in range(0, len(queries), QUERY_ROWS):
        part = queries[at : at + QUERY_ROWS]
        near = squares - 2 * part @ points.T  # less the query's own square, which is the same for all
        slack = ROUNDING * ((part**2).sum(axis=1) + squares.max())
        for query_id, row, about, room in zip(query_ids[at : at + QUERY_ROWS], part, near, slack):
            about[ids == query_id] = np.inf
            last = np.partition(about, k - 1)[k - 1] if len(about) > k else np.inf
            close = np.flatnonzero((about <= last + room) & (about < np.inf))
            score = np.sqrt(((points[close] - row) ** 2).sum(axis=1))
            best = np.lexsort((ids[close], score))[:k]
            yield query_id, row, close[best], score[best]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = RECALL) -> DataFrame:
    """The ``k`` rows of ``vectors`` nearest to each row of ``queries`` by Euclidean distance.

    Both have ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score`` (the exact distance in double precision), nearest
    first and ties by smaller vec_id. A vector is no neighbour of a query with its own id. With
    fewer than ``k`` candidates all are returned.

    Rows take no part if the id is null, or if the vector is null, all zero, holds a null or a
    non-finite number, or has another length than most. Repeated query rows count once. The tree is
    fitted on ``SAMPLE_ROWS`` rows or so; all rows are indexed.
    """
    numbers = F.col("embedding").cast("array<double>")
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    clean = lambda df: df.select(F.col("vec_id").cast("long").alias("vec_id"), numbers.alias("embedding")).where("vec_id is not null").where(sound)
    vectors, queries = clean(vectors), clean(queries)
    lengths = vectors.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").limit(2).collect()
    result = "query_id bigint, rank int, vec_id bigint, score double"
    if not lengths:
        return vectors.sparkSession.createDataFrame([], result)
    vectors, queries = (df.where(F.size("embedding") == lengths[0].length) for df in (vectors, queries))

    first = Window.partitionBy(F.xxhash64("embedding"), "embedding").orderBy("vec_id")
    vectors = vectors.distinct().withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1).drop("place")
    spot = F.xxhash64("vec_id") / 2.0**64 + 0.5
    sample = vectors.where(spot < SAMPLE_ROWS / lengths[0]["count"]).limit(2 * SAMPLE_ROWS).toArrow()
    if not len(sample):
        sample = vectors.limit(SAMPLE_ROWS).toArrow()
    rows = _matrix(sample["embedding"].combine_chunks())[np.argsort(sample["vec_id"].to_numpy(), kind="stable")]
    tree = Tree(rows)
    shared = vectors.sparkSession.sparkContext.broadcast((tree, calibrate(tree, np.random.default_rng(1).permutation(rows), k, recall)))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaf = shared.value[0].file(_matrix(batch.column("embedding")))
                yield pa.RecordBatch.from_arrays([pa.array(leaf), *batch.columns], ["leaf", *batch.schema.names])

    filed = stored(vectors.mapInArrow(file, "leaf bigint, vec_id bigint, embedding array<double>"), "vectors")
    held = filed.groupBy("leaf").count()
    filled = {row["leaf"]: row["count"] for row in held.collect()}  # one number per leaf of a tree of bounded size

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, width = shared.value
        for batch in batches:
            yield from visited(batch, tree, width, filled, 2 * k)

    blocks = held.select("leaf", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks"))
    visits = queries.distinct().mapInArrow(visit, "leaf bigint, vec_id bigint, embedding array<double>")
    visits = visits.join(blocks, "leaf").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    filed = filed.join(blocks, "leaf").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))

    def search(asked: pa.Table, there: pa.Table) -> pa.Table:
        found = {"query": [], "query_id": [], "vec_id": [], "score": []}
        if len(asked) and len(there):
            ids, points = there["vec_id"].to_numpy(), _matrix(there["embedding"].combine_chunks())
            for query_id, row, best, score in nearest_rows(asked["vec_id"].to_numpy(), _matrix(asked["embedding"].combine_chunks()), ids, points, k):
                found["query"] += [zlib.crc32(row.tobytes())] * len(best)
                found["query_id"] += [int(query_id)] * len(best)
                found["vec_id"] += ids[best].tolist()
                found["score"] += score.tolist()
        return pa.table(found, pa.schema([("query", pa.int64()), ("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))

    columns = ("leaf", "block", "vec_id", "embedding")
    both = visits.select(*columns).groupBy("leaf", "block").cogroup(filed.select(*columns).groupBy("leaf", "block"))
    best = both.applyInArrow(search, "query bigint, query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id", "query").orderBy("score", "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
