"""Near-duplicate vectors by search in a flat graph with robustly pruned edges.

Vectors are split into shards round cluster centres, each fitted on a sample of the shard above, until
a shard fits a task. A vector belongs to its nearest centre and is a guest at the next ones, so shards
overlap. Every shard links its vectors to near ones, leaving out edges that a shorter detour makes
needless; the lists that a vector gets in several shards are united. A search starts from the shard's
medoid and the vector's own place, always opens the most similar vector seen, and goes on for as long
as what it opens is in range. Everything in range is verified by its exact cosine.

A sample of vectors is compared with all others to audit the recall. If it is too low, vectors become
guests of more shards and the search is repeated.

Large groups of near copies don't make pairs. Equal vectors are one node. Where all vectors of a shard
lie so close to its centre that any two of them must be in range, they are counted, not compared.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from mobility_lake.llm.components import connected_groups
from mobility_lake.llm.tables import stored

SHARD_ROWS = 1500
BRANCHES = 48
FIT_ROWS = 4000
DEGREE = 24
CANDIDATES = 64
DETOUR = 1.2
WIDTH = 16
AUDIT_ROWS = 300
RECALL = 0.95

NODE = "node bigint, copies bigint, unit array<double>"
PLACED = f"cell bigint, main boolean, angle double, {NODE}"


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def _unit_nodes(rows: DataFrame) -> DataFrame:
    """(node, copies, unit) of every different vector, at length one."""

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                unit = _matrix(batch.column("embedding"))
                unit = unit / np.abs(unit).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
                unit /= np.sqrt((unit**2).sum(axis=1, keepdims=True))
                yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("copies"), _lists(unit)], ["node", "copies", "unit"])

    different = rows.groupBy("node").agg(F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
    return different.mapInArrow(scale, NODE)


def _centres(rows: np.ndarray, reach: float) -> np.ndarray:
    """Centres that part ``rows``; a single one if most rows are near copies of each other."""
    rng = np.random.default_rng(len(rows))
    rows = rng.permutation(rows)
    heads = rows[:1]
    for row in rows[1:]:
        if len(heads) == BRANCHES:
            break
        if (heads @ row).max() < math.cos(reach):  # one centre to a group of near copies
            heads = np.vstack([heads, row])
    if len(heads) == 1:
        middle = rows.mean(axis=0) / np.linalg.norm(rows.mean(axis=0))
        if (_angles(rows @ middle) <= reach / 2).mean() > 0.5:
            return middle[None]
        heads = rows[: min(BRANCHES, len(rows))]
    for _ in range(8):
        near = (rows @ heads.T).argmax(axis=1)
        sums = np.array([rows[near == i].sum(axis=0) if (near == i).any() else head for i, head in enumerate(heads)])
        heads = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-300)
    return heads


def _place(units: DataFrame, reach: float, visits: int) -> DataFrame:
    """Every vector in its own cell and as a guest in up to ``visits - 1`` cells a level, with its angle to the centre.

    Cells are split until they have at most ``SHARD_ROWS`` own vectors, or only vectors that are all in range of each other.
    """
    placed = units.select(F.lit(0).cast("long").alias("cell"), F.lit(True).alias("main"), F.lit(math.pi).alias("angle"), "node", "copies", "unit")

    def fit(sample: pa.Table) -> pa.Table:
        return pa.table({"of": sample["cell"].slice(0, 1), "centres": _lists(_centres(_matrix(sample["unit"]), reach).reshape(1, -1))})

    def move(rows: pa.Table, found: pa.Table) -> pa.Table:
        if not len(rows):
            return rows.drop_columns("part")
        unit, main = _matrix(rows["unit"]), rows["main"].to_numpy(zero_copy_only=False)
        centres = found["centres"].combine_chunks().flatten().to_numpy().reshape(-1, unit.shape[1])
        angle = turn = _angles(unit @ centres.T)
        if len(centres) == 1:  # near copies on one side, all others on the other
            turn = np.hstack([np.where(main[:, None] & (angle > reach / 2), 2, 0), np.ones_like(angle)])
            angle = np.hstack([angle, np.full_like(angle, math.pi)])
        order = np.argsort(turn, axis=1, kind="stable")[:, :visits]
        own = np.repeat(np.arange(len(unit)), order.shape[1])
        rank = np.tile(np.arange(order.shape[1]), len(unit))
        keep = main[own] | (rank == 0)
        own, child, rank = own[keep], order.ravel()[keep], rank[keep]
        moved = rows.take(pa.array(own)).drop_columns(["part", "cell", "main", "angle"])
        cell = rows["cell"][0].as_py() * (BRANCHES + 1) + child + 1
        columns = [pa.array(cell), pa.array(main[own] & (rank == 0)), pa.array(angle[own, child]), *moved.columns]
        return pa.table(columns, ["cell", "main", "angle", *moved.column_names])

    while True:
        cells = placed.groupBy("cell").agg(F.count_if("main").alias("own"), F.count("*").alias("held"), F.max(F.when(F.col("main"), F.col("angle"))).alias("radius"))
        wide = stored(cells.where((F.col("own") > SHARD_ROWS) & (F.col("radius") > reach / 2)).withColumnRenamed("cell", "of"), "wide-cells")
        if wide.isEmpty():
            return placed
        rows = placed.join(wide, F.col("cell") == F.col("of"))
        spot = F.xxhash64("node", "cell") / 2.0**64 + 0.5
        centres = rows.where(F.col("main") & (spot < FIT_ROWS / F.col("own"))).select("cell", "unit").groupBy("cell").applyInArrow(fit, "of bigint, centres array<double>")
        parts = F.ceil(F.col("held") / FIT_ROWS).cast("int")
        rows = rows.select(*placed.columns, F.pmod(F.xxhash64("node"), parts).cast("int").alias("part"))
        centres = centres.join(wide.select(F.col("of").alias("cell"), parts.alias("parts")), F.col("of") == F.col("cell"))
        centres = centres.select("of", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("at"), "centres")
        moved = rows.groupBy("cell", "part").cogroup(centres.groupBy("of", "at")).applyInArrow(move, PLACED)
        placed = stored(placed.join(wide, F.col("cell") == F.col("of"), "left_anti").union(moved), "cells")


def pruned_edges(unit: np.ndarray) -> list[np.ndarray]:
    """Each vector's neighbours: near ones first, none that a chosen one is much nearer to."""
    n = len(unit)
    if n < 2:
        return [np.zeros(0, np.int64)] * n
    cosines = unit @ unit.T
    np.fill_diagonal(cosines, -np.inf)
    count = min(CANDIDATES, n - 1)
    near = np.argpartition(-cosines, count - 1, axis=1)[:, :count]
    far = np.random.default_rng(n).integers(0, n, (n, 8))  # ways out of a group
    near = np.hstack([near, far])
    near = np.take_along_axis(near, np.argsort(-np.take_along_axis(cosines, near, 1), axis=1, kind="stable"), 1)
    rows = np.arange(n)
    distance = np.sqrt(np.maximum(2 - 2 * np.take_along_axis(cosines, near, 1), 0))
    open_, chosen = np.isfinite(distance), []
    for _ in range(DEGREE):
        pick = near[rows, open_.argmax(axis=1)]
        chosen.append(np.where(open_.any(axis=1), pick, -1))
        detour = np.sqrt(np.maximum(2 - 2 * cosines[pick[:, None], near], 0))
        open_ &= (DETOUR * detour > distance) & (near != pick[:, None])
    chosen = np.array(chosen).T
    return [row[row >= 0] for row in chosen]


def in_range(unit: np.ndarray, edges: list[np.ndarray], start: list[int], query: np.ndarray, least: float) -> np.ndarray:
    """Vectors with a cosine of at least ``least`` to ``query`` that a search from ``start`` comes upon."""
    seen = np.zeros(len(unit), bool)
    found, queue, opened, new = [], [], 0, np.unique(start)
    while True:
        seen[new] = True
        cosines = unit[new] @ query
        near = cosines >= least
        found.append(new[near])
        for item in zip((-cosines[~near]).tolist(), new[~near].tolist()):
            heapq.heappush(queue, item)
        if near.any():  # the range is expanded from all that has just been found in it
            new = np.unique(np.concatenate([edges[i] for i in new[near]]))
        elif queue and opened < WIDTH:
            new, opened = edges[heapq.heappop(queue)[1]], opened + 1
        else:
            return np.concatenate(found)
        new = new[~seen[new]]


def _search(shards: DataFrame, least: float) -> DataFrame:
    """(node, around, link): how many vectors each asking node has in range, and a node of its group."""

    def build(rows: pa.Table) -> pa.Table:
        node = rows["node"].to_numpy()
        edges = pruned_edges(_matrix(rows["unit"]))
        own = np.repeat(np.arange(len(node)), [len(e) for e in edges])
        other = np.concatenate(edges)
        return pa.table({"from": node[np.concatenate([own, other])], "to": node[np.concatenate([other, own])]})

    def search(rows: pa.Table) -> pa.Table:
        node, copies, unit = rows["node"].to_numpy(), rows["copies"].to_numpy(), _matrix(rows["unit"])
        main, asks = (rows[c].to_numpy(zero_copy_only=False) for c in ("main", "asks"))
        order = np.argsort(node)
        near = rows["near"].combine_chunks()
        to = near.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        at = order[np.minimum(np.searchsorted(node[order], to), len(node) - 1)]
        ends = np.concatenate([[0], np.cumsum(near.value_lengths().fill_null(0).to_numpy())])
        here = node[at] == to  # lists also name vectors of other shards
        edges = [at[i:j][here[i:j]] for i, j in zip(ends, ends[1:])]
        medoid = int((unit @ unit.mean(axis=0)).argmax())
        found = {i: in_range(unit, edges, [medoid, i], unit[i], least) for i in np.flatnonzero(asks).tolist()}
        around = [int(copies[x[main[x]]].sum()) for x in found.values()]
        label, before = np.arange(len(node)), None
        while before is None or (label != before).any():
            before = label.copy()
            for i, x in found.items():
                x = np.append(x, i)
                label[x] = label[x].min()
        joined = np.flatnonzero(asks | (label != np.arange(len(node))))
        sums = np.zeros(len(node), np.int64)
        sums[list(found)] = around
        return pa.table({"node": node[joined], "around": sums[joined], "link": node[label[joined]]})

    edges = shards.select("shard", "node", "unit").groupBy("shard").applyInArrow(build, "from bigint, to bigint")
    lists = edges.groupBy("from").agg(F.collect_set("to").alias("near"))
    ready = shards.join(lists, F.col("node") == F.col("from"), "left").drop("from")
    return ready.groupBy("shard").applyInArrow(search, "node bigint, around bigint, link bigint")


def _neighbours(units: DataFrame, least: float, visits: int) -> DataFrame:
    """(node, around, link) rows: ``around`` adds up to the number of vectors in range, the node's own included."""
    reach = math.acos(least)
    placed = _place(units, reach, visits)
    main = lambda c: F.when(F.col("main"), F.col(c))
    cells = placed.groupBy(F.col("cell").alias("of")).agg(
        F.count_if("main").alias("own"), F.sum(main("copies")).alias("weight"), F.max(main("angle")).alias("radius"), F.min(main("node")).alias("head"))
    rows = placed.join(cells.where("own > 0"), F.col("cell") == F.col("of"))
    safe = reach - 1e-9
    tight = 2 * F.col("radius") <= safe
    counted = tight & (F.col("main") | (F.col("angle") + F.col("radius") <= safe))
    apart = tight & (F.col("angle") - F.col("radius") > reach + 1e-9)
    whole = rows.where(counted).select("node", F.col("weight").alias("around"), F.col("head").alias("link"))

    # Guests and, in crowded cells, own vectors are dealt out in parts; every part of one meets every part of the other.
    rows = rows.withColumn("asks", ~counted & ~apart)
    busy = rows.where("asks").groupBy(F.col("cell").alias("busy")).agg(F.count_if(~F.col("main")).alias("guests"))
    rows = rows.where("main or asks").join(busy, F.col("cell") == F.col("busy"))
    parts = lambda c: F.greatest(F.ceil(F.col(c) / SHARD_ROWS), F.lit(1)).cast("int")
    one, each = (lambda n: F.array(F.pmod(F.xxhash64("node"), n).cast("int"))), (lambda n: F.sequence(F.lit(0), n - 1))
    rows = rows.withColumn("x", F.explode(F.when(F.col("main"), one(parts("own"))).otherwise(each(parts("own")))))
    rows = rows.withColumn("y", F.explode(F.when(F.col("main"), each(parts("guests"))).otherwise(one(parts("guests")))))
    shards = rows.select(F.xxhash64("cell", "x", "y").alias("shard"), "main", (F.col("asks") & (~F.col("main") | (F.col("y") == 0))).alias("asks"), "node", "copies", "unit")
    return stored(whole.union(_search(stored(shards, "shards"), least)), "neighbours")


def _recall(units: DataFrame, found: DataFrame, least: float) -> float:
    """The share of a sample's links that were found, by comparing the sample with all vectors."""
    sample = units.orderBy(F.xxhash64("node", F.lit(1)), "node").limit(AUDIT_ROWS).toArrow()
    if not len(sample):
        return 1.0
    nodes, queries = sample["node"].to_numpy(), _matrix(sample["unit"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(nodes), np.int64)
        for batch in batches:
            if batch.num_rows:
                total += (queries @ _matrix(batch.column("unit")).T >= least) @ batch.column("copies").to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(total)], ["asked", "there"])

    there = units.mapInArrow(compare, "asked bigint, there bigint").groupBy("asked").agg(F.sum("there").alias("there"))
    both = there.join(found, F.col("asked") == F.col("node"))
    links, got = both.agg(F.sum(F.col("there") - 1), F.sum(F.least("there", "around") - 1)).first()
    return got / links if links else 1.0


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """Link vectors whose cosine is at least ``least``, and group what is linked.

    ``vectors`` has ``vec_id`` (an integer) and ``embedding``; other columns are ignored. Returns per
    row ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (the smallest vec_id
    reachable by links, its own included) and ``kept`` (whether that is its own). No link is below
    ``least``; the audit sees to it that few above it are missed.

    Vectors that are null, empty or all zero, hold a null or a non-finite number, or have another length
    than most link with nothing and are kept. Repeated rows are linked with each other. A row
    with a null id is counted by the others, but names no group unless all its ids are null.
    """
    numbers = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), numbers.alias("embedding"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    lengths = rows.where(sound).groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    fits = F.coalesce(sound & (F.size("embedding") == (lengths.length if lengths else 0)), F.lit(False))
    rows = rows.withColumn("node", F.when(fits, F.xxhash64("embedding")))
    units = stored(_unit_nodes(rows.where("node is not null")), "unit-vectors")

    visits = 2
    while True:
        neighbours = _neighbours(units, least, visits)
        around = neighbours.groupBy("node").agg(F.sum("around").alias("around"))
        if visits >= BRANCHES or _recall(units, around, least) >= RECALL:
            break
        visits *= 2

    labels = connected_groups(neighbours.select(F.col("node").alias("a"), F.col("link").alias("b")))
    ids = rows.where("node is not null").groupBy("node").agg(F.min("vec_id").alias("first"))
    groups = ids.join(around, "node").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    firsts = groups.groupBy("label").agg(F.min("first").alias("component_id"))
    groups = groups.join(firsts, "label").select("node", "around", "component_id")
    return rows.select("vec_id", "node").join(groups, "node", "left").select(
        "vec_id", F.coalesce(F.col("around") - 1, F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce("component_id", "vec_id").eqNullSafe(F.col("vec_id")).alias("kept"),
    )
