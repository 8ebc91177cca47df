"""Graph analytics over the route network, as iterative DataFrame jobs.

Nodes are station ids at either end of a trip; edges come from trips. Each algorithm
keeps one row per node (its current label or rank) and per iteration joins it with the
edge list, aggregates by node and compares with the previous iteration. Only a single
convergence number per iteration reaches the driver. Every few iterations the node
state is checkpointed to the shared checkpoint folder, which keeps plans short and lets
a lost executor's work be recovered from the last checkpoint.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobility_lake.session import ensure_checkpoint_dir

CHECKPOINT_EVERY = 5


def graph_nodes(trips: DataFrame) -> DataFrame:
    """Distinct station ids at either end of any trip."""
    ends = trips.select(F.explode(F.array("start_station_id", "end_station_id")).alias("id"))
    return ends.where(F.col("id").isNotNull()).distinct()


def weighted_edges(trips: DataFrame) -> DataFrame:
    """Directed edges (src, dst, w): trips per ordered pair, self-loops included."""
    return trips.groupBy(F.col("start_station_id").alias("src"), F.col("end_station_id").alias("dst")) \
        .agg(F.count(F.lit(1)).cast("double").alias("w"))


def _persist_step(df: DataFrame, step: int) -> DataFrame:
    if step % CHECKPOINT_EVERY == 0:
        return df.checkpoint(eager=True)
    return df.cache()


def connected_components(trips: DataFrame) -> DataFrame:
    """(station_id, component_id): the smallest station id of each node's component.

    Min-label propagation over undirected edges, with a pointer-jumping step per round
    (each node also takes its label's label), which shortens the number of rounds on
    long paths.
    """
    ensure_checkpoint_dir(trips.sparkSession)
    pairs = trips.select(F.col("start_station_id").alias("a"), F.col("end_station_id").alias("b")) \
        .where(F.col("a") != F.col("b")).distinct()
    edges = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct() \
        .checkpoint(eager=True)
    labels = graph_nodes(trips).select("id", F.col("id").alias("label")).checkpoint(eager=True)
    for step in count(1):
        msgs = edges.join(labels.withColumnRenamed("id", "a"), "a").select(F.col("b").alias("id"), "label")
        prop = labels.unionByName(msgs).groupBy("id").agg(F.min("label").alias("label"))
        jump = prop.alias("p").join(prop.alias("q"), F.col("p.label") == F.col("q.id"), "left") \
            .select(F.col("p.id").alias("id"), F.least(F.col("p.label"), F.col("q.label")).alias("label"))
        new = _persist_step(jump, step)
        changed = new.alias("n").join(labels.alias("o"), "id").where(F.col("n.label") != F.col("o.label")).count()
        labels.unpersist()
        labels = new
        if changed == 0:
            break
    return labels.select(F.col("id").alias("station_id"), F.col("label").alias("component_id"))


# Steps that one PageRank job chains before it writes the ranks and looks at the last change.
PAGERANK_STEPS = 8
# Jobs after which PageRank extrapolates. Later ones are plain steps, which always converge.
PAGERANK_EXTRAPOLATED = 6


def pagerank(trips: DataFrame, damping: float = 0.85, tol: float = 1e-12) -> DataFrame:
    """Weighted PageRank; rank mass of nodes without out-edges is spread over all nodes.

    Iterates y = b + A y over the edges, where A[v, u] = damping * w(u, v) / out(u) and
    b = (1 - damping) / N. Spreading the mass of nodes without out-edges uniformly only
    rescales the solution, so rank = y / sum(y). After a step that changed y by c, the
    distance left is at most c * damping / (1 - damping); the iteration ends when that is
    under ``tol`` of the total. The ranks are checkpointed to the shared folder after each job.

    Stations with mostly round trips settle slowly, by changes that shrink by a steady ratio r.
    So after the first jobs the rest of that series, r / (1 - r) times the last change, is added
    at once. Any start leads to the same solution, so this can't alter the result.
    """
    ensure_checkpoint_dir(trips.sparkSession)
    nodes = graph_nodes(trips).checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("id").alias("station_id"), F.lit(0.0).alias("rank"))
    edges = weighted_edges(trips)
    out = edges.groupBy("src").agg(F.sum("w").alias("out"))
    flows = edges.join(out, "src").select("src", "dst", (damping * F.col("w") / F.col("out")).alias("a"), F.lit(0.0).alias("own"))
    # A row from each node to itself keeps nodes without in-edges and hands on the last rank.
    own = nodes.select(F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(0.0).alias("a"), F.lit(1.0).alias("own"))
    flows = flows.unionByName(own).checkpoint(eager=True)

    ranks = nodes.select(F.col("id").alias("src"), F.lit(1.0 / n).alias("x"), F.lit(0.0).alias("last"))
    for job in count(1):
        for _ in range(PAGERANK_STEPS):
            ranks = flows.join(ranks.select("src", "x", "last"), "src").groupBy(F.col("dst").alias("src")).agg(
                (F.sum(F.col("a") * F.col("x")) + (1.0 - damping) / n).alias("x"), F.sum(F.col("own") * F.col("x")).alias("last"),
                F.sum(F.col("own") * F.col("last")).alias("earlier"))
        ranks = ranks.checkpoint(eager=True)
        now, before = F.col("x") - F.col("last"), F.col("last") - F.col("earlier")
        total, change, common, square = ranks.agg(F.sum("x"), F.sum(F.abs(now)), F.sum(now * before), F.sum(before * before)).first()
        if change * damping <= tol * (1.0 - damping) * total:
            return ranks.select(F.col("src").alias("station_id"), (F.col("x") / total).alias("rank"))
        if job <= PAGERANK_EXTRAPOLATED and square > 0:
            ratio = max(-damping, min(damping, common / square))
            ranks = ranks.withColumn("x", F.col("x") + now * (ratio / (1.0 - ratio)))


# Of the nodes that would gain by a move, one in so many moves at once: fewer each time that a step gained nothing.
MOVING_SHARES = (2, 8)
# Modularity, which is at most 1, that a step must add for another to follow. Else near ties keep a network without communities going.
SMALLEST_GAIN = 1e-3


def _modularity(edges: DataFrame, labels: DataFrame, total: float) -> float:
    """Share of edge weight inside communities, less what random edges of the same degrees would have."""
    ends = edges.join(labels.withColumnRenamed("id", "a"), "a").join(labels.select(F.col("id").alias("b"), F.col("label").alias("other")), "b")
    inner = F.sum(F.when(F.col("label") == F.col("other"), F.col("w")).otherwise(0.0))
    per_group = ends.groupBy("label").agg((inner / total - F.pow(F.sum("w") / total, 2)).alias("q"))
    return per_group.agg(F.sum("q")).first()[0]


def _best_moves(edges: DataFrame, degrees: DataFrame, labels: DataFrame, total: float) -> DataFrame:
    """(id, target, gain) for nodes whose move to a neighbour's community would raise modularity."""
    nodes = degrees.join(labels, "id")
    sizes = nodes.groupBy("label").agg(F.sum("degree").alias("size"))
    links = edges.where("a <> b").join(labels.select(F.col("id").alias("b"), "label"), "b").groupBy(F.col("a").alias("id"), "label").agg(F.sum("w").alias("w"))
    own = nodes.select("id", "degree", F.col("label").alias("own")).join(sizes.select(F.col("label").alias("own"), F.col("size").alias("own_size")), "own")
    options = links.join(sizes, "label").join(own, "id")
    # Weight to the community, less what is expected there without the node itself.
    rest = F.col("size") - F.when(F.col("label") == F.col("own"), F.col("degree")).otherwise(0.0)
    value = F.col("w") - F.col("degree") * rest / total
    best = options.groupBy("id").agg(
        F.max_by("label", F.struct(value, F.xxhash64("label"))).alias("target"), F.max(value).alias("value"), F.first("own").alias("own"),
        F.coalesce(F.max(F.when(F.col("label") == F.col("own"), value)), F.first(-F.col("degree") * (F.col("own_size") - F.col("degree")) / total)).alias("stay"))
    return best.where("target <> own").select("id", "target", (2 * (F.col("value") - F.col("stay")) / total).alias("gain")).where(F.col("gain") > 1e-12)


def _settle(edges: DataFrame, total: float) -> tuple[DataFrame, bool]:
    """Communities of the nodes of ``edges`` after steps that each raise modularity, and whether it rose enough to go on."""
    degrees = edges.groupBy(F.col("a").alias("id")).agg(F.sum("w").alias("degree")).checkpoint()
    labels = degrees.select("id", F.col("id").alias("label")).checkpoint()
    start = reached = _modularity(edges, labels, total)
    for step in count(1):
        moves = _best_moves(edges, degrees, labels, total).checkpoint()
        # Neighbours that move at once can undo each other's gain, so only some move, and the step counts only if it
        # helped. The best move alone always raises modularity.
        some = [moves.where(F.pmod(F.xxhash64("id", F.lit(step)), F.lit(share)) == 0) for share in MOVING_SHARES]
        for movers in [*some, moves.orderBy(F.desc("gain"), "id").limit(1)]:
            if movers.isEmpty():
                continue
            new = labels.join(movers, "id", "left").select("id", F.coalesce("target", "label").alias("label")).checkpoint()
            value = _modularity(edges, new, total)
            if value > reached:
                gain, labels, reached = value - reached, new, value
                break
        else:
            gain = 0.0
        if gain < SMALLEST_GAIN:
            return labels, reached - start >= SMALLEST_GAIN


def modular_communities(trips: DataFrame) -> DataFrame:
    """(station_id, community_id, inner_share) by moves that raise modularity.

    Edges are undirected and weighted by trips both ways; round trips are left out. Stations move to
    the neighbouring community that raises modularity most, until a step adds next to nothing. Communities then become
    the nodes of a smaller network, and the same is done there, until nothing moves. Which stations end up together doesn't
    hang on how they are numbered, but for chance in near ties.

    ``community_id`` is the smallest station id of the community; ``inner_share`` is the share of the station's trips
    with other stations that stay inside. Stations without such trips stand alone, with a null share.
    """
    ensure_checkpoint_dir(trips.sparkSession)
    pairs = trips.where("start_station_id <> end_station_id").select(F.explode(F.array(
        F.struct(F.col("start_station_id").alias("a"), F.col("end_station_id").alias("b")),
        F.struct(F.col("end_station_id").alias("a"), F.col("start_station_id").alias("b")))).alias("e"))
    network = pairs.groupBy("e.a", "e.b").agg(F.count(F.lit(1)).cast("double").alias("w")).checkpoint()
    groups = graph_nodes(trips).select("id", F.col("id").alias("label")).checkpoint()
    total = network.agg(F.sum("w")).first()[0]
    edges, moved = network, total is not None
    while moved:
        labels, moved = _settle(edges, total)
        step = labels.select(F.col("id").alias("label"), F.col("label").alias("_to"))
        groups = groups.join(step, "label", "left").select("id", F.coalesce("_to", "label").alias("label")).checkpoint()
        ends = edges.join(labels.select(F.col("id").alias("a"), F.col("label").alias("_a")), "a").join(labels.select(F.col("id").alias("b"), F.col("label").alias("_b")), "b")
        edges = ends.groupBy(F.col("_a").alias("a"), F.col("_b").alias("b")).agg(F.sum("w").alias("w")).checkpoint()

    names = groups.groupBy("label").agg(F.min("id").alias("community_id"))
    ends = network.join(groups.withColumnRenamed("id", "a"), "a").join(groups.select(F.col("id").alias("b"), F.col("label").alias("_b")), "b")
    shares = ends.groupBy(F.col("a").alias("id")).agg((F.sum(F.when(F.col("label") == F.col("_b"), F.col("w")).otherwise(0.0)) / F.sum("w")).alias("inner_share"))
    return groups.join(names, "label").join(shares, "id", "left").select(F.col("id").alias("station_id"), "community_id", "inner_share")
