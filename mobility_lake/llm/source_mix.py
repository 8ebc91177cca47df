"""Mix the sources of a corpus to target weights by weighted fair queueing.

Each source queues its documents in a shuffled order. A document's virtual finish time is the
number of words queued in its source up to and including it, divided by the source's target. In
order of finish time the sources advance at rates in proportion to their targets, so cutting that
one global order where the budget is spent gives every source its share. Small sources may queue
their documents up to ``max_epochs`` times.

Everything is DataFrame expressions. A source may hold most of the corpus: running sums are taken
within shards of its order and continued from the sums of the earlier shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from mobility_lake.llm.tables import partitions, stored

MAX_EPOCHS = 3
WORD = r"[^\\x20\\x09-\\x0D]+"


def word_count(text: str = "text") -> Column:
    """Number of words in a text column; 0 for null."""
    return F.coalesce(F.expr(f"regexp_count(`{text}`, '{WORD}')"), F.lit(0)).cast("long")


def repeating_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """(source, weight): 1 to ``cycle`` over and over, by code point order of the names, null last."""
    order = Window.orderBy(F.col("source").isNull(), "source")
    return sources.select("source").distinct().select("source", ((F.row_number().over(order) - 1) % cycle + 1).cast("double").alias("weight"))


def source_targets(sources: DataFrame, weights: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """(source, source_size, target) for a budget of all words.

    Targets share the budget by weight. None exceeds ``max_epochs`` times its source's size; what
    is over goes to the others by weight. There is one level of words per weight at which that
    adds up: with sources in the order they fill up, it is the largest level that any prefix of
    filled sources would leave for the rest. One row per source is sorted here, never documents.
    """
    known = sources.join(weights.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")), "left").drop("name")
    known = known.fillna(0.0, ["weight"]).withColumn("most", F.when(F.col("weight") > 0, max_epochs * F.col("source_size")).otherwise(0).cast("double"))
    fills = Window.orderBy(F.when(F.col("weight") > 0, F.col("most") / F.col("weight")).otherwise(0.0), F.col("source").isNull(), "source")
    before = F.coalesce(F.sum("most").over(fills.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    after = F.sum("weight").over(fills.rowsBetween(0, Window.unboundedFollowing))
    every = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = F.when(F.col("after") > 0, (F.col("budget") - F.col("before")) / F.col("after"))
    known = known.withColumn("budget", F.sum("source_size").over(every)).withColumn("before", before).withColumn("after", after)
    known = known.withColumn("level", F.max(level).over(every))
    return known.select("source", "source_size", F.coalesce(F.least("most", F.col("level") * F.col("weight")), F.lit(0.0)).alias("target"))


def _finish(epoch: Column) -> Column:
    return F.try_divide(epoch * F.col("source_size") + F.col("queued"), F.col("target"))


def mix_plan(docs: DataFrame, weights: DataFrame | None = None, max_epochs: int = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has ``doc_id``, ``source`` and ``text``; ``weights`` has ``source`` and ``weight``
    (default: 1, 2, 3 repeating over the sources). The budget is the number of words of all
    documents. Returns ``row_key`` (a digest of the three columns), ``doc_id``, ``source``,
    ``size`` (words), ``copies`` (rows that are equal in all three), ``source_size``, ``target``,
    ``times`` (0 to ``max_epochs``) and ``finish`` (virtual time of the first take).

    Equal rows are one unit that is taken as a whole. Null is a source of its own. Documents
    without words cost nothing and are taken once, whatever their source's target. The same input
    and seed give the same mix.
    """
    keyed = docs.select("doc_id", "source", word_count().alias("size"), F.xxhash64("doc_id", "source", "text").alias("row_key"))
    units = stored(
        keyed.groupBy("row_key", "doc_id", "source", "size").agg(F.count("*").alias("copies"))
        .withColumn("spot", F.xxhash64(F.col("row_key"), F.lit(seed))),
        "sizes",
    )
    sources = units.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("source_size"))
    targets = stored(source_targets(sources, repeating_weights(sources) if weights is None else weights, max_epochs), "targets")

    shards = 16 * partitions(docs)
    cost = F.col("size") * F.col("copies")
    units = units.withColumn("shard", F.floor((F.col("spot") / 2.0**64 + 0.5) * shards))
    starts = units.groupBy("source", "shard").agg(F.sum(cost).alias("held"))
    starts = starts.select(
        F.col("source").alias("of"), F.col("shard").alias("at"),
        (F.sum("held").over(Window.partitionBy("source").orderBy("shard")) - F.col("held")).alias("earlier"),
    )
    inside = F.sum(cost).over(Window.partitionBy("source", "shard").orderBy("spot", "row_key").rowsBetween(Window.unboundedPreceding, 0))
    queued = units.withColumn("inside", inside)
    queued = queued.join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("at")))
    queued = queued.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
    queued = stored(
        queued.withColumn("queued", F.col("earlier") + F.col("inside"))
        .select("row_key", "doc_id", "source", "size", "copies", "source_size", "target", "queued"),
        "queued",
    )

    # Takes that begin before time 1 fill the budget. They spread evenly over it, so equal steps
    # of time make even ranges for the global order.
    takes = queued.where("size > 0 and target > 0").withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
    takes = takes.withColumn("finish", _finish(F.col("epoch"))).where(F.col("finish") - cost / F.col("target") < 1)
    takes = takes.select("finish", cost.alias("cost"), F.floor(F.least("finish", F.lit(1.0)) * shards).alias("range"))
    ranges = takes.groupBy("range").agg(F.sum("cost").alias("held"))
    ranges = ranges.select(F.col("range").alias("at"), (F.sum("held").over(Window.orderBy("range")) - F.col("held")).alias("earlier"))
    inside = F.sum("cost").over(Window.partitionBy("range").orderBy("finish").rangeBetween(Window.unboundedPreceding, 0))
    spent = takes.withColumn("inside", inside).join(ranges, F.col("range") == F.col("at"))
    budget = sources.agg(F.sum("source_size")).first()[0] or 0
    last = spent.where(F.col("earlier") + F.col("inside") <= budget).agg(F.max("finish")).first()[0]

    taken = sum((F.coalesce(_finish(F.lit(e)) <= F.lit(last), F.lit(False)).cast("int") for e in range(max_epochs)), F.lit(0))
    return queued.select(
        "row_key", "doc_id", "source", "size", "copies", "source_size", "target",
        F.when(F.col("size") == 0, 1).when(F.col("target") > 0, taken).otherwise(0).alias("times"),
        F.when(F.col("target") > 0, _finish(F.lit(0))).otherwise(0.0).alias("finish"),
    )


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, max_epochs: int = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """The mixed documents with the columns of ``docs``, in the order of the mix.

    A document that the mix takes several times comes as several rows; one that it doesn't take
    is left out. See ``mix_plan`` for the rules.
    """
    plan = mix_plan(docs, weights, max_epochs, seed).where("times > 0")
    plan = plan.select(F.col("row_key").alias("mix_key"), F.col("times").alias("mix_times"), F.col("finish").alias("mix_finish"), F.try_divide("source_size", "target").alias("mix_round"))
    rows = docs.withColumn("mix_row", F.xxhash64("doc_id", "source", "text")).join(plan, F.col("mix_row") == F.col("mix_key"))
    rows = rows.withColumn("mix_epoch", F.explode(F.sequence(F.lit(1), F.col("mix_times"))))
    order = F.col("mix_finish") + (F.col("mix_epoch") - 1) * F.coalesce("mix_round", F.lit(0.0))
    return rows.orderBy(order, "mix_row").select(*(f"`{c}`" for c in docs.columns))
