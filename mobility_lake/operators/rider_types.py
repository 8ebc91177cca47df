"""Rider types of trips recorded without one, learned from the trips that have it."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobility_lake.session import ensure_checkpoint_dir

# Labelled trips that the forest is grown on, at most; station habits are counted over all trips.
TRAINING_ROWS = 1_000_000
# A station's share of a type counts as if this many more trips had followed the overall share.
PRIOR_TRIPS = 10.0
FOLDS = 5
TREES = 40
DEPTH = 9
SEED = 11


def _habits(trips: DataFrame, station: str, types: list[str], shares: list[float]) -> DataFrame:
    """Per station and fold, the share of each type among the station's trips outside that fold.

    Fold -1 stands for trips without a type and counts all. A labelled trip thus never meets its own
    type in its features, and the forest learns to trust a station's habits only as far as they carry.
    """
    counts = trips.where(F.col(station).isNotNull() & F.col("user_type").isNotNull()).groupBy(station).agg(
        *(F.count_if((F.col("user_type") == t) & (F.col("fold") == f)).alias(f"_{i}_{f}") for i, t in enumerate(types) for f in range(FOLDS)))

    def outside(i: int, fold: int) -> Column:
        return sum((F.col(f"_{i}_{f}") for f in range(FOLDS) if f != fold), F.lit(0))

    def rates(fold: int) -> Column:
        total = sum((outside(i, fold) for i in range(len(types))), F.lit(PRIOR_TRIPS))
        named = [((outside(i, fold) + F.lit(PRIOR_TRIPS * shares[i])) / total).alias(f"{station}_{i}") for i in range(len(types))]
        return F.struct(F.lit(fold).alias("fold"), *named)

    return counts.select(station, F.explode(F.array(*(rates(f) for f in range(-1, FOLDS)))).alias("_r")).select(station, "_r.*")


def fill_rider_types(trips: DataFrame) -> DataFrame:
    """``trip_id``, the likeliest ``user_type`` and its ``probability`` for every trip without a type.

    A random forest looks at the time of day and week, the duration, whether the trip is a round trip,
    and the types that usually start and end at its stations. Missing values and stations that no
    typed trip has are told apart from the rest and get a prediction too. When no trip has a type, there
    is nothing to name and the result is empty.
    """
    ensure_checkpoint_dir(trips.sparkSession)
    totals = trips.where("user_type is not null").groupBy("user_type").count().orderBy("user_type").collect()
    missing = trips.where("user_type is null")
    if not totals:
        return missing.select("trip_id", "user_type", F.lit(0.0).alias("probability")).limit(0)
    types, labelled = [r["user_type"] for r in totals], sum(r["count"] for r in totals)
    if len(types) == 1:
        return missing.select("trip_id", F.lit(types[0]).alias("user_type"), F.lit(1.0).alias("probability"))
    shares = [r["count"] / labelled for r in totals]

    fold = F.when(F.col("user_type").isNull(), -1).otherwise(F.pmod(F.xxhash64("trip_id"), F.lit(FOLDS)).cast("int"))
    rows = trips.select("trip_id", "start_time", "duration_sec", "start_station_id", "end_station_id", "user_type", fold.alias("fold"))
    known = rows
    for station in ("start_station_id", "end_station_id"):
        known = known.join(_habits(rows, station, types, shares), [station, "fold"], "left")
    unseen = {f"{station}_{i}": share for station in ("start_station_id", "end_station_id") for i, share in enumerate(shares)}
    features = {
        "hour": F.hour("start_time") + F.minute("start_time") / 60,
        "weekday": F.weekday("start_time"),
        "weekend": (F.weekday("start_time") >= 5).cast("int"),
        "duration": F.coalesce(F.col("duration_sec"), F.lit(-1)),
        "round_trip": F.coalesce((F.col("start_station_id") == F.col("end_station_id")).cast("int"), F.lit(-1)),
    }
    known = known.fillna(unseen).select("trip_id", "user_type", *(F.coalesce(c, F.lit(-1)).cast("double").alias(n) for n, c in features.items()), *unseen)
    known = VectorAssembler(inputCols=[*features, *unseen], outputCol="features").transform(known)

    names = F.array(*map(F.lit, types))
    sample = known.where("user_type is not null").where(F.pmod(F.xxhash64("trip_id", F.lit(SEED)), F.lit(labelled)) < TRAINING_ROWS)
    sample = sample.select("features", (F.array_position(names, F.col("user_type")) - 1).cast("double").alias("label")).checkpoint()
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, minInstancesPerNode=10, featureSubsetStrategy="0.6", seed=SEED).fit(sample)
    scored = forest.transform(known.where("user_type is null")).select("trip_id", vector_to_array("probability").alias("p"))
    best = F.array_max("p")
    return scored.select("trip_id", F.element_at(names, F.array_position("p", best).cast("int")).alias("user_type"), best.alias("probability"))
