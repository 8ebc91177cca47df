"""Per-bike questions: where each bike was last seen, and moves between consecutive trips.

A single bike id can account for a large share of all trips, so nothing here puts all
of one bike's trips on one task: last-seen is a ``max_by`` aggregate (combined map-side),
and consecutive-trip pairs are found per (bike, minute) with a second pass that links
the last trip of each bike-minute to the first trip of the next. The first pass holds at
most one bike-minute of trips per window; the second at most one row per minute of the
bike's history, whatever the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mobility_lake.functions.calendar import truncate_ntz


def bike_last_seen(trips: DataFrame) -> DataFrame:
    """Each bike's latest trip end (ties: later start, nulls last; then larger end station)."""
    t = trips.where(F.col("bike_id").isNotNull() & F.col("end_time").isNotNull())
    order = F.struct("end_time", F.col("start_time").isNotNull().alias("_has_start"), "start_time",
                     "end_station_id")
    return t.groupBy("bike_id").agg(
        F.max_by(F.struct("end_station_id", "end_time"), order).alias("last"),
        F.count(F.lit(1)).alias("trips"),
    ).select("bike_id", F.col("last.end_station_id").alias("last_station_id"),
             F.col("last.end_time").alias("last_seen_at"), "trips")


def _sort_key() -> list:
    """Trip order within a bike: start, end, start station, end station; nulls last."""
    return [F.col("start_time").asc_nulls_last(), F.col("end_time").asc_nulls_last(),
            F.col("start_station_id").asc_nulls_last(), F.col("end_station_id").asc_nulls_last()]


def _order_struct() -> F.Column:
    # Struct ordering puts nulls first; the leading flags put them last instead.
    return F.struct(
        "start_time",
        F.col("end_time").isNull().alias("_e0"), "end_time",
        F.col("start_station_id").isNull().alias("_s0"), "start_station_id",
        F.col("end_station_id").isNull().alias("_d0"), "end_station_id",
    )


def bike_relocations(distinct_trips: DataFrame, bucket: str = "minute") -> DataFrame:
    """Consecutive trips of a bike where the next start differs from the last end.

    Trips are split into (bike, time bucket) groups; within a group a window pairs each
    trip with the next. Across groups, the last trip of each non-empty group is paired
    with the first trip of the bike's next non-empty group, using one summary row per
    group. The union is every consecutive pair exactly once.
    """
    t = distinct_trips.where(F.col("bike_id").isNotNull() & F.col("start_time").isNotNull()) \
        .withColumn("_b", truncate_ntz("start_time", bucket))
    w = Window.partitionBy("bike_id", "_b").orderBy(*_sort_key())
    within = t.select(
        "bike_id",
        F.col("end_station_id").alias("from_station_id"),
        F.lead("start_station_id").over(w).alias("to_station_id"),
        F.col("end_time").alias("left_at"),
        F.lead("start_time").over(w).alias("picked_at"),
        F.lead(F.lit(1)).over(w).alias("_has_next"),
    ).where(F.col("_has_next").isNotNull()).drop("_has_next")

    o = _order_struct()
    groups = t.groupBy("bike_id", "_b").agg(
        F.min_by(F.struct("start_station_id", "start_time"), o).alias("first"),
        F.max_by(F.struct("end_station_id", "end_time"), o).alias("last"),
    )
    wg = Window.partitionBy("bike_id").orderBy("_b")
    across = groups.select(
        "bike_id",
        F.col("last.end_station_id").alias("from_station_id"),
        F.lead("first.start_station_id").over(wg).alias("to_station_id"),
        F.col("last.end_time").alias("left_at"),
        F.lead("first.start_time").over(wg).alias("picked_at"),
        F.lead(F.lit(1)).over(wg).alias("_has_next"),
    ).where(F.col("_has_next").isNotNull()).drop("_has_next")

    pairs = within.unionByName(across)
    return pairs.where(~F.col("from_station_id").eqNullSafe(F.col("to_station_id")))
