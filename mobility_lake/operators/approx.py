"""Estimates that stay cheap at scale: sketches merged map-side instead of exact state.

* distinct bikes per day: HyperLogLog++ (``approx_count_distinct``);
* duration quantiles per station: Greenwald-Khanna summaries (``percentile_approx``);
* heavy-hitter routes: per-task partial counts of routes, merged by route, kept when
  above a threshold fraction of all trips; the total comes from the same scan as a
  scalar subquery. Routes are bounded by stations squared, so the partial counts stay
  small however many trips there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_bikes_daily(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct bikes per day of start, HyperLogLog++ with relative error ``rsd``."""
    t = trips.where(F.col("start_time").isNotNull() & F.col("bike_id").isNotNull())
    return t.groupBy(F.to_date("start_time").alias("ride_date")).agg(
        F.approx_count_distinct("bike_id", rsd).cast("double").alias("bikes"))


def approx_station_duration_quantiles(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of duration per start station; rank error about 1/accuracy."""
    t = trips.where(F.col("duration_sec").isNotNull())
    return t.groupBy("start_station_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("duration_sec", [0.5, 0.9], accuracy).alias("q"),
    ).select("start_station_id", "trips", F.col("q")[0].cast("int").alias("p50_sec"),
             F.col("q")[1].cast("int").alias("p90_sec"))


def heavy_routes(trips: DataFrame, support: float = 0.005) -> DataFrame:
    """Routes carrying at least ``support`` of all trips, with their trip counts.

    The total is the sum of the route counts, taken as a scalar subquery over the same
    aggregation; Spark reuses that aggregation's shuffle, so trips are scanned once.
    """
    counts = trips.groupBy("start_station_id", "end_station_id").agg(
        F.count(F.lit(1)).alias("estimated_trips"))
    total = counts.select(F.sum("estimated_trips")).scalar()
    return counts.where(F.col("estimated_trips") >= F.lit(support) * total)
