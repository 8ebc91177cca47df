"""How long stations stood empty or full, from readings of their bikes and free docks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mobility_lake.functions.readers import read_int


def station_stockouts(station_status: DataFrame) -> DataFrame:
    """Minutes seen, empty and full per station and date.

    A reading holds until the station's next one; the last holds for no time. Of readings sent again
    for the same time, the one with the largest ``status_id`` counts. Time across midnight is split
    between the dates. An unknown count is neither empty nor full.
    """
    readings = station_status.select(read_int("station_id").alias("station_id"), "fetched_at", "status_id", "num_bikes_available", "num_docks_available")
    readings = readings.where("station_id is not null and fetched_at is not null").groupBy("station_id", "fetched_at").agg(
        F.max_by(F.struct("num_bikes_available", "num_docks_available"), "status_id").alias("now"))
    spans = readings.withColumn("until", F.lead("fetched_at").over(Window.partitionBy("station_id").orderBy("fetched_at"))).where("until is not null")
    days = spans.withColumn("date", F.explode(F.sequence(F.to_date("fetched_at"), F.to_date("until"))))
    midnight = lambda day: day.cast("timestamp_ntz")
    days = days.withColumn("a", F.greatest("fetched_at", midnight(F.col("date")))).withColumn("b", F.least("until", midnight(F.date_add("date", 1))))
    held = days.withColumn("minutes", F.expr("timestampdiff(MICROSECOND, a, b)") / 6e7).where("minutes > 0")
    while_ = lambda count: F.sum(F.when(F.col(f"now.{count}") == 0, F.col("minutes")).otherwise(0.0))
    return held.groupBy("station_id", "date").agg(
        F.sum("minutes").alias("minutes_seen"), while_("num_bikes_available").alias("minutes_empty"), while_("num_docks_available").alias("minutes_full"))
