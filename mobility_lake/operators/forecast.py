"""Expected departures of every station in each hour of the week after the data ends.

Three simple forecasts are blended. One is the station's own mean for the weekday and hour, which is
noisy where few trips start. The others spread the station's departures per day, over all time or
lately, by the weekly pattern that all stations share. How much each counts is fitted on the
last weeks of the data: every one is forecast from what came before it, and the weights with the least
squared error over all of them are used for the week ahead.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobility_lake.session import ensure_checkpoint_dir

BACK_TESTS = 6
RECENT_DAYS = 42
FORECASTS = ("own_mean", "usual_level", "recent_level")
SLOT = ("dayofweek", "hour")


def hourly_departures(trips: DataFrame) -> DataFrame:
    """(station_id, date, hour, n) of every hour with a departure."""
    started = trips.where("start_time is not null")
    return started.groupBy(F.col("start_station_id").alias("station_id"), F.to_date("start_time").alias("date"), F.hour("start_time").alias("hour")) \
        .agg(F.count(F.lit(1)).alias("n"))


def simple_forecasts(hourly: DataFrame, first: dt.date, cuts: list[dt.date]) -> DataFrame:
    """The three forecasts for each cut (the last day known), station, weekday and hour of the week after it."""
    spark = hourly.sparkSession
    weekdays = []
    for cut in cuts:
        days = (cut - first).days + 1
        for i in range(7):  # weekday of the i-th day, Sunday 1
            weekdays.append((cut, (first + dt.timedelta(i)).isoweekday() % 7 + 1, (days - i + 6) // 7, days))
    calendar = spark.createDataFrame(weekdays, "cut date, dayofweek int, days int, all_days int")

    past = hourly.withColumn("cut", F.explode(F.array(*map(F.lit, cuts)))).where("date <= cut")
    slots = past.groupBy("cut", "station_id", F.dayofweek("date").alias("dayofweek"), "hour").agg(F.sum("n").alias("in_slot"))
    shared = slots.groupBy("cut", *SLOT).agg(F.sum("in_slot").alias("shared"))
    totals = slots.groupBy("cut").agg(F.sum("in_slot").alias("total"))
    recent = F.sum(F.when(F.date_diff("cut", "date") < RECENT_DAYS, F.col("n")).otherwise(0))
    stations = past.groupBy("cut", "station_id").agg(F.sum("n").alias("departures"), recent.alias("recent"))
    grid = stations.withColumn("dayofweek", F.explode(F.sequence(F.lit(1), F.lit(7)))).withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    grid = grid.join(slots, ["cut", "station_id", *SLOT], "left").join(shared, ["cut", *SLOT], "left").join(totals, "cut").join(calendar, ["cut", "dayofweek"])

    seen = F.greatest("days", F.lit(1))
    pattern = F.coalesce("shared", F.lit(0)) / seen / (F.col("total") / F.col("all_days"))  # this hour's share of a usual day
    return grid.select(
        "cut", "station_id", *SLOT, (F.coalesce("in_slot", F.lit(0)) / seen).alias("own_mean"),
        (F.col("departures") / F.col("all_days") * pattern).alias("usual_level"),
        (F.col("recent") / F.least("all_days", F.lit(RECENT_DAYS)) * pattern).alias("recent_level"))


def fit_weights(hourly: DataFrame, forecasts: DataFrame) -> np.ndarray:
    """Weights of the forecasts with the least squared error over the weeks after their cuts."""
    after = F.date_diff("date", "cut")
    weeks = hourly.join(F.broadcast(forecasts.select("cut").distinct()), (F.col("date") > F.col("cut")) & (after <= 7))  # a row a cut
    came = weeks.groupBy("cut", "station_id", F.dayofweek("date").alias("dayofweek"), "hour").agg(F.sum("n").alias("came"))
    rows = forecasts.join(came, ["cut", "station_id", *SLOT], "left").withColumn("came", F.coalesce("came", F.lit(0)))
    sums = rows.agg(*(F.sum(F.col(a) * F.col(b)) for a in FORECASTS for b in (*FORECASTS, "came"))).first()
    if sums[0] is None:
        return np.array([1.0, 0.0, 0.0])
    table = np.array(sums, float).reshape(len(FORECASTS), -1)
    return np.linalg.lstsq(table[:, :-1], table[:, -1], rcond=1e-9)[0]


def next_week(trips: DataFrame) -> DataFrame:
    """(station_id, hour_start, departures) for the seven days after the last departure.

    Every station with a departure gets 168 rows, none negative. With less than two weeks of data
    there is nothing to fit on, and the station's own mean is the forecast.
    """
    ensure_checkpoint_dir(trips.sparkSession)
    hourly = hourly_departures(trips).checkpoint(eager=True)
    first, last = hourly.agg(F.min("date"), F.max("date")).first()
    if first is None:
        return hourly.select("station_id", F.lit(None).cast("timestamp_ntz").alias("hour_start"), F.lit(0.0).alias("departures"))
    cuts = [cut for cut in (last - dt.timedelta(7 * k) for k in range(1, BACK_TESTS + 1)) if (cut - first).days >= 6]
    weights = fit_weights(hourly, simple_forecasts(hourly, first, cuts)) if cuts else (1.0, 0.0, 0.0)
    ahead = simple_forecasts(hourly, first, [last])
    day = F.date_add("cut", F.pmod(F.col("dayofweek") - F.dayofweek("cut") - 1, F.lit(7)) + 1)
    expected = sum(F.lit(float(w)) * F.col(name) for w, name in zip(weights, FORECASTS))
    return ahead.select(
        "station_id", F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), F.col("hour"), F.lit(0), F.lit(0)).alias("hour_start"),
        F.greatest(expected, F.lit(0.0)).alias("departures"))
