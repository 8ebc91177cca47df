"""Model jobs: service zones, user-type prediction and hourly demand forecasts.

Each trains on the given tables, saves the fitted model under the job's folder and
returns a table a planner can use, judged on data the model did not see.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobility_lake import session
from mobility_lake.operators import forecast, models, rider_types
from mobility_lake.plans.lake import build_stations, build_trips, build_weathers
from mobility_lake.sources.raw import raw_path

FORECAST_HOLDOUT_DAYS = 28


def station_clusters(spark: SparkSession, raw_dir: str, k: int | None = None) -> DataFrame:
    """Service zones of nearby stations, by k-means on station locations."""
    return models.station_clusters(build_stations(spark, raw_dir), k)


def user_type_classifier(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train a subscriber/customer classifier; report held-out accuracy, AUC and baseline."""
    session.ensure_checkpoint_dir(spark)
    feats = models.user_type_features(build_trips(spark, raw_dir), build_stations(spark, raw_dir)) \
        .checkpoint(eager=True)
    cols = ["duration_sec", "start_time", "end_time", "start_station_id", "end_station_id", "bike_id"]
    model, scored, prior = models.train_user_type_classifier(feats, cols)
    path = out_dir or session.work_dir(spark, raw_dir, "models") + "/user_type_classifier"
    model.write().overwrite().save(path)
    n_train = feats.where(~models._holdout(feats, cols)).count()
    return models.user_type_report(spark, scored, prior, n_train)


def station_demand_forecast(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                            holdout_days: int = FORECAST_HOLDOUT_DAYS) -> DataFrame:
    """Forecast hourly departures per station for the last ``holdout_days`` days.

    Trains on all earlier hours (departures with weather and calendar), writes the
    model, and returns station_id, hour_start, departures (actual), predicted and the
    seasonal baseline (the station's mean for that weekday and hour in training).
    """
    session.ensure_checkpoint_dir(spark)
    days = models.daily_panel(build_trips(spark, raw_dir)).checkpoint(eager=True)
    last = days.agg(F.max(F.struct("date", "until"))).first()[0]
    if last is None:
        return spark.createDataFrame([], "station_id int, hour_start timestamp_ntz, departures bigint, "
                                         "predicted double, baseline double")
    cut_day, cut_hour = last.date - dt.timedelta(holdout_days), last.until
    pattern = models.weekly_pattern(days, (cut_day, cut_hour)).checkpoint(eager=True)
    feats = models.forecast_days(days, pattern, build_stations(spark, raw_dir), build_weathers(spark, raw_dir))
    cutoff = F.expr(f"timestamp_ntz'{cut_day} {cut_hour:02}:00:00'")
    past = models.forecast_hours(feats.where(F.col("date") <= cut_day)).where(F.col("hour_start") < cutoff)
    ahead = models.forecast_hours(feats.where(F.col("date") >= cut_day)).where(F.col("hour_start") >= cutoff)

    classes = models.measure_classes(feats.where(F.col("date") <= cut_day), pattern)
    # Few bytes, but read in every training pass: all cores get a share.
    cells = models.training_cells(past, classes).repartition(2 * spark.sparkContext.defaultParallelism).checkpoint(eager=True)
    model = models.train_demand_forecast(cells, classes)
    path = out_dir or session.work_dir(spark, raw_dir, "models") + "/station_demand_forecast"
    model.write().overwrite().save(path)
    return model.transform(ahead).select(
        "station_id", "hour_start", "departures", F.greatest("prediction", F.lit(0.0)).alias("predicted"),
        F.col("station_how_mean").alias("baseline"))


def station_demand_next_week(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Expected departures of every station in each hour of the week after the data ends."""
    return forecast.next_week(build_trips(spark, raw_dir))


def rider_type_fill(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The likeliest rider type of every trip that was recorded without one."""
    return rider_types.fill_rider_types(spark.read.parquet(raw_path(raw_dir, "rider_trips")))
