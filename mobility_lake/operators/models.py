"""Models on the lake with Spark ML: station zones, user-type prediction, demand forecasts.

Features are built with DataFrame expressions and aggregations; training and scoring run
as Spark ML pipelines on the cluster. Each model is judged on data it did not see, and
each report carries a simple baseline so that a model no better than it is visible.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Bucketizer, OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mobility_lake.functions.geo import haversine_km

METRIC_FIELDS = (("model", "string"), ("metric", "string"), ("value", "double"))


def _metrics(spark, model: str, values: dict[str, float]) -> DataFrame:
    from mobility_lake.sources.lake import schema_of

    rows = [(model, k, float(v) if v is not None else None) for k, v in values.items()]
    return spark.createDataFrame(rows, schema_of(METRIC_FIELDS))


# --- station zones ---------------------------------------------------------------------

def station_clusters(stations: DataFrame, k: int | None = None, seed: int = 7) -> DataFrame:
    """K-means zones of located stations, clustered on unit-sphere coordinates.

    Coordinates become 3-D unit vectors, so distances are chordal and zones do not
    stretch with latitude. Without ``k``, about one zone per eight stations is used.
    Output: station_id, zone_id, the zone centre's lat/lon, and the station's distance
    to it in km.
    """
    located = stations.where(F.col("station_latitude").isNotNull() & F.col("station_longitude").isNotNull())
    phi, lmb = F.radians("station_latitude"), F.radians("station_longitude")
    pts = located.select("station_id", "station_latitude", "station_longitude",
                         (F.cos(phi) * F.cos(lmb)).alias("x"), (F.cos(phi) * F.sin(lmb)).alias("y"),
                         F.sin(phi).alias("z"))
    n = pts.count()
    if n == 0:
        return pts.select("station_id", F.lit(0).alias("zone_id"), F.lit(0.0).alias("center_latitude"),
                          F.lit(0.0).alias("center_longitude"), F.lit(0.0).alias("distance_km"))
    k = k or max(1, min(n, round(n / 8)))
    vec = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(pts)
    model = KMeans(k=k, seed=seed, maxIter=50, initSteps=5).fit(vec)
    centers = [(i, *c) for i, c in enumerate(model.clusterCenters())]
    spark = stations.sparkSession
    cdf = spark.createDataFrame([(i, float(x), float(y), float(z)) for i, x, y, z in centers],
                                "zone_id int, cx double, cy double, cz double")
    cdf = cdf.select("zone_id",
                     F.degrees(F.atan2("cz", F.sqrt(F.col("cx") ** 2 + F.col("cy") ** 2))).alias("center_latitude"),
                     F.degrees(F.atan2("cy", "cx")).alias("center_longitude"))
    assigned = model.transform(vec).select("station_id", "station_latitude", "station_longitude",
                                           F.col("prediction").cast("int").alias("zone_id"))
    return assigned.join(cdf, "zone_id").select(
        "station_id", "zone_id", "center_latitude", "center_longitude",
        haversine_km("station_latitude", "station_longitude", "center_latitude", "center_longitude")
        .alias("distance_km"))


# --- user type -------------------------------------------------------------------------

def _holdout(df: DataFrame, cols: list[str], share: float = 0.2) -> F.Column:
    """Deterministic split: a row is held out when its hash falls in the top ``share``."""
    return (F.pmod(F.xxhash64(*cols), F.lit(10_000)) < int(share * 10_000))


def user_type_features(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Labelled trips (Subscriber 0 / Customer 1) with calendar, duration and route features."""
    labelled = trips.where(F.col("user_type").isin("Subscriber", "Customer")
                           & F.col("start_time").isNotNull() & F.col("duration_sec").isNotNull())
    s = stations.select(F.col("station_id").alias("start_station_id"),
                        F.col("station_latitude").alias("_slat"), F.col("station_longitude").alias("_slon"))
    e = stations.select(F.col("station_id").alias("end_station_id"),
                        F.col("station_latitude").alias("_elat"), F.col("station_longitude").alias("_elon"))
    t = labelled.join(s, "start_station_id", "left").join(e, "end_station_id", "left")
    dist = F.coalesce(haversine_km("_slat", "_slon", "_elat", "_elon"), F.lit(0.0))
    return t.select(
        "*",
        (F.col("user_type") == "Customer").cast("double").alias("label"),
        F.hour("start_time").alias("hour"),
        (F.dayofweek("start_time") - 1).alias("dow"),
        F.log1p(F.greatest(F.col("duration_sec"), F.lit(0))).alias("log_duration"),
        (F.col("start_station_id") == F.col("end_station_id")).cast("double").alias("round_trip"),
        F.log1p(dist).alias("log_distance"),
    )


def train_user_type_classifier(features: DataFrame, holdout_cols: list[str]):
    """Fit on the training share; return (fitted pipeline, held-out predictions).

    Station effects enter as the customer rate of the start and end station, computed
    on training rows only (smoothed towards the overall rate), so the model size does
    not grow with the number of stations.
    """
    test_flag = _holdout(features, holdout_cols)
    train = features.where(~test_flag)
    test = features.where(test_flag)
    prior = train.agg(F.avg("label")).first()[0] or 0.0
    weight = 20.0

    def station_rate(col: str, name: str) -> DataFrame:
        return train.groupBy(col).agg(
            ((F.sum("label") + F.lit(prior * weight)) / (F.count(F.lit(1)) + F.lit(weight))).alias(name))

    def with_rates(df: DataFrame) -> DataFrame:
        # One row a station: sent to the trips, which then stay where they are in every training pass.
        out = df.join(F.broadcast(station_rate("start_station_id", "start_rate")), "start_station_id", "left") \
            .join(F.broadcast(station_rate("end_station_id", "end_rate")), "end_station_id", "left")
        return out.fillna({"start_rate": prior, "end_rate": prior})

    enc = OneHotEncoder(inputCols=["hour", "dow"], outputCols=["hour_v", "dow_v"], handleInvalid="keep")
    asm = VectorAssembler(inputCols=["hour_v", "dow_v", "log_duration", "round_trip", "log_distance",
                                     "start_rate", "end_rate"], outputCol="raw")
    scale = StandardScaler(inputCol="raw", outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=25, regParam=1e-3)
    model = Pipeline(stages=[enc, asm, scale, lr]).fit(with_rates(train))
    scored = model.transform(with_rates(test))
    return model, scored, prior


def user_type_report(spark, scored: DataFrame, prior: float, n_train: int) -> DataFrame:
    """Held-out accuracy, AUC, majority baseline and sizes of the classifier."""
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    stats = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg(F.col("label")).alias("customer_share"),
    ).first()
    baseline = max(stats["customer_share"] or 0.0, 1 - (stats["customer_share"] or 0.0))
    return _metrics(spark, "user_type_classifier", {
        "n_train": n_train, "n_test": stats["n"], "accuracy": stats["accuracy"],
        "baseline_accuracy": baseline, "auc": auc, "train_customer_share": prior,
    })


# --- demand forecast -------------------------------------------------------------------

def daily_panel(trips: DataFrame) -> DataFrame:
    """Departures per station and day, as an array with one number an hour.

    Every day between a station's first and last departure has a row, with zeros where nothing
    happens, so the model also learns that. Hours before the first and after the last departure
    are null. ``until`` is the last hour of the day that isn't.
    """
    dep = trips.where(F.col("start_time").isNotNull() & F.col("start_station_id").isNotNull()).select(
        F.col("start_station_id").alias("station_id"), F.to_date("start_time").alias("seen"), F.hour("start_time").alias("hour"))
    counts = dep.groupBy("station_id", "seen").agg(
        F.min("hour").alias("since"), F.max("hour").alias("until"),
        *(F.count_if(F.col("hour") == h).cast("int").alias(f"n{h}") for h in range(24)))
    order = Window.partitionBy("station_id").orderBy("seen")
    rows = counts.withColumn("before", F.lag("seen").over(order)).withColumn("next", F.lead("seen").over(order)) \
        .withColumn("since", F.when(F.col("before").isNull(), F.col("since")).otherwise(0)) \
        .withColumn("until", F.when(F.col("next").isNull(), F.col("until")).otherwise(23))
    # Each day is followed by the days without departures up to the next one.
    days = rows.withColumn("date", F.explode(F.sequence("seen", F.coalesce(F.date_sub("next", 1), "seen"))))
    hours = (F.when(F.col("date") > F.col("seen"), 0)
             .when(F.lit(h).between(F.col("since"), F.col("until")), F.col(f"n{h}")) for h in range(24))
    return days.select("station_id", "date", "until", F.array(*hours).alias("departures"))


def weekly_pattern(days: DataFrame, cutoff: tuple[dt.date, int]) -> DataFrame:
    """Mean departures per station and weekday before ``cutoff`` (a day and an hour of it), as an
    array with one mean an hour, and the station's mean over all hours."""
    day, hour = cutoff
    known = [F.when((F.col("date") < day) | ((F.col("date") == day) & F.lit(h < hour)), F.get("departures", F.lit(h)))
             for h in range(24)]
    slots = days.where(F.col("date") <= day).groupBy("station_id", (F.dayofweek("date") - 1).alias("dow")).agg(
        F.array(*map(F.avg, known)).alias("how_means"),
        F.sum(sum(F.coalesce(n, F.lit(0)).cast("bigint") for n in known)).alias("total"),
        F.sum(sum(n.isNotNull().cast("int") for n in known)).alias("hours"))
    station = Window.partitionBy("station_id")
    return slots.select("station_id", "dow", "how_means",
                        (F.sum("total").over(station) / F.nullif(F.sum("hours").over(station), F.lit(0))).alias("station_mean"))


def forecast_days(days: DataFrame, pattern: DataFrame, stations: DataFrame, weathers: DataFrame) -> DataFrame:
    """``days`` with calendar, weather and the station's own history."""
    site = stations.select("station_id", F.when(F.col("weather_station_id") != "na",
                                                F.col("weather_station_id")).alias("_site"))
    w = weathers.select(F.col("station").alias("_site"), "date", "temperature", "precipitation")
    level = pattern.groupBy("station_id").agg(F.first("station_mean").alias("station_mean"))
    out = days.withColumn("dow", F.dayofweek("date") - 1).join(site, "station_id", "left") \
        .join(w, ["_site", "date"], "left").join(pattern.drop("station_mean"), ["station_id", "dow"], "left") \
        .join(level, "station_id", "left")
    return out.select(
        "station_id", "date", "departures", "how_means", "dow", F.month("date").alias("month"),
        F.coalesce("station_mean", F.lit(0.0)).alias("station_mean"),
        # Missing weather takes values outside the real range; the flag marks those hours.
        F.coalesce("temperature", F.lit(-100.0)).alias("temperature"),
        F.coalesce("precipitation", F.lit(-1.0)).alias("precipitation"),
        F.col("temperature").isNull().cast("double").alias("no_weather"))


def forecast_hours(days: DataFrame) -> DataFrame:
    """One row per station and hour of ``forecast_days``, with the mean of its weekday and hour."""
    hours = days.select("*", F.posexplode("departures").alias("hour", "n")).where("n is not null")
    return hours.select(
        "station_id", F.expr("cast(date as timestamp_ntz) + make_dt_interval(0, hour)").alias("hour_start"),
        F.col("n").cast("bigint").alias("departures"), "hour", "dow", "month",
        F.coalesce(F.get("how_means", "hour"), F.lit(0.0)).alias("station_how_mean"),
        "station_mean", "temperature", "precipitation", "no_weather")


MEASURED = ["station_how_mean", "station_mean", "temperature", "precipitation"]
CLASSES = [f"{c}_class" for c in MEASURED]
FORECAST_INPUTS = ["hour", "dow", "month", "no_weather", *CLASSES]
# Equal shares, and ever smaller ones at the top, where a few busy stations differ much.
QUANTILES = [i / 32 for i in range(1, 32)] + [1 - 2 ** -i for i in range(6, 13)]


def measure_classes(days: DataFrame, pattern: DataFrame) -> Bucketizer:
    """Classes of the measured inputs, between their ``QUANTILES``."""
    how = pattern.select(F.explode("how_means").alias("station_how_mean"))
    cuts = how.approxQuantile(MEASURED[:1], QUANTILES, 1e-4) + days.approxQuantile(MEASURED[1:], QUANTILES, 1e-4)
    splits = [[-math.inf, *(sorted(set(c)) or [0.0]), math.inf] for c in cuts]
    return Bucketizer(inputCols=MEASURED, outputCols=CLASSES, splitsArray=splits)


def training_cells(hours: DataFrame, classes: Bucketizer) -> DataFrame:
    """Hours with equal inputs as one row: their number and mean departures.

    Trees under squared error learn the same from it as from the single hours, and there are
    only so many different inputs, however many stations there are.
    """
    return classes.transform(hours).groupBy(*FORECAST_INPUTS).agg(
        F.count(F.lit(1)).cast("double").alias("hours"), F.avg("departures").alias("departures"))


def train_demand_forecast(cells: DataFrame, classes: Bucketizer, max_iter: int = 12, seed: int = 11) -> PipelineModel:
    """Gradient-boosted trees on ``training_cells``, as a model that takes ``forecast_hours``."""
    asm = VectorAssembler(inputCols=FORECAST_INPUTS, outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="departures", weightCol="hours", maxIter=max_iter, maxDepth=5,
                       maxBins=len(QUANTILES) + 1, seed=seed, lossType="squared")
    return PipelineModel([classes, asm, gbt.fit(asm.transform(cells))])
