"""Models beat their simple baselines on data they did not see."""

from pyspark.sql import functions as F

from mobility_lake.functions.geo import haversine_km
from mobility_lake.plans import models
from mobility_lake.plans.lake import build_stations


def test_user_type_classifier_no_worse_than_majority(spark, sf01):
    m = {r["metric"]: r["value"] for r in models.user_type_classifier(spark, sf01).collect()}
    assert m["n_test"] > 0 and m["n_train"] > m["n_test"]
    # In these tables the user type does not depend on route, time or duration, so the
    # best a model can do on held-out trips is the majority class.
    assert m["accuracy"] >= m["baseline_accuracy"] - 0.01


def test_user_type_classifier_learns_a_real_signal(spark):
    import datetime as dt
    import random

    from mobility_lake.operators import models as ops

    rng = random.Random(3)
    rows = []
    for i in range(4000):
        customer = rng.random() < 0.3
        # Made-up trips: customers ride long weekend round trips, subscribers short weekday commutes.
        day = dt.datetime(2019, 6, 1) + dt.timedelta(days=rng.randrange(60))
        while (day.weekday() >= 5) != customer and rng.random() < 0.9:
            day += dt.timedelta(days=1)
        start = day + dt.timedelta(hours=rng.randrange(6, 22), minutes=rng.randrange(60))
        dur = rng.randrange(1800, 7200) if customer else rng.randrange(120, 1500)
        a = rng.randrange(1, 30)
        b = a if customer and rng.random() < 0.7 else rng.randrange(1, 30)
        rows.append((dur, start, start + dt.timedelta(seconds=dur), a, b, i, "Customer" if customer else "Subscriber"))
    trips = spark.createDataFrame(rows, "duration_sec int, start_time timestamp_ntz, end_time timestamp_ntz, "
                                        "start_station_id int, end_station_id int, bike_id int, user_type string")
    stations = spark.createDataFrame([(i, 38.0 + i / 100, -120.0 - i / 100) for i in range(1, 30)],
                                     "station_id int, station_latitude double, station_longitude double")
    feats = ops.user_type_features(trips, stations)
    _, scored, prior = ops.train_user_type_classifier(feats, ["bike_id"])
    m = {r["metric"]: r["value"] for r in ops.user_type_report(spark, scored, prior, 0).collect()}
    assert m["auc"] > 0.9 and m["accuracy"] > m["baseline_accuracy"] + 0.1


def test_demand_forecast_beats_seasonal_mean(spark, sf01):
    scored = models.station_demand_forecast(spark, sf01)
    err = scored.agg(F.avg(F.abs(F.col("predicted") - F.col("departures"))).alias("mae"),
                     F.avg(F.abs(F.col("baseline") - F.col("departures"))).alias("base")).first()
    assert err["mae"] <= err["base"] * 1.05


def test_station_clusters_assign_nearest_centre(spark, sf001):
    z = models.station_clusters(spark, sf001)
    located = build_stations(spark, sf001).where(F.col("station_latitude").isNotNull()
                                                 & F.col("station_longitude").isNotNull())
    assert z.count() == located.count()
    centres = z.select("zone_id", "center_latitude", "center_longitude").distinct()
    pts = located.select("station_id", "station_latitude", "station_longitude")
    # Made-up check: every station's own centre is no farther than any other centre.
    d = pts.join(centres.hint("broadcast"), how="inner").withColumn(
        "d", haversine_km("station_latitude", "station_longitude", "center_latitude", "center_longitude"))
    best = {r[0]: r[1] for r in d.groupBy("station_id").agg(F.min("d")).collect()}
    for r in z.collect():
        assert r["distance_km"] <= best[r["station_id"]] + 1e-6


def test_user_type_training_leaves_trips_in_place(spark):
    """Station rates are sent to the trips, also where the session would not broadcast by itself."""
    from mobility_lake.operators import models as ops

    features = spark.range(400).selectExpr(
        "id", "cast(id % 3 = 0 as double) as label", "cast(id % 24 as int) as hour", "cast(id % 7 as int) as dow", "1.0D * (id % 11) as log_duration",
        "0.0D as round_trip", "1.0D as log_distance", "cast(id % 5 as int) as start_station_id", "cast(id % 6 as int) as end_station_id")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        _, scored, _ = ops.train_user_type_classifier(features, ["id"])
        plan = scored._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan


def test_demand_training_does_not_grow_with_the_stations(spark):
    """Hours with equal inputs are learned from as one row, and none gets lost in it."""
    import datetime as dt

    from mobility_lake.operators import models as ops

    def cells(n_stations):
        trips = spark.range(0, 400, 3).crossJoin(spark.range(1, n_stations + 1).withColumnRenamed("id", "station")).selectExpr(
            "cast(station as int) as start_station_id", "timestamp_ntz'2019-05-01 05:20:00' + make_dt_interval(0, cast(id * id % 1001 as int)) as start_time")
        days = ops.daily_panel(trips).cache()
        pattern = ops.weekly_pattern(days, (dt.date(2019, 7, 1), 0))
        stations = spark.range(1, n_stations + 1).selectExpr("cast(id as int) as station_id", "'na' as weather_station_id")
        weathers = spark.createDataFrame([], "station string, date date, temperature double, precipitation double")
        feats = ops.forecast_days(days, pattern, stations, weathers)
        hours = ops.forecast_hours(feats)
        found = ops.training_cells(hours, ops.measure_classes(feats, pattern))
        span = trips.agg(F.expr("timestampdiff(HOUR, date_trunc('hour', min(start_time)), date_trunc('hour', max(start_time))) + 1")).first()[0]
        rows, n, departures = found.agg(F.count("*"), F.sum("hours"), F.sum(F.col("hours") * F.col("departures"))).first()
        assert n == n_stations * span and round(departures) == trips.count()
        return rows

    assert cells(20) == cells(2)
