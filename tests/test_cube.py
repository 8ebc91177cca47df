"""Trips by chosen attributes: every set equals a direct count over the joined trips."""

import datetime

import pytest
from pyspark.sql import functions as F

from mobility_lake.operators import cube, star
from mobility_lake.plans import lake, star as plans
from tests.conftest import assert_same_rows, duck


def test_default_sets_equal_the_statement(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same_rows(plans.traffic_by(spark, folder), duck(folder).execute(plans.TRAFFIC_BY_SQL).fetchall())


def test_hand_worked_counts(spark):
    # Made-up trips: two from region North on a wet day, one from a station without region or weather.
    at = datetime.datetime(2019, 3, 4, 8, 30)
    trips = spark.createDataFrame([(60, at, at, 1, 2, 9, "Customer"), (60, at, at, 1, 3, 9, "Customer"), (90, None, at, 3, 1, 9, None)],
                                  "duration_sec int, start_time timestamp_ntz, end_time timestamp_ntz, start_station_id int, end_station_id int, bike_id int, user_type string")
    stations = spark.createDataFrame([(1, 5, "KA"), (2, 5, "na"), (3, None, None)], "station_id int, station_region_id int, weather_station_id string")
    for name in ("station_name", "station_latitude", "station_longitude", "station_capacity"):
        stations = stations.withColumn(name, F.lit(None).cast("int"))
    regions = spark.createDataFrame([(5, "North")], "region_id int, region_name string")
    weathers = spark.createDataFrame([(at.date(), "KA", 7.5, 1.0)], "date date, station string, temperature double, precipitation double")
    for name in ("temperature_min", "temperature_max", "winddirection", "windspeed", "pressure"):
        weathers = weathers.withColumn(name, F.lit(None).cast("double"))
    got = cube.traffic_by(trips, stations, regions, weathers, [("start_region_name", "precipitation_class"), ("temperature_band", "end_region_name"), ("user_type",)])
    assert got.columns == ["attributes", "start_region_name", "precipitation_class", "temperature_band", "end_region_name", "user_type", "trips"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        ("start_region_name,precipitation_class", "North", "rain", None, None, None, 2), ("start_region_name,precipitation_class", None, "unknown", None, None, None, 1),
        ("temperature_band,end_region_name", None, None, 5, "North", None, 1), ("temperature_band,end_region_name", None, None, 5, None, None, 1),
        ("temperature_band,end_region_name", None, None, None, "North", None, 1),
        ("user_type", None, None, None, None, "Customer", 2), ("user_type", None, None, None, None, None, 1),
    ], key=str)


def test_every_attribute_can_be_asked_for(spark, sf001):
    trips, stations = lake.build_trips(spark, sf001), lake.build_stations(spark, sf001)
    names = sorted(cube.ATTRIBUTES)
    got = plans.traffic_by(spark, sf001, [[name] for name in names]).groupBy("attributes").agg(F.sum("trips").alias("trips")).collect()
    assert {row.attributes: row.trips for row in got} == dict.fromkeys(names, trips.count())
    direct = star.trips_with_stations(trips, stations).groupBy("end_station_capacity").count()
    assert_same_rows(plans.traffic_by(spark, sf001, [["end_station_capacity"]]).drop("attributes"), direct.collect())


@pytest.mark.parametrize("sets", [[["colour"]], [[]], [["start_hour", "start_hour"]]])
def test_what_is_no_set_of_attributes_is_an_error(spark, sf001, sets):
    with pytest.raises(ValueError):
        plans.traffic_by(spark, sf001, sets)
