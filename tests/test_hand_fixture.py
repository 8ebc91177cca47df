"""A small hand-checkable set of raw trip rows and the answers worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mobility_lake.operators import dimensions as dims
from mobility_lake.operators import traffic

COLUMNS = ["duration_sec", "start_time", "end_time", "start_station_id", "start_station_latitude",
           "start_station_longitude", "end_station_id", "bike_id", "user_type", "rental_access_method"]

# Made-up raw rows as a CSV reader yields them (empty fields are null): an exact repeat,
# an id written 1.0, empty and NULL start ids, a missing end id, and durations that sort
# differently as text (999) and as numbers (86000).
ROWS = [
    ("999", "2019-12-29 08:00:00.1230", "2019-12-29 08:16:39.1230", "1", "37.77", "-122.41", "2", "10", "Subscriber", "app"),
    ("999", "2019-12-29 08:00:00.1230", "2019-12-29 08:16:39.1230", "1", "37.77", "-122.41", "2", "10", "Subscriber", "app"),
    ("86000", "2019-12-31 23:30:00", "2020-01-01 23:23:20", "1.0", "37.77", "-122.41", "2", "11", "Customer", "null"),
    ("1000", "2020-02-29 17:00:00", "2020-02-29 17:16:40", "2", "37.78", "-122.40", "1", "12", "Subscriber", None),
    ("60", "2019-03-10 02:30:00", "2019-03-10 02:31:00", "3", "37.33", "-121.89", "3", "13", "Customer", "card"),
    ("300", "2019-06-01 09:00:00", "2019-06-01 09:05:00", None, "37.40", "-121.94", "2", "14", "Customer", "app"),
    ("300", "2019-06-01 10:00:00", "2019-06-01 10:05:00", "NULL", "37.40", "-121.94", "2", "15", "Customer", None),
    ("300", "2019-06-01 11:00:00", "2019-06-01 11:05:00", "1", "37.77", "-122.41", None, "16", "Subscriber", None),
]


@pytest.fixture
def raw(spark):
    return spark.createDataFrame(ROWS, ", ".join(f"{c} string" for c in COLUMNS))


def test_trips_keep_rows_with_both_ids(raw):
    assert dims.trips(raw).count() == 5


def test_top_route_counts_one_point_zero_as_one(raw):
    assert tuple(traffic.popular_routes(dims.trips(raw)).first()) == (1, 2, 3)


def test_longest_trip_compares_numbers(raw):
    assert traffic.longest_trips(dims.trips(raw)).first()["duration_sec"] == 86000


def test_missing_start_stations(raw):
    assert traffic.missing_station_count(raw).first()["count"] == 2


def test_distinct_trips_and_start_times(raw):
    trips = dims.trips(raw, ("rental_access_method",))
    assert trips.distinct().count() == 4
    times = dims.time_dimension(dims.trips(raw), "start")
    assert times.count() == 4
    leap = times.where(F.col("start_time") == dt.datetime(2020, 2, 29, 17)).first()
    assert (leap["start_dayofyear"], leap["start_week"], leap["start_dayofweek"]) == (60, 9, 7)


def test_known_access_method_on_unfiltered_rows(raw):
    typed = raw.select(*dims.typed_trip_columns(("rental_access_method",)))
    assert traffic.known_access_method(typed).count() == 4
