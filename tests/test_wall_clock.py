"""Wall-clock times stay wall-clock whatever the session time zone, also around
daylight-saving changes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from mobility_lake.operators import bikes, traffic

# Made-up trips around the 2019 US daylight-saving changes (the 02:xx hour of 10 March
# does not exist in Los Angeles; 01:xx of 3 November happens twice there).
ROWS = [
    (7200, "2019-03-10 01:30:00", "2019-03-10 03:30:00", 1, 2, 7, "Subscriber"),
    (600, "2019-03-10 02:30:00", "2019-03-10 02:40:00", 2, 3, 7, "Subscriber"),
    (600, "2019-03-10 03:10:00", "2019-03-10 03:20:00", 4, 1, 7, "Customer"),
    (3600, "2019-11-03 00:50:00", "2019-11-03 01:50:00", 1, 1, 8, "Customer"),
]


@pytest.fixture
def los_angeles(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def _trips(spark):
    df = spark.createDataFrame(ROWS, "duration_sec int, start_time string, end_time string, start_station_id int, "
                                     "end_station_id int, bike_id int, user_type string")
    return df.select("duration_sec", F.col("start_time").cast("timestamp_ntz").alias("start_time"),
                     F.col("end_time").cast("timestamp_ntz").alias("end_time"), "start_station_id",
                     "end_station_id", "bike_id", "user_type")


def test_elapsed_is_wall_clock(los_angeles):
    mismatched = traffic.duration_mismatch(_trips(los_angeles)).collect()
    assert mismatched == []  # every recorded duration equals its wall-clock difference


def test_bike_moves_in_wall_clock_order(los_angeles):
    moves = [(r["from_station_id"], r["to_station_id"]) for r in
             bikes.bike_relocations(_trips(los_angeles)).orderBy("picked_at").collect()]
    # Bike 7 ends at 3 (02:40) and is next picked up at 4 (03:10): one move.
    assert moves == [(3, 4)]
