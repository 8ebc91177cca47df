"""Weather taken from neighbours, and time at empty and full stations: statements and hand-worked rows."""

import datetime as dt

from pyspark.sql import functions as F

from mobility_lake.operators.dimensions import READINGS
from mobility_lake.operators.gaps import fill_weather_gaps
from mobility_lake.operators.stockouts import station_stockouts
from mobility_lake.plans import enrichment, operations
from tests.conftest import assert_same_rows, duck


def test_gaps_equal_the_statement(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same_rows(enrichment.weather_gap_fill(spark, folder), duck(folder).execute(enrichment.WEATHER_GAP_FILL_SQL).fetchall())


def test_stockouts_equal_the_statement(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same_rows(operations.station_stockouts(spark, folder), duck(folder).execute(operations.STATION_STOCKOUTS_SQL).fetchall())


def test_filled_values_are_not_passed_on(spark):
    # Made-up sites on a line: only A and D measure; E has no coordinates; eleven far ones never measure.
    sites = [("A", 0.0, 0.0), ("B", 0.0, 1.0), ("C", 0.0, 2.0), ("D", 0.0, 5.0), ("E", None, 1.0)] + [(f"F{i}", 50.0, float(i)) for i in range(11)]
    day = dt.date(2019, 5, 1)
    rows = [(day, 1.0, None, "A"), (day, 4.0, 40.0, "D"), (day + dt.timedelta(2), None, 6.0, "A"), (day + dt.timedelta(2), 9.0, None, "E")]
    weathers = spark.createDataFrame(rows, "date date, temperature double, pressure double, station string")
    for name in set(READINGS) - {"temperature", "pressure"}:
        weathers = weathers.withColumn(name, F.lit(None).cast("double"))
    got = {(r.station, r.date.day): (r.temperature, r.pressure, r.filled) for r in fill_weather_gaps(weathers, spark.createDataFrame(sites, "weather_station_id string, lat double, lon double")).collect()}
    assert len(got) == 16 * 3
    assert got["A", 1] == (1.0, 40.0, ["pressure"]) and got["B", 1] == got["C", 1] == (1.0, 40.0, ["temperature", "pressure"])
    assert got["A", 2] == (None, None, []) and got["D", 3] == (None, 6.0, ["pressure"]) and got["E", 3] == (9.0, None, [])
    assert got["F3", 1] == (1.0, 40.0, ["temperature", "pressure"]) or got["F3", 1][0] == 4.0


def test_time_is_split_at_midnight(spark):
    # Made-up readings of one station: empty over midnight, sent again once, then both counts unknown.
    at = lambda day, hour: dt.datetime(2020, 3, day, hour)
    rows = [(1, at(1, 22), "7.0", 5, 5), (2, at(1, 23), "7", 0, 9), (3, at(1, 22), "7", 8, 0), (4, at(2, 2), "7", None, None), (5, at(2, 3), "7", 1, 1), (6, at(2, 3), "x", 0, 0)]
    status = spark.createDataFrame(rows, "status_id long, fetched_at timestamp_ntz, station_id string, num_bikes_available int, num_docks_available int")
    got = {r.date.day: (r.minutes_seen, r.minutes_empty, r.minutes_full) for r in station_stockouts(status).collect()}
    assert got == {1: (120.0, 60.0, 60.0), 2: (180.0, 120.0, 0.0)}
