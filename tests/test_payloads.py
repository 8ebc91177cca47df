"""Payload flattening on made-up bodies, odd ones included."""

import datetime as dt

from mobility_lake.operators import payloads

T0 = dt.datetime(2020, 1, 1, 6)

# Made-up service responses: good, empty, missing data, data of the wrong type, not JSON,
# truncated, numeric and quoted numbers.
NEARBY = [
    (1, 58, '{"data": [{"id": "KAAB0", "distance": 4.9}, {"id": "700000"}]}'),
    (2, 59, '{"data": [{"id": 72345}]}'),
    (3, 60, '{"data": []}'),
    (4, 61, '{"meta": {}}'),
    (5, 62, "Bad Gateway"),
    (6, 63, '{"data": [{"id": "KAAB0"}, {"id": "7000'),
]

WEATHER = [
    (1, "A", '{"data": [{"date": "2019-01-01", "temperature": 12.5, "precipitation": "4.1"},'
             ' {"date": "2019-01-02", "temperature": null, "pressure": "n/a"}]}'),
    (2, "A", '{"data": []}'),
    (3, "B", '{"data": {"date": "2019-01-01"}}'),
    (4, "B", "<html>Too Many Requests</html>"),
    (5, "C", '{"data": [{"date": "2019-13-01", "temperature": 1}]}'),
]


def test_first_nearby_station(spark):
    df = spark.createDataFrame([(f, s, T0, b) for f, s, b in NEARBY],
                               "fetch_id bigint, station_id bigint, fetched_at timestamp_ntz, body string")
    got = {r[0]: r[2] for r in payloads.first_nearby_station(df).collect()}
    assert got == {1: "KAAB0", 2: "72345", 3: "na", 4: "na", 5: "na", 6: "na"}


def test_weather_elements_and_health(spark):
    df = spark.createDataFrame([(f, s, T0, b) for f, s, b in WEATHER],
                               "fetch_id bigint, station string, fetched_at timestamp_ntz, body string")
    rows = sorted(payloads.weather_feed(df).collect(), key=lambda r: (r["fetch_id"], str(r["date"])))
    assert [(r["fetch_id"], r["date"], r["temperature"], r["precipitation"], r["pressure"]) for r in rows] == [
        (1, dt.date(2019, 1, 1), 12.5, 4.1, None),
        (1, dt.date(2019, 1, 2), None, None, None),
        (5, None, 1.0, None, None),
    ]
    health = {r[0]: tuple(r[1:]) for r in payloads.weather_payload_health(df).collect()}
    assert health == {"A": (2, 1, 1, 0), "B": (2, 0, 0, 2), "C": (1, 1, 0, 0)}


def test_station_feed_and_history(spark):
    # Made-up station-information snapshots; the second lists station 7 twice (the later
    # element wins) and changes its capacity; the third is truncated.
    bodies = [
        (1, T0, '{"data": {"stations": [{"station_id": "7", "name": "Elm", "capacity": 10, "has_kiosk": true,'
                ' "rental_methods": ["KEY"], "region_id": "3", "lat": 38.1, "lon": -120.2}]}}'),
        (2, T0 + dt.timedelta(days=1), '{"data": {"stations": [{"station_id": 7, "name": "Elm", "capacity": 10},'
                                        ' {"station_id": 7.0, "name": "Elm", "capacity": "12", "has_kiosk": true,'
                                        ' "rental_methods": ["KEY"], "region_id": 3}]}}'),
        (3, T0 + dt.timedelta(days=2), '{"data": {"stations": [{"station_id": 7, "name": "El'),
    ]
    df = spark.createDataFrame([(f, "station_information", t, b) for f, t, b in bodies],
                               "fetch_id bigint, feed_name string, fetched_at timestamp_ntz, body string")
    feed = payloads.station_feed(df)
    assert sorted((r["fetch_id"], r["station_id"], r["capacity"]) for r in feed.collect()) == \
        [(1, 7, 10), (2, 7, 10), (2, 7, 12)]
    history = sorted(payloads.station_history(feed).collect(), key=lambda r: r["valid_from"])
    assert [(r["capacity"], r["valid_from"], r["valid_to"], r["is_current"]) for r in history] == [
        (10, T0, T0 + dt.timedelta(days=1), False),
        (12, T0 + dt.timedelta(days=1), None, True),
    ]
