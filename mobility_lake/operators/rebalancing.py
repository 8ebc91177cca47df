"""Truck moves that bring bikes back to the stations they left, planned day by day."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobility_lake.functions.geo import EARTH_RADIUS_KM

MOVES = "date date, from_station_id int, to_station_id int, bikes bigint, distance_km double, bike_km double"


def _day_moves(day: pd.DataFrame) -> pd.DataFrame:
    """Moves of one date: the largest need first, each filled from the nearest stations that have bikes left."""
    needy = day[day.net < 0].sort_values(["net", "station_id"])
    giving = day[day.net > 0].sort_values("station_id")
    ids, spare = giving.station_id.to_numpy(), giving.net.to_numpy(np.int64).copy()
    lat, lon = np.radians(giving.lat.to_numpy()), np.radians(giving.lon.to_numpy())
    moves = []
    for to, need, at_lat, at_lon in zip(needy.station_id, -needy.net, np.radians(needy.lat), np.radians(needy.lon)):
        if not len(ids):
            break
        half = np.sin((lat - at_lat) / 2) ** 2 + np.cos(at_lat) * np.cos(lat) * np.sin((lon - at_lon) / 2) ** 2
        distance = np.round(2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(1, np.sqrt(half))), 6)
        order = np.lexsort((ids, -spare, distance))
        given = np.clip(need - (np.cumsum(spare[order]) - spare[order]), 0, spare[order])
        used = order[given > 0]
        moves.append(pd.DataFrame({"from_station_id": ids[used], "to_station_id": to, "bikes": given[given > 0], "distance_km": distance[used]}))
        spare[order] -= given
        left = spare > 0
        ids, spare, lat, lon = ids[left], spare[left], lat[left], lon[left]
    if not moves:
        return pd.DataFrame(columns=["date", "from_station_id", "to_station_id", "bikes", "distance_km", "bike_km"])
    plan = pd.concat(moves, ignore_index=True)
    return plan.assign(date=day.date.iloc[0], bike_km=plan.bikes * plan.distance_km)[["date", "from_station_id", "to_station_id", "bikes", "distance_km", "bike_km"]]


def rebalancing_plan(daily_flow: DataFrame, stations: DataFrame) -> DataFrame:
    """Bikes to move between stations on each date, so that inflow makes up for outflow.

    ``daily_flow`` has each station's net arrivals per date. Stations without coordinates take no
    part. A date is planned in one task, which holds one row per station that was out of balance
    on that date; dates run side by side.
    """
    places = stations.select("station_id", F.col("station_latitude").alias("lat"), F.col("station_longitude").alias("lon"))
    uneven = daily_flow.where("net <> 0").select("date", "station_id", "net")
    located = uneven.join(places.where("lat is not null and lon is not null"), "station_id")
    return located.groupBy("date").applyInPandas(_day_moves, MOVES)
