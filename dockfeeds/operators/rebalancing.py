"""Plan the truck moves that bring every station of a network back to half full."""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import EARTH_RADIUS_M
from .enrich import lookup_join
from .geo import located_stations

MOVES = "network string, move_no int, from_key int, to_key int, bikes bigint, distance_m double"
# Distances are computed for about so many pairs at a time, whatever the number of stations.
PAIRS_AT_ONCE = 1 << 20


def latest_snapshots(obs: DataFrame) -> DataFrame:
    """Each network's valid observations at its latest feed timestamp, which may have none."""
    latest = obs.groupBy("network").agg(F.max("updated_at").alias("updated_at"))
    return obs.join(latest, ["network", "updated_at"], "left_semi").where("valid")


def rebalancing_plan(obs: DataFrame, meta_one: DataFrame) -> DataFrame:
    """Moves of bikes between stations, nearest pairs first, from each network's latest snapshot.

    A station's target is half of its bikes and free locks, rounded down. Bikes above it go to stations
    below theirs: the nearest pair of a station with bikes to give and one in need is settled first, then the
    nearest that is left, until nothing is left to give or to need. Ties go to the smaller keys.
    Stations without a position take no part.
    """
    places = located_stations(meta_one).select(
        "station_key", F.radians("station_center_lat").alias("lat"), F.radians("station_center_lon").alias("lon")
    )
    spare = F.col("bikes") - F.floor((F.col("bikes") + F.col("locks")) / 2)
    stations = latest_snapshots(obs).select("network", "station_key", spare.alias("spare")).where("spare != 0")
    # A group is one snapshot of one network, so it is as large as a city's fleet of stations at most.
    return lookup_join(stations, places, "station_key", "inner").groupBy("network").applyInPandas(_plan_network, MOVES)


def _nearest(places: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place the first of the nearest ``others``, and its great-circle distance."""
    best, distance = np.zeros(len(places), int), np.zeros(len(places))
    step = max(1, PAIRS_AT_ONCE // len(others))
    for i in range(0, len(places), step):
        lat, lon = places[i : i + step, :1], places[i : i + step, 1:]
        half = np.sin((lat - others[:, 0]) / 2) ** 2 + np.cos(lat) * np.cos(others[:, 0]) * np.sin((lon - others[:, 1]) / 2) ** 2
        meters = 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(half, 1)))
        best[i : i + step] = meters.argmin(axis=1)
        distance[i : i + step] = meters.min(axis=1)
    return best, distance


def _plan_network(stations: pd.DataFrame) -> pd.DataFrame:
    """Settle, again and again, all pairs in which each is the other's nearest.

    No other pair could be settled before such a pair, so the moves are those of settling one at a time.
    """
    stations = stations.sort_values("station_key")
    givers, takers = stations[stations["spare"] > 0], stations[stations["spare"] < 0]
    keys = [g["station_key"].to_numpy() for g in (givers, takers)]
    places = [g[["lat", "lon"]].to_numpy() for g in (givers, takers)]
    left = [np.abs(g["spare"].to_numpy()) for g in (givers, takers)]
    moves = []
    while all(amount.any() for amount in left):
        giving, taking = (np.flatnonzero(amount) for amount in left)
        to, distance = _nearest(places[0][giving], places[1][taking])
        back, _ = _nearest(places[1][taking], places[0][giving])
        for i in np.flatnonzero(back[to] == np.arange(len(giving))):
            a, b = giving[i], taking[to[i]]
            bikes = min(left[0][a], left[1][b])
            left[0][a] -= bikes
            left[1][b] -= bikes
            moves.append((distance[i], keys[0][a], keys[1][b], bikes))
    plan = pd.DataFrame(sorted(moves), columns=["distance_m", "from_key", "to_key", "bikes"])
    return plan.assign(network=stations["network"].iloc[0], move_no=range(1, len(plan) + 1))
