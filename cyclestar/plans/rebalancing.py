"""Plan each night's truck moves from stations that filled up to stations that emptied."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclestar.functions.columns import EARTH_RADIUS_KM
from cyclestar.plans.analytics import station_coordinates, station_daily_net_flow
from cyclestar.plans.inputs import Inputs

_MOVES = "move_date date, from_station_id string, to_station_id string, bikes long, km double"


class _ShortStations:
    """The stations that still need bikes, in bands of latitude, to find the nearest one."""

    def __init__(self, ids: np.ndarray, latitude: np.ndarray, longitude: np.ndarray, bikes: np.ndarray):
        order = np.lexsort((ids, latitude))
        self.ids, self.bikes = ids[order], bikes[order]
        self.latitude, self.longitude = np.radians(latitude[order]), np.radians(longitude[order])
        self._list_open()

    def _list_open(self) -> None:
        self.open = np.flatnonzero(self.bikes > 0)
        self.latitudes = self.latitude[self.open]
        spread = self.latitudes[-1] - self.latitudes[0] if len(self.open) else 0.0
        self.band = max(spread / max(len(self.open), 1) ** 0.5, 1e-7)

    def take(self, at: int, bikes: int) -> None:
        self.bikes[at] -= bikes
        if self.bikes[at] == 0 and np.count_nonzero(self.bikes[self.open]) * 2 <= len(self.open):
            self._list_open()

    def nearest(self, latitude: float, longitude: float) -> tuple[float, str, int] | None:
        """(km, id, place) of the nearest open station, the least id among equally near ones.

        Whatever lies outside a band of latitude is farther than the band is wide, so the band
        grows until its nearest station is within that width.
        """
        band = self.band
        while True:
            low, high = np.searchsorted(self.latitudes, (latitude - band, latitude + band))
            near = self.open[low:high]
            near = near[self.bikes[near] > 0]
            if len(near):
                half = (np.sin((self.latitude[near] - latitude) / 2) ** 2 + np.cos(latitude)
                        * np.cos(self.latitude[near]) * np.sin((self.longitude[near] - longitude) / 2) ** 2)
                km = 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(1.0, np.sqrt(half)))
                least = km.min()
                if least < band * EARTH_RADIUS_KM * 0.999999 or high - low == len(self.open):
                    at = min(near[km == least], key=lambda place: self.ids[place])
                    return float(least), self.ids[at], int(at)
            elif high - low == len(self.open):
                return None
            band *= 2


def nightly_moves(day: pd.DataFrame) -> Iterator[tuple[str, str, int, float]]:
    """(from, to, bikes, km) for the stations of one day: station_id, latitude, longitude, net_flow.

    The closest pair of a station with too many and one with too few bikes comes first and moves
    as many bikes as it can, which settles at least one of the two; then the closest pair that is
    left, and so on. Only each giving station's nearest taker is looked up, and again once that
    taker is settled.
    """
    day = day.astype({"latitude": "float64", "longitude": "float64"})
    short = day[day.net_flow < 0]
    takers = _ShortStations(short.station_id.to_numpy(object), short.latitude.to_numpy(), short.longitude.to_numpy(),
                            -short.net_flow.to_numpy())
    givers = {row.station_id: [row.net_flow, np.radians(row.latitude), np.radians(row.longitude)]
              for row in day[day.net_flow > 0].itertuples()}
    waiting = []

    def look_up(giver: str) -> None:
        found = takers.nearest(*givers[giver][1:])
        if found:
            km, taker, at = found
            heapq.heappush(waiting, (km, giver, taker, at))

    for giver in givers:
        look_up(giver)
    while waiting:
        km, giver, taker, at = heapq.heappop(waiting)
        bikes = int(min(givers[giver][0], takers.bikes[at]))
        if bikes:
            takers.take(at, bikes)
            givers[giver][0] -= bikes
            yield giver, taker, bikes, km
        if givers[giver][0]:
            look_up(giver)


def plan_rebalancing_moves(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Per day, how many bikes go from which station to which: one row per pair of stations.

    A day's stations with more arrivals than departures give their surplus to those with fewer,
    over short distances, until one side is settled. Stations without coordinates take no part.
    A task holds one day's stations, never its rides: the flows are added up before.
    """
    flows = (station_daily_net_flow(trips).where("net_flow <> 0").select("station_id", "flow_date", "net_flow")
             .join(station_coordinates(stations).select("station_id", "latitude", "longitude"), "station_id"))

    def plan(key: tuple, day: pd.DataFrame) -> pd.DataFrame:
        moves = [(key[0], *move) for move in nightly_moves(day)]
        return pd.DataFrame(moves, columns=["move_date", "from_station_id", "to_station_id", "bikes", "km"])

    return flows.groupBy("flow_date").applyInPandas(plan, _MOVES)


def plan_rebalancing_moves_job(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Inputs(spark, data_dir)
    return plan_rebalancing_moves(src.current_trips(), src.raw("stations"))
