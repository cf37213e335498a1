"""Truck moves against a plain search over all pairs, and the plan's laws on real days."""

from __future__ import annotations

import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cyclestar.plans import rebalancing
from cyclestar.plans.analytics import station_coordinates, station_daily_net_flow
from cyclestar.plans.inputs import Inputs


def km_between(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    half = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(half)))


def closest_pairs_first(day):
    """Move along all pairs of stations by distance, then ids."""
    left = {station: abs(flow) for station, _, _, flow in day}
    pairs = sorted((km_between(a[1:3], b[1:3]), a[0], b[0]) for a in day for b in day if a[3] > 0 > b[3])
    moves = []
    for km, giver, taker in pairs:
        bikes = min(left[giver], left[taker])
        if bikes:
            left[giver] -= bikes
            left[taker] -= bikes
            moves.append((giver, taker, bikes, km))
    return moves


@pytest.mark.parametrize("seed", range(6))
def test_closest_pairs_come_first(seed):
    rng = random.Random(seed)
    day = [(f"S{i}", rng.choice([0.0, 41.9, rng.uniform(41.6, 42.1)]), rng.uniform(-87.9, -87.5),
            rng.choice([-4, -2, -1, 1, 2, 7])) for i in range(90)]
    day += [(f"T{i}", *day[i][1:3], -day[i][3]) for i in range(5)]
    frame = pd.DataFrame(day, columns=["station_id", "latitude", "longitude", "net_flow"])
    got, want = list(rebalancing.nightly_moves(frame)), closest_pairs_first(day)
    assert [move[:3] for move in got] == [move[:3] for move in want]
    assert [move[3] for move in got] == pytest.approx([move[3] for move in want], abs=1e-6)


def test_one_sided_days_have_no_moves():
    frame = pd.DataFrame([("a", 41.0, -87.0, 3)], columns=["station_id", "latitude", "longitude", "net_flow"])
    assert list(rebalancing.nightly_moves(frame)) == []
    assert list(rebalancing.nightly_moves(frame.assign(net_flow=-3))) == []


def test_laws_hold_on_odd_rows(spark, odd):
    src = Inputs(spark, odd)
    flows = (station_daily_net_flow(src.current_trips()).where("net_flow <> 0")
             .join(station_coordinates(src.raw("stations")), "station_id"))
    flow = {(row.flow_date, row.station_id): row.net_flow for row in flows.collect()}
    moves = rebalancing.plan_rebalancing_moves_job(spark, odd).toPandas()
    assert not moves.duplicated(["move_date", "from_station_id", "to_station_id"]).any() and (moves.bikes > 0).all()
    for (day, station), bikes in moves.groupby(["move_date", "from_station_id"]).bikes.sum().items():
        assert bikes <= flow[day, station]
    for (day, station), bikes in moves.groupby(["move_date", "to_station_id"]).bikes.sum().items():
        assert bikes <= -flow[day, station]
    want = flows.groupBy("flow_date").agg(F.least(F.sum(F.greatest("net_flow", F.lit(0))),
                                                  -F.sum(F.least("net_flow", F.lit(0)))).alias("bikes"))
    assert moves.groupby("move_date").bikes.sum().to_dict() == {
        row.flow_date: row.bikes for row in want.collect() if row.bikes}
