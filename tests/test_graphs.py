"""Graph jobs against plain-Python computations over the same ride graph."""

import math
from collections import defaultdict

import numpy as np
import pytest

from cyclestar.plans import bikeshare, graphs


@pytest.fixture(scope="module")
def edges(spark, sf001):
    trips = bikeshare.current_trips(spark.read.parquet(f"{sf001}/trips.parquet"))
    return graphs.ride_edges(trips).cache()


def test_pagerank_matches_power_iteration(spark, edges):
    rows = edges.collect()
    nodes = sorted({r.src for r in rows} | {r.dst for r in rows})
    idx = {s: i for i, s in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for r in rows:
        m[idx[r.dst], idx[r.src]] += r.weight
    out = m.sum(axis=0)
    x = np.full(n, 1.0 / n)
    for _ in range(1000):
        spread = np.where(out > 0, x / np.where(out > 0, out, 1), 0.0)
        dangling = x[out == 0].sum()
        x = 0.15 / n + 0.85 * (m @ spread + dangling / n)
    got = {r.node: r.score for r in graphs.pagerank(edges).collect()}
    assert set(got) == set(nodes)
    assert math.isclose(sum(got.values()), 1.0, abs_tol=1e-9)
    assert max(abs(got[s] - x[idx[s]]) for s in nodes) < 1e-10


def test_components_match_union_find(spark, edges):
    rows = edges.collect()
    parent = {}

    def find(a):
        parent.setdefault(a, a)
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for r in rows:
        a, b = find(r.src), find(r.dst)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for s in list(parent):
        groups[find(s)].append(s)
    want = {s: (min(g), len(g)) for g in groups.values() for s in g}
    got = {r.node: (r.component_id, r.component_size)
           for r in graphs.connected_components(edges).collect()}
    assert got == want


def test_kmeans_assigns_nearest_centre(spark, sf001):
    stations = spark.read.parquet(f"{sf001}/stations.parquet")
    zones = graphs.station_kmeans_zones(stations, k=5).collect()
    centres = {(r.zone, r.centre_latitude, r.centre_longitude) for r in zones}
    assert len({c[0] for c in centres}) == 5
    assert len({r.station_id for r in zones}) == len(zones)
    for r in zones:
        d = {z: (r.latitude - a) ** 2 + (r.longitude - b) ** 2 for z, a, b in centres}
        assert d[r.zone] <= min(d.values()) + 1e-6
