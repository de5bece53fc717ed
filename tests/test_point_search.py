"""Clusters and nearest neighbours of points, and shortest distances in graphs, against brute force."""

import heapq
import math
import random

import pytest
from pyspark.sql import functions as F

from quarry.operators import graph
from quarry.plans import routes

SCHEMA = "id string, x double, y double"


@pytest.fixture(scope="module")
def scattered():
    rnd = random.Random(6)
    chain = [(f"c{i}", 100 + 0.7 * i, -50.0) for i in range(200)]
    dense = [(f"d{i}", round(rnd.gauss(0, 0.3), 3), round(rnd.gauss(0, 0.3), 3)) for i in range(400)]
    wide = [(f"w{i}", rnd.uniform(-80, 80), rnd.uniform(-80, 80)) for i in range(300)]
    # An outlier, three ids at one place, an id with two positions, points exactly 0.75 apart and a tie.
    odd = [("far", 1e9, -1e12), ("s1", 5.0, 500.0), ("s2", 5.0, 500.0), ("s3", 5.0, 500.0), ("two", 300.0, 300.0), ("two", 400.0, 300.0),
           ("l", 300.5, 300.0), ("r", 400.5, 300.0), ("e1", 600.0, 0.0), ("e2", 600.75, 0.0), ("e0", 599.25, 0.0)]
    return chain + dense + wide + odd + odd[:3]


def by_brute_force(rows):
    """Each point's nearest other point, and each id's cluster."""
    rows = sorted(set(rows))
    distance = lambda a, b: math.sqrt((a[1] - b[1]) * (a[1] - b[1]) + (a[2] - b[2]) * (a[2] - b[2]))
    part, nearest = {r[0]: r[0] for r in rows}, set()
    for a in rows:
        d, other = min((distance(a, b), b[0]) for b in rows if b[0] != a[0])
        nearest.add((*a, other, d))
        for b in rows:
            if distance(a, b) < 0.75 and part[a[0]] != part[b[0]]:
                low, high = sorted((part[a[0]], part[b[0]]))
                part = {i: low if p == high else p for i, p in part.items()}
    return nearest, part


def test_components_of_links(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 90), (95, 100), (7, 7), (200, 200), (61, 90)]
    found = dict(map(tuple, graph.connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**dict.fromkeys(range(61), 0), **dict.fromkeys((61, 90, 95, 100), 61), 200: 200}


def dijkstra(edges, start):
    """Least distance of every vertex to ``start`` over directed (src, dst, length) edges."""
    into, done, heap = {}, {}, [(0.0, start)]
    for src, dst, length in edges:
        into.setdefault(dst, []).append((src, length))
    while heap:
        d, v = heapq.heappop(heap)
        if v not in done:
            done[v] = d
            for src, length in into.get(v, []):
                heapq.heappush(heap, (d + length, src))
    return done


@pytest.mark.parametrize("broadcast_bytes", [None, 0], ids=["broadcast", "shuffled"])
def test_more_edges_may_be_shorter(spark, broadcast_bytes):
    edges = [("a", "h", 10.0), ("a", "b", 1.0), ("b", "c", 1.0), ("c", "h", 1.0), ("c", "h", 7.0), ("h", "z", 1.0), ("d", "a", 0.0), ("a", "d", 0.0)]
    vertices = spark.createDataFrame([(v,) for v in "abcdhz"], "id string")
    found = graph.shortest_distances(vertices, spark.createDataFrame(edges, "src string, dst string, length double"), ["h"], broadcast_bytes)
    assert {r["id"]: r["distance"] for r in found.collect()} == {"h": 0.0, "c": 1.0, "b": 2.0, "a": 3.0, "d": 3.0}


def test_no_way_to_a_missing_landmark(spark):
    edges = spark.createDataFrame([("a", "b", 1.0)], "src string, dst string, length double")
    assert graph.shortest_distances(spark.createDataFrame([("a",), ("b",)], "id string"), edges, ["x"]).count() == 0


def test_flight_distances_match_dijkstra(spark, sf001):
    at = {}
    for r in sorted(routes.valid_airports(spark, sf001).where("country = 'Northmark' and code is not null").collect(), key=lambda r: (r["airport_id"], r["latitude"], r["longitude"])):
        at.setdefault(r["code"], (math.radians(r["latitude"]), math.radians(r["longitude"])))

    def km(a, b):
        (p, q), (r, s) = at[a], at[b]
        return 6371 * math.atan2(math.hypot(math.cos(r) * math.sin(s - q), math.cos(p) * math.sin(r) - math.sin(p) * math.cos(r) * math.cos(s - q)),
                                 math.sin(p) * math.sin(r) + math.cos(p) * math.cos(r) * math.cos(s - q))

    edges = [(r["src"], r["dst"], km(r["src"], r["dst"])) for r in routes.home_route_edges(spark, sf001).collect()]
    found = {r["id"]: r["km"] for r in routes.hub_flight_distances(spark, sf001).collect()}
    want = dijkstra(edges, "HBX")
    assert found.keys() == want.keys() and all(found[v] == pytest.approx(want[v]) for v in want)
    assert routes.hops_to_hub(spark, sf001).where(~F.col("id").isin(list(want))).count() == 0
