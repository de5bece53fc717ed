"""Operators on small rows built here, checked against brute-force Python versions."""

import itertools
import math
import random
from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F

from quarry.operators import graph, text

# A small link graph with a repeated edge, a self-loop, a dead end (e) and a vertex
# nobody links to (d).
EDGES = [("a", "b"), ("a", "c"), ("a", "b"), ("b", "c"), ("c", "a"), ("c", "c"), ("d", "c"), ("b", "e")]


def _python_pagerank(edges, iterations):
    distinct = sorted(set(edges))
    out = defaultdict(set)
    for s, d in distinct:
        out[s].add(d)
    vertices = {v for e in distinct for v in e}
    ranks = {v: 1.0 / len(vertices) for v in vertices}
    for _ in range(iterations):
        nxt = defaultdict(float)
        for s, d in distinct:
            if s in ranks:
                nxt[d] += ranks[s] / len(out[s])
        ranks = dict(nxt)
    return ranks


@pytest.mark.parametrize("broadcast_bytes", [None, 0], ids=["broadcast", "bucketed"])
@pytest.mark.parametrize("iterations", [1, 3, 10])
def test_pagerank_matches_python(spark, broadcast_bytes, iterations):
    edges = spark.createDataFrame(EDGES, "src string, dst string")
    got = {r["id"]: r["rank"] for r in graph.pagerank(edges, iterations, broadcast_bytes=broadcast_bytes).collect()}
    want = _python_pagerank(EDGES, iterations)
    assert set(got) == set(want)
    for v, r in want.items():
        assert math.isclose(got[v], r, rel_tol=1e-12, abs_tol=1e-15)
    assert sum(got.values()) <= 1 + 1e-12


@pytest.mark.parametrize("broadcast_bytes", [None, 0], ids=["broadcast", "bucketed"])
def test_pagerank_with_a_crowded_source(spark, broadcast_bytes):
    # one source holds most edges, the rest are spread thin: both bucketed paths run
    rng = random.Random(5)
    names = [f"n{i}" for i in range(40)]
    edges = [(rng.choice(names), rng.choice(names)) for _ in range(200)] + [("hub", n) for n in names]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["id"]: r["rank"] for r in graph.pagerank(df, 6, broadcast_bytes=broadcast_bytes).collect()}
    want = _python_pagerank(edges, 6)
    assert set(got) == set(want)
    for v, r in want.items():
        assert math.isclose(got[v], r, rel_tol=1e-12, abs_tol=1e-15)


def test_pagerank_of_no_edges(spark):
    edges = spark.createDataFrame([], "src string, dst string")
    assert graph.pagerank(edges).count() == 0


def test_hop_plans_stay_small(spark):
    def scans(n):
        vertices = spark.createDataFrame([(f"v{i}",) for i in range(n)], "id string")
        edges = spark.createDataFrame([(f"v{i + 1}", f"v{i}") for i in range(n - 1)], "src string, dst string")
        hops = graph.hops_to_landmarks(vertices, edges, ["v0"])
        assert {r["id"]: r["hops"] for r in hops.collect()} == {f"v{i}": i for i in range(n)}
        return hops._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD")

    assert scans(40) <= scans(10) + 4


def _python_hops(edges, vertices, landmark):
    into = defaultdict(set)
    for s, d in edges:
        into[d].add(s)
    if landmark not in vertices:
        return {}
    dist = {landmark: 0}
    queue = deque([landmark])
    while queue:
        v = queue.popleft()
        for u in into[v]:
            if u not in dist:
                dist[u] = dist[v] + 1
                queue.append(u)
    return {v: h for v, h in dist.items() if v in vertices}


@pytest.mark.parametrize("broadcast_bytes", [None, 0], ids=["broadcast", "shuffled"])
def test_hops_match_python_bfs(spark, broadcast_bytes):
    rng = random.Random(3)
    names = [f"v{i}" for i in range(60)]
    edges = [(rng.choice(names), rng.choice(names)) for _ in range(90)] + [("v1", "v1"), ("v2", "v3"), ("v2", "v3")]
    vertices = set(names[:55])
    v_df = spark.createDataFrame([(v,) for v in sorted(vertices)], "id string")
    e_df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["id"]: r["hops"] for r in graph.hops_to_landmarks(v_df, e_df, ["v0"], broadcast_bytes).collect()}
    assert got == _python_hops(edges, vertices, "v0")


def test_two_hop_and_one_way_neighbours(spark):
    edges = spark.createDataFrame([("h", "a"), ("a", "h"), ("h", "b"), ("b", "c"), ("h", "d"), ("h", "h")], "src string, dst string")
    paths = {tuple(r) for r in graph.two_hop_paths(edges, "h").collect()}
    assert paths == {("h", "a", "h"), ("h", "b", "c"), ("h", "h", "a"), ("h", "h", "b"), ("h", "h", "d"), ("h", "h", "h")}
    mutual = {r["b"] for r in graph.mutual_neighbours(edges, "h").collect()}
    assert mutual == {"a", "h"}
    one_way = {r["b"] for r in graph.one_way_neighbours(edges, "h").collect()}
    assert one_way == {"b"}
    with_dead_ends = {r["b"] for r in graph.one_way_neighbours(edges, "h", include_dead_ends=True).collect()}
    assert with_dead_ends == {"b", "d"}


def test_parse_adjacency_odd_lines(spark):
    # made-up link lines: tabs, double and trailing spaces, no targets, empty line
    lines = spark.createDataFrame(
        [("p q  r\tq ",), ("lonely",), ("s ",), ("",), ("t t",)], "value string"
    )
    got = sorted(tuple(r) for r in graph.parse_adjacency(lines).collect())
    assert got == [("p", "q"), ("p", "q"), ("p", "r"), ("t", "t")]


def _brute_pairs(points, radius):
    out = set()
    for (i, xi, yi), (j, xj, yj) in itertools.combinations(points, 2):
        if i != j and math.sqrt((xi - xj) ** 2 + (yi - yj) ** 2) < radius:
            out.add((min(i, j), max(i, j)))
    return out


def test_word_count_keeps_empty_tokens(spark):
    lines = spark.createDataFrame([("a  b ",), ("a",), (None,)], "value string")
    got = {r["word"]: r["n"] for r in text.word_count(lines).collect()}
    assert got == {"a": 2, "b": 1, "": 2}
    stripped = {r["word"]: r["n"] for r in text.word_count(lines, rstrip=True).collect()}
    assert stripped == {"a": 2, "b": 1, "": 1}


def test_pair_counts_from_sets(spark):
    sets = spark.createDataFrame([(1, ["a", "b", "c"]), (2, ["a", "c"]), (3, ["b"])], "k long, items array<string>")
    got = {(r["tag_a"], r["tag_b"]): r["n"] for r in text.pair_counts(sets, "k", "items").collect()}
    assert got == {("a", "b"): 1, ("a", "c"): 2, ("b", "c"): 1}


def test_trending_window_bounds(spark):
    rows = spark.createDataFrame(
        [("t", "2026-07-18 10:29:59"), ("t", "2026-07-18 10:30:00"), ("t", None)], "hashtag string, ts string"
    ).withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    got = sorted((str(r["window_start"]), r["n"]) for r in text.trending_tags(rows, "ts", more_than=0).collect())
    assert got == [("2026-07-18 09:30:00", 1), ("2026-07-18 10:00:00", 2), ("2026-07-18 10:30:00", 1)]


@pytest.mark.parametrize("broadcast_bytes", [None, 0], ids=["broadcast", "bucketed"])
def test_pagerank_from_given_ranks(spark, broadcast_bytes):
    edges = spark.createDataFrame(EDGES, "src string, dst string")
    initial = spark.createDataFrame([("a", 1.0)], "id string, rank double")
    got = {r["id"]: r["rank"] for r in graph.pagerank(edges, 2, initial, broadcast_bytes).collect()}
    # a gives 1/2 to b and to c; then b splits 1/2 over c and e, c splits 1/2 over a and c
    assert got == pytest.approx({"c": 0.5, "e": 0.25, "a": 0.25})
