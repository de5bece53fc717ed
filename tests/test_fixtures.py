"""Small inputs with answers worked out by hand."""

import math

import pytest
from pyspark.sql import functions as F

from quarry.functions.numeric import fahrenheit_to_celsius
from quarry.operators import graph, ml, relational


def _lines(spark, *lines):
    return spark.createDataFrame([(line,) for line in lines], "value string")


def test_self_link_gathers_rank(spark):
    edges = graph.parse_adjacency(_lines(spark, "home news", "news home archive", "archive archive"))
    assert {r["src"]: r["targets"] for r in graph.out_links(edges).collect()} == {
        "home": ["news"], "news": ["archive", "home"], "archive": ["archive"],
    }
    assert {r["dst"]: r["sources"] for r in graph.backlinks(edges).collect()} == {
        "news": ["home"], "home": ["news"], "archive": ["archive", "news"],
    }
    ranks = lambda n: {r["id"]: r["rank"] for r in graph.pagerank(edges, n).collect()}
    assert ranks(1) == pytest.approx({"home": 1 / 6, "news": 1 / 3, "archive": 1 / 2})
    assert ranks(3) == pytest.approx({"home": 1 / 12, "news": 1 / 6, "archive": 3 / 4})


def test_rank_drains_away_without_damping(spark):
    edges = spark.createDataFrame([("a", "b")], "src string, dst string")
    assert [tuple(r) for r in graph.pagerank(edges, 1).collect()] == [("b", 0.5)]
    assert graph.pagerank(edges, 2).count() == 0


def _route_graph(spark):
    vertices = spark.createDataFrame(
        [(v, "home") for v in "HABCDEFZ"] + [("X", "abroad")], "id string, country string"
    )
    edges = spark.createDataFrame(
        [("H", "A"), ("H", "A"), ("A", "H"), ("H", "B"), ("B", "A"), ("H", "C"), ("D", "B"),
         ("E", "D"), ("F", "E"), ("H", "X"), ("X", "H")],
        "src string, dst string",
    )
    return graph.induced_subgraph(vertices, edges, F.col("country") == "home")


def test_routes_subgraph_motifs_and_hops(spark):
    vertices, edges = _route_graph(spark)
    assert (vertices.count(), edges.count()) == (8, 8)
    assert {tuple(r) for r in graph.two_hop_paths(edges, "H").collect()} == {("H", "A", "H"), ("H", "B", "A")}
    assert [r["b"] for r in graph.mutual_neighbours(edges, "H").collect()] == ["A"]
    assert [r["b"] for r in graph.one_way_neighbours(edges, "H").collect()] == ["B"]
    assert {r["b"] for r in graph.one_way_neighbours(edges, "H", include_dead_ends=True).collect()} == {"B", "C"}
    hops = graph.hops_to_landmarks(vertices, edges, ["H"])
    assert {r["id"]: r["hops"] for r in hops.collect()} == {"H": 0, "A": 1, "B": 2, "D": 3, "E": 4, "F": 5}
    assert {tuple(r) for r in graph.far_vertices(hops, 3).collect()} == {("E", 4), ("F", 5)}


def test_numbers(spark):
    values = spark.createDataFrame([(v,) for v in (-3, 0, 1, 2, 3, 4, 9, 25, 29)], "n long")
    assert sorted(r["n"] for r in relational.filter_primes(values, "n").collect()) == [2, 3, 29]
    temps = spark.createDataFrame([(32,), (212,), (-40,)], "f long").select(fahrenheit_to_celsius(F.col("f")).alias("c"))
    assert [r["c"] for r in temps.collect()] == [0.0, 100.0, -40.0]
    assert relational.global_mean(temps, "c").first()[0] == 20.0


def test_features_and_metrics(spark):
    ages = spark.createDataFrame([(39.9,), (40.0,), (70.0,), (None,)], "age double")
    assert [r["age_bucket"] for r in ml.bucketize(ages, "age", [40, 50, 60, 70]).collect()] == [0, 1, 4, None]
    cats = spark.createDataFrame([("z",), ("z",), ("b",), ("a",)], "c string")
    assert {r["c"]: r["c_index"] for r in ml.index_categories(spark, cats, "c").collect()} == {"z": 0, "a": 1, "b": 2}
    scored = spark.createDataFrame([(1.0, 2.0), (2.0, 9.0)], "y double, prediction double")
    assert math.isclose(ml.rmse(scored, "y").first()["rmse"], 5.0)
