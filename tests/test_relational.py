"""Relational operators on rows built here, including NULLs and repeated keys."""

from pyspark.sql import functions as F

from quarry.operators import relational as rel
from quarry.sources import files


def _people(spark):
    rows = [
        ("p1", "Northmark", "CO", "70"),
        ("p2", "Northmark", "CO", ""),
        ("p3", "Northmark", "NY", "74"),
        ("p4", "Eastland", "", "68"),
        ("p5", "Eastland", "QA", "66"),
        ("p6", None, "CO", "71"),
    ]
    return spark.createDataFrame(rows, "id string, country string, state string, height string")


def test_complete_cases_and_counts(spark):
    complete = rel.complete_cases(_people(spark), ["id", "country", "state", "height"])
    assert sorted(r["id"] for r in complete.collect()) == ["p1", "p3", "p5"]
    assert rel.count_where(complete, F.col("state") == "CO").first()["n"] == 1
    assert rel.count_where(complete.where("false")).first()["n"] == 0


def test_ranked_group_mean_orders_and_breaks_ties(spark):
    df = spark.createDataFrame([("a", 2), ("b", 4), ("a", 4), ("c", 3), ("d", None)], "k string, v long")
    got = [tuple(r) for r in rel.ranked_group_mean(df, "k", "v").collect()]
    assert got == [("b", 4.0), ("a", 3.0), ("c", 3.0), ("d", None)]


def test_global_mean_of_nothing_is_null(spark):
    df = spark.createDataFrame([], "v double")
    assert rel.global_mean(df, "v").first()[0] is None


def test_sum_count_collect_by_key(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", 5), (None, 2)], "k string, v long")
    assert {r["k"]: r["total"] for r in rel.sum_by_key(df, "k", "v").collect()} == {"a": 2, "b": 5, None: 2}
    assert {r["k"]: r["n"] for r in rel.count_by_key(df, "k").collect()} == {"a": 2, "b": 1, None: 1}
    assert {r["k"]: r["items"] for r in rel.collect_by_key(df, "k", "v").collect()} == {"a": [1, 1], "b": [5], None: [2]}


def test_distinct_counts_keep_null_rows(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("b", 1)], "k string, v long")
    assert rel.count_distinct_rows(df).first()["n"] == 2
    assert rel.distinct_rows(df, ["k"]).count() == 2


def test_joins_multiply_repeated_keys(spark):
    a = spark.createDataFrame([(1, "x"), (1, "y"), (2, "z")], "k long, a string")
    b = spark.createDataFrame([(1, "p"), (1, "q"), (3, "r")], "k long, b string")
    assert rel.join_using(a, (b, "k")).count() == 4
    assert sorted(r["a"] for r in rel.semi_join(a, b, "k").collect()) == ["x", "y"]
    assert [r["a"] for r in rel.anti_join(a, b, "k").collect()] == ["z"]


def test_group_roster_merges_namesakes(spark):
    games = spark.createDataFrame([("p1", "T1"), ("p1", "T1"), ("p2", "T1"), ("p3", "T2")], "pid string, tid string")
    players = spark.createDataFrame([("p1", "Al", "Ray"), ("p2", "Al", "Ray"), ("p3", "Bo", "Li")], "pid string, first string, last string")
    teams = spark.createDataFrame([("T1", "Gulls"), ("T1", "Gulls"), ("T2", "Gulls"), ("T2", "Crows")], "tid string, team string")
    roster = rel.group_roster(games, players, teams, "pid", "tid", F.col("team") == "Gulls", ["first", "last", "team"])
    assert sorted(tuple(r) for r in roster.collect()) == [("Al", "Ray", "Gulls"), ("Bo", "Li", "Gulls")]


def test_sorts_and_top_k(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 9), ("d", 1)], "k string, n long")
    assert [r["k"] for r in rel.sort_by_keys(df, "k").collect()] == ["a", "b", "c", "d"]
    assert [r["k"] for r in rel.sort_by_value_desc(df, "n", "k").collect()] == ["c", "a", "b", "d"]
    assert [r["k"] for r in rel.first_k(df, 2, F.desc("n"), "k").collect()] == ["c", "a"]


def test_set_operations(spark):
    a = spark.createDataFrame([(1,), (1,), (2,)], "v long")
    b = spark.createDataFrame([(2,), (3,)], "v long")
    assert sorted(r[0] for r in rel.union_all(a, b).collect()) == [1, 1, 2, 2, 3]
    assert [r[0] for r in rel.except_distinct(a, b).collect()] == [1]


def test_split_and_map_explodes(spark):
    df = spark.createDataFrame([(1, "a,,B,"), (2, None)], "id long, tags string")
    got = [r["tags"] for r in rel.split_explode(df, "tags").collect()]
    assert got == ["a", "", "B", ""]
    maps = spark.createDataFrame([(1, {"x": 1, "y": 2}), (2, {})], "id long, m map<string,int>")
    assert sorted(tuple(r) for r in rel.explode_map(maps, "m").collect()) == [(1, "x", 1), (1, "y", 2)]


def test_project_drop_derive(spark):
    df = spark.createDataFrame([(1, 2)], "a long, b long")
    out = rel.derive_columns(rel.project(df, "a", "b", a="first"), total=F.col("first") + F.col("b"))
    out = rel.drop_columns(out, "b", "no_such_column")
    assert out.columns == ["first", "total"] and tuple(out.first()) == (1, 3)
    assert rel.filter_rows(df, "a >= 1").count() == 1


def test_csv_readers_on_a_file(spark, tmp_path):
    path = tmp_path / "nation.csv"
    path.write_text("key,name ,code\n1,Northmark,7\n2,Eastland,8\n")
    strings = files.read_csv_strings(spark, str(path))
    assert strings.columns == ["key", "name ", "code"]
    assert {f.dataType.typeName() for f in strings.schema.fields} == {"string"}
    inferred = files.read_csv_inferred(spark, str(path))
    assert inferred.schema["key"].dataType.typeName() == "integer"
    assert inferred.agg(F.sum("code")).first()[0] == 15
