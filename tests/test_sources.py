"""Readers and writers on files the tests write themselves."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import relational
from quarry.sources import files
from quarry.sources.storage import list_data_files


def test_prime_count_in_a_range(spark):
    # the classic exercise: the primes in [100, 10000)
    numbers = files.from_values(spark, range(100, 10000))
    assert relational.count_where(relational.filter_primes(numbers, "id")).first()["n"] == 1204


def test_from_values_small_list(spark):
    df = files.from_values(spark, [3, 1, 2], "v long")
    assert sorted(r["v"] for r in df.collect()) == [1, 2, 3]


def test_parse_delimited_odd_lines(spark):
    lines = spark.createDataFrame([("a,1,2.5",), ("b,,x",), ("c",), ("",), ("d,4,5,extra",)], "value string")
    fields = {0: ("id", "string"), 1: ("n", "bigint"), 2: ("v", "double")}
    got = [tuple(r) for r in files.parse_delimited(lines, fields).collect()]
    assert got == [("a", 1, 2.5), ("b", None, None), ("c", None, None), ("", None, None), ("d", 4, 5.0)]


def test_drop_malformed_checks_every_field(spark, tmp_path):
    path = tmp_path / "people.csv"
    # made-up rows: one with a field too many, one with a bad number, one short
    path.write_text("name,age,city\nann,31,Oslo\nbob,x,Rome\ncid,40\ndee,22,Pisa,extra\neve,55,\"Lima, PE\"\n")
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("age", T.IntegerType()), T.StructField("city", T.StringType())])
    df = files.read_csv_drop_malformed(spark, str(path), header=True, schema=schema)
    assert sorted(tuple(r) for r in df.collect()) == [("ann", 31, "Oslo"), ("eve", 55, "Lima, PE")]
    # a narrow projection or a bare count must not bring broken lines back
    assert df.select("name").count() == 2
    assert df.count() == 2


def test_drop_header_removes_every_copy(spark):
    lines = spark.createDataFrame([("h",), ("a",), ("h",), ("b",)], "value string")
    assert [r[0] for r in files.drop_header(lines, "h").collect()] == ["a", "b"]


def test_csv_shards_round_trip_losslessly(spark, tmp_path):
    schema = T.StructType(
        [T.StructField("k", T.LongType()), T.StructField("s", T.StringType()), T.StructField("t", T.TimestampNTZType())]
    )
    t0 = dt.datetime(2026, 7, 18, 10, 0, 0, 123456)
    rows = [
        (1, 'quote " and, comma', t0),
        (2, "  spaces  ", t0 + dt.timedelta(microseconds=1)),
        (3, "", None),
        (4, None, t0),
        (5, "line\nbreak 😀", t0),
        (5, "line\nbreak 😀", t0),
        (6, "\\N back\\slash", t0),
        (6, "\r\n\x1bn\x1b\n\x1be", t0),
    ]
    df = spark.createDataFrame(rows, schema)
    folder = str(tmp_path / "shards")
    written = files.write_csv_shards(df, folder, 3, order_by="k")
    assert len(written) == 3 == len(list_data_files(spark, folder, ".csv"))
    back = files.read_csv_shards(spark, folder, schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    # shards follow the order column, so a replay in file order is in key order
    first = spark.read.schema(schema).options(**files.LOSSLESS_CSV_READ).csv(written[0])
    last = spark.read.schema(schema).options(**files.LOSSLESS_CSV_READ).csv(written[-1])
    assert first.agg(F.max("k")).first()[0] <= last.agg(F.min("k")).first()[0]


def test_shards_are_as_many_as_asked_for(spark):
    from quarry.sources.storage import scratch_path

    for rows in ([], [(1, "a")], [(1, str(i)) for i in range(40)]):  # none, too few, all tied
        df = spark.createDataFrame(rows, "k long, s string")
        path = scratch_path(spark, "shards")
        assert len(files.write_csv_shards(df, path, 6, order_by="k")) == 6
        assert sorted(map(tuple, files.read_csv_shards(spark, path, df.schema).collect())) == sorted(rows)


def test_a_large_shard_is_read_by_several_tasks(spark):
    from quarry.sources.storage import scratch_path

    df = spark.range(20_000).select("id", F.lit("two\nlines").alias("s"))
    path = scratch_path(spark, "shards")
    files.write_csv_shards(df, path, 1)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        back = files.read_csv_shards(spark, path, df.schema)
        assert back.select(F.spark_partition_id()).distinct().count() > 2
        assert back.exceptAll(df).isEmpty() and back.count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_write_parquet_fails_if_target_exists(spark, tmp_path):
    df = spark.createDataFrame([(1,)], "a long")
    target = str(tmp_path / "t")
    files.write_parquet(df, target)
    with pytest.raises(Exception):
        files.write_parquet(df, target)
    assert files.read_parquet(spark, target).count() == 1


def test_run_sql_with_views_and_parameters(spark):
    people = spark.createDataFrame([("ann", "CO", 70), ("bob", "NY", 72), ("cid", "CO", 68)], "n string, st string, h long")
    got = files.run_sql(spark, "SELECT count(*) AS n FROM people WHERE st = :st", {"st": "CO"}, people=people)
    assert got.first()["n"] == 2


def test_read_lines_unions_files(spark, tmp_path):
    (tmp_path / "a.txt").write_text("x y\nz\n")
    (tmp_path / "b.txt").write_text("w\n")
    got = files.read_lines(spark, [str(tmp_path / "a.txt"), str(tmp_path / "b.txt")])
    assert sorted(r[0] for r in got.collect()) == ["w", "x y", "z"]


def test_shards_replace_only_scratch_folders(spark, tmp_path):
    from quarry.sources.storage import scratch_path

    df = spark.createDataFrame([(1, "a"), (2, "b")], "k long, s string")
    mine = tmp_path / "mine"
    mine.mkdir()
    (mine / "keep.txt").write_text("not the library's")
    with pytest.raises(Exception):
        files.write_csv_shards(df, str(mine), 2)
    assert (mine / "keep.txt").read_text() == "not the library's"
    scratch = scratch_path(spark, "shards")
    files.write_csv_shards(df, scratch, 2)
    again = files.write_csv_shards(df.limit(1), scratch, 1)
    assert len(again) == 1


def test_merge_latest_ties_nulls_and_new_keys(spark, tmp_path):
    from quarry.sources.tables import merge_latest

    schema = "k long, t long, likes long, x string"
    root = str(tmp_path / "state")
    first = spark.createDataFrame([(1, 1, 5, "a"), (1, 2, 1, "b"), (2, 1, None, None), (3, 9, 9, "q")], schema)
    merge_latest(first, root, "k", ["t", "likes"], buckets=4)
    # k=1 ties on (t, likes) and goes to the greater x; for k=2 a NULL likes is the lowest
    second = spark.createDataFrame([(1, 2, 1, "c"), (2, 1, 0, "z"), (4, 1, 1, None), (3, 1, 1, "old")], schema)
    got = merge_latest(second, root, "k", ["t", "likes"])
    want = [(1, 2, 1, "c"), (2, 1, 0, "z"), (3, 9, 9, "q"), (4, 1, 1, None)]
    assert sorted(tuple(r) for r in got.collect()) == want
    # a merge that failed part-way left an unfinished version behind
    (tmp_path / "state" / "v00000003.b4").mkdir()
    again = merge_latest(second, root, "k", ["t", "likes"])
    assert sorted(tuple(r) for r in again.collect()) == want
    versions = sorted(p.name for p in (tmp_path / "state").iterdir())
    assert versions == ["v00000001.b4", "v00000002.b4", "v00000003.b4", "v00000004.b4"]
    for v in versions:
        assert len(list((tmp_path / "state" / v).glob("*.parquet"))) <= 4
