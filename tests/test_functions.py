"""Column functions checked against plain-Python versions on rows the tests build."""

import random

from pyspark.sql import functions as F

from quarry.functions.numeric import fahrenheit_to_celsius, is_prime
from quarry.functions.parsing import csv_field_count, is_decimal_text
from quarry.functions.text import rstrip_whitespace


def _python_is_prime(n: int) -> bool:
    """Exact Miller-Rabin with Python's unbounded integers, trial division for small n."""
    if n < 2:
        return False
    if n < 10_000:
        return all(n % d for d in range(2, int(n**0.5) + 1))
    d, s = n - 1, 0
    while d % 2 == 0:
        d, s = d // 2, s + 1
    for a in (2, 3, 5, 7, 11, 13, 17, 19, 23, 29, 31, 37):
        if n % a == 0:
            return n == a
        x = pow(a, d, n)
        if x in (1, n - 1):
            continue
        for _ in range(s - 1):
            x = x * x % n
            if x == n - 1:
                break
        else:
            return False
    return True


# Values that fool weaker tests: Carmichael numbers, strong pseudoprimes to small base
# sets, the edges of the long-arithmetic range, and the largest 63-bit prime.
HARD_VALUES = [
    -7, -1, 0, 1, 2, 3, 4, 61, 67, 561, 2047, 41041, 1373653, 25326001, 3215031751,
    4759123141, 2**31 - 1, 3037000493, 3037000499, 3037000507, 1000000007, 2**61 - 1,
    3825123056546413051, 9223372036854775783, 9223372036854775807,
]


def test_is_prime_matches_python(spark):
    rng = random.Random(7)
    values = list(range(-3, 3000)) + HARD_VALUES
    values += [rng.randrange(2, 2**63) for _ in range(500)] + [rng.randrange(2, 2**33) for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "n long")
    got = {r["n"]: r["p"] for r in df.select("n", is_prime("n").alias("p")).collect()}
    assert got.pop(None) is None
    assert {v: got[v] for v in values} == {v: _python_is_prime(v) for v in values}


def test_prime_count_below_a_million(spark):
    assert spark.range(1_000_000).where(is_prime("id")).count() == 78498


def test_celsius_fixed_points(spark):
    df = spark.createDataFrame([(32,), (212,), (None,)], "f long")
    assert [r[0] for r in df.select(fahrenheit_to_celsius(F.col("f"))).collect()] == [0.0, 100.0, None]


def test_rstrip_keeps_leading_and_inner_space(spark):
    df = spark.createDataFrame([("  a b \t　 ",), ("x",), ("",), (None,)], "s string")
    got = [r[0] for r in df.select(rstrip_whitespace(F.col("s"))).collect()]
    assert got == ["  a b", "x", "", None]


def test_csv_field_count_ignores_quoted_commas(spark):
    df = spark.createDataFrame([('1,"a, b",c',), ('"x""y",2',), ("",), ("a,,",)], "s string")
    assert [r[0] for r in df.select(csv_field_count(F.col("s"))).collect()] == [3, 2, 1, 3]


def test_decimal_text(spark):
    texts = ["1", "-2.5", " 3.0 ", ".5", "5.", "n/a", "", "1e3", "+7"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(is_decimal_text(F.col("s"))).collect()]
    assert got == [True, True, True, True, True, False, False, False, True]


def test_wall_time_conversions_ignore_the_session_zone(spark):
    import datetime as dt

    from quarry.functions.temporal import instant_to_wall_time, wall_time_to_instant

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        wall = dt.datetime(2026, 3, 8, 2, 30, 0, 123456)  # a wall time that does not exist in that zone
        df = spark.createDataFrame([(wall,)], "t timestamp_ntz")
        row = df.select(
            F.unix_micros(wall_time_to_instant(F.col("t"))).alias("micros"),
            instant_to_wall_time(wall_time_to_instant(F.col("t"))).alias("back"),
        ).first()
        assert row["micros"] == int((wall - dt.datetime(1970, 1, 1)).total_seconds()) * 1_000_000 + 123456
        assert row["back"] == wall
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_wall_time_conversions_across_zones_and_dst_edges(spark):
    import datetime as dt

    from quarry.functions.temporal import instant_to_wall_time, wall_time_to_instant

    walls = [
        dt.datetime(2026, 3, 8, 2, 30, 0, 123456),
        dt.datetime(2026, 11, 1, 1, 30, 0, 999999),
        dt.datetime(1969, 12, 31, 23, 59, 59, 1),
        dt.datetime(2026, 7, 18, 12, 0),
    ]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame([(w,) for w in walls], "t timestamp_ntz")
            rows = df.select(
                "t",
                F.unix_micros(wall_time_to_instant(F.col("t"))).alias("micros"),
                instant_to_wall_time(wall_time_to_instant(F.col("t"))).alias("back"),
            ).collect()
            for r in rows:
                delta = r["t"] - dt.datetime(1970, 1, 1)
                assert r["micros"] == (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds, zone
                assert r["back"] == r["t"], zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
