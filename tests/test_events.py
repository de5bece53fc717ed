"""Sessions and bursts on small rows with exact limits, and against SQL."""

import datetime

import pytest

from quarry.operators import events
from quarry.plans import tweets
from tests.oracle import assert_same_rows

START = datetime.datetime(2026, 6, 30, 23, 40)


def minutes(m, micros=0):
    return START + datetime.timedelta(minutes=m, microseconds=micros)


@pytest.mark.parametrize("job,sql", [(tweets.author_sessions, tweets.AUTHOR_SESSIONS_SQL), (tweets.hashtag_bursts, tweets.HASHTAG_BURSTS_SQL)])
def test_matches_checking_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


def test_a_pause_of_exactly_the_gap_ends_a_session(spark):
    rows = [("a", minutes(0), 1), ("a", minutes(30), 2), ("a", minutes(60, -1), 3), ("a", minutes(60, -1), 3), ("a", minutes(89), 2),
            ("a", minutes(300), 2), ("b", minutes(10), 9), (None, minutes(5), 4), (None, minutes(6), 5), ("a", None, 6)]
    found = events.sessions(spark.createDataFrame(rows, "name string, at timestamp_ntz, item long").repartition(4), "name", "at", "item")
    assert {tuple(r) for r in found.collect()} == {
        ("a", minutes(0), minutes(0), 1), ("a", minutes(30), minutes(89), 2), ("a", minutes(300), minutes(300), 1),
        ("b", minutes(10), minutes(10), 1), (None, minutes(5), minutes(6), 2)}


def test_a_session_has_no_greatest_length(spark):
    rows = [("a", minutes(29 * i), i) for i in range(500)]
    assert [tuple(r) for r in events.sessions(spark.createDataFrame(rows, "name string, at timestamp_ntz, item long"), "name", "at", "item").collect()] == [
        ("a", minutes(0), minutes(29 * 499), 500)]


def test_hours_without_the_tag_count_as_none(spark):
    hour = datetime.datetime(2026, 7, 1)
    used = {("t", 0): 48, ("t", 23): 20, ("t", 24): 14, ("t", 25): 5, ("t", 48): 12, ("new", 3): 10, ("rare", 3): 9, ("", 1): 11}
    rows = [(hour + datetime.timedelta(hours=h, minutes=i % 60), tag) for (tag, h), n in used.items() for i in range(n)]
    df = spark.createDataFrame(rows, "at timestamp_ntz, tag string")
    found = {(r["tag"], (r["hour_start"] - hour).total_seconds() / 3600): (r["n"], r["n_before"]) for r in events.bursts(df, "at", "tag").collect()}
    # Hour 24 had 68 uses before it, and 14 * 24 is less than 5 * 68; hour 48 only had those of hours 24 and 25.
    assert found == {("t", 0): (48, 0), ("t", 23): (20, 48), ("t", 48): (12, 19), ("new", 3): (10, 0), ("", 1): (11, 0)}
    assert events.bursts(df.limit(0), "at", "tag").count() == events.sessions(df.limit(0), "tag", "at", "tag").count() == 0
