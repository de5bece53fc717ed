import pytest
from pyspark.sql import functions as F

from quarry.plans import tweets as tw
from tests.oracle import assert_same_rows, duck, spark_rows

EXACT = [
    (tw.word_counts, tw.WORD_COUNTS_SQL, False),
    (tw.word_counts_rstrip, tw.WORD_COUNTS_RSTRIP_SQL, False),
    (tw.top_words, tw.TOP_WORDS_SQL, True),
    (tw.tweet_hashtag_rows, tw.TWEET_HASHTAG_ROWS_SQL, False),
    (tw.hashtag_totals, tw.HASHTAG_TOTALS_SQL, False),
    (tw.trending_hashtags, tw.TRENDING_HASHTAGS_SQL, True),
    (tw.hourly_tweet_counts, tw.HOURLY_TWEET_COUNTS_SQL, False),
    (tw.lang_mean_likes, tw.LANG_MEAN_LIKES_SQL, True),
    (tw.hashtag_cooccurrence, tw.HASHTAG_COOCCURRENCE_SQL, False),
    (tw.late_tweets, tw.LATE_TWEETS_SQL, False),
    (tw.latest_tweet_state, tw.LATEST_TWEET_STATE_SQL, False),
    (tw.tweet_shard_staging, tw.TWEET_SHARD_STAGING_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", EXACT, ids=[j.__name__ for j, _, _ in EXACT])
def test_matches_checking_sql(spark, sf001, job, sql, ordered):
    assert_same_rows(job(spark, sf001), sf001, sql, ordered=ordered)


def test_mention_pagerank(spark, sf001):
    got = tw.mention_pagerank(spark, sf001)
    assert_same_rows(got, sf001, tw.MENTION_PAGERANK_SQL, digits=12)
    assert sum(r["rank"] for r in got.collect()) <= 1 + 1e-9


def test_word_count_laws(spark, sf001):
    counts = tw.word_counts(spark, sf001).agg(F.sum("n")).first()[0]
    want = duck(sf001, "SELECT sum(length(orig_tweet) - length(replace(orig_tweet, ' ', '')) + 1) FROM tweets").iloc[0, 0]
    assert counts == want
    stripped = tw.word_counts_rstrip(spark, sf001).agg(F.sum("n")).first()[0]
    assert stripped <= counts


def test_distinct_hashtags_daily_approx(spark, sf001):
    got = {r["day"]: r["approx_distinct"] for r in tw.distinct_hashtags_daily_approx(spark, sf001).collect()}
    exact = duck(
        sf001,
        "SELECT CAST(posted_at AS DATE) AS day, count(DISTINCT hashtag) AS n FROM ("
        + tw.TWEET_HASHTAG_ROWS_SQL
        + ") WHERE hashtag <> '' AND posted_at IS NOT NULL GROUP BY 1",
    )
    want = {r.day.date() if hasattr(r.day, "date") else r.day: r.n for r in exact.itertuples()}
    assert set(got) == set(want)
    for day, n in want.items():
        if n < 100:
            assert got[day] == n
        else:
            assert abs(got[day] - n) <= 0.05 * n


def test_likes_quantiles_approx(spark, sf001):
    rows = tw.likes_quantiles_approx(spark, sf001).collect()
    data = duck(sf001, "SELECT lang, likes FROM tweets")
    assert len(rows) == data["lang"].nunique(dropna=False)
    for r in rows:
        group = data[data["lang"].isna()] if r["lang"] is None else data[data["lang"] == r["lang"]]
        values = sorted(group["likes"])
        m = len(values)
        for q, got in ((0.5, r["p50"]), (0.99, r["p99"])):
            slack = max(1, int(0.01 * m))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, f"{got} is not a likes value of group {r['lang']}"
            assert min(abs(k - q * m) for k in ranks) <= slack + 1
        assert r["p50"] <= r["p99"]


def test_late_split_passes_rest_unchanged(spark, sf001):
    tweets = tw.read_tweets(spark, sf001)
    late, rest = tw.split_late(tweets)
    assert late.count() + rest.count() == tweets.count()
    tw.late_tweets(spark, sf001)
    on_time = tweets.where("timestampdiff(MICROSECOND, posted_at, received_at) <= 86400000000 or posted_at is null or received_at is null")
    delivered = spark.table("on_time_tweets")
    assert delivered.exceptAll(on_time).isEmpty() and on_time.exceptAll(delivered).isEmpty()
    assert late.where(F.col("lag_seconds") < 86400).count() == 0


def test_latest_state_merge_is_idempotent(spark, sf001, tmp_path):
    root = str(tmp_path / "state")
    tweets = tw.read_tweets(spark, sf001)
    first = spark_rows(tw.merge_latest(tweets, root, "tweet_id", ["received_at", "likes"]))
    again = spark_rows(tw.merge_latest(tweets, root, "tweet_id", ["received_at", "likes"]))
    assert sorted(first, key=str) == sorted(again, key=str)
    # merging in two batches by receive time gives the same table
    root2 = str(tmp_path / "state2")
    cut = tweets.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    tw.merge_latest(tweets.where(F.col("received_at") <= cut), root2, "tweet_id", ["received_at", "likes"])
    batched = spark_rows(tw.merge_latest(tweets.where(F.col("received_at") > cut), root2, "tweet_id", ["received_at", "likes"]))
    assert sorted(batched, key=str) == sorted(first, key=str)


def test_shards_are_sixty_csv_files(spark, sf0001, tmp_path):
    from quarry.sources.storage import list_data_files

    folder = str(tmp_path / "shards")
    files = tw.stage_tweet_shards(tw.read_tweets(spark, sf0001), folder, 60)
    assert len(files) == 60 == len(list_data_files(spark, folder, ".csv"))


def test_lateness_is_wall_clock_in_any_session_zone(spark):
    import datetime as dt

    from pyspark.sql import types as T

    # made-up tweets: lags of exactly 24 hours, 24 hours and a microsecond, and 25 hours
    # across the night the clocks change in the session zone chosen below
    posted = dt.datetime(2026, 3, 8, 1, 30)
    rows = [(1, posted, posted + dt.timedelta(hours=24)),
            (2, posted, posted + dt.timedelta(hours=24, microseconds=1)),
            (3, posted, posted + dt.timedelta(hours=25)),
            (4, None, posted)]
    schema = T.StructType([T.StructField("tweet_id", T.LongType()), T.StructField("posted_at", T.TimestampNTZType()),
                           T.StructField("received_at", T.TimestampNTZType())])
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        late, rest = tw.split_late(spark.createDataFrame(rows, schema))
        assert {r["tweet_id"]: r["lag_seconds"] for r in late.collect()} == {2: 86400, 3: 90000}
        assert sorted(r["tweet_id"] for r in rest.collect()) == [1, 4]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
