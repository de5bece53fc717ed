"""Jobs over collected tweets: words, tags, trends, time buckets, lateness and state.

The tweet table is read with its declared schema.  Counting jobs aggregate partially
per partition, so the hot author and the hot tournament tag never reach one task as
raw rows.  Jobs that persist results write below the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.temporal import wall_micros
from quarry.functions.text import UNICODE_WHITESPACE
from quarry.operators import events, graph, text
from quarry.plans.sqlgen import pagerank_sql
from quarry.sources.files import read_csv_shards, write_csv_shards
from quarry.sources.storage import scratch_path
from quarry.sources.tables import merge_latest, quarantine

# Declared tweet schema: the sixteen collected fields plus the collector's receive time.
TWEET_SCHEMA = T.StructType(
    [
        T.StructField("tweet_id", T.LongType()),
        T.StructField("lang", T.StringType()),
        T.StructField("posted_at", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
        T.StructField("len", T.LongType()),
        T.StructField("orig_tweet", T.StringType()),
        T.StructField("tweet", T.StringType()),
        T.StructField("likes", T.LongType()),
        T.StructField("rts", T.LongType()),
        T.StructField("hashtags", T.StringType()),
        T.StructField("user_mention_names", T.StringType()),
        T.StructField("user_mention_ids", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("place", T.StringType()),
        T.StructField("followers", T.LongType()),
        T.StructField("friends", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

DAY_MICROS = 24 * 3600 * 1_000_000


def read_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tweet table with the declared schema."""
    return spark.read.schema(TWEET_SCHEMA).parquet(f"{data_dir.rstrip('/')}/tweets.parquet")


def hashtag_rows_of(tweets: DataFrame) -> DataFrame:
    """``(tweet_id, posted_at, hashtag)`` per tag piece; the same code serves batch and stream."""
    return text.tag_rows(tweets, "hashtags", keep=["tweet_id", "posted_at"])


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token frequencies of the raw tweet texts, split at single spaces, case kept."""
    return text.word_count(read_tweets(spark, data_dir), col="orig_tweet")


def word_counts_rstrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`word_counts`, after removing trailing white space from each text."""
    return text.word_count(read_tweets(spark, data_dir), col="orig_tweet", rstrip=True)


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent tokens, ties by token."""
    return text.top_words(word_counts(spark, data_dir), 10)


def tweet_hashtag_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per hashtag piece with its tweet id and posting time."""
    return hashtag_rows_of(read_tweets(spark, data_dir))


def hashtag_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each hashtag over the whole collection."""
    return text.tag_totals(tweet_hashtag_rows(spark, data_dir))


def trending_hashtags(
    spark: SparkSession, data_dir: str, size: str = "60 minutes", slide: str = "30 minutes", more_than: int = 100
) -> DataFrame:
    """Hashtag counts per sliding window above ``more_than``, by window then count."""
    rows = tweet_hashtag_rows(spark, data_dir)
    return text.trending_tags(rows, "posted_at", "hashtag", size, slide, more_than)


def hourly_tweet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tweets posted in each clock hour."""
    counted = text.distinct_per_window(read_tweets(spark, data_dir), "posted_at", "tweet_id", "1 hour")
    return counted.withColumnRenamed("n", "n_tweets")


def distinct_hashtags_daily_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct hashtags per UTC day, from mergeable sketches."""
    rows = tweet_hashtag_rows(spark, data_dir).where((F.col("hashtag") != "") & F.col("posted_at").isNotNull())
    per_day = text.approx_distinct_per_group(rows, F.to_date("posted_at"), "hashtag")
    return per_day.select(F.col("key").alias("day"), "approx_distinct")


def likes_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 99th percentile of likes per language (NULL language too)."""
    q = F.percentile_approx("likes", [0.5, 0.99], accuracy)
    per_lang = read_tweets(spark, data_dir).groupBy("lang").agg(q.alias("q"))
    return per_lang.select("lang", F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p99"))


def lang_mean_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean likes per language, highest first; NULL language is its own group."""
    means = read_tweets(spark, data_dir).groupBy("lang").agg(F.avg("likes").alias("mean_likes"))
    return means.orderBy(F.desc("mean_likes"), F.asc_nulls_last("lang"))


def mention_edges(tweets: DataFrame) -> DataFrame:
    """Edges from each author to every handle the tweet mentions."""
    present = tweets.where(F.col("user_mention_names").isNotNull())
    return present.select(
        F.col("name").alias("src"), F.explode(F.split("user_mention_names", ",", -1)).alias("dst")
    )


def mention_pagerank(spark: SparkSession, data_dir: str, iterations: int = 10) -> DataFrame:
    """Undamped rank propagation over who mentions whom."""
    return graph.pagerank(mention_edges(read_tweets(spark, data_dir)), iterations)


def hashtag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tweets carrying each pair of different hashtags, over each tweet id's union of tags.

    Tag sets are built per tweet id (a tweet's copies merge), then pairs are formed
    inside each set, never by joining tags across tweets.
    """
    rows = tweet_hashtag_rows(spark, data_dir).where(F.col("hashtag") != "")
    sets = rows.groupBy("tweet_id").agg(F.array_sort(F.collect_set("hashtag")).alias("tags"))
    return text.pair_counts(sets, "tweet_id", "tags").withColumnRenamed("n", "n_tweets")


def author_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each author's sittings, which end after ``gap_minutes`` of silence, with their number of tweets."""
    found = events.sessions(read_tweets(spark, data_dir), "name", "posted_at", "tweet_id", gap_minutes)
    return found.withColumnRenamed("n", "n_tweets")


def hashtag_bursts(spark: SparkSession, data_dir: str, at_least: int = 10, factor: int = 5, hours: int = 24) -> DataFrame:
    """Hours in which a hashtag is used far more than over the day before."""
    return events.bursts(tweet_hashtag_rows(spark, data_dir), "posted_at", "hashtag", at_least, factor, hours)


def hashtag_takeoff(spark: SparkSession, data_dir: str, threshold: int = 100) -> DataFrame:
    """Who used each widespread tag first, and when it passed ``threshold`` tweets.

    Only the first tweets of a tag are ranked, and each partition passes on no more than those,
    so the tournament tag is no burden to the task that ranks it.
    """
    uses = text.tag_rows(read_tweets(spark, data_dir), "hashtags", ["tweet_id", "posted_at", "name"]).where("tweet_id IS NOT NULL")
    first_use = F.struct(F.col("posted_at").isNull(), F.col("posted_at").alias("at"), F.col("name").isNull(), F.col("name").alias("author"))
    tagged = uses.groupBy("hashtag", "tweet_id").agg(F.min(first_use).alias("use")).select("hashtag", "tweet_id", "use.at", "use.author")
    in_time = Window.partitionBy("hashtag").orderBy(F.col("at").asc_nulls_last(), "tweet_id")
    early = tagged.withColumn("place", F.row_number().over(in_time)).where(F.col("place") <= threshold + 1)
    of = lambda place, name: F.max(F.when(F.col("place") == place, F.col(name)))
    starts = early.groupBy("hashtag").agg(
        of(1, "tweet_id").alias("first_tweet_id"), of(1, "author").alias("first_author"), of(1, "at").alias("started_at"),
        of(threshold + 1, "at").alias("took_off_at"), F.max("place").alias("places")).where(F.col("places") > threshold)
    totals = tagged.groupBy("hashtag").agg(F.count("*").alias("n_tweets"))
    return totals.join(starts, "hashtag").drop("places")


def split_late(tweets: DataFrame, max_lag_micros: int = DAY_MICROS) -> tuple[DataFrame, DataFrame]:
    """``(late, on_time)``: rows received more than ``max_lag`` after posting, and the rest."""
    # Differences of wall-clock microseconds: exact whatever the session time zone.
    lag = wall_micros(F.col("received_at")) - wall_micros(F.col("posted_at"))
    is_late = F.coalesce(lag > F.lit(max_lag_micros), F.lit(False))
    late = tweets.where(is_late).select(
        "tweet_id", "posted_at", "received_at", F.floor(lag / F.lit(1_000_000)).cast("long").alias("lag_seconds")
    )
    return late, tweets.where(~is_late)


def late_tweets(spark: SparkSession, data_dir: str, side_table: str | None = None) -> DataFrame:
    """Write tweets received over a day after posting to a side table; return that table.

    The remaining rows pass on unchanged, as the temporary view ``on_time_tweets``.
    """
    late, on_time = split_late(read_tweets(spark, data_dir))
    on_time.createOrReplaceTempView("on_time_tweets")
    path = side_table or scratch_path(spark, "late_tweets")
    return quarantine(late, path)


def latest_tweet_state(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Upsert the tweets into a table keyed by tweet id holding each tweet's latest copy."""
    path = table or scratch_path(spark, "tweet_state")
    return merge_latest(read_tweets(spark, data_dir), path, key="tweet_id", order=["received_at", "likes"])


def stage_tweet_shards(tweets: DataFrame, path: str, n: int = 60) -> list[str]:
    """Write ``n`` CSV shards ordered by receive time, ready for file-stream replay."""
    return write_csv_shards(tweets, path, n, order_by="received_at")


def tweet_shard_staging(spark: SparkSession, data_dir: str, folder: str | None = None, n: int = 60) -> DataFrame:
    """Stage the tweets as ``n`` CSV shards and read them back losslessly."""
    path = folder or scratch_path(spark, "tweet_shards")
    stage_tweet_shards(read_tweets(spark, data_dir), path, n)
    return read_csv_shards(spark, path, TWEET_SCHEMA)


# ---------------------------------------------------------------- SQL stating each result (run by DuckDB in tests)

_RSTRIP_CHARS = " || ".join(f"chr({ord(c)})" for c in UNICODE_WHITESPACE)

WORD_COUNTS_SQL = """
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest(string_split(orig_tweet, ' ')) AS word FROM tweets WHERE orig_tweet IS NOT NULL)
GROUP BY word
"""

WORD_COUNTS_RSTRIP_SQL = f"""
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest(string_split(rtrim(orig_tweet, {_RSTRIP_CHARS}), ' ')) AS word
      FROM tweets WHERE orig_tweet IS NOT NULL)
GROUP BY word
"""

TOP_WORDS_SQL = f"SELECT * FROM ({WORD_COUNTS_SQL}) ORDER BY n DESC, word LIMIT 10"

TWEET_HASHTAG_ROWS_SQL = """
SELECT tweet_id, posted_at, unnest(string_split(hashtags, ',')) AS hashtag
FROM tweets WHERE hashtags IS NOT NULL
"""

HASHTAG_TOTALS_SQL = f"""
SELECT hashtag, count(*)::BIGINT AS n FROM ({TWEET_HASHTAG_ROWS_SQL}) GROUP BY hashtag
"""

TRENDING_HASHTAGS_SQL = f"""
WITH r AS ({TWEET_HASHTAG_ROWS_SQL}),
w AS (SELECT time_bucket(INTERVAL 30 MINUTE, posted_at) - k * INTERVAL 30 MINUTE AS window_start, hashtag
      FROM r, (VALUES (0), (1)) ks(k) WHERE posted_at IS NOT NULL)
SELECT window_start, window_start + INTERVAL 60 MINUTE AS window_end, hashtag, count(*)::BIGINT AS n
FROM w GROUP BY window_start, hashtag HAVING count(*) > 100
ORDER BY window_start, n, hashtag
"""

HOURLY_TWEET_COUNTS_SQL = """
SELECT date_trunc('hour', posted_at) AS window_start,
       date_trunc('hour', posted_at) + INTERVAL 1 HOUR AS window_end,
       count(DISTINCT tweet_id)::BIGINT AS n_tweets
FROM tweets WHERE posted_at IS NOT NULL GROUP BY 1, 2
"""

LANG_MEAN_LIKES_SQL = """
SELECT lang, avg(likes) AS mean_likes FROM tweets GROUP BY lang ORDER BY mean_likes DESC, lang NULLS LAST
"""

MENTION_PAGERANK_SQL = pagerank_sql(
    "SELECT name AS src, unnest(string_split(user_mention_names, ',')) AS dst "
    "FROM tweets WHERE user_mention_names IS NOT NULL"
) + " ORDER BY rank DESC, id"

HASHTAG_COOCCURRENCE_SQL = f"""
WITH t AS (SELECT DISTINCT tweet_id, hashtag FROM ({TWEET_HASHTAG_ROWS_SQL}) WHERE hashtag <> '')
SELECT a.hashtag AS tag_a, b.hashtag AS tag_b, count(*)::BIGINT AS n_tweets
FROM t a JOIN t b ON a.tweet_id = b.tweet_id AND a.hashtag < b.hashtag
GROUP BY 1, 2
"""

LATE_TWEETS_SQL = """
SELECT tweet_id, posted_at, received_at,
       ((epoch_us(received_at) - epoch_us(posted_at)) // 1000000)::BIGINT AS lag_seconds
FROM tweets
WHERE posted_at IS NOT NULL AND epoch_us(received_at) - epoch_us(posted_at) > 86400000000
"""

# Ties on (received_at, likes) go to the greatest remaining columns, in schema order,
# NULL lowest -- the same total order the merge uses.
_LATEST_ORDER = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in ["received_at", "likes"] + [f.name for f in TWEET_SCHEMA.fields if f.name not in ("tweet_id", "received_at", "likes")]
)
LATEST_TWEET_STATE_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY {_LATEST_ORDER}) AS rn FROM tweets)
WHERE rn = 1
"""

TWEET_SHARD_STAGING_SQL = "SELECT * FROM tweets"

AUTHOR_SESSIONS_SQL = """
WITH o AS (SELECT name, posted_at, tweet_id, lag(posted_at) OVER (PARTITION BY name ORDER BY posted_at) AS before FROM tweets),
s AS (SELECT *, sum(CASE WHEN posted_at < before + INTERVAL 30 MINUTES THEN 0 ELSE 1 END)
                OVER (PARTITION BY name ORDER BY posted_at ROWS UNBOUNDED PRECEDING) AS nr FROM o)
SELECT name, min(posted_at) AS session_start, max(posted_at) AS session_end, count(DISTINCT tweet_id)::BIGINT AS n_tweets
FROM s GROUP BY name, nr
"""

HASHTAG_BURSTS_SQL = f"""
WITH h AS (SELECT date_trunc('hour', posted_at) AS hour_start, hashtag, count(*) AS n FROM ({TWEET_HASHTAG_ROWS_SQL}) GROUP BY ALL),
b AS (SELECT *, coalesce(sum(n) OVER (PARTITION BY hashtag ORDER BY hour_start
                         RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING), 0)::BIGINT AS n_before FROM h)
SELECT hour_start, hashtag, n, n_before FROM b WHERE n >= 10 AND n * 24 > 5 * n_before
"""

HASHTAG_TAKEOFF_SQL = """
WITH u AS (SELECT unnest(string_split(hashtags, ',')) AS hashtag, tweet_id, posted_at, name FROM tweets WHERE hashtags IS NOT NULL),
t AS (SELECT * FROM u WHERE tweet_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY hashtag, tweet_id ORDER BY posted_at NULLS LAST, name NULLS LAST) = 1),
r AS (SELECT *, row_number() OVER (PARTITION BY hashtag ORDER BY posted_at NULLS LAST, tweet_id) AS place FROM t)
SELECT hashtag, count(*) AS n_tweets, max(tweet_id) FILTER (place = 1) AS first_tweet_id, max(name) FILTER (place = 1) AS first_author,
       max(posted_at) FILTER (place = 1) AS started_at, max(posted_at) FILTER (place = 101) AS took_off_at
FROM r GROUP BY hashtag HAVING count(*) > 100
"""
