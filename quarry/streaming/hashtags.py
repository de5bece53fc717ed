"""Hashtag streams over tweets replayed from CSV shards, one file per trigger.

The batch jobs and the streams share their transformations: the stream reads the
staged shards with the declared tweet schema and applies the same tag split.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.temporal import instant_to_wall_time, wall_time_to_instant
from quarry.operators import text
from quarry.plans.tweets import TWEET_SCHEMA, hashtag_rows_of, read_tweets, stage_tweet_shards
from quarry.sources.storage import path_exists, scratch_path
from quarry.streaming.sinks import UpdateTable, drain, stream_to_files
from quarry.streaming.sources import stream_csv

TOTALS_SCHEMA = T.StructType([T.StructField("hashtag", T.StringType()), T.StructField("n", T.LongType())])
WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("window_end", T.TimestampNTZType()),
        T.StructField("hashtag", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)


@dataclass
class Replay:
    """Where a replay keeps its shards, state and results."""

    shards: str
    checkpoint: str
    output: str

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "Replay":
        root = scratch_path(spark, label)
        return cls(f"{root}/shards", f"{root}/checkpoint", f"{root}/output")


def tweet_stream(spark: SparkSession, shards: str, files_per_trigger: int | None = 1) -> DataFrame:
    """The staged tweet shards as a stream with the declared schema."""
    return stream_csv(spark, shards, TWEET_SCHEMA, files_per_trigger)


def stage(spark: SparkSession, data_dir: str, replay: Replay, n_shards: int = 60) -> None:
    """Write the replay's shards once; a restart finds them complete and goes on with them."""
    if not path_exists(spark, f"{replay.shards}/_SUCCESS"):
        stage_tweet_shards(read_tweets(spark, data_dir), replay.shards, n_shards)


def start_tag_totals(
    spark: SparkSession, replay: Replay, name: str = "hashtag_stream_totals", every: str | None = None,
    state_partitions: int | None = None, fold_every: int = 50,
):
    """Start the running per-tag totals; returns ``(query, table)``."""
    rows = hashtag_rows_of(tweet_stream(spark, replay.shards))
    table = UpdateTable(spark, replay.output, name, ["hashtag"], TOTALS_SCHEMA, fold_every=fold_every)
    return table.start(text.tag_totals(rows), replay.checkpoint, every, state_partitions), table


def hashtag_stream_totals(spark: SparkSession, data_dir: str, replay: Replay | None = None) -> DataFrame:
    """Stage, replay one file per trigger, keep running totals in a named table, drain, read."""
    replay = replay or Replay.fresh(spark, "hashtag_stream_totals")
    stage(spark, data_dir, replay)
    query, table = start_tag_totals(spark, replay)
    drain(query)
    return table.read()


def start_window_counts(
    spark: SparkSession, replay: Replay, name: str = "trending_hashtags_stream",
    size: str = "60 minutes", slide: str = "30 minutes", every: str | None = None,
    state_partitions: int | None = None, more_than: int = 100,
):
    """Start sliding-window tag counts that keep all window state; returns ``(query, table)``.

    Every window's count is kept, since a window below ``more_than`` now may pass it
    with later files; the named table shows the windows above ``more_than``.
    """
    rows = hashtag_rows_of(tweet_stream(spark, replay.shards))
    counts = text.windowed_tag_counts(rows, "posted_at", "hashtag", size, slide)
    table = UpdateTable(
        spark, replay.output, name, ["window_start", "window_end", "hashtag"], WINDOW_SCHEMA, where=f"n > {int(more_than)}"
    )
    return table.start(counts, replay.checkpoint, every, state_partitions), table


def trending_hashtags_stream(
    spark: SparkSession, data_dir: str, replay: Replay | None = None, more_than: int = 100
) -> DataFrame:
    """Window counts over the replay, no row dropped for lateness; above ``more_than`` at the end."""
    replay = replay or Replay.fresh(spark, "trending_hashtags_stream")
    stage(spark, data_dir, replay)
    query, table = start_window_counts(spark, replay, more_than=more_than)
    drain(query)
    return table.read()


def watermarked_window_counts(
    stream: DataFrame, size: str = "60 minutes", slide: str = "30 minutes", watermark: str = "24 hours",
    more_than: int = 100,
) -> DataFrame:
    """Closed sliding windows above ``more_than``; rows later than the watermark are dropped.

    State for a window is released once the watermark passes its end, so state stays
    bounded however long the stream runs.
    """
    rows = hashtag_rows_of(stream).withColumn("event_time", wall_time_to_instant(F.col("posted_at")))
    counted = (
        rows.where(F.col("event_time").isNotNull())
        .withWatermark("event_time", watermark)
        .groupBy(F.window("event_time", size, slide).alias("w"), "hashtag")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > more_than)
    )
    return counted.select(
        instant_to_wall_time(F.col("w.start")).alias("window_start"),
        instant_to_wall_time(F.col("w.end")).alias("window_end"),
        "hashtag",
        "n",
    )


def trending_hashtags_watermarked(
    spark: SparkSession, data_dir: str, replay: Replay | None = None, more_than: int = 100
) -> DataFrame:
    """Replay in arrival order with a 24-hour watermark; the closed windows emitted so far.

    Windows are emitted once the watermark passes their end, into the named table
    ``trending_hashtags_watermarked``, which answers queries while the stream runs.
    """
    replay = replay or Replay.fresh(spark, "trending_hashtags_watermarked")
    stage(spark, data_dir, replay)
    counts = watermarked_window_counts(tweet_stream(spark, replay.shards), more_than=more_than)
    drain(stream_to_files(counts, replay.output, replay.checkpoint, "trending_hashtags_watermarked"))
    return spark.read.parquet(replay.output)
