import os

from pyspark.sql import functions as F

from quarry.plans import survey as sv
from quarry.plans import tweets as tw
from quarry.streaming import hashtags as hs
from quarry.streaming import scoring as sc
from quarry.sources.files import read_csv_shards
from quarry.streaming.sinks import drain
from tests.oracle import spark_rows


def _sorted(df):
    return sorted(spark_rows(df), key=str)


def test_stream_totals_equal_batch(spark, sf0001):
    got = hs.hashtag_stream_totals(spark, sf0001)
    assert _sorted(got) == _sorted(tw.hashtag_totals(spark, sf0001))
    assert spark.table("hashtag_stream_totals").count() == got.count()


def test_stream_totals_resume_after_stop(spark, sf0001, tmp_path):
    root = str(tmp_path)
    replay = hs.Replay(f"{root}/shards", f"{root}/ckpt", f"{root}/out")
    staged = f"{root}/all"
    tw.stage_tweet_shards(tw.read_tweets(spark, sf0001), staged, 12)
    files = sorted(os.listdir(staged))
    csvs = [f for f in files if f.endswith(".csv")]
    os.makedirs(replay.shards)
    for name in csvs[:5]:
        os.link(f"{staged}/{name}", f"{replay.shards}/{name}")
    query, table = hs.start_tag_totals(spark, replay, "resume_totals", fold_every=2)
    drain(query)
    # the named table already answers queries with the totals of the first five files
    seen = read_csv_shards(spark, replay.shards, tw.TWEET_SCHEMA).where(F.col("hashtags").isNotNull())
    pieces = seen.select(F.size(F.split("hashtags", ",", -1)).alias("k")).agg(F.sum("k")).first()[0]
    assert spark.sql("SELECT sum(n) FROM resume_totals").first()[0] == pieces
    for name in csvs[5:]:
        os.link(f"{staged}/{name}", f"{replay.shards}/{name}")
    query, table = hs.start_tag_totals(spark, replay, "resume_totals", fold_every=2)
    drain(query)
    assert _sorted(table.read()) == _sorted(tw.hashtag_totals(spark, sf0001))
    # bases were folded along the way; the table reads the newest one and what follows
    bases = [int(d.split("=")[1]) for d in os.listdir(f"{replay.output}/bases") if d.startswith("batch_id=")]
    assert max(bases) == 10


def test_trending_stream_equals_batch(spark, sf0001):
    got = hs.trending_hashtags_stream(spark, sf0001, more_than=2)
    want = tw.trending_hashtags(spark, sf0001, more_than=2)
    assert want.count() > 0
    assert _sorted(got) == _sorted(want)


def test_window_stream_resumes_after_stop(spark, sf0001, tmp_path):
    root = str(tmp_path)
    replay = hs.Replay(f"{root}/shards", f"{root}/ckpt", f"{root}/out")
    staged = f"{root}/all"
    tw.stage_tweet_shards(tw.read_tweets(spark, sf0001), staged, 10)
    csvs = sorted(f for f in os.listdir(staged) if f.endswith(".csv"))
    os.makedirs(replay.shards)
    for name in csvs[:4]:
        os.link(f"{staged}/{name}", f"{replay.shards}/{name}")
    query, table = hs.start_window_counts(spark, replay, "resume_windows", more_than=2)
    drain(query)
    for name in csvs[4:]:
        os.link(f"{staged}/{name}", f"{replay.shards}/{name}")
    query, table = hs.start_window_counts(spark, replay, "resume_windows", more_than=2)
    drain(query)
    got = spark.table("resume_windows")
    assert _sorted(got) == _sorted(tw.trending_hashtags(spark, sf0001, more_than=2))


def test_watermarked_windows_are_a_subset(spark, sf0001):
    got = hs.trending_hashtags_watermarked(spark, sf0001, more_than=0)
    complete = {(r[0], r[2]): r[3] for r in spark_rows(tw.trending_hashtags(spark, sf0001, more_than=0))}
    for r in spark_rows(got):
        assert (r[0], r[2]) in complete
        assert r[3] <= complete[(r[0], r[2])]


def test_late_rows_are_dropped(spark, tmp_path):
    # made-up five-row stream, one row per file, the last one a day and a half late
    from quarry.streaming.sources import stream_csv
    from quarry.sources.files import write_csv_shards
    from quarry.streaming.sinks import stream_to_files

    times = ["2024-01-01 10:10:00", "2024-01-01 10:40:00", "2024-01-03 12:00:00", "2024-01-03 12:05:00", "2024-01-01 10:15:00"]
    rows = [(i, None, t, None, 1, "x", "x", 0, 0, "tag", None, None, "u", None, None, None, t) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "tweet_id long, lang string, posted_at string, source string, len long, orig_tweet string, tweet string, likes long, rts long, hashtags string, user_mention_names string, user_mention_ids string, name string, place string, followers long, friends long, received_at string")
    df = df.withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("posted_at", "received_at")})
    folder = str(tmp_path / "shards")
    write_csv_shards(df, folder, 5, order_by="tweet_id")
    stream = stream_csv(spark, folder, tw.TWEET_SCHEMA, 1)
    counts = hs.watermarked_window_counts(stream, more_than=0)
    drain(stream_to_files(counts, str(tmp_path / "out"), str(tmp_path / "ckpt")))
    got = {str(r["window_start"]): r["n"] for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert got == {"2024-01-01 09:30:00": 1, "2024-01-01 10:00:00": 2, "2024-01-01 10:30:00": 1}


def test_stream_scoring_matches_batch(spark, sf001):
    preds = sc.survey_stream_predictions(spark, sf001)
    n_test = sv.test_rows(spark, sf001).count()
    assert preds.count() == n_test == preds.select("response_id").distinct().count()
    rmse = sc.survey_stream_rmse(spark, sf001).first()
    assert rmse["n"] == n_test
    assert abs(rmse["rmse"] - sv.survey_test_rmse(spark, sf001).first()["rmse"]) < 1e-9


def test_scoring_stream_restart_scores_each_row_once(spark, sf001, tmp_path):
    from pyspark.ml import PipelineModel

    from quarry.sources.files import write_csv_shards
    from quarry.streaming.sinks import stream_to_files
    from quarry.streaming.sources import stream_csv

    root = str(tmp_path)
    model_path = sv.save_survey_model(spark, sf001, f"{root}/model")
    rows = sv.test_rows(spark, sf001).select([f.name for f in sc.TEST_ROW_SCHEMA.fields])
    files = write_csv_shards(rows, f"{root}/all", 6)
    os.makedirs(f"{root}/shards")

    def run():
        stream = stream_csv(spark, f"{root}/shards", sc.TEST_ROW_SCHEMA, 1)
        scored = sc.score_stream(PipelineModel.load(model_path), stream)
        drain(stream_to_files(scored, f"{root}/out", f"{root}/ckpt", "restart_scores"))

    for path in files[:3]:
        os.link(path.replace("file:", ""), f"{root}/shards/{os.path.basename(path)}")
    run()
    partial = spark.table("restart_scores").count()
    for path in files[3:]:
        os.link(path.replace("file:", ""), f"{root}/shards/{os.path.basename(path)}")
    run()
    got = spark.table("restart_scores")
    n_test = rows.count()
    assert 0 < partial < n_test
    assert got.count() == n_test == got.select("response_id").distinct().count()


def test_totals_survive_a_base_left_half_written(spark, sf0001, tmp_path):
    root = str(tmp_path)
    replay = hs.Replay(f"{root}/shards", f"{root}/ckpt", f"{root}/out")
    tw.stage_tweet_shards(tw.read_tweets(spark, sf0001), replay.shards, 6)
    # a fold that failed after creating its folder, before writing anything
    os.makedirs(f"{replay.output}/bases/batch_id=2")
    query, table = hs.start_tag_totals(spark, replay, "half_written_totals", fold_every=2)
    drain(query)
    assert _sorted(table.read()) == _sorted(tw.hashtag_totals(spark, sf0001))
    assert os.path.exists(f"{replay.output}/bases/batch_id=4/_SUCCESS")
