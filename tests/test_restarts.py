"""Jobs called again on their own folders, and rows or lines with missing and extreme fields."""

from pyspark.sql import functions as F

from quarry.functions.parsing import csv_field_count, is_whole_number_text
from quarry.plans import routes, survey
from quarry.streaming import hashtags, scoring


def rows(df):
    return sorted(map(str, df.collect()))


def test_tag_totals_are_the_same_when_called_again(spark, sf0001):
    replay = hashtags.Replay.fresh(spark, "called_again")
    first = rows(hashtags.hashtag_stream_totals(spark, sf0001, replay))
    assert first and rows(hashtags.hashtag_stream_totals(spark, sf0001, replay)) == first


def test_scoring_goes_on_where_it_stopped_and_keeps_every_row(spark, sf0001, tmp_path):
    responses = spark.read.parquet(f"{sf0001}/survey_responses.parquet")
    # Every fifth respondent lacks a trait.
    responses.withColumn("NBFI", F.when(F.col("response_id") % 5 != 0, F.col("NBFI"))).write.parquet(f"{tmp_path}/survey_responses.parquet")
    expected = survey.test_rows(spark, str(tmp_path)).count()
    root = f"{tmp_path}/stream"
    first = scoring.survey_stream_predictions(spark, str(tmp_path), root)
    assert first.count() == expected and 0 < first.where("prediction is null").count() < expected
    assert rows(scoring.survey_stream_predictions(spark, str(tmp_path), root)) == rows(first)


def test_no_airport_line_ends_the_job(spark):
    # Made-up lines: a very long name, an id that fits no number type, and an empty name.
    tail = ',"Town","Land","ABCDE","ABCD",1.5,2.5,10,1,"E","Zone","airport","own"'
    lines = [f'1,"{"x" * 50_000}"{tail}', f'{"9" * 20},"a"{tail}', f'2,""{tail}']
    good, bad = routes.split_airport_lines(spark.createDataFrame([(x,) for x in lines], "value string"))
    assert {r["airport_id"] for r in good.collect()} == {1, 2}
    assert [r["reason"] for r in bad.collect()] == ["airport_id is out of range"]


def test_number_with_a_line_break_is_no_number(spark):
    df = spark.createDataFrame([("70",), ("70\n",)], "v string")
    assert [r[0] for r in df.select(is_whole_number_text(F.col("v"))).collect()] == [True, False]
    assert df.select(csv_field_count(F.lit('"a,""b"",c",d,""'))).first()[0] == 3
