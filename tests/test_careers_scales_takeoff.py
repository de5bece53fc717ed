"""All-star careers, scale reliability, take-off of hashtags and empty airport fields: against SQL and on small rows."""

import pytest

from quarry.plans import baseball, routes, survey, tweets
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("job,sql", [
    (baseball.allstar_careers, baseball.ALLSTAR_CAREERS_SQL), (survey.survey_scale_reliability, survey.SURVEY_SCALE_RELIABILITY_SQL),
    (tweets.hashtag_takeoff, tweets.HASHTAG_TAKEOFF_SQL), (routes.parse_airports, routes.PARSE_AIRPORTS_SQL)])
def test_matches_checking_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


def test_the_earliest_of_equal_runs_counts(spark, tmp_path):
    years = {"a": ["1999", "2003", "2000", "2004", "2000", "2007", "x", ""], "b": ["2001"], "gone": ["2001"]}
    spark.createDataFrame([(p, y) for p, ys in years.items() for y in ys], "player_id string, year_id string").write.parquet(f"{tmp_path}/allstar_games.parquet")
    spark.createDataFrame([("a", "Al", "Ek"), ("b", "Al", "Ek"), ("c", "Cy", "Om")], "player_id string, name_first string, name_last string").write.parquet(
        f"{tmp_path}/players.parquet")
    assert {tuple(r) for r in baseball.allstar_careers(spark, str(tmp_path)).collect()} == {
        ("a", "Al", "Ek", 1999, 2007, 5, 2, 1999), ("b", "Al", "Ek", 2001, 2001, 1, 1, 2001)}


def test_scales_without_spread_or_answers(spark, tmp_path):
    columns = [f"{scale}{k}" for scale in survey.SCALES for k in (1, 2, 3)]
    nan = float("nan")
    rows = [[1.0, 1.0, 1.0, 2.0, 2.0, 2.0, 1.0, nan, 1.0] + [3.0, 3.0, 3.0] + [None] * 3,
            [2.0, 2.0, 2.0, 2.0, 2.0, 2.0, 1.0, 2.0, 1.0] + [1.0, 5.0, 3.0] + [None] * 3]
    spark.createDataFrame(rows, ", ".join(f"{c} double" for c in columns)).write.parquet(f"{tmp_path}/survey_responses.parquet")
    found = {r["scale"]: (r["n"], r["alpha"]) for r in survey.survey_scale_reliability(spark, str(tmp_path)).collect()}
    assert found.pop("NBFI") == (2, pytest.approx(1.0))
    assert found == {"EBFI": (2, None), "OBFI": (1, None), "ABFI": (2, None), "CBFI": (0, None)}


def test_empty_airport_fields_are_empty_text(spark):
    line = '1,"",,"Northmark","ABCDE",\\N,1.5,2.5,10,1,"E","Z","airport","s"'
    airports, _ = routes.split_airport_lines(spark.createDataFrame([(line,), (None,)], "value string"))
    row = airports.first()
    assert (row["name"], row["city"], row["icao"], airports.count()) == ("", "", None, 1)
