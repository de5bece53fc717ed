import pytest

from quarry.plans import baseball as bb
from quarry.plans import routes as rt
from quarry.plans import temperature as tp
from tests.oracle import assert_same_rows

EXACT = [
    (bb.player_heights, bb.PLAYER_HEIGHTS_SQL, False, 9),
    (bb.state_player_count, bb.STATE_PLAYER_COUNT_SQL, False, 9),
    (bb.country_mean_height, bb.COUNTRY_MEAN_HEIGHT_SQL, True, 9),
    (bb.allstar_roster_join, bb.ALLSTAR_ROSTER_JOIN_SQL, False, 9),
    (bb.team_allstar_roster, bb.TEAM_ALLSTAR_ROSTER_SQL, False, 9),
    (bb.team_allstar_roster_count, bb.TEAM_ALLSTAR_ROSTER_COUNT_SQL, False, 9),
    (bb.allstar_players_per_team, bb.ALLSTAR_PLAYERS_PER_TEAM_SQL, True, 9),
    (tp.celsius_readings, tp.CELSIUS_READINGS_SQL, False, 12),
    (tp.mean_celsius, tp.MEAN_CELSIUS_SQL, False, 9),
    (tp.prime_reading_count, tp.PRIME_READING_COUNT_SQL, False, 9),
    (rt.parse_airports, rt.PARSE_AIRPORTS_SQL, False, 12),
    (rt.home_route_edges, rt.HOME_ROUTE_EDGES_SQL, False, 9),
    (rt.home_graph_size, rt.HOME_GRAPH_SIZE_SQL, False, 9),
    (rt.home_hub, rt.HOME_HUB_SQL, False, 9),
    (rt.hub_two_hop_paths, rt.HUB_TWO_HOP_PATHS_SQL, False, 9),
    (rt.hub_round_trip_neighbours, rt.HUB_ROUND_TRIP_NEIGHBOURS_SQL, False, 9),
    (rt.hub_one_way_neighbours, rt.HUB_ONE_WAY_NEIGHBOURS_SQL, False, 9),
    (rt.one_way_neighbours_all, rt.ONE_WAY_NEIGHBOURS_ALL_SQL, False, 9),
    (rt.hops_to_hub, rt.HOPS_TO_HUB_SQL, False, 9),
    (rt.far_from_hub, rt.FAR_FROM_HUB_SQL, False, 9),
    (rt.route_pagerank, rt.ROUTE_PAGERANK_SQL, False, 12),
]


@pytest.mark.parametrize("job,sql,ordered,digits", EXACT, ids=[j.__name__ for j, *_ in EXACT])
def test_matches_checking_sql(spark, sf001, job, sql, ordered, digits):
    assert_same_rows(job(spark, sf001), sf001, sql, digits=digits, ordered=ordered)


def test_player_heights_is_a_view(spark, sf001):
    bb.player_heights(spark, sf001)
    assert spark.sql("SELECT count(*) FROM player_heights").first()[0] > 0


def test_one_way_all_restricts_to_hub(spark, sf001):
    from pyspark.sql import functions as F

    hub = rt.one_way_neighbours_all(spark, sf001).where(F.col("origin") == "HBX").select("neighbour")
    assert sorted(hub.collect()) == sorted(rt.hub_one_way_neighbours(spark, sf001).collect())


def test_airport_rejects_are_set_aside(spark, tmp_path):
    from pyspark.sql import functions as F

    from quarry.plans.routes import split_airport_lines

    # made-up airport lines: one valid, one short, one with a text altitude
    good = '1,"Harbor ""Intl""",Harbor City,Northmark,HBX,NHBX,1.5,-2.25,30,-5,A,Zone/One,airport,Base'
    short = '2,"Short",City,Northmark,\\N,NSHT,1,2,3'
    bad = '3,"Bad",City,Northmark,BAD,NBAD,1,2,high,-5,A,Zone/One,airport,Base'
    lines = spark.createDataFrame([(good,), (short,), (bad,), (good,)], "value string")
    airports, rejects = split_airport_lines(lines)
    got = airports.collect()
    assert len(got) == 1 and got[0]["name"] == 'Harbor "Intl"' and got[0]["altitude"] == 30
    reasons = {r["reason"] for r in rejects.collect()}
    assert reasons == {"wrong field count", "altitude is not a whole number"}
    target = str(tmp_path / "rejects")
    rt.parse_airports(spark, _write_lines_table(tmp_path, lines), target)
    assert spark.read.parquet(target).where(F.col("reason").isNotNull()).count() == 2


def _write_lines_table(tmp_path, lines):
    """A folder holding ``lines`` as the airport_lines table."""
    folder = tmp_path / "tables"
    lines.write.parquet(str(folder / "airport_lines.parquet"))
    return str(folder)
