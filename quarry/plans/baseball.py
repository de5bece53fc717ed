"""Jobs over the baseball files: a typed player table, SQL over it, and all-star rosters."""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.parsing import is_whole_number_text
from quarry.operators import relational
from quarry.sources.files import csv_round_trip, read_lines, read_parquet, read_quoted_records, read_table, run_sql, write_parquet
from quarry.sources.storage import scratch_path

# Positions of the fields the height jobs use in the player master file.
PLAYER_FIELDS = {0: "player_id", 4: "birth_country", 5: "birth_state", 17: "height"}

# Fields of the typed player table.
PLAYER_TYPES = {
    "player_id": "string", "birth_year": "bigint", "birth_country": "string", "birth_state": "string", "name_first": "string",
    "name_last": "string", "weight": "bigint", "height": "bigint", "bats": "string", "throws": "string", "debut": "date", "final_game": "date",
}
# What a value of each type looks like as text.
WRITTEN_AS = {"bigint": r"^-?[0-9]+\z", "date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"}

# How raw files are delivered: every field quoted, nothing trimmed.
RAW_CSV = {"header": "true", "quoteAll": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

STATE_COUNT_QUERY = "SELECT COUNT(player_id) AS n FROM player_heights WHERE birth_state = :state"
COUNTRY_MEAN_QUERY = """
SELECT birth_country, AVG(height) AS avg_ht FROM player_heights
GROUP BY birth_country ORDER BY avg_ht DESC, birth_country
"""


def player_heights(spark: SparkSession, data_dir: str, view: str = "player_heights") -> DataFrame:
    """Complete ``(player_id, birth_country, birth_state, height)`` rows, registered as ``view``."""
    picked = relational.select_positions(read_table(spark, data_dir, "players"), PLAYER_FIELDS)
    complete = relational.complete_cases(picked, list(PLAYER_FIELDS.values()))
    typed = complete.where(is_whole_number_text(F.col("height"))).withColumn(
        "height", F.col("height").try_cast("long")
    ).where(F.col("height").isNotNull())
    typed.createOrReplaceTempView(view)
    return typed


def typed_players(spark: SparkSession, folder: str) -> DataFrame:
    """The player table from raw text files that each begin with the same header line.

    Text is kept exactly, an empty one becomes NULL (but for the id).  So does a number or date
    that isn't written as one; its row stays.
    """
    header = read_lines(spark, folder).first()[0]
    names = next(csv.reader([header]))
    # A break inside a field belongs to the record, so records are split into fields only now.
    parsed = read_quoted_records(spark, folder).where(F.col("value") != header).select(
        F.from_csv("value", ", ".join(f"`{name}` string" for name in names), {"escape": '"', "multiLine": "true"}).alias("r"))

    def typed(name: str, kind: str):
        text = F.col(f"r.{name}")
        if name == "player_id":
            return F.coalesce(text, F.lit(""))
        return F.when(text.rlike(WRITTEN_AS[kind]), text.try_cast(kind)) if kind in WRITTEN_AS else F.when(text != "", text)

    return parsed.select([typed(name, kind).alias(name) for name, kind in PLAYER_TYPES.items()])


def player_master_intake(spark: SparkSession, data_dir: str, files: int = 8) -> DataFrame:
    """Deliver the player master file as ``files`` text files with headers, and load them into one typed table."""
    folder = scratch_path(spark, "player_master")
    read_table(spark, data_dir, "players").repartition(files).write.options(**RAW_CSV).csv(folder)
    return typed_players(spark, folder)


def state_player_count(spark: SparkSession, data_dir: str, state: str = "CO") -> DataFrame:
    """Complete player records born in ``state``, counted in SQL."""
    return run_sql(spark, STATE_COUNT_QUERY, {"state": state}, player_heights=player_heights(spark, data_dir))


def country_mean_height(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean height per birth country, tallest first, in SQL."""
    return run_sql(spark, COUNTRY_MEAN_QUERY, player_heights=player_heights(spark, data_dir))


def roster_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ``(team_id, player_id, name_first, name_last, team_name)`` of the all-star join.

    Inputs are projected and deduplicated before joining, so repeated appearances and
    repeated team seasons never multiply rows.  Teams join on ``team_id`` alone, so an id
    that carried two names pairs with both.
    """
    games = read_table(spark, data_dir, "allstar_games").select("player_id", "team_id").distinct()
    players = read_table(spark, data_dir, "players").select("player_id", "name_first", "name_last")
    teams = read_table(spark, data_dir, "teams").select("team_id", F.col("name").alias("team_name")).distinct()
    joined = relational.join_using(games, (players, "player_id"), (teams, "team_id"))
    return joined.select("team_id", "player_id", "name_first", "name_last", "team_name").distinct()


def allstar_roster_join(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the all-star join as Parquet (failing if the target exists) and read it back."""
    target = path or scratch_path(spark, "allstar_roster")
    write_parquet(roster_join(spark, data_dir), target, mode="error")
    return read_parquet(spark, target)


def team_allstar_roster(spark: SparkSession, data_dir: str, team_name: str = "Harbor City Gulls") -> DataFrame:
    """Distinct all-star names of one team name; namesakes merge."""
    roster = allstar_roster_join(spark, data_dir)
    return roster.where(F.col("team_name") == team_name).select("name_first", "name_last", "team_name").distinct()


def team_allstar_roster_count(spark: SparkSession, data_dir: str, team_name: str = "Harbor City Gulls") -> DataFrame:
    """Size of the distinct roster of one team name."""
    return relational.count_where(team_allstar_roster(spark, data_dir, team_name))


def allstar_players_per_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct all-star players per team name, most first."""
    roster = allstar_roster_join(spark, data_dir)
    counted = roster.groupBy("team_name").agg(F.count_distinct("player_id").alias("n_players"))
    return counted.orderBy(F.desc("n_players"), F.asc("team_name"))


def allstar_join_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-star appearances that the roster join loses, and whether a player, a team or both are missing.

    The tables come as CSV files, all columns as text: ids match only if they are written alike.
    """
    games, players, teams = (
        csv_round_trip(read_table(spark, data_dir, name), scratch_path(spark, name)) for name in ("allstar_games", "players", "teams"))
    lost = relational.join_losses(games, {"player": (players, "player_id"), "team": (teams, "team_id")})
    return lost.select("player_id", "year_id", "team_id", "missing")


def allstar_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each known player's first and last all-star season, their number and the longest run without a gap."""
    is_year = F.col("year_id").rlike(r"^[0-9]{1,9}\z")
    seasons = read_table(spark, data_dir, "allstar_games").where(is_year).select(
        "player_id", F.col("year_id").try_cast("int").alias("season")).distinct()
    # Successive seasons are as far apart as their places, so the difference names the run.
    place = F.row_number().over(Window.partitionBy("player_id").orderBy("season"))
    runs = seasons.withColumn("run", F.col("season") - place).groupBy("player_id", "run").agg(
        F.min("season").alias("start"), F.max("season").alias("end"), F.count("*").alias("length"))
    careers = runs.groupBy("player_id").agg(
        F.min("start").alias("first_season"), F.max("end").alias("last_season"), F.sum("length").alias("n_seasons"),
        F.max("length").alias("longest_run"), F.min_by("start", F.struct(-F.col("length"), "start")).alias("run_start"))
    players = read_table(spark, data_dir, "players").select("player_id", "name_first", "name_last").distinct()
    return players.join(careers, "player_id")


# ---------------------------------------------------------------- SQL stating each result (run by DuckDB in tests)

PLAYER_HEIGHTS_SQL = """
SELECT player_id, birth_country, birth_state, CAST(height AS BIGINT) AS height FROM players
WHERE player_id <> '' AND birth_country <> '' AND birth_state <> '' AND height <> ''
  AND regexp_full_match(height, '[+-]?[0-9]+')
"""

STATE_PLAYER_COUNT_SQL = f"SELECT count(*)::BIGINT AS n FROM ({PLAYER_HEIGHTS_SQL}) WHERE birth_state = 'CO'"

COUNTRY_MEAN_HEIGHT_SQL = f"""
SELECT birth_country, avg(height) AS avg_ht FROM ({PLAYER_HEIGHTS_SQL})
GROUP BY birth_country ORDER BY avg_ht DESC, birth_country
"""

ALLSTAR_ROSTER_JOIN_SQL = """
SELECT DISTINCT g.team_id, g.player_id, p.name_first, p.name_last, t.name AS team_name
FROM allstar_games g JOIN players p USING (player_id) JOIN teams t ON g.team_id = t.team_id
"""

TEAM_ALLSTAR_ROSTER_SQL = f"""
SELECT DISTINCT name_first, name_last, team_name FROM ({ALLSTAR_ROSTER_JOIN_SQL})
WHERE team_name = 'Harbor City Gulls'
"""

TEAM_ALLSTAR_ROSTER_COUNT_SQL = f"SELECT count(*)::BIGINT AS n FROM ({TEAM_ALLSTAR_ROSTER_SQL})"

ALLSTAR_PLAYERS_PER_TEAM_SQL = f"""
SELECT team_name, count(DISTINCT player_id)::BIGINT AS n_players FROM ({ALLSTAR_ROSTER_JOIN_SQL})
GROUP BY team_name ORDER BY n_players DESC, team_name
"""

PLAYER_MASTER_INTAKE_SQL = r"""
SELECT player_id,
       CASE WHEN regexp_full_match(birth_year, '-?[0-9]+') THEN TRY_CAST(birth_year AS BIGINT) END AS birth_year,
       nullif(birth_country, '') AS birth_country, nullif(birth_state, '') AS birth_state,
       nullif(name_first, '') AS name_first, nullif(name_last, '') AS name_last,
       CASE WHEN regexp_full_match(weight, '-?[0-9]+') THEN TRY_CAST(weight AS BIGINT) END AS weight,
       CASE WHEN regexp_full_match(height, '-?[0-9]+') THEN TRY_CAST(height AS BIGINT) END AS height,
       nullif(bats, '') AS bats, nullif(throws, '') AS throws,
       CASE WHEN regexp_full_match(debut, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(debut AS DATE) END AS debut,
       CASE WHEN regexp_full_match(final_game, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(final_game AS DATE) END AS final_game
FROM players
"""

ALLSTAR_JOIN_LOSSES_SQL = """
WITH g AS (SELECT player_id, year_id, team_id, player_id IN (SELECT player_id FROM players) AS p,
                  team_id IN (SELECT team_id FROM teams) AS t FROM allstar_games)
SELECT player_id, year_id, team_id, CASE WHEN p THEN 'team' WHEN t THEN 'player' ELSE 'both' END AS missing
FROM g WHERE NOT (p AND t)
"""

ALLSTAR_CAREERS_SQL = """
WITH s AS (SELECT DISTINCT player_id, CAST(year_id AS INTEGER) AS y FROM allstar_games WHERE regexp_full_match(year_id, '[0-9]{1,9}')),
starts AS (SELECT * FROM s WHERE NOT EXISTS (SELECT 1 FROM s AS b WHERE b.player_id = s.player_id AND b.y = s.y - 1)),
ends AS (SELECT * FROM s WHERE NOT EXISTS (SELECT 1 FROM s AS b WHERE b.player_id = s.player_id AND b.y = s.y + 1)),
runs AS (SELECT a.player_id, a.y, min(e.y) - a.y + 1 AS n FROM starts a JOIN ends e ON e.player_id = a.player_id AND e.y >= a.y GROUP BY a.player_id, a.y),
best AS (SELECT player_id, y, n FROM runs QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY n DESC, y) = 1)
SELECT p.player_id, p.name_first, p.name_last, min(s.y) AS first_season, max(s.y) AS last_season, count(*) AS n_seasons,
       any_value(best.n)::BIGINT AS longest_run, any_value(best.y) AS run_start
FROM (SELECT DISTINCT player_id, name_first, name_last FROM players) p JOIN s USING (player_id) JOIN best USING (player_id)
GROUP BY ALL
"""
