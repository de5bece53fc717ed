"""Jobs over the airport and route files: parsing, the home-country graph and its motifs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.geometry import great_circle_km
from quarry.functions.parsing import DECIMAL_PATTERN, WHOLE_NUMBER_PATTERN, csv_field_count
from quarry.operators import graph, relational
from quarry.plans.sqlgen import pagerank_sql
from quarry.sources.files import read_table
from quarry.sources.storage import scratch_path
from quarry.sources.tables import quarantine

HOME_COUNTRY = "Northmark"
HUB = "HBX"

# The fields of an airport line, in order, with the type each is parsed to.
AIRPORT_FIELDS = [
    ("airport_id", "bigint"),
    ("name", "string"),
    ("city", "string"),
    ("country", "string"),
    ("code", "string"),
    ("icao", "string"),
    ("latitude", "double"),
    ("longitude", "double"),
    ("altitude", "bigint"),
    ("utc_offset", "double"),
    ("dst", "string"),
    ("tz_name", "string"),
    ("kind", "string"),
    ("source", "string"),
]
_WHOLE = {"airport_id", "altitude"}
_DECIMAL = {"latitude", "longitude", "utc_offset"}
_BAD = "_malformed_record"
MISSING = "\\N"


def split_airport_lines(lines: DataFrame, col: str = "value") -> tuple[DataFrame, DataFrame]:
    """``(airports, rejects)``: typed distinct airports, and malformed lines with a reason.

    Every line is parsed in full by ``from_csv`` and checked field by field, so the
    check does not depend on which columns a later query reads.
    """
    schema = ", ".join(f"`{name}` string" for name, _ in AIRPORT_FIELDS) + f", `{_BAD}` string"
    parsed = lines.select(
        F.col(col).alias("line"),
        csv_field_count(F.col(col)).alias("n_fields"),
        F.from_csv(F.col(col), schema, {"escape": '"', "columnNameOfCorruptRecord": _BAD}).alias("r"),
    )
    # The parser returns NULL for an empty field, which is text like any other.
    texts = {name: F.coalesce(F.col(f"r.{name}"), F.lit("")) for name, _ in AIRPORT_FIELDS}
    fields = {name: F.when(text != MISSING, text) for name, text in texts.items()}
    reason = F.when(F.col("n_fields") != len(AIRPORT_FIELDS), F.lit("wrong field count")).when(
        F.col(f"r.{_BAD}").isNotNull(), F.lit("unparseable line")
    )
    for field, kind in AIRPORT_FIELDS:
        if field in _WHOLE:
            reason = reason.when(~F.coalesce(fields[field].rlike(WHOLE_NUMBER_PATTERN), F.lit(False)), F.lit(f"{field} is not a whole number"))
        elif field in _DECIMAL:
            reason = reason.when(~F.coalesce(fields[field].rlike(DECIMAL_PATTERN), F.lit(False)), F.lit(f"{field} is not a decimal number"))
        if field in _WHOLE | _DECIMAL:
            reason = reason.when(fields[field].try_cast(kind).isNull(), F.lit(f"{field} is out of range"))
    checked = parsed.select("line", reason.alias("reason"), *[fields[n].alias(n) for n, _ in AIRPORT_FIELDS])
    airports = checked.where(F.col("reason").isNull()).select(
        *[F.col(n).try_cast(t).alias(n) for n, t in AIRPORT_FIELDS]
    ).distinct()
    rejects = checked.where(F.col("reason").isNotNull()).select("line", "reason")
    return airports, rejects


def parse_airports(spark: SparkSession, data_dir: str, rejects_table: str | None = None) -> DataFrame:
    """Typed, deduplicated airports from valid lines; malformed lines are written with
    their reason to a quarantine table."""
    airports, rejects = split_airport_lines(read_table(spark, data_dir, "airport_lines"))
    quarantine(rejects, rejects_table or scratch_path(spark, "airport_rejects"))
    return airports


def valid_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, deduplicated airports from valid lines, for the route-graph jobs."""
    airports, _rejects = split_airport_lines(read_table(spark, data_dir, "airport_lines"))
    return airports


def route_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct directed ``(src, dst)`` airport pairs of the route file."""
    routes = read_table(spark, data_dir, "routes")
    return routes.select(F.col("src_airport").alias("src"), F.col("dst_airport").alias("dst")).distinct()


def home_graph(spark: SparkSession, data_dir: str, country: str = HOME_COUNTRY) -> tuple[DataFrame, DataFrame]:
    """``(vertices, edges)`` of the routes between airports of ``country``."""
    airports = valid_airports(spark, data_dir).select(F.col("code").alias("id"), "country")
    return graph.induced_subgraph(airports, route_edges(spark, data_dir), F.col("country") == country)


def home_route_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct routes with both ends in the home country."""
    _vertices, edges = home_graph(spark, data_dir)
    return edges


def home_graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: home airports and distinct home routes, counted in one aggregation."""
    vertices, edges = home_graph(spark, data_dir)
    kinds = relational.union_all(
        vertices.select(F.lit("v").alias("kind")), edges.select(F.lit("e").alias("kind"))
    )
    return kinds.agg(
        F.count_if(F.col("kind") == "v").alias("n_vertices"), F.count_if(F.col("kind") == "e").alias("n_edges")
    )


def home_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """The home airport with the most distinct outgoing home routes."""
    vertices, edges = home_graph(spark, data_dir)
    return graph.out_degree_leader(vertices, edges)


def hub_two_hop_paths(spark: SparkSession, data_dir: str, origin: str = HUB) -> DataFrame:
    """Two-leg itineraries ``(a, b, c)`` from ``origin`` inside the home graph."""
    return graph.two_hop_paths(home_route_edges(spark, data_dir), origin)


def hub_round_trip_neighbours(spark: SparkSession, data_dir: str, origin: str = HUB) -> DataFrame:
    """Airports with direct routes both to and from ``origin``."""
    pairs = graph.mutual_neighbours(home_route_edges(spark, data_dir), origin)
    return pairs.select(F.col("b").alias("neighbour"))


def hub_one_way_neighbours(spark: SparkSession, data_dir: str, origin: str = HUB) -> DataFrame:
    """Direct neighbours of ``origin`` that fly onward but have no route back.

    The middle stops of the two-leg itineraries, minus the round-trip neighbours.
    """
    edges = home_route_edges(spark, data_dir)
    onward = graph.two_hop_paths(edges, origin).select(F.col("b").alias("neighbour"))
    back = graph.mutual_neighbours(edges, origin).select(F.col("b").alias("neighbour"))
    return relational.except_distinct(onward, back)


def one_way_neighbours_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every home airport, its neighbours with an onward route and no route back."""
    pairs = graph.one_way_neighbours(home_route_edges(spark, data_dir))
    return pairs.select(F.col("a").alias("origin"), F.col("b").alias("neighbour"))


def hops_to_hub(spark: SparkSession, data_dir: str, landmark: str = HUB) -> DataFrame:
    """Fewest flights from each home airport to ``landmark``."""
    vertices, edges = home_graph(spark, data_dir)
    return graph.hops_to_landmarks(vertices, edges, [landmark])


def far_from_hub(spark: SparkSession, data_dir: str, landmark: str = HUB, more_than: int = 3) -> DataFrame:
    """Home airports that reach ``landmark`` only with more than ``more_than`` flights."""
    return graph.far_vertices(hops_to_hub(spark, data_dir, landmark), more_than)


def hub_flight_distances(spark: SparkSession, data_dir: str, landmark: str = HUB) -> DataFrame:
    """Shortest total flying distance from each home airport to ``landmark`` over home routes, in km.

    If several home airports share a code, the one with the least id, latitude and longitude
    tells where it lies.
    """
    home = valid_airports(spark, data_dir).where((F.col("country") == HOME_COUNTRY) & F.col("code").isNotNull())
    places = home.groupBy(F.col("code").alias("id")).agg(F.min(F.struct("airport_id", "latitude", "longitude")).alias("at"))
    end = lambda name: places.select(F.col("id").alias(name), F.col("at.latitude").alias(f"{name}_lat"), F.col("at.longitude").alias(f"{name}_lon"))
    length = great_circle_km(*(F.col(c) for c in ("src_lat", "src_lon", "dst_lat", "dst_lon")))
    edges = home_route_edges(spark, data_dir).join(end("src"), "src").join(end("dst"), "dst").select("src", "dst", length.alias("length"))
    return graph.shortest_distances(places, edges, [landmark]).withColumnRenamed("distance", "km")


def route_pagerank(spark: SparkSession, data_dir: str, iterations: int = 10) -> DataFrame:
    """Undamped PageRank over the whole directed route network."""
    return graph.pagerank(route_edges(spark, data_dir), iterations)


# ---------------------------------------------------------------- SQL stating each result (run by DuckDB in tests)

PARSE_AIRPORTS_SQL = r"""
WITH f AS (
  SELECT regexp_extract_all(value || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS raw,
         len(string_split(regexp_replace(value, '"([^"]|"")*"', '', 'g'), ',')) AS n
  FROM airport_lines),
u AS (
  SELECT n, raw, list_transform(raw, lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END) AS q
  FROM f),
v AS (SELECT n, raw, list_transform(q, lambda x: CASE WHEN x = '\N' THEN NULL ELSE x END) AS f FROM u)
SELECT DISTINCT CAST(f[1] AS BIGINT) AS airport_id, f[2] AS name, f[3] AS city, f[4] AS country, f[5] AS code,
       f[6] AS icao, CAST(f[7] AS DOUBLE) AS latitude, CAST(f[8] AS DOUBLE) AS longitude,
       CAST(f[9] AS BIGINT) AS altitude, CAST(f[10] AS DOUBLE) AS utc_offset, f[11] AS dst, f[12] AS tz_name,
       f[13] AS kind, f[14] AS source
FROM v
WHERE n = 14 AND len(raw) = 14
  AND regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[9], '[+-]?[0-9]+')
  AND regexp_full_match(f[7], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
  AND regexp_full_match(f[8], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
  AND regexp_full_match(f[10], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
"""

_HOME = f"""
a AS ({PARSE_AIRPORTS_SQL}),
hv AS (SELECT DISTINCT code AS id FROM a WHERE country = 'Northmark' AND code IS NOT NULL),
he AS (SELECT DISTINCT src_airport AS src, dst_airport AS dst FROM routes
       WHERE src_airport IN (SELECT id FROM hv) AND dst_airport IN (SELECT id FROM hv))
"""

HOME_ROUTE_EDGES_SQL = f"WITH {_HOME} SELECT src, dst FROM he"

HOME_GRAPH_SIZE_SQL = f"""
WITH {_HOME} SELECT (SELECT count(*) FROM hv)::BIGINT AS n_vertices, (SELECT count(*) FROM he)::BIGINT AS n_edges
"""

HOME_HUB_SQL = f"""
WITH {_HOME}
SELECT hv.id AS code, count(he.dst)::BIGINT AS out_degree FROM hv LEFT JOIN he ON he.src = hv.id
GROUP BY hv.id ORDER BY out_degree DESC, code LIMIT 1
"""

HUB_TWO_HOP_PATHS_SQL = f"""
WITH {_HOME}
SELECT DISTINCT e1.src AS a, e1.dst AS b, e2.dst AS c FROM he e1 JOIN he e2 ON e1.dst = e2.src WHERE e1.src = 'HBX'
"""

HUB_ROUND_TRIP_NEIGHBOURS_SQL = f"""
WITH {_HOME}
SELECT DISTINCT e1.dst AS neighbour FROM he e1 JOIN he e2 ON e1.dst = e2.src AND e2.dst = e1.src WHERE e1.src = 'HBX'
"""

HUB_ONE_WAY_NEIGHBOURS_SQL = f"""
WITH {_HOME}
SELECT DISTINCT e1.dst AS neighbour FROM he e1
WHERE e1.src = 'HBX' AND EXISTS (SELECT 1 FROM he o WHERE o.src = e1.dst)
  AND NOT EXISTS (SELECT 1 FROM he r WHERE r.src = e1.dst AND r.dst = e1.src)
"""

ONE_WAY_NEIGHBOURS_ALL_SQL = f"""
WITH {_HOME}
SELECT DISTINCT e1.src AS origin, e1.dst AS neighbour FROM he e1
WHERE EXISTS (SELECT 1 FROM he o WHERE o.src = e1.dst)
  AND NOT EXISTS (SELECT 1 FROM he r WHERE r.src = e1.dst AND r.dst = e1.src)
"""

HOPS_TO_HUB_SQL = f"""
WITH RECURSIVE {_HOME},
bfs(id, hops) AS (
  SELECT id, 0 FROM hv WHERE id = 'HBX'
  UNION
  SELECT he.src, bfs.hops + 1 FROM bfs JOIN he ON he.dst = bfs.id WHERE bfs.hops < 60)
SELECT id, 'HBX' AS landmark, min(hops)::INTEGER AS hops FROM bfs GROUP BY id
"""

FAR_FROM_HUB_SQL = f"SELECT id, hops FROM ({HOPS_TO_HUB_SQL}) WHERE hops > 3"

ROUTE_PAGERANK_SQL = pagerank_sql("SELECT src_airport AS src, dst_airport AS dst FROM routes") + " ORDER BY rank DESC, id"
