"""Directed graphs as edge DataFrames ``(src, dst)``: link lists, ranks, motifs and hops.

Iterative algorithms (PageRank, breadth-first search) run a short driver loop whose
every round is a join and an aggregation on the executors.  The state of each round is
written to the shared folder (a reliable checkpoint, or a bucketed table when the next
join should read it in place), so plans do not grow with the round count and a lost
executor costs one round, not the whole lineage.  Only sizes and loop-termination
counts reach the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.sizing import fits_broadcast, keyed_size
from quarry.sources.storage import bucketed_table, cut_lineage

# Visited vertices of so many breadth-first rounds are written as one table.
MERGED_FRONTIERS = 4

# Whitespace that separates targets in a link line.
_TARGET = r"[^ \t\n\r\f\u000b]+"


def parse_adjacency(lines: DataFrame, col: str = "value") -> DataFrame:
    """Link lines to edges ``(src, dst)``, one per listed target.

    The source is the text before the first space; targets are the maximal runs of
    non-white-space after it.  A line without a space, or with only white space after
    it, gives no edge.
    """
    head_rest = F.split(F.col(col), " ", 2)
    parsed = lines.where(F.size(head_rest) == 2).select(
        F.get(head_rest, 0).alias("src"),
        F.regexp_extract_all(F.get(head_rest, 1), F.lit(_TARGET), 0).alias("targets"),
    )
    return parsed.select("src", F.explode("targets").alias("dst"))


def listed_pages(lines: DataFrame, col: str = "value") -> DataFrame:
    """Pages that have a line of their own: text before the first space of a non-empty line."""
    return lines.where(F.col(col) != "").select(F.substring_index(F.col(col), " ", 1).alias("page"))


def out_links(edges: DataFrame) -> DataFrame:
    """``(src, targets, out_degree)``: sorted distinct targets per source, self-loops kept."""
    grouped = edges.groupBy("src").agg(F.sort_array(F.collect_set("dst")).alias("targets"))
    return grouped.withColumn("out_degree", F.size("targets"))


def backlinks(edges: DataFrame) -> DataFrame:
    """``(dst, sources)``: every source of an edge into ``dst``, duplicates kept, sorted."""
    return edges.groupBy("dst").agg(F.sort_array(F.collect_list("src")).alias("sources"))


def first_backlinks(edges: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` backlink rows with the smallest ``dst``.

    The ``k`` targets are chosen first with a top-k over distinct targets; only their
    edges are then grouped, so the other lists are never built.  The chosen key set
    has at most ``k`` rows, which bounds the broadcast.
    """
    chosen = edges.select("dst").distinct().orderBy("dst").limit(k)
    wanted = edges.join(F.broadcast(chosen), "dst", "left_semi")
    return backlinks(wanted).orderBy("dst")


def in_degrees(edges: DataFrame) -> DataFrame:
    """``(dst, n_links, n_sources)``: edge occurrences and distinct sources per target."""
    per_source = edges.groupBy("dst", "src").agg(F.count(F.lit(1)).alias("k"))
    return per_source.groupBy("dst").agg(
        F.sum("k").alias("n_links"), F.count(F.lit(1)).alias("n_sources")
    ).orderBy(F.desc("n_links"), F.asc("dst"))


def _rank_round(shares: DataFrame, ranks: DataFrame) -> DataFrame:
    """Contributions rank(src) * share along each edge, as ``(dst, c)``."""
    return shares.join(ranks, "src").select("dst", (F.col("rank") * F.col("share")).alias("c"))


def _sum_contributions(contributions: DataFrame) -> DataFrame:
    """New ranks keyed by the vertex they flow out of next round; partial sums per partition."""
    return contributions.groupBy(F.col("dst").alias("src")).agg(F.sum("c").alias("rank"))


def pagerank(
    edges: DataFrame,
    iterations: int = 10,
    initial: DataFrame | None = None,
    broadcast_bytes: int | None = None,
) -> DataFrame:
    """Undamped PageRank: each round rank(v) = sum of rank(u) / outdeg(u) over edges u -> v.

    Duplicate edges count once and self-loops stay.  Every endpoint starts at 1/|V|
    unless ``initial`` ``(id, rank)`` is given.  A vertex that receives nothing has no
    rank from then on, and one without out-edges passes nothing on, so ranks may sum to
    less than one.  Returns ``(id, rank)`` ordered by rank descending, then id.

    The edge table never moves between rounds, and each round shuffles only the
    per-partition partial sums of the contributions:

    - when the rank table fits the broadcast limit (measured, default: the session
      threshold) it is broadcast to the edges, which are spread over partitions by
      ``(src, dst)`` so that no source's edges crowd one task;
    - otherwise edges and ranks are tables bucketed on ``src`` and joined bucket by
      bucket.  Sources with more edges than an average bucket (so at most one per
      bucket) are taken out of the buckets: their edges are spread evenly and their
      few ranks are broadcast to them.

    Each round's ranks are written to the shared folder, so plans do not grow with the
    round count and a lost executor costs at most one round.
    """
    spark = edges.sparkSession
    # Deduplicated once; the deduplication spreads the edges over partitions by (src, dst).
    distinct_edges = cut_lineage(edges.select("src", "dst").distinct())
    out_degree = distinct_edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    # After the first round ranks are held only by edge targets, so the endpoints bound
    # the rank table in every round; with initial ranks, their table bounds round zero.
    ends = distinct_edges.select(F.col("src").alias("id")).union(distinct_edges.select(F.col("dst").alias("id")))
    vertices = cut_lineage(ends.distinct())
    n_vertices, size = keyed_size(vertices, "id")
    if initial is None:
        if n_vertices == 0:
            return spark.createDataFrame([], "id string, rank double")
        ranks = vertices.select("id", F.lit(1.0 / n_vertices).alias("rank"))
    else:
        ranks = cut_lineage(initial.select("id", F.col("rank").cast("double").alias("rank")))
        size = max(size, keyed_size(ranks, "id")[1])
    # Inside the loop ranks are keyed by the vertex they flow out of.
    ranks = ranks.select(F.col("id").alias("src"), "rank")

    def shares_of(degrees: DataFrame) -> DataFrame:
        return distinct_edges.join(degrees, "src").select("src", "dst", (F.lit(1.0) / F.col("deg")).alias("share"))

    if fits_broadcast(spark, size, broadcast_bytes):
        # The degree table has at most one row per vertex, within the limit just measured;
        # broadcasting it leaves the edges where the deduplication put them.
        shares = cut_lineage(shares_of(F.broadcast(out_degree)))
        for _ in range(iterations):
            ranks = cut_lineage(_sum_contributions(_rank_round(shares, F.broadcast(ranks))))
    else:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        out_degree = cut_lineage(out_degree)
        shares = shares_of(out_degree)
        n_edges = out_degree.agg(F.sum("deg")).first()[0] or 0
        # At most `buckets` sources can each hold more than 1/buckets of all edges.
        hot = cut_lineage(out_degree.where(F.col("deg") > n_edges / buckets).select("src"))
        hot_shares = cut_lineage(shares.join(F.broadcast(hot), "src", "left_semi").repartition("src", "dst"))
        cold_shares = bucketed_table(shares.join(F.broadcast(hot), "src", "left_anti"), "src", buckets, "pagerank_shares")
        ranks = bucketed_table(ranks, "src", buckets, "pagerank_ranks")
        for _ in range(iterations):
            hot_ranks = F.broadcast(ranks.join(F.broadcast(hot), "src", "left_semi"))
            contributions = _rank_round(cold_shares, ranks).unionByName(_rank_round(hot_shares, hot_ranks))
            ranks = bucketed_table(_sum_contributions(contributions), "src", buckets, "pagerank_ranks")
    return ranks.select(F.col("src").alias("id"), "rank").orderBy(F.desc("rank"), F.asc("id"))


# ---------------------------------------------------------------- property graphs


def induced_subgraph(vertices: DataFrame, edges: DataFrame, predicate=None) -> tuple[DataFrame, DataFrame]:
    """Distinct matching vertices ``(id)`` and distinct edges with both ends among them."""
    chosen = vertices if predicate is None else vertices.where(predicate)
    ids = chosen.select("id").where(F.col("id").isNotNull()).distinct()
    distinct_edges = edges.select("src", "dst").distinct()
    inner = distinct_edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi").join(
        ids.withColumnRenamed("id", "dst"), "dst", "left_semi"
    )
    return ids, inner.select("src", "dst")


def out_degree_leader(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """One row ``(code, out_degree)``: most distinct out-edges, ties to the smallest id."""
    degrees = edges.select("src", "dst").distinct().groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))
    with_all = vertices.select(F.col("id").alias("code")).join(
        degrees.withColumnRenamed("src", "code"), "code", "left"
    ).select("code", F.coalesce("out_degree", F.lit(0)).cast("long").alias("out_degree"))
    return with_all.orderBy(F.desc("out_degree"), F.asc("code")).limit(1)


def two_hop_paths(edges: DataFrame, origin: str | None = None) -> DataFrame:
    """Distinct ``(a, b, c)`` with edges a -> b and b -> c; ``c`` may equal ``a``."""
    first = edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
    if origin is not None:
        first = first.where(F.col("a") == origin)
    second = edges.select(F.col("src").alias("b"), F.col("dst").alias("c"))
    return first.distinct().join(second.distinct(), "b").select("a", "b", "c").distinct()


def mutual_neighbours(edges: DataFrame, origin: str | None = None) -> DataFrame:
    """Distinct ``(a, b)`` with edges a -> b and b -> a."""
    forward = edges.select(F.col("src").alias("a"), F.col("dst").alias("b")).distinct()
    if origin is not None:
        forward = forward.where(F.col("a") == origin)
    back = edges.select(F.col("dst").alias("a"), F.col("src").alias("b"))
    return forward.join(back, ["a", "b"], "left_semi")


def one_way_neighbours(edges: DataFrame, origin: str | None = None, include_dead_ends: bool = False) -> DataFrame:
    """Distinct ``(a, b)``: an edge a -> b, no edge b -> a, and (by default) b has an out-edge."""
    forward = edges.select(F.col("src").alias("a"), F.col("dst").alias("b")).distinct()
    if origin is not None:
        forward = forward.where(F.col("a") == origin)
    back = edges.select(F.col("dst").alias("a"), F.col("src").alias("b"))
    one_way = forward.join(back, ["a", "b"], "left_anti")
    if not include_dead_ends:
        sources = edges.select(F.col("src").alias("b")).distinct()
        one_way = one_way.join(sources, "b", "left_semi")
    return one_way.select("a", "b")


def _union(frontiers: list[tuple[int, DataFrame]]) -> DataFrame:
    return reduce(DataFrame.unionByName, (rows for _, rows in frontiers))


def hops_to_landmarks(
    vertices: DataFrame, edges: DataFrame, landmarks: list[str], broadcast_bytes: int | None = None
) -> DataFrame:
    """``(id, landmark, hops)``: fewest directed edges from each vertex to each landmark.

    Breadth-first search backwards from the landmarks: each round follows edges into
    the current frontier, keeps vertices not reached before, and writes the new
    frontier to the shared folder.  The visited set is the union of the written
    frontiers; every ``MERGED_FRONTIERS`` of one age are written as one, so plans grow
    with the logarithm of the number of rounds only.  It stops when no frontier is left.  The frontier is measured each round (that pass
    also tells whether it is empty) and broadcast to the edges only when it fits the
    broadcast limit.  The first time a frontier is larger, the edges are written once
    as a table bucketed on their target, and every large frontier is written bucketed
    the same way, so those rounds join bucket by bucket instead of shuffling all
    edges.  Unreachable vertices have no row.
    """
    spark = edges.sparkSession
    ids = vertices.select("id").distinct()
    reverse = cut_lineage(edges.select("src", "dst").distinct())
    seeds = spark.createDataFrame([(lm,) for lm in landmarks], "landmark string")
    frontier = cut_lineage(
        ids.join(seeds, ids["id"] == seeds["landmark"]).select("id", "landmark", F.lit(0).alias("hops"))
    )
    frontiers = [(0, frontier)]  # with how often each was merged
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bucketed_reverse = None
    hops = 0
    while True:
        size, size_bytes = keyed_size(frontier, "id")
        if size == 0:
            break
        hops += 1
        reached = frontier.select(F.col("id").alias("dst"), "landmark")
        if fits_broadcast(spark, size_bytes, broadcast_bytes):
            followed = reverse.join(F.broadcast(reached), "dst")
        else:
            if bucketed_reverse is None:
                bucketed_reverse = bucketed_table(reverse, "dst", buckets, "bfs_edges")
            followed = bucketed_reverse.join(bucketed_table(reached, "dst", buckets, "bfs_frontier"), "dst")
        step = followed.select(F.col("src").alias("id"), "landmark").distinct()
        visited = _union(frontiers).select("id", "landmark")
        fresh = step.join(visited, ["id", "landmark"], "left_anti")
        frontier = cut_lineage(fresh.select("id", "landmark", F.lit(hops).alias("hops")))
        frontiers.append((0, frontier))
        while [age for age, _ in frontiers[-MERGED_FRONTIERS:]] == [frontiers[-1][0]] * MERGED_FRONTIERS:
            merged = cut_lineage(_union(frontiers[-MERGED_FRONTIERS:]).coalesce(buckets))
            frontiers[-MERGED_FRONTIERS:] = [(frontiers[-1][0] + 1, merged)]
    return _union(frontiers).join(ids, "id", "left_semi").select("id", "landmark", F.col("hops").cast("int"))


def shortest_distances(
    vertices: DataFrame, edges: DataFrame, landmarks: list[str], broadcast_bytes: int | None = None
) -> DataFrame:
    """``(id, landmark, distance)``: least total ``length`` of a directed path to each landmark.

    ``edges`` has ``src``, ``dst`` and a ``length`` of zero or more; of parallel edges the
    shortest counts.  Each round follows the edges into the vertices whose distance improved in
    the last one, so a vertex reached early over few long edges improves again when more, shorter
    edges lead there.  It ends when nothing improves.  Only the improved vertices are joined with
    the edges, by broadcast when their measured size allows; the edges into a busy vertex then
    stay spread over the partitions.  Vertices that reach no landmark have no row.
    """
    spark = edges.sparkSession
    ids = vertices.select("id").distinct()
    lengths = cut_lineage(edges.groupBy("src", "dst").agg(F.min("length").alias("length")))
    seeds = spark.createDataFrame([(lm,) for lm in landmarks], "landmark string")
    improved = cut_lineage(ids.join(seeds, ids["id"] == seeds["landmark"]).select("id", "landmark", F.lit(0.0).alias("distance")))
    known = improved
    while True:
        size, size_bytes = keyed_size(improved, "id")
        if size == 0:
            break
        ends = improved.select(F.col("id").alias("dst"), "landmark", "distance")
        if fits_broadcast(spark, size_bytes, broadcast_bytes):
            ends = F.broadcast(ends)
        reached = lengths.join(ends, "dst").groupBy(F.col("src").alias("id"), "landmark").agg(
            F.min(F.col("length") + F.col("distance")).alias("distance"))
        before = known.withColumnRenamed("distance", "before")
        better = F.col("before").isNull() | (F.col("distance") < F.col("before"))
        improved = cut_lineage(reached.join(before, ["id", "landmark"], "left").where(better).select("id", "landmark", "distance"))
        known = cut_lineage(known.unionByName(improved).groupBy("id", "landmark").agg(F.min("distance").alias("distance")))
    return known.join(ids, "id", "left_semi")


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` of every end of the undirected ``links`` ``(a, b)``; the least id names a component.

    Each round every vertex points its greater neighbours, then its smaller ones, at the least
    vertex it knows, which turns a component of any shape into a star in about log(size)
    rounds.  Links from a vertex to itself count only as ends.
    """
    ends = links.select(F.explode(F.array("a", "b")).alias("id"))
    edges = cut_lineage(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())

    def state(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    before, now = None, state(edges)
    while now != before:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        greater = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v").distinct()
        least = greater.groupBy("u").agg(F.min("v").alias("m"))
        smaller = greater.join(least, "u").select("u", "v", "m")
        edges = cut_lineage(smaller.select("u", F.col("m").alias("v")).union(
            smaller.select(F.col("v").alias("u"), F.col("m").alias("v"))).where("u > v").distinct())
        before, now = now, state(edges)
    return ends.distinct().join(edges.withColumnRenamed("u", "id"), "id", "left").select("id", F.coalesce("v", "id").alias("component"))


def far_vertices(distances: DataFrame, more_than: int = 3) -> DataFrame:
    """Vertices whose hop count exceeds ``more_than``."""
    return distances.where(F.col("hops") > more_than).select("id", "hops")
