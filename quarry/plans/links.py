"""Jobs over a crawl's link-list lines: edges, reverse index, adjacency, ranks, in-degrees."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import graph, relational
from quarry.plans.sqlgen import pagerank_sql
from quarry.sources.files import read_table


def read_link_lines(spark: SparkSession, data_dir: str | Sequence[str]) -> DataFrame:
    """All link-list tables as one bag of lines; several folders are unioned."""
    dirs = [data_dir] if isinstance(data_dir, str) else list(data_dir)
    return relational.union_all(*(read_table(spark, d, "link_lines") for d in dirs))


def link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ``(src, dst)`` edge per listed target, duplicates and self-links kept."""
    return graph.parse_adjacency(read_link_lines(spark, data_dir))


def backlinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every linked page, the sorted sources of all edges into it, by page."""
    return graph.backlinks(link_edges(spark, data_dir)).orderBy("dst")


def backlinks_first10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten backlink entries with the smallest page names."""
    return graph.first_backlinks(link_edges(spark, data_dir), 10)


def out_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's sorted distinct targets and out-degree."""
    return graph.out_links(link_edges(spark, data_dir))


def link_pagerank(spark: SparkSession, data_dir: str, iterations: int = 10) -> DataFrame:
    """Undamped PageRank over the distinct link edges."""
    return graph.pagerank(link_edges(spark, data_dir), iterations)


def pages_without_inlinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages with a line of their own that no edge points to (self-links count as inbound)."""
    lines = read_link_lines(spark, data_dir)
    listed = graph.listed_pages(lines).distinct()
    # Targets are deduplicated before the anti join, so hub pages arrive once, not once per link.
    targets = graph.parse_adjacency(lines).select("dst").distinct()
    return listed.join(targets, listed["page"] == targets["dst"], "left_anti")


def link_in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge occurrences and distinct sources per target, most-linked first."""
    return graph.in_degrees(link_edges(spark, data_dir))


# ---------------------------------------------------------------- SQL stating each result (run by DuckDB in tests)

LINK_EDGES_SQL = r"""
SELECT split_part(value, ' ', 1) AS src,
       unnest(regexp_extract_all(substr(value, strpos(value, ' ') + 1), '[^ \t\n\r\f\v]+')) AS dst
FROM link_lines WHERE strpos(value, ' ') > 0
"""

BACKLINKS_SQL = f"""
SELECT dst, list_sort(list(src)) AS sources FROM ({LINK_EDGES_SQL}) GROUP BY dst ORDER BY dst
"""

BACKLINKS_FIRST10_SQL = f"SELECT * FROM ({BACKLINKS_SQL}) ORDER BY dst LIMIT 10"

OUT_LINKS_SQL = f"""
SELECT src, list_sort(list(DISTINCT dst)) AS targets, count(DISTINCT dst)::INTEGER AS out_degree
FROM ({LINK_EDGES_SQL}) GROUP BY src
"""

LINK_PAGERANK_SQL = pagerank_sql(LINK_EDGES_SQL) + " ORDER BY rank DESC, id"

PAGES_WITHOUT_INLINKS_SQL = f"""
WITH listed AS (
  SELECT DISTINCT CASE WHEN strpos(value, ' ') > 0 THEN split_part(value, ' ', 1) ELSE value END AS page
  FROM link_lines WHERE value <> ''),
e AS ({LINK_EDGES_SQL})
SELECT page FROM listed WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.dst = listed.page)
"""

LINK_IN_DEGREES_SQL = f"""
SELECT dst, count(*)::BIGINT AS n_links, count(DISTINCT src)::BIGINT AS n_sources
FROM ({LINK_EDGES_SQL}) GROUP BY dst ORDER BY n_links DESC, dst
"""
