"""Builders for checking SQL that repeats a step a fixed number of times."""

from __future__ import annotations


def pagerank_sql(edges_sql: str, iterations: int = 10) -> str:
    """DuckDB SQL for undamped PageRank over ``edges_sql`` (columns src, dst)."""
    parts = [
        f"e AS (SELECT DISTINCT src, dst FROM ({edges_sql}) raw)",
        "deg AS (SELECT src, count(*) AS d FROM e GROUP BY src)",
        "w AS (SELECT e.src, e.dst, 1.0 / deg.d AS share FROM e JOIN deg USING (src))",
        "v AS (SELECT src AS id FROM e UNION SELECT dst FROM e)",
        "r0 AS (SELECT id, 1.0 / (SELECT count(*) FROM v) AS rank FROM v)",
    ]
    for i in range(1, iterations + 1):
        parts.append(
            f"r{i} AS (SELECT w.dst AS id, sum(r{i - 1}.rank * w.share) AS rank "
            f"FROM w JOIN r{i - 1} ON w.src = r{i - 1}.id GROUP BY w.dst)"
        )
    return "WITH " + ",\n".join(parts) + f"\nSELECT id, rank FROM r{iterations}"
