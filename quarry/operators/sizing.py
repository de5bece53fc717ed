"""Size checks that decide when a table may be broadcast.

A side is broadcast only after its size has been measured: the row count and the
total key length are aggregated on the executors (only two numbers reach the
driver) and compared with the session's broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Bytes per row beyond the key text: a double, the row header and hash-table overhead.
ROW_OVERHEAD_BYTES = 48


def broadcast_limit(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; -1 means never."""
    text = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760").strip().lower()
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}
    for suffix in sorted(units, key=len, reverse=True):
        if text.endswith(suffix) and text[: -len(suffix)].strip().lstrip("-").isdigit():
            return int(text[: -len(suffix)]) * units[suffix]
    return int(text)


def keyed_size(df: DataFrame, key: str) -> tuple[int, int]:
    """``(rows, estimated bytes)`` of a table of ``key`` plus one double, in one pass."""
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(F.length(F.col(key).cast("string"))).alias("chars")).first()
    rows = int(row["n"])
    return rows, int(row["chars"] or 0) + rows * ROW_OVERHEAD_BYTES


def fits_broadcast(spark: SparkSession, estimated_bytes: int, limit: int | None = None) -> bool:
    """True when ``estimated_bytes`` is within ``limit`` (default: the session threshold)."""
    limit = broadcast_limit(spark) if limit is None else limit
    return 0 <= estimated_bytes <= limit
