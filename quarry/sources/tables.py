"""Persistent tables in the shared folder: side tables and keyed latest-copy state."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.storage import hadoop_fs, path_exists, resolve_and_release

# A committed version of a keyed table: v<version>.b<bucket count>.
_VERSION = re.compile(r"^v(\d{8})\.b(\d+)$")


def quarantine(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to the side table at ``path`` (failing if it exists) and read it back."""
    rows.write.mode("error").parquet(path)
    return rows.sparkSession.read.parquet(path)


def _versions(spark: SparkSession, root: str, committed: bool = True) -> list[tuple[int, int]]:
    """``(version, buckets)`` of the versions below ``root``, oldest first: the committed
    ones (with ``_SUCCESS``), or with ``committed=False`` also those a failed merge left."""
    if not path_exists(spark, root):
        return []
    fs, jpath = hadoop_fs(spark, root)
    found = []
    for status in fs.listStatus(jpath):
        match = _VERSION.match(status.getPath().getName())
        if status.isDirectory() and match and (not committed or fs.exists(status.getPath().suffix("/_SUCCESS"))):
            found.append((int(match.group(1)), int(match.group(2))))
    return sorted(found)


def _version_path(root: str, version: int, buckets: int) -> str:
    return f"{root.rstrip('/')}/v{version:08d}.b{buckets}"


def _attach(spark: SparkSession, path: str, key: str, buckets: int) -> DataFrame:
    """The written version at ``path`` as a table bucketed on ``key``, so joins on the
    key read it in place.  The catalog entry only serves to resolve it."""
    schema = spark.read.parquet(path).schema
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    name = f"quarry_state_{uuid.uuid4().hex[:12]}"
    spark.sql(
        f"CREATE TABLE `{name}` ({cols}) USING parquet CLUSTERED BY (`{key}`) SORTED BY (`{key}`) "
        f"INTO {buckets} BUCKETS LOCATION '{path}'"
    )
    return resolve_and_release(spark, name)


def _ranking(columns: Sequence[str], key: str, order: Sequence[str]) -> list[str]:
    """Value columns in comparison order: ``order`` first, then the rest as they come."""
    return list(order) + [c for c in columns if c != key and c not in order]


def latest_per_key(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per ``key``: greatest by ``order``, then by the remaining columns.

    ``max`` over the row as a struct aggregates partially on each partition, so copies of a key
    are reduced before the shuffle; the full ordering makes ties deterministic.
    """
    ranked = _ranking(rows.columns, key, order)
    row = F.struct(*[F.col(c) for c in ranked])
    best = rows.groupBy(key).agg(F.max(row).alias("row"))
    return best.select(key, *[F.col(f"row.`{c}`").alias(c) for c in ranked]).select(*rows.columns)


def merge_latest(
    updates: DataFrame, root: str, key: str, order: Sequence[str], buckets: int | None = None
) -> DataFrame:
    """Upsert ``updates`` into the versioned table at ``root``, keeping the latest copy per key.

    Each version is a table bucketed on ``key`` (``buckets`` of them, by default the
    session's shuffle partitions, fixed by the first merge).  A merge reduces the
    updates to one row per key, moves only those rows to the matching buckets, and
    joins them bucket by bucket with the current version, which is read in place and
    never shuffled; each key keeps the greater of its two rows under the same order.
    The result is written as the next version ``v<n>.b<buckets>`` beside the previous
    one, already in bucket order.  Written versions are never modified, so a failed
    merge leaves the table as it was (its unfinished folder is skipped), and merging
    the same rows again, or in any batches, gives the same rows.
    """
    spark = updates.sparkSession
    versions = _versions(spark, root)
    fresh = latest_per_key(updates, key, order)
    ranked = _ranking(updates.columns, key, order)
    if versions:
        version, n_buckets = versions[-1]
        current = _attach(spark, _version_path(root, version, n_buckets), key, n_buckets)
        mine = current.select(key, F.struct(*ranked).alias("mine"))
        theirs = fresh.repartition(n_buckets, key).select(key, F.struct(*ranked).alias("theirs"))
        winner = mine.join(theirs, key, "full_outer").select(key, F.greatest("mine", "theirs").alias("row"))
        merged = winner.select(key, *[F.col(f"row.`{c}`").alias(c) for c in ranked]).select(*updates.columns)
    else:
        n_buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        merged = fresh.repartition(n_buckets, key)
    # Numbered past any folder a failed merge left behind; that folder is never read.
    newest = max([v for v, _ in _versions(spark, root, committed=False)], default=0)
    target = _version_path(root, newest + 1, n_buckets)
    name = f"quarry_state_{uuid.uuid4().hex[:12]}"
    merged.write.mode("error").bucketBy(n_buckets, key).sortBy(key).option("path", target).saveAsTable(name)
    return resolve_and_release(spark, name)
