"""The shared folder: where lineage is cut, streams keep state and jobs stage files.

On a cluster the folder must be storage every executor sees (HDFS, object store); it
is taken from the session's ``spark.checkpoint.dir``.  Only a local-mode session
without that setting gets a fresh private folder, because there the driver and the
executors are one process on one machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only for local sessions."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if folder:
        return folder
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="quarry-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set: iterative and streaming jobs need a folder "
        "on shared storage that every executor can reach"
    )


# Paths this process handed out as scratch space: the only ones it may replace.
_MADE_HERE: set[str] = set()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path below the shared folder for one job's staged files."""
    path = f"{shared_folder(spark).rstrip('/')}/quarry/{label}-{uuid.uuid4().hex[:12]}"
    _MADE_HERE.add(path)
    return path


def made_here(path: str) -> bool:
    """True when ``path`` is, or lies below, a scratch path handed out by this process."""
    path = path.rstrip("/")
    return any(path == root or path.startswith(root + "/") for root in _MADE_HERE)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared folder and return a DataFrame reading it.

    A reliable checkpoint survives the loss of executors, unlike a cache, and keeps
    the plans of iterative jobs from growing with the number of rounds.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def bucketed_table(df: DataFrame, key: str, buckets: int, label: str) -> DataFrame:
    """Write ``df`` below the shared folder as a table bucketed and sorted on ``key``.

    Two tables bucketed on their join keys into the same number of buckets join
    bucket by bucket, with no shuffle of either side; iterative jobs use this to keep
    a large loop-invariant table in place across rounds.
    """
    spark = df.sparkSession
    name = f"quarry_{label}_{uuid.uuid4().hex[:12]}"
    df.write.bucketBy(buckets, key).sortBy(key).option("path", scratch_path(spark, name)).saveAsTable(name)
    return resolve_and_release(spark, name)


def resolve_and_release(spark: SparkSession, name: str) -> DataFrame:
    """Read the catalog table ``name``, then drop its catalog entry.

    Spark reads bucketing from the catalog, so a bucketed table is registered to be
    resolved; the returned DataFrame keeps the resolved relation, bucketing included.
    The table is external (it has a path), so dropping the entry removes metadata only
    and leaves no entries behind in a shared metastore.
    """
    table = spark.table(name)
    spark.sql(f"DROP TABLE IF EXISTS `{name}`")
    return table


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop FileSystem of ``path`` and the Path object itself (driver side)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def list_data_files(spark: SparkSession, folder: str, suffix: str) -> list[str]:
    """Sorted names of the data files directly inside ``folder`` (metadata only)."""
    fs, jpath = hadoop_fs(spark, folder)
    names = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isFile() and name.endswith(suffix) and not name.startswith(("_", ".")):
            names.append(status.getPath().toString())
    return sorted(names)


def set_modification_times(spark: SparkSession, paths: list[str], start_ms: int, step_ms: int = 1000):
    """Give ``paths`` increasing modification times, so file streams replay them in order."""
    for i, path in enumerate(paths):
        fs, jpath = hadoop_fs(spark, path)
        fs.setTimes(jpath, start_ms + i * step_ms, -1)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))
