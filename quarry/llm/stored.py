"""Intermediate tables, written once to the shared folder and read back by later steps."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from quarry.sources.storage import bucketed_table, scratch_path


def stored(df: DataFrame) -> DataFrame:
    """``df`` as a Parquet table in the session's shared folder.

    Like a checkpoint it cuts the lineage and survives lost executors.  It takes a fraction of
    the disk, since columns are encoded, and later steps read only the columns they use.
    """
    path = scratch_path(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, key: str) -> DataFrame:
    """Like ``stored``, with the rows dealt by ``key``: joins on it leave them where they lie."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return bucketed_table(df.repartition(parts, key), key, parts, "stored")


def release_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of finished steps now.

    It deletes them once the driver's memory is collected, which can take half an hour in a job
    that needs little memory there.  Until then they fill the executors' disks.  Listeners
    hold the last query for a moment, hence the second time.
    """
    for _ in range(2):
        spark.sparkContext._jvm.System.gc()
        time.sleep(0.5)
