"""Streaming sinks that stay queryable, survive restarts and write each batch once.

Results live in the shared folder rather than in driver memory, so they may grow with
the data.  A restarted query resumes from its checkpoint: files already committed are
not read again, and a batch run again after a failure writes the same rows again,
which the keyed table reads as one row per key.  No sink deletes anything.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quarry.sources.storage import hadoop_fs, path_exists

BATCH_COLUMN = "batch_id"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def start_query(
    spark: SparkSession, writer: DataStreamWriter, every: str | None = None, state_partitions: int | None = None
) -> StreamingQuery:
    """Start ``writer`` every ``every`` (e.g. '20 seconds'), or over all available input.

    A stream's stateful operators keep the number of state partitions they first start
    with (Spark records it in the checkpoint), and every trigger opens every state
    partition, however little data the trigger holds.  ``state_partitions`` sets that
    number for this query alone; by default it is one per core of the cluster
    (``defaultParallelism``), rather than the batch shuffle setting.  The session
    setting is restored once the query has started: the query keeps its own copy.
    """
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    n = state_partitions or spark.sparkContext.defaultParallelism
    before = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(n))
    try:
        return writer.start()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, before)


def drain(query: StreamingQuery) -> StreamingQuery:
    """Wait until the query has processed everything available, then stop it."""
    if query.isActive:
        query.processAllAvailable()
    query.stop()
    failure = query.exception()
    if failure is not None:
        raise failure
    return query


class UpdateTable:
    """A keyed result table fed by an update-mode stream, queryable under ``name`` while it runs.

    Each micro-batch's changed rows are appended to their own folder
    ``changes/batch_id=<id>``; the table holds, per key, the row of the latest batch.
    A batch retried after a failure appends the same rows again, and the table still
    shows one row per key, so retries neither duplicate nor delete anything.

    Every ``fold_every`` batches the whole table is written once as a base
    ``bases/batch_id=<id>``.  The table is then the newest base plus the changes after
    it, and the older folders are never read again (partition pruning skips them), so
    reading stays proportional to the table, not to the length of the stream.

    The name is registered as a SQL view, which Spark resolves again at every use, so
    each query sees the batches committed so far.  ``where`` (SQL over the value
    columns) limits what the view shows, while every key's latest row is kept.
    """

    def __init__(
        self, spark: SparkSession, folder: str, name: str, keys: Sequence[str], schema: T.StructType,
        where: str | None = None, fold_every: int = 50,
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.name = name
        self.keys = list(keys)
        self.schema = schema
        self.where = where
        self.fold_every = fold_every
        # Empty placeholders before the first batch and base, so the view resolves from the start.
        for part in ("changes", "bases"):
            spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{self.folder}/{part}/{BATCH_COLUMN}=-1")
        self._register(self._newest_base())

    def _newest_base(self) -> int:
        fs, jpath = hadoop_fs(self.spark, f"{self.folder}/bases")
        newest = -1
        for status in fs.listStatus(jpath):
            name = status.getPath().getName()
            if name.startswith(f"{BATCH_COLUMN}=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
                newest = max(newest, int(name.split("=", 1)[1]))
        return newest

    def _folded_sql(self, base: int) -> str:
        values = [f.name for f in self.schema.fields if f.name not in self.keys]
        keys_sql = ", ".join(f"`{k}`" for k in self.keys)
        latest = ", ".join(f"'{v}', `{v}`" for v in values)
        picked = ", ".join(f"latest.`{v}` AS `{v}`" for v in values)
        rows = (
            f"SELECT * FROM parquet.`{self.folder}/bases` WHERE {BATCH_COLUMN} = {base} "
            f"UNION ALL SELECT * FROM parquet.`{self.folder}/changes` WHERE {BATCH_COLUMN} > {base}"
        )
        return (
            f"SELECT {keys_sql}, {picked} FROM ("
            f"SELECT {keys_sql}, max_by(named_struct({latest}), {BATCH_COLUMN}) AS latest "
            f"FROM ({rows}) GROUP BY {keys_sql})"
        )

    def _shown_sql(self, base: int) -> str:
        table = self._folded_sql(base)
        return f"SELECT * FROM ({table}) WHERE {self.where}" if self.where else table

    def _register(self, base: int) -> None:
        self.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{self.name}` AS {self._shown_sql(base)}")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{self.folder}/changes/{BATCH_COLUMN}={batch_id}")
        if batch_id > 0 and batch_id % self.fold_every == 0:
            base = f"{self.folder}/bases/{BATCH_COLUMN}={batch_id}"
            # A retried batch skips a base that was committed; after an attempt that failed
            # part-way it appends again, and repeated rows read as one row per key.
            if not path_exists(self.spark, f"{base}/_SUCCESS"):
                self.spark.sql(self._folded_sql(self._newest_base())).write.mode("append").parquet(base)
            self._register(self._newest_base())

    def read(self) -> DataFrame:
        """The current table: latest row per key over the batches written so far.

        Read from this table's own folder, so another table registered later under the
        same name does not change what it returns.
        """
        return self.spark.sql(self._shown_sql(self._newest_base()))

    def start(
        self, stream: DataFrame, checkpoint: str, every: str | None = None, state_partitions: int | None = None
    ) -> StreamingQuery:
        """Feed the table with the rows each update-mode batch changes."""
        writer = stream.writeStream.outputMode("update").foreachBatch(self.write_batch)
        writer = writer.option("checkpointLocation", checkpoint).queryName(f"{self.name}_feed")
        return start_query(self.spark, writer, every, state_partitions)


def stream_to_files(
    stream: DataFrame, path: str, checkpoint: str, name: str | None = None, every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append-mode Parquet sink with exactly-once commits, queryable under ``name``.

    Spark's file sink keeps a log of committed files next to the data, and readers of
    the folder see only those files, so a restart never shows a batch twice.  With a
    ``name``, the folder is registered as a SQL view before the stream starts (an empty
    file with the schema stands in until the first batch commits) and answers queries
    while the stream runs.
    """
    if name:
        spark = stream.sparkSession
        spark.createDataFrame([], stream.schema).write.mode("ignore").parquet(path)
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS SELECT * FROM parquet.`{path}`")
    writer = stream.writeStream.outputMode("append").format("parquet").option("path", path)
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(f"{name}_feed")
    return start_query(stream.sparkSession, writer, every, state_partitions)
