"""Streaming sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quarry.sources.files import LOSSLESS_CSV_READ, restore_breaks


def stream_csv(
    spark: SparkSession, path: str, schema: T.StructType, files_per_trigger: int | None = None
) -> DataFrame:
    """A directory of CSV shards (lossless dialect, with headers) as a stream.

    Files are taken oldest first by modification time; ``files_per_trigger`` limits how
    many enter each micro-batch (all available ones when None).
    """
    reader = spark.readStream.schema(schema).options(**LOSSLESS_CSV_READ)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return restore_breaks(reader.csv(path))
