"""Running totals over a whole table in a stated order, without one task seeing all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.stored import stored


def with_running_total(rows: DataFrame, order: list[str], value: str, name: str) -> DataFrame:
    """``rows`` with the sum of ``value`` over all earlier rows, in column ``name``.

    The rows are dealt into ranges of ``order``, which should tell rows apart (ties come in
    any order, but stay as they fell).  Each range is summed by itself and then offset by the
    totals of the ranges before it, one row per range.  The dealt rows are written to the
    session's checkpoint folder, so a retried task finds the same ranges.
    """
    ranged = stored(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_range").agg(F.sum(value).alias("_sum")).select(
        "_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.join(F.broadcast(offsets), "_range")
            .withColumn(name, F.col("_offset") + F.coalesce(F.sum(value).over(within), F.lit(0)))
            .drop("_range", "_offset"))
