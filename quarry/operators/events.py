"""Operators on rows with a time: sittings between pauses, and sudden bursts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.temporal import wall_micros

HOUR_MICROS = 3_600_000_000


def sessions(df: DataFrame, key: str, ts: str, item: str, gap_minutes: int = 30) -> DataFrame:
    """``(key, session_start, session_end, n)``: each key's rows between pauses of ``gap_minutes`` or more.

    ``n`` counts the distinct ``item`` values of a session.  Rows without a time are in none.

    Rows in one time slot as long as the gap always belong together.  So every slot is first
    reduced to its earliest and latest time, partially on each partition, and only slots are
    put in order and stitched where the pause between them is too short.  A key with a large
    share of all rows comes to at most one row per slot there.
    """
    rows = df.where(F.col(ts).isNotNull()).select(key, ts, item, F.window(ts, f"{gap_minutes} minutes")["start"].alias("slot"))
    slots = rows.groupBy(key, "slot").agg(F.min(ts).alias("from"), F.max(ts).alias("to"))
    in_order = Window.partitionBy(key).orderBy("slot")
    pause = wall_micros(F.col("from")) - wall_micros(F.lag("to").over(in_order))
    opens = F.when(F.coalesce(pause >= gap_minutes * 60_000_000, F.lit(True)), F.col("from"))
    stitched = slots.withColumn("opens", opens).select(
        F.col(key).alias("of"), F.col("slot").alias("at"), "to", F.last("opens", ignorenulls=True).over(in_order).alias("session_start"))
    once = rows.select(key, "slot", item).distinct()
    placed = once.join(stitched, once[key].eqNullSafe(stitched["of"]) & (once["slot"] == stitched["at"]))
    return placed.groupBy(key, "session_start").agg(F.max("to").alias("session_end"), F.count_distinct(item).alias("n")).select(
        key, "session_start", "session_end", "n")


def bursts(rows: DataFrame, ts: str, tag: str, at_least: int = 10, factor: int = 5, hours: int = 24) -> DataFrame:
    """``(hour_start, tag, n, n_before)``: hours in which a tag is used far more than in the hours before.

    An hour counts with at least ``at_least`` uses and more than ``factor`` times the hourly mean of
    the ``hours`` clock hours directly before it, of which those without the tag count as 0.
    Hours are counted first; the trailing sum then runs over one row per tag and hour.
    """
    hourly = rows.where(F.col(ts).isNotNull()).groupBy(F.window(ts, "1 hour")["start"].alias("hour_start"), tag).agg(F.count("*").alias("n"))
    number = F.floor(wall_micros(F.col("hour_start")) / HOUR_MICROS)
    before = Window.partitionBy(tag).orderBy(number).rangeBetween(-hours, -1)
    counted = hourly.withColumn("n_before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    return counted.where((F.col("n") >= at_least) & (F.col("n") * hours > factor * F.col("n_before")))
