"""Column helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# ASCII white space, as the inside of a regular-expression class.
WHITE = r"\x20\x09-\x0D"
SLOTS = 1 << 25         # bits of the map in ``likely_in``, 4 MB for any number of keys
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often ``body`` uses it.

    Spark has no local binding for columns: an expression named in a lambda would be
    evaluated again for every element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def likely_in(rows: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """The ``rows`` whose column ``name`` is in that column of ``keys``, and perhaps a few others.

    A map of ``SLOTS`` bits, broadcast to all tasks, drops the others where they are read, so that
    they aren't shuffled.  Rows that share a bit with one of ``keys`` stay; a join by ``name`` drops them.
    """
    slot = F.pmod(F.xxhash64(name), F.lit(SLOTS))
    place = F.bitmap_bit_position(slot)
    bits = keys.groupBy(F.bitmap_bucket_number(slot).alias("_bucket")).agg(F.bitmap_construct_agg(place).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, 1)), 16, 10).cast("long")
    marked = F.floor(byte / F.pow(F.lit(2), place % 8)) % 2 == 1
    return rows.where(F.col(name).isNotNull()).join(
        F.broadcast(bits), F.bitmap_bucket_number(slot) == F.col("_bucket")).where(marked).drop("_bucket", "_bits")


def white_words(text: Column) -> Column:
    """The runs of characters other than ASCII white space; an empty array for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{WHITE}]+"), "")


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, UPPER, LOWER)
