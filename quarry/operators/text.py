"""Token and tag counting over text columns.

Counts are plain ``groupBy().count()`` aggregations: each partition counts its own
tokens first, so a token that makes up a large share of all rows (an empty token, a
tournament tag) shrinks to one partial row per partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.parsing import split_on
from quarry.functions.text import rstrip_whitespace


def tokens(lines: DataFrame, col: str = "value", sep: str = " ", rstrip: bool = False) -> DataFrame:
    """One row ``word`` per token: split at every single ``sep``, empty tokens kept."""
    text = F.col(col)
    if rstrip:
        text = rstrip_whitespace(text)
    return lines.where(F.col(col).isNotNull()).select(F.explode(split_on(text, sep)).alias("word"))


def word_count(lines: DataFrame, col: str = "value", rstrip: bool = False, sep: str = " ") -> DataFrame:
    """Case-sensitive token frequencies ``(word, n)``; ``rstrip`` first trims trailing white space."""
    return tokens(lines, col, sep, rstrip).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def top_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words, ties by word."""
    return counts.orderBy(F.desc("n"), F.asc("word")).limit(k)


def tag_rows(df: DataFrame, tags: str, keep: list[str], out: str = "hashtag", sep: str = ",") -> DataFrame:
    """Drop rows with NULL ``tags``, then one row per piece split at every ``sep``.

    Works unchanged on a batch or a streaming DataFrame.
    """
    present = df.where(F.col(tags).isNotNull())
    return present.select(*keep, F.explode(split_on(tags, sep)).alias(out))


def tag_totals(rows: DataFrame, tag: str = "hashtag") -> DataFrame:
    """Occurrences per tag ``(tag, n)``."""
    return rows.groupBy(tag).agg(F.count(F.lit(1)).alias("n"))


def windowed_tag_counts(
    rows: DataFrame, ts: str, tag: str = "hashtag", size: str = "60 minutes", slide: str = "30 minutes"
) -> DataFrame:
    """Counts per (sliding window, tag) as ``window_start, window_end, tag, n``.

    Each row lands in size/slide windows; rows with NULL time fall in none.
    """
    grouped = rows.where(F.col(ts).isNotNull()).groupBy(F.window(ts, size, slide).alias("w"), tag)
    counted = grouped.agg(F.count(F.lit(1)).alias("n"))
    return counted.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), tag, "n"
    )


def trending_tags(
    rows: DataFrame,
    ts: str,
    tag: str = "hashtag",
    size: str = "60 minutes",
    slide: str = "30 minutes",
    more_than: int = 100,
) -> DataFrame:
    """Window counts strictly above ``more_than``, by window then ascending count then tag."""
    counted = windowed_tag_counts(rows, ts, tag, size, slide).where(F.col("n") > more_than)
    return counted.orderBy("window_start", "n", tag)


def distinct_per_window(df: DataFrame, ts: str, key: str, size: str = "1 hour") -> DataFrame:
    """Distinct ``key`` values per tumbling window of ``size``: deduplicate, then count."""
    keyed = df.where(F.col(ts).isNotNull()).select(F.window(ts, size).alias("w"), key).distinct()
    counted = keyed.groupBy("w").agg(F.count(F.lit(1)).alias("n"))
    return counted.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n")


def approx_distinct_per_group(df: DataFrame, key: Column, value: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct ``value`` count per key with mergeable HyperLogLog sketches.

    Partitions build sketches that merge without shuffling the values themselves.
    Small sets stay exact: the sketch keeps individual hashes until it fills up.
    """
    return df.groupBy(key.alias("key")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).alias("approx_distinct")
    )


def pair_counts(sets: DataFrame, key: str, items: str) -> DataFrame:
    """For each unordered pair of different items in one row's item set, count the rows.

    ``sets`` holds one row per ``key`` with an array ``items`` of distinct, sorted
    values.  Pairs are generated inside each row by two generators -- every item, then
    every item after it -- so no join is needed and no array larger than the set itself
    is built, however many items a row has.  Counting is a partially aggregated group-by.
    """
    firsts = sets.where(F.size(items) > 1).select(F.posexplode(items).alias("i", "tag_a"), F.col(items).alias("all"))
    pairs = firsts.select("tag_a", F.explode(F.slice("all", F.col("i") + 2, F.size("all"))).alias("tag_b"))
    return pairs.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("n"))
