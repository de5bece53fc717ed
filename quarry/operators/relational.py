"""Relational building blocks: DataFrame -> DataFrame, planned by Catalyst.

Each operator is the declarative form of a step the jobs share.  None collects data
to the driver; aggregations combine partially on the map side before they shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.numeric import is_prime
from quarry.functions.parsing import split_on

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- projections and filters


def project(df: DataFrame, *cols: ColumnLike, **renames: str) -> DataFrame:
    """Keep ``cols`` in order (all columns when none are given), then rename old=new."""
    out = df.select(*cols) if cols else df
    return out.withColumnsRenamed(renames) if renames else out


def drop_columns(df: DataFrame, *cols: str) -> DataFrame:
    """Remove columns by name; unknown names are ignored."""
    return df.drop(*cols)


def derive_columns(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add or replace columns computed from expressions, in one projection."""
    return df.withColumns(exprs)


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Keep rows satisfying ``predicate``, a Column or SQL text (pushed to the scan)."""
    return df.where(predicate)


def filter_present(df: DataFrame, col: str) -> DataFrame:
    """Drop rows whose ``col`` is NULL, or an empty list for array columns."""
    dtype = df.schema[col].dataType.typeName()
    cond = F.col(col).isNotNull()
    if dtype == "array":
        cond = cond & (F.size(col) > 0)
    return df.where(cond)


def complete_cases(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop a row when any of ``cols`` is NULL or the empty string."""
    conds = [F.coalesce(F.col(c).cast("string") != F.lit(""), F.lit(False)) for c in cols]
    return df.where(reduce(lambda a, b: a & b, conds))


def filter_primes(df: DataFrame, col: str) -> DataFrame:
    """Keep rows whose integer ``col`` is prime (exact for all 64-bit values)."""
    return df.where(is_prime(col))


def select_positions(df: DataFrame, positions: dict[int, str]) -> DataFrame:
    """Pick columns by 0-based position and name them, in the order given."""
    names = df.columns
    return df.select([F.col(f"`{names[i]}`").alias(name) for i, name in positions.items()])


# ---------------------------------------------------------------- joins


def join_using(df: DataFrame, *table_key_pairs: tuple[DataFrame, str | Sequence[str]]) -> DataFrame:
    """Chain inner equi-joins; each key appears once and repeated keys multiply rows.

    Catalyst picks broadcast-hash or sort-merge per join from the sides' estimated sizes,
    and adaptive execution splits skewed partitions at run time.
    """
    out = df
    for other, keys in table_key_pairs:
        out = out.join(other, [keys] if isinstance(keys, str) else list(keys), "inner")
    return out


def semi_join(df: DataFrame, keys: DataFrame, on: str | Sequence[str] | Column) -> DataFrame:
    """Keep rows of ``df`` whose key occurs in ``keys`` (no keys are collected)."""
    return df.join(keys, on, "left_semi")


def anti_join(df: DataFrame, keys: DataFrame, on: str | Sequence[str] | Column) -> DataFrame:
    """Keep rows of ``df`` whose key does not occur in ``keys``."""
    return df.join(keys, on, "left_anti")


def group_roster(
    memberships: DataFrame,
    members: DataFrame,
    groups: DataFrame,
    member_key: str,
    group_key: str,
    where: Column | str | None,
    cols: Sequence[str],
) -> DataFrame:
    """Denormalise a bridge table against two dimensions; distinct ``cols`` of the matches.

    Each input is reduced to distinct rows before joining, so repeated appearances and
    repeated dimension rows do not multiply intermediate rows.
    """
    joined = join_using(
        memberships.distinct(), (members.distinct(), member_key), (groups.distinct(), group_key)
    )
    if where is not None:
        joined = joined.where(where)
    return joined.select(*cols).distinct()


# ---------------------------------------------------------------- aggregations


def count_where(df: DataFrame, predicate: Column | str | None = None) -> DataFrame:
    """One row ``n``: the number of rows, optionally those matching ``predicate``."""
    if predicate is not None:
        df = df.where(predicate)
    return df.agg(F.count(F.lit(1)).alias("n"))


def global_mean(df: DataFrame, col: ColumnLike, name: str = "mean") -> DataFrame:
    """One row: the mean of non-NULL values; NULL on empty input."""
    return df.agg(F.avg(_col(col)).alias(name))


def ranked_group_mean(df: DataFrame, key: str, col: str, name: str = "mean") -> DataFrame:
    """Mean of ``col`` per ``key``, highest first, ties by key."""
    return df.groupBy(key).agg(F.avg(col).alias(name)).orderBy(F.desc(name), F.asc(key))


def sum_by_key(df: DataFrame, key: str | Sequence[str], col: str, name: str = "total") -> DataFrame:
    """Sum per key, with a partial sum on each partition before the shuffle."""
    return df.groupBy(key).agg(F.sum(col).alias(name))


def count_by_key(df: DataFrame, key: str | Sequence[str], name: str = "n") -> DataFrame:
    """Row count per key."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def collect_by_key(df: DataFrame, key: str, col: str, name: str = "items") -> DataFrame:
    """Sorted list of values per key, duplicates kept: one row holds a whole group."""
    return df.groupBy(key).agg(F.sort_array(F.collect_list(col)).alias(name))


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Whole-row deduplication, over ``cols`` when given."""
    return (df.select(*cols) if cols else df).distinct()


def count_distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row ``n``: number of distinct rows; rows holding NULLs count too."""
    return count_where(distinct_rows(df, cols))


# ---------------------------------------------------------------- sorts and limits


def sort_by_keys(df: DataFrame, *keys: ColumnLike) -> DataFrame:
    """Global ascending sort (range-partitioned, so it scales out)."""
    return df.orderBy(*keys)


def sort_by_value_desc(df: DataFrame, col: str, *tiebreak: ColumnLike) -> DataFrame:
    """Global descending sort on ``col``, ties broken by ``tiebreak`` ascending."""
    return df.orderBy(F.desc(col), *tiebreak)


def first_k(df: DataFrame, k: int, *order_by: ColumnLike) -> DataFrame:
    """Top-k by ``order_by``: planned as a per-partition top-k merged once, no full sort."""
    return df.orderBy(*order_by).limit(k)


# ---------------------------------------------------------------- set operations


def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def except_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows of ``left`` not in ``right``, deduplicated (SQL EXCEPT DISTINCT)."""
    return left.subtract(right)


# ---------------------------------------------------------------- generators


def split_explode(df: DataFrame, col: str, sep: str = ",", out: str | None = None) -> DataFrame:
    """One row per piece of ``col`` split at every ``sep``; no trimming or case folding.

    Array columns are exploded as they are.
    """
    target = out or col
    dtype = df.schema[col].dataType.typeName()
    pieces = F.col(col) if dtype == "array" else split_on(col, sep)
    return df.withColumn(target, F.explode(pieces))


def explode_map(df: DataFrame, col: str, key: str = "key", value: str = "value") -> DataFrame:
    """One row per map entry as ``(key, value)``; empty and NULL maps give no rows."""
    others = [c for c in df.columns if c != col]
    return df.select(*others, F.explode(col).alias(key, value))


def tag_rows(dfs: Iterable[tuple[str, DataFrame]], name: str) -> DataFrame:
    """Union DataFrames of one schema, each labelled in column ``name``."""
    return union_all(*(df.withColumn(name, F.lit(label)) for label, df in dfs))


def join_losses(rows: DataFrame, sides: dict[str, tuple[DataFrame, str]], out: str = "missing", several: str = "both") -> DataFrame:
    """The ``rows`` that an inner join with all ``sides`` would lose, each as often as it occurs.

    ``sides`` maps a name to a table and the key column that it shares with ``rows``.  Column
    ``out`` names the side that lacks the row's key, or is ``several`` if more than one does.  A
    NULL key matches nothing.
    """
    lacks = []
    for name, (table, key) in sides.items():
        known = table.select(F.col(key).alias(f"_{name}")).where(F.col(f"_{name}").isNotNull()).distinct()
        rows = rows.join(known, F.col(key) == F.col(f"_{name}"), "left")
        lacks.append(F.when(F.col(f"_{name}").isNull(), F.lit(name)))
    found = F.array_compact(F.array(*lacks))
    return rows.withColumn(out, F.when(F.size(found) > 1, F.lit(several)).otherwise(F.get(found, F.lit(0)))).where(
        F.col(out).isNotNull()).drop(*(f"_{name}" for name in sides))
