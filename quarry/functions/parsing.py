"""Parsing helpers for raw text fields."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A decimal number as text: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# A whole number as text: optional sign and digits only.
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+\z"
# A double-quoted CSV field without quotes inside; no repeated group, which would overflow
# the stack on a long field.
QUOTED_CSV_FIELD = r'"[^"]*"'


def split_on(col: Column | str, sep: str) -> Column:
    """Split at every occurrence of the literal ``sep``; empty pieces are kept."""
    return F.split(F.col(col) if isinstance(col, str) else col, re.escape(sep), -1)


def is_decimal_text(col: Column) -> Column:
    """True when ``col``, without surrounding spaces, is a plain decimal number."""
    return F.trim(col).rlike(DECIMAL_PATTERN)


def is_whole_number_text(col: Column) -> Column:
    """True when ``col`` is exactly a whole number: sign and digits, nothing else."""
    return col.rlike(WHOLE_NUMBER_PATTERN)


def decimal_text(col: Column) -> Column:
    """The decimal text without surrounding spaces, or NULL when it is not a decimal."""
    return F.when(is_decimal_text(col), F.trim(col))


def csv_field_count(line: Column) -> Column:
    """Number of comma-separated fields of a CSV line, commas inside quotes not counted."""
    # "" stands for one quote inside a field, or for an empty field: neither holds a comma.
    unquoted = F.regexp_replace(F.replace(line, F.lit('""'), F.lit("")), QUOTED_CSV_FIELD, "")
    return F.size(F.split(unquoted, ",", -1))


def drop_header(lines: DataFrame, header: str, col: str = "value") -> DataFrame:
    """Remove every line equal to ``header``: shards each start with their own copy."""
    return lines.where(F.col(col) != F.lit(header))
