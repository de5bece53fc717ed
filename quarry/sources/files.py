"""Scans and sinks: text lines, CSV in several dialects, Parquet, and SQL over views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.parsing import csv_field_count, drop_header, split_on

# One CSV dialect for staging text losslessly: fields are quoted with '"' and a quote
# inside a field is doubled; surrounding spaces are kept; a NULL is an unquoted empty
# field and an empty string is a quoted empty field ""; timestamps keep microseconds.
# The reader maps the unquoted empty field back to NULL through a sentinel that cannot
# occur in text (NUL), so that "" stays an empty string.
_CSV_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Line breaks inside text are written as an escape character and a letter, so that every
# record is one line and several tasks can share a large file.
_ESCAPE = "\x1b"
_BREAK_CODES = {_ESCAPE: "e", "\n": "n", "\r": "r"}
LOSSLESS_CSV_WRITE = {**_CSV_COMMON, "nullValue": "", "emptyValue": '""'}
LOSSLESS_CSV_READ = {
    **_CSV_COMMON,
    "nullValue": "\u0000",
    "emptyValue": "",
    "mode": "FAILFAST",
}


def escape_breaks(df: DataFrame) -> DataFrame:
    """``df`` with the line breaks in its string columns escaped, ready for the lossless dialect."""
    return _replace_texts(df, [(char, _ESCAPE + code) for char, code in _BREAK_CODES.items()])


def restore_breaks(df: DataFrame) -> DataFrame:
    """The inverse of :func:`escape_breaks`."""
    return _replace_texts(df, [(_ESCAPE + code, char) for char, code in reversed(_BREAK_CODES.items())])


def _replace_texts(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    def replaced(name: str):
        text = df[f"`{name}`"]
        for old, new in pairs:
            text = F.replace(text, F.lit(old), F.lit(new))
        return text.alias(name)

    return df.select([replaced(f.name) if isinstance(f.dataType, T.StringType) else df[f"`{f.name}`"] for f in df.schema])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Text files as one bag of lines, one row per line in column ``value``."""
    if isinstance(paths, str):
        paths = [paths]
    return spark.read.text(list(paths))


def read_quoted_records(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """CSV files as text, one record per row in column ``value``, rebuilt from their lines.

    A quoted field may hold line breaks, so a record can run over several lines.  A line with an
    odd number of quotes opens such a record or closes it.  Counting these lines through each
    file tells which lines belong together.  They are counted per part of a file, as parts are
    read by different tasks; parts without any are passed on as they are, without a shuffle.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = spark.read.option("lineSep", "\n").text([paths] if isinstance(paths, str) else list(paths)).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("at"), (quotes % 2).alias("odd"))
    earlier = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = lines.groupBy("file", "part").agg(F.sum("odd").alias("odd_lines")).withColumn(
        "odd_before", F.coalesce(F.sum("odd_lines").over(earlier), F.lit(0)))
    known = lines.join(parts, ["file", "part"])
    plain = (F.col("odd_lines") == 0) & (F.col("odd_before") % 2 == 0)
    above = Window.partitionBy("file", "part").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    counted = known.where(~plain).withColumn("before", F.col("odd_before") + F.coalesce(F.sum("odd").over(above), F.lit(0)))
    broken = (F.col("before") % 2 == 1) | (F.col("odd") == 1)
    rejoined = counted.where(broken).groupBy("file", F.floor(F.col("before") / 2)).agg(
        F.array_sort(F.collect_list(F.struct("part", "at", "value"))).alias("lines")).select(
        F.array_join(F.transform("lines", lambda line: line["value"]), "\n").alias("value"))
    records = known.where(plain).select("value").union(counted.where(~broken).select("value")).union(rejoined)
    return records.select(F.regexp_replace("value", "\\r\\z", "").alias("value"))


def csv_round_trip(df: DataFrame, path: str, infer_types: bool = False) -> DataFrame:
    """``df`` written to the new folder ``path`` as CSV with headers, and read back.

    Columns come back as strings, exactly as they were, or with types found from the data.
    """
    escape_breaks(df).write.options(**LOSSLESS_CSV_WRITE).csv(path)
    return restore_breaks(df.sparkSession.read.options(**LOSSLESS_CSV_READ, inferSchema=infer_types).csv(path))


def read_csv_inferred(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """CSV with a header and types inferred by an extra pass over the data."""
    return spark.read.csv(path, header=True, inferSchema=True)


def read_csv_typed(
    spark: SparkSession, path: str | Sequence[str], schema: T.StructType, escape: str = '"', **options
) -> DataFrame:
    """CSV with a header and a declared schema, quotes escaped by doubling by default."""
    return spark.read.schema(schema).options(header="true", escape=escape, **options).csv(path)


def read_csv_strings(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """CSV with a header; every column is a string, named as in the header."""
    return spark.read.csv(path, header=True, inferSchema=False)


def read_csv_drop_malformed(
    spark: SparkSession,
    path: str | Sequence[str],
    header: bool = True,
    schema: T.StructType | str | None = None,
) -> DataFrame:
    """CSV scan that discards malformed records, whatever columns a query later uses.

    A record is malformed when its field count differs from the schema or a field does
    not convert to its type.  Spark's own DROPMALFORMED mode only checks the columns a
    query reads, so a projection would bring broken lines back; here every line is
    parsed in full with ``from_csv`` and its field count is checked explicitly.
    Without a header, columns are positional ``_c0, _c1, ...``.
    """
    if schema is None:
        schema = spark.read.csv(path, header=header, inferSchema=True).schema
    elif isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    lines = read_lines(spark, path)
    if header:
        first = spark.read.text(path if isinstance(path, str) else path[0]).limit(1).collect()
        if first:
            lines = drop_header(lines, first[0][0])
    bad = "_malformed_record"
    parse_schema = T.StructType(list(schema.fields) + [T.StructField(bad, T.StringType())])
    parsed = lines.select(
        F.from_csv(F.col("value"), parse_schema.simpleString(), {"columnNameOfCorruptRecord": bad}).alias("r"),
        csv_field_count(F.col("value")).alias("n_fields"),
    )
    ok = parsed.where(F.col(f"r.{bad}").isNull() & (F.col("n_fields") == len(schema.fields)))
    return ok.select([F.col(f"r.`{f.name}`").alias(f.name) for f in schema.fields])


def parse_delimited(
    lines: DataFrame, fields: dict[int, tuple[str, str]], sep: str = ",", col: str = "value"
) -> DataFrame:
    """Split each line at every ``sep`` (no quote handling) and keep chosen positions.

    ``fields`` maps a 0-based position to ``(name, type)``.  A missing position or a
    value that does not convert gives NULL instead of failing the job; quoted CSV
    belongs in the CSV readers.
    """
    parts = split_on(F.col(col), sep)
    return lines.select(
        [F.get(parts, pos).try_cast(dtype).alias(name) for pos, (name, dtype) in fields.items()]
    )


def from_values(spark: SparkSession, values: range | Sequence, schema: T.StructType | str | None = None) -> DataFrame:
    """A range as ``spark.range`` (column ``id``, generated on the executors), or a small
    list of rows or scalars as a DataFrame."""
    if isinstance(values, range):
        if values.step == 0:
            raise ValueError("range step must not be zero")
        return spark.range(values.start, values.stop, values.step)
    rows = [v if isinstance(v, (tuple, list, dict)) else (v,) for v in values]
    return spark.createDataFrame(rows, schema) if schema is not None else spark.createDataFrame(rows)


def write_parquet(df: DataFrame, path: str, mode: str = "error") -> str:
    """Persist ``df`` as Parquet at ``path``; by default fail if the path exists."""
    df.write.mode(mode).parquet(path)
    return path


def read_parquet(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    return spark.read.parquet(*([path] if isinstance(path, str) else path))


def write_csv_shards(df: DataFrame, path: str, n: int, order_by: str | None = None) -> list[str]:
    """Write exactly ``n`` CSV files in the lossless dialect, each with a header, to ``path``.

    With ``order_by`` the rows are range-partitioned on that column, so shard ``i`` holds
    no later values than shard ``i + 1``; rows with one value may be spread over several
    shards.  Where there are too few different rows, the rest are shards without rows.  File modification times are then set in shard
    order, which is the order a file stream replays them in.  Earlier contents are
    replaced only in a scratch folder this run created; any other existing folder is
    left alone and the write fails.  Returns the file paths.
    """
    from quarry.sources.storage import list_data_files, made_here, set_modification_times

    spark = df.sparkSession
    if order_by is None:
        shaped = df.repartition(n)
    else:
        shaped = df.repartitionByRange(n, F.col(order_by), F.xxhash64(*df.columns)).sortWithinPartitions(order_by)
    mode = "overwrite" if made_here(path) else "error"
    escape_breaks(shaped).write.mode(mode).options(**LOSSLESS_CSV_WRITE).csv(path)
    files = list_data_files(spark, path, ".csv")
    # Spark writes no file for an empty partition.
    no_rows = spark.createDataFrame([], df.schema).coalesce(1)
    for _ in range(n - len(files)):
        no_rows.write.mode("append").options(**LOSSLESS_CSV_WRITE).csv(path)
    files = list_data_files(spark, path, ".csv")
    if order_by is not None:
        set_modification_times(spark, files, start_ms=1_000_000_000_000)
    return files


def read_csv_shards(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read shards written by :func:`write_csv_shards` with the same dialect."""
    return restore_breaks(spark.read.schema(schema).options(**LOSSLESS_CSV_READ).csv(path))


def run_sql(spark: SparkSession, text: str, args: dict | None = None, **views: DataFrame) -> DataFrame:
    """Register ``views`` under their keyword names and run ``text`` (named ``:params``)."""
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return spark.sql(text, args=args) if args else spark.sql(text)
