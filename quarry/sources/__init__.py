"""Readers, writers and shared-folder helpers."""

from quarry.sources.files import (
    LOSSLESS_CSV_READ,
    LOSSLESS_CSV_WRITE,
    csv_round_trip,
    from_values,
    parse_delimited,
    read_csv_drop_malformed,
    read_csv_inferred,
    read_csv_strings,
    read_csv_typed,
    read_lines,
    read_parquet,
    read_quoted_records,
    read_table,
    run_sql,
    write_csv_shards,
    write_parquet,
)
from quarry.sources.storage import bucketed_table, cut_lineage, scratch_path, shared_folder

__all__ = [
    "bucketed_table",
    "LOSSLESS_CSV_READ",
    "LOSSLESS_CSV_WRITE",
    "csv_round_trip",
    "cut_lineage",
    "from_values",
    "parse_delimited",
    "read_csv_drop_malformed",
    "read_csv_inferred",
    "read_csv_strings",
    "read_csv_typed",
    "read_lines",
    "read_parquet",
    "read_quoted_records",
    "read_table",
    "run_sql",
    "scratch_path",
    "shared_folder",
    "write_csv_shards",
    "write_parquet",
]
