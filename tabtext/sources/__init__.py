"""Readers and writers: text lines, header CSV, Parquet tables, models."""

from tabtext.sources.files import (
    read_csv_strings,
    read_lines,
    read_parquet,
    read_table,
    write_csv,
    write_parquet,
)

__all__ = [
    "read_csv_strings",
    "read_lines",
    "read_parquet",
    "read_table",
    "write_csv",
    "write_parquet",
]
