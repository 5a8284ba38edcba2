"""Readers and writers: Parquet tables with declared schemas, CSV with infinities and NULLs kept."""

from cohortscope.sources.tables import (
    read_csv,
    read_stream,
    read_table,
    write_csv_file,
    write_parquet_table,
)

__all__ = ["read_table", "read_csv", "read_stream", "write_parquet_table", "write_csv_file"]
