"""Readers and writers: input Parquet folders, managed output tables, workbooks and CSV."""

from fleetlens.sources.csv import read_csv
from fleetlens.sources.sql import query_tables
from fleetlens.sources.tables import (
    append_rows,
    current_version,
    read_input,
    read_table,
    replace_table,
    table_exists,
    write_csv,
)
from fleetlens.sources.workbooks import read_workbooks

__all__ = [
    "append_rows",
    "current_version",
    "query_tables",
    "read_csv",
    "read_input",
    "read_table",
    "read_workbooks",
    "replace_table",
    "table_exists",
    "write_csv",
]
