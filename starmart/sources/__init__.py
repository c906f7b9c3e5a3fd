"""Scans of the raw marketplace tables and sinks of the warehouse."""

from starmart.sources.csv import read_multiline_csv, read_raw_csv, read_typed_csv, write_csv
from starmart.sources.sinks import Warehouse, write_jdbc
from starmart.sources.tables import INPUT_ORDER, Sources, read_csv_sources, read_parquet_table, read_sources

__all__ = [
    "INPUT_ORDER",
    "Sources",
    "Warehouse",
    "read_csv_sources",
    "read_multiline_csv",
    "read_parquet_table",
    "read_raw_csv",
    "read_sources",
    "read_typed_csv",
    "write_csv",
    "write_jdbc",
]
