"""Scans of delivered inputs and of stored layers."""

from stratalake.sources.deliveries import (
    code_table,
    current_raw_trips,
    latest_parquet_deliveries,
    read_csv_typed,
    read_csv_untyped,
    read_table,
)

__all__ = [
    "code_table",
    "current_raw_trips",
    "latest_parquet_deliveries",
    "read_csv_typed",
    "read_csv_untyped",
    "read_table",
]
