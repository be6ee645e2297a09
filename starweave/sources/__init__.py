"""Readers for raw files and stored tables."""

from starweave.sources.files import (
    day_file,
    numbered_lines,
    scan_csv_dir,
    scan_delimited,
    scan_json_by_name,
    scan_json_by_paths,
    scan_json_glob,
    scan_parquet,
    scan_run_dates,
)
from starweave.sources.tables import read_table

__all__ = [
    "day_file", "numbered_lines", "read_table", "scan_csv_dir", "scan_delimited",
    "scan_json_by_name", "scan_json_by_paths", "scan_json_glob", "scan_parquet",
    "scan_run_dates",
]
