"""Readers for stored tables, WMS CSV uploads and the external shift log."""

from floorpace.sources.defaults import apply_defaults
from floorpace.sources.tables import read_table, read_tables
from floorpace.sources.uploads import read_scans_csv, write_scans_csv
from floorpace.sources.shift_log import read_shift_log, split_shift_log

__all__ = [
    "apply_defaults",
    "read_table",
    "read_tables",
    "read_scans_csv",
    "write_scans_csv",
    "read_shift_log",
    "split_shift_log",
]
