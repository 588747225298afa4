"""Sources and sinks: landing extracts in, Parquet layer tables out."""

from recurra.sources.landing import (
    ENTITIES, Entity, entity, read_landing, read_extract_files, to_bronze,
)
from recurra.sources.csv_files import csv_headers, land_csv, scan_csv
from recurra.sources.tables import write_table, read_table, replace_table, register_views

__all__ = [
    "ENTITIES", "Entity", "entity", "read_landing", "read_extract_files", "to_bronze", "csv_headers", "land_csv", "scan_csv",
    "write_table", "read_table", "replace_table", "register_views",
]
