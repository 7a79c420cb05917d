"""Readers and writers for the lake's zones, and file-system checks done through Spark."""

from curated_lake.sources.delimited import (
    read_csv,
    read_csv_inferred,
    read_headerless_csv,
    read_landing_tsv,
    read_tsv,
    write_csv,
    write_headerless_csv,
    write_landing_tsv,
    write_report,
    write_tsv,
)
from curated_lake.sources.files import list_subdirs, path_exists
from curated_lake.sources.tables import load_source, source_path

__all__ = [
    "list_subdirs",
    "load_source",
    "path_exists",
    "read_csv",
    "read_csv_inferred",
    "read_headerless_csv",
    "read_landing_tsv",
    "read_tsv",
    "source_path",
    "write_csv",
    "write_headerless_csv",
    "write_landing_tsv",
    "write_report",
    "write_tsv",
]
