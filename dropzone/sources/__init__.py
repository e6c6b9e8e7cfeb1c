"""Readers and writers: declared schemas, shard scans and result files."""

from dropzone.sources.schemas import SCHEMAS, schema_of
from dropzone.sources.tables import read_table, scan_shards, select_shards
from dropzone.sources.results import read_results, write_results

__all__ = [
    "SCHEMAS",
    "schema_of",
    "read_table",
    "scan_shards",
    "select_shards",
    "read_results",
    "write_results",
]
