"""Readers and writers.

``raw`` reads the registrar exports with a schema check made before any data
is read; ``store`` writes result and quarantine tables into the session's
shared work folder, which also cuts lineage for later stages.
"""

from cohortlab.sources.raw import (
    RAW_SCHEMAS,
    SchemaMismatch,
    check_schema,
    read_raw,
    read_raw_tables,
    table_path,
)
from cohortlab.sources.store import new_run_dir, work_root, write_table

__all__ = [
    "RAW_SCHEMAS",
    "SchemaMismatch",
    "check_schema",
    "read_raw",
    "read_raw_tables",
    "table_path",
    "new_run_dir",
    "work_root",
    "write_table",
]
