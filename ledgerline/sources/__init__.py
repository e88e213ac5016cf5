"""Table sources: declared schemas, typed reads and input checks."""

from ledgerline.sources.schemas import TABLES
from ledgerline.sources.tables import (
    SchemaMismatch,
    check_input_schemas,
    read_table,
    require_report_inputs,
    table_path,
)

__all__ = [
    "TABLES",
    "SchemaMismatch",
    "check_input_schemas",
    "read_table",
    "require_report_inputs",
    "table_path",
]
