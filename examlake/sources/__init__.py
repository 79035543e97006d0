"""Sources: delivered CSV files, the raw landing table and the curated store."""

from .delivery import (
    LATIN1,
    MissingColumnsError,
    csv_scan,
    require_columns,
    select_source_columns,
    typed_entries,
    union_batches,
)
from .published import NATIONAL_COLUMNS, column_scan, partition_scan, read_published
from .tables import entries, files, municipalities, published, read_table, states, table_path

__all__ = [
    "LATIN1",
    "MissingColumnsError",
    "NATIONAL_COLUMNS",
    "column_scan",
    "csv_scan",
    "entries",
    "files",
    "municipalities",
    "partition_scan",
    "published",
    "read_published",
    "read_table",
    "require_columns",
    "select_source_columns",
    "states",
    "table_path",
    "typed_entries",
    "union_batches",
]
