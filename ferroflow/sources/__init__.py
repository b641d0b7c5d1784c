"""Sources and sinks: delivered tables, CSV exports, and the layered table store."""

from ferroflow.sources.store import (
    BUCKET_COL,
    MARK_COL,
    new_scratch,
    read_state,
    read_stored,
    replace_buckets,
    shared_root,
    table_dir,
    table_exists,
    upsert_rows,
    with_bucket,
    write_state,
    write_table,
)
from ferroflow.sources.tables import (
    SCHEMAS,
    HeaderError,
    bind_by_position,
    check_sheet_header,
    read_csv_sheet,
    read_table,
    table_path,
)

__all__ = [
    "BUCKET_COL",
    "MARK_COL",
    "SCHEMAS",
    "HeaderError",
    "bind_by_position",
    "check_sheet_header",
    "new_scratch",
    "read_csv_sheet",
    "read_state",
    "read_stored",
    "read_table",
    "replace_buckets",
    "shared_root",
    "table_dir",
    "table_exists",
    "upsert_rows",
    "table_path",
    "with_bucket",
    "write_state",
    "write_table",
]
