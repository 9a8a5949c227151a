"""Writers: table replacement, dated snapshots and load metrics."""

from voltaic.sinks.tables import (
    append_load_audit,
    file_metrics,
    overwrite_table,
    write_snapshot,
    write_with_metrics,
)

__all__ = [
    "append_load_audit",
    "file_metrics",
    "overwrite_table",
    "write_snapshot",
    "write_with_metrics",
]
