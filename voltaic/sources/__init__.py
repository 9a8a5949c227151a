"""Readers: stored tables by path and landed feed documents."""

from voltaic.sources.tables import (
    read_feed_documents,
    read_raw_records,
    read_registrations,
    read_snapshots,
    read_table,
    table_path,
)

__all__ = [
    "read_feed_documents",
    "read_raw_records",
    "read_registrations",
    "read_snapshots",
    "read_table",
    "table_path",
]
