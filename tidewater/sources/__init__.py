"""Readers for landed messages and table metadata, with declared schemas."""

from tidewater.sources.tables import (
    ARCHIVE_LINES,
    CHANGE_MESSAGES,
    LOADED_RECORDS,
    RECORD_MESSAGES,
    TABLE_FIELDS,
    read_table,
    read_messages,
)

__all__ = [
    "ARCHIVE_LINES",
    "CHANGE_MESSAGES",
    "LOADED_RECORDS",
    "RECORD_MESSAGES",
    "TABLE_FIELDS",
    "read_table",
    "read_messages",
]
