"""Sinks: files, catalog tables, partitioned and bucketed loads, upserts, JDBC."""
from wharf.sinks.tables import (
    create_and_insert,
    create_table,
    insert_append,
    insert_overwrite,
    latest_per_key,
    overwrite_partitions,
    recover_partitions,
    save_table,
    session_setting,
    upsert,
    write_bucketed,
)

__all__ = [
    "create_and_insert",
    "create_table",
    "insert_append",
    "insert_overwrite",
    "latest_per_key",
    "overwrite_partitions",
    "recover_partitions",
    "save_table",
    "session_setting",
    "upsert",
    "write_bucketed",
]
