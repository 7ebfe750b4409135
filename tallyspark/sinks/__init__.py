"""Batch and stream writers: files, JDBC, broker records and queryable snapshots."""

from tallyspark.sinks.writers import (
    insert_by_key,
    publish_snapshot,
    replace_by_key,
    write,
    write_files,
    write_jdbc,
    write_kafka,
)

__all__ = ["insert_by_key", "publish_snapshot", "replace_by_key", "write", "write_files", "write_jdbc", "write_kafka"]
