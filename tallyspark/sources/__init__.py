"""Batch and stream readers: files, JDBC and a message broker."""

from tallyspark.sources.files import (
    infer_json_schema,
    read_files,
    read_json_inferred,
    read_lines,
    read_table,
    stream_files,
    stream_lines,
)

__all__ = [
    "infer_json_schema",
    "read_files",
    "read_json_inferred",
    "read_lines",
    "read_table",
    "stream_files",
    "stream_lines",
]
