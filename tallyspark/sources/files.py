"""File sources: tables in one format, text lines and JSON lines, batch or stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tallyspark.sources.options import require


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _paths(paths: str | list[str] | tuple[str, ...] | None) -> list[str]:
    if isinstance(paths, str):
        out = [p.strip() for p in paths.split(",") if p.strip()]
    else:
        out = [str(p) for p in (paths or [])]
    if not out:
        raise ValueError("file source: missing required option(s): paths")
    return out


def read_files(
    spark: SparkSession,
    paths: str | list[str] | None = None,
    format: str = "parquet",
    schema: T.StructType | str | None = None,
    **options: str,
) -> DataFrame:
    """Read one or more paths of one format as a single table (a UNION ALL of the files).

    ``paths`` is a list or a comma-separated string; every other option goes to
    the reader unchanged, so CSV headers, merge-schema and so on work. Missing
    paths raise before anything is read.
    """
    require({"format": format}, ["format"], "file source")
    ps = _paths(paths)
    reader = spark.read.format(format).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(ps)


def read_lines(spark: SparkSession, path: str | list[str], recursive: bool = True) -> DataFrame:
    """One row per line of every text file under ``path``; lines end at a line feed only."""
    ps = _paths(path)
    reader = spark.read.option("lineSep", "\n")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.text(ps)


def infer_json_schema(spark: SparkSession, path: str | list[str], sampling_ratio: float = 1.0) -> T.StructType:
    """The schema Spark infers from JSON-lines files (fields sorted by name)."""
    return spark.read.option("samplingRatio", str(sampling_ratio)).json(_paths(path)).schema


def read_json_inferred(spark: SparkSession, path: str | list[str], sampling_ratio: float = 1.0) -> DataFrame:
    """JSON-lines files as a table whose schema is inferred from the data."""
    return spark.read.option("samplingRatio", str(sampling_ratio)).json(_paths(path))


def stream_files(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str,
    format: str = "json",
    max_files_per_trigger: int | None = 1,
    **options: str,
) -> DataFrame:
    """A stream of files arriving in ``path`` with a pinned schema, a few files per trigger."""
    reader = spark.readStream.format(format).schema(schema).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def stream_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of ``value`` lines from text files arriving in ``path``."""
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)
