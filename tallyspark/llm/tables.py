"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.session import scratch_path


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` as Parquet below the checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs no more than the tasks it ran.
    """
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of a data folder."""
    return spark.read.parquet(f"{folder}/documents.parquet")
