"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents its predecessor kept and is written before the
next one starts, so a failed run can go on from the last finished stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.features import held_out
from tallyspark.llm.jaccard_join import similar_documents
from tallyspark.llm.packing import pack_pieces, rank_file, token_pieces
from tallyspark.llm.passages import without_repeated_passages
from tallyspark.llm.surrogates import with_surrogates
from tallyspark.llm.tables import documents, stored
from tallyspark.llm.toxicity import REJECT, score_toxicity, train_machine

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

SURROGATE_KEY = b"change this key for each release"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity stays below the threshold, judged by a model of the labelled ones."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out())
    return score_toxicity(docs, train_machine(docs, labels)).where(F.col("score") < REJECT).drop("score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates; rows without id stay."""
    later = similar_documents(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one holds."""
    return without_repeated_passages(docs).select(*docs.columns).withColumn("n_chars", F.length("text").cast("long"))


def replace_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with surrogates in place of personal data."""
    return with_surrogates(docs, SURROGATE_KEY).select(*docs.columns).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, cut and placed in sequences of 1,024 ids."""
    return pack_pieces(token_pieces(docs, rank_file()))


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("private data", replace_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns the packed pieces."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
