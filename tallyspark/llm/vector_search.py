"""Exact nearest vectors by inner product, with whole blocks skipped by their bounds.

Vectors are kept in blocks of neighbouring ids. A block knows the largest and
smallest value of each component, which bounds the score any of its vectors can
reach for a query. Per query the blocks are visited by falling bound, and the
search stops once a bound falls below the k-th best score so far.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SPAN = 4096  # ids per group of candidates
BLOCK = 64  # vectors per block
QUERIES = 4096  # queries per group at most


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; missing components of shorter ones are 0."""
    lists = vectors.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lengths), width))
    rows = np.repeat(np.arange(len(lengths)), lengths)
    out[rows, np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = lists.flatten().to_numpy()
    return out


def search_blocks(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """(query id, vector id, score) of the k best vectors per query, but for the query itself."""
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    if len(ids) and np.abs(queries).max(initial=0) * np.abs(vectors).max() * vectors.shape[1] >= 2**53:
        queries, vectors = queries.astype(np.int64), vectors.astype(np.int64)  # exact beyond what doubles hold
    first = np.arange(0, len(ids), BLOCK)
    most, least = np.maximum.reduceat(vectors, first), np.minimum.reduceat(vectors, first)
    bounds = np.maximum(queries, 0) @ most.T + np.minimum(queries, 0) @ least.T
    out = []
    for query, own, bound in zip(queries, query_ids, bounds):
        best_scores, best_ids = np.zeros(0, vectors.dtype), np.zeros(0, np.int64)
        for block in np.argsort(-bound, kind="stable"):
            if len(best_ids) == k and bound[block] < best_scores[-1]:
                break
            part = slice(first[block], first[block] + BLOCK)
            others = ids[part] != own
            scores = np.concatenate([best_scores, (vectors[part] @ query)[others]])
            found = np.concatenate([best_ids, ids[part][others]])
            ranked = np.lexsort((found, -scores))[:k]
            best_scores, best_ids = scores[ranked], found[ranked]
        out += [(int(own), int(i), int(s)) for i, s in zip(best_ids, best_scores)]
    return out


def top_k(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Per query (``vec_id``, ``vector``) the ``k`` rows of ``vectors`` with the largest inner product.

    Both hold whole numbers as doubles. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``; ties go to the smaller id, and a query never finds its
    own id. Groups of queries meet groups of candidates as tasks of bounded size.
    """
    asked = queries.select("vec_id", "vector", F.floor(F.col("vec_id") / SPAN).alias("span")).withColumn("group", F.floor(F.monotonically_increasing_id() / QUERIES))
    groups = [r[0] for r in asked.select("group").distinct().collect()]
    spans = vectors.select(F.floor(F.col("vec_id") / SPAN).alias("span")).distinct()
    places = [r[0] for r in spans.collect()]
    if not groups or not places:
        return queries.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    # Keys of one type on both sides: Spark deals equal numbers of different types to different tasks.
    left = vectors.select("vec_id", "vector", F.floor(F.col("vec_id") / SPAN).alias("span"), F.explode(F.lit(groups).cast("array<long>")).alias("group"))
    right = asked.select("vec_id", "vector", "group", F.explode(F.lit(places).cast("array<long>")).alias("span"))

    def search(candidates: pa.Table, wanted: pa.Table) -> pa.Table:
        found = []
        if candidates.num_rows and wanted.num_rows:
            width = max(max(len(v) for v in t.column("vector")) for t in (candidates, wanted))
            sides = [(_matrix(t.column("vector"), width), t.column("vec_id").to_numpy()) for t in (wanted, candidates)]
            found = search_blocks(*sides[0], *sides[1], k)
        columns = list(zip(*found)) or [[], [], []]
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    found = left.groupBy("group", "span").cogroup(right.groupBy("group", "span")).applyInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def quantized(embeddings: DataFrame, levels: int = 256) -> DataFrame:
    """``vec_id`` and ``vector``: each component times ``levels``, rounded down.

    Rows without id or vector, and vectors with a null or non-finite component, are left out.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * levels).cast("double"))
    return embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & usable).select("vec_id", whole.alias("vector"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest rows to every fiftieth embedding."""
    vectors = quantized(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return top_k(vectors.where("vec_id % 50 = 0"), vectors, 5)
