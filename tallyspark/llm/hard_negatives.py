"""Hard negatives: for each anchor and positive, rows of other labels that score nearly as high.

The vectors are kept in a packed R-tree. Sort-tile-recursive packing puts rows that
are close in their most spread components into one leaf, and each leaf and each
group of leaves knows its bounding box. A box gives an interval for the inner
product of a query with anything inside. The search takes boxes from a queue, best
upper end first. It drops those outside the wanted range of scores, and ends once
the upper end falls below the k-th best score found.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.tables import stored

TILE_VALUES = 1 << 21  # vector components in the part of the tree that one task searches
LEAF = 128  # vectors in a leaf
FANOUT = 16  # boxes below a box
QUERIES = 2048  # queries that one task answers, on average
SPREAD = 3  # components by which a task's vectors are packed
ANY_SCORE = 1 << 62

LEAVES = "tile int, leaf int, ids array<long>, labels array<long>, vectors array<array<double>>, least array<double>, most array<double>"


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows, filled up with zeros to one width."""
    lists = vectors.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy()).astype(np.int64)
    out = np.zeros((len(lengths), width))
    rows = np.repeat(np.arange(len(lengths)), lengths)
    out[rows, np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = lists.flatten().to_numpy()
    return out


def packing_order(vectors: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """An order of the rows in which each run of ``leaf`` rows has a small box."""

    def tiled(rows: np.ndarray, axes: list[int]) -> list[np.ndarray]:
        rows = rows[np.argsort(vectors[rows, axes[0]], kind="stable")]
        leaves = math.ceil(len(rows) / leaf)
        if len(axes) == 1 or leaves < 2:
            return [rows]
        slab = leaf * math.ceil(leaves / math.ceil(leaves ** (1 / len(axes))))
        return [part for start in range(0, len(rows), slab) for part in tiled(rows[start : start + slab], axes[1:])]

    return np.concatenate(tiled(np.arange(len(vectors)), np.argsort(-vectors.var(axis=0), kind="stable")[:SPREAD].tolist()))


def packed_leaves(rows: DataFrame) -> DataFrame:
    """The leaves of an R-tree over ``rows`` (``vec_id``, ``label``, ``vector``), as a written table.

    Spark cuts the rows into slabs by the most spread component and ranges of the
    next one. Ties are cut by id, so many equal vectors fill several tiles.
    """
    total, width = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    tiles = math.ceil(max(total * width, 1) / TILE_VALUES)
    slabs, keys = math.ceil(math.sqrt(tiles)), [F.col("vec_id")]
    if tiles > 1:
        spread = rows.select(F.posexplode("vector")).groupBy("pos").agg(F.var_pop("col").alias("spread")).orderBy(F.desc("spread"), "pos").limit(2)
        axes = [F.coalesce(F.try_element_at("vector", F.lit(r.pos + 1)), F.lit(0.0)) for r in spread.collect()]
        cuts = rows.agg(F.percentile_approx(axes[0], [i / slabs for i in range(1, slabs)], 100 * slabs)).first()[0]
        keys = [F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < axes[0])), *axes[1:], *keys]

    def pack(batches):
        from pyspark import TaskContext

        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        vectors = _matrix(table.column("vector"), max(width, 1))
        order = packing_order(vectors)
        ids, labels, vectors = table.column("vec_id").to_numpy()[order], table.column("label").to_numpy()[order], vectors[order]
        for leaf, start in enumerate(range(0, len(order), LEAF)):
            part = slice(start, start + LEAF)
            row = (TaskContext.get().partitionId(), leaf, ids[part], labels[part], list(vectors[part]), vectors[part].min(axis=0), vectors[part].max(axis=0))
            kinds = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.list_(pa.float64())), pa.list_(pa.float64()), pa.list_(pa.float64())]
            yield pa.record_batch([pa.array([value], kind) for value, kind in zip(row, kinds)], names=["tile", "leaf", "ids", "labels", "vectors", "least", "most"])

    return stored(rows.repartitionByRange(tiles, *keys).mapInArrow(pack, LEAVES), "leaves")


class BoxTree:
    """Leaves with their boxes, and boxes around each ``FANOUT`` of them up to a small top."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, starts: np.ndarray, least: np.ndarray, most: np.ndarray):
        self.ids, self.labels, self.vectors, self.starts = ids, labels, vectors, starts
        self.levels = [(least, most)]
        while len(least) > FANOUT:
            groups = np.arange(0, len(least), FANOUT)
            least, most = np.minimum.reduceat(least, groups), np.maximum.reduceat(most, groups)
            self.levels.append((least, most))

    def search(self, query: np.ndarray, own: int, label: int, same: bool, windows: list[tuple[int, int]], k: int) -> list[tuple[int, int, int]]:
        """(upper end of a window, row id, score) of the ``k`` best rows inside each window of scores.

        With ``same``, only rows of ``label`` count, else only others. ``own`` never does.
        """
        up, down, scored, found = np.maximum(query, 0), np.minimum(query, 0), {}, []
        for low, high in windows:
            scores, ids, queue = np.zeros(0, np.int64), np.zeros(0, np.int64), []

            def push(level: int, nodes: slice) -> None:
                least, most = (side[nodes] for side in self.levels[level])
                upper, lower = most @ up + least @ down, least @ up + most @ down
                for i in np.flatnonzero((upper >= low) & (lower <= high)):
                    heapq.heappush(queue, (-upper[i], level, nodes.start + int(i)))

            push(len(self.levels) - 1, slice(0, None))
            while queue:
                bound, level, node = heapq.heappop(queue)
                if len(ids) == k and -bound < scores[-1]:
                    break
                if level:
                    push(level - 1, slice(node * FANOUT, (node + 1) * FANOUT))
                    continue
                rows = slice(self.starts[node], self.starts[node + 1])
                if node not in scored:
                    fits = ((self.labels[rows] == label) == same) & (self.ids[rows] != own)
                    scored[node] = self.ids[rows][fits], (self.vectors[rows][fits] @ query).astype(np.int64)
                inside = (scored[node][1] >= low) & (scored[node][1] <= high)
                ids, scores = np.concatenate([ids, scored[node][0][inside]]), np.concatenate([scores, scored[node][1][inside]])
                ranked = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[ranked], scores[ranked]
            found += [(high, i, s) for i, s in zip(ids.tolist(), scores.tolist())]
        return found


def search_tree(queries: DataFrame, leaves: DataFrame, same_label: bool, k: int) -> DataFrame:
    """Per query and window, the ``k`` best rows of the tree: ``query_id``, ``high``, ``rank``, ``vec_id``, ``score``.

    ``queries`` hold ``vec_id``, ``label``, ``vector`` and ``windows``, a list of
    (``low``, ``high``). Blocks of queries meet the tiles of the tree, so a task sees
    a bounded part of both.
    """
    blocks = math.ceil(max(queries.count(), 1) / QUERIES)
    tiles = (leaves.agg(F.max("tile")).first()[0] or 0) + 1
    asked = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).withColumn("tile", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
    held = leaves.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def search(tile: pa.Table, wanted: pa.Table) -> pa.Table:
        found = []
        if tile.num_rows and wanted.num_rows:
            tile = tile.sort_by("leaf")
            width = max(len(tile.column("least")[0]), *map(len, wanted.column("vector")))
            lists = tile.column("ids").combine_chunks()
            vectors = _matrix(pa.chunked_array([tile.column("vectors").combine_chunks().flatten()]), width)
            asked = _matrix(wanted.column("vector"), width)
            boxes = [_matrix(tile.column(side), width) for side in ("least", "most")]
            if np.abs(asked).max() * np.abs(vectors).max() * width >= 2**53:  # beyond what doubles hold exactly
                asked, vectors, boxes = asked.astype(np.int64), vectors.astype(np.int64), [side.astype(np.int64) for side in boxes]
            tree = BoxTree(lists.flatten().to_numpy(), tile.column("labels").combine_chunks().flatten().to_numpy(), vectors, lists.offsets.to_numpy(), *boxes)
            for query, own, label, windows in zip(asked, wanted.column("vec_id").to_pylist(), wanted.column("label").to_pylist(), wanted.column("windows").to_pylist()):
                found += [(own, *row) for row in tree.search(query, own, label, same_label, [(w["low"], w["high"]) for w in windows], k)]
        columns = list(zip(*found)) or [[]] * 4
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "high", "vec_id", "score"])

    answers = held.groupBy("block", "tile").cogroup(asked.groupBy("block", "tile")).applyInArrow(search, "query_id long, high long, vec_id long, score long")
    best = Window.partitionBy("query_id", "high").orderBy(F.desc("score"), "vec_id")
    return answers.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "high", "rank", "vec_id", "score")


def whole_vectors(embeddings: DataFrame, levels: int = 256) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``, whose components are multiplied by ``levels`` and rounded down.

    Rows with a null in any of them, and vectors with a null or non-finite
    component, are left out. Of rows with one id only the smallest stays.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * levels).cast("double"))
    kept = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & usable)
    rows = kept.select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector")).alias("row"))
    return rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")


def mine_hard_negatives(embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """Per anchor and positive, the best rows of other labels that score at most as high.

    ``embeddings`` hold ``vec_id``, ``embedding`` and ``label``. The positives of an
    anchor are the rows of its label with the highest inner product. A negative
    scores at least ``least_percent`` of its positive, and no more than it. Ties go
    to the smaller id. Fewer rows come back where fewer exist, none for a positive
    with a negative score. Extra columns are ignored, and see ``whole_vectors`` for
    nulls and repeated ids.
    """
    rows = stored(whole_vectors(embeddings), "vectors")
    leaves, anchors = packed_leaves(rows), rows.where(is_anchor)
    every = F.array(F.struct(F.lit(-ANY_SCORE).alias("low"), F.lit(ANY_SCORE).alias("high")))
    near = search_tree(anchors.withColumn("windows", every), leaves, True, positives)
    near = stored(near.select(F.col("query_id").alias("anchor_id"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    share = f"positive_score * {least_percent}"
    least = F.expr(f"({share} + pmod(-{share}, 100)) div 100")  # rounded up
    windows = near.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set(F.struct(least.alias("low"), F.col("positive_score").alias("high"))).alias("windows"))
    hard = search_tree(anchors.join(windows, "vec_id"), leaves, False, negatives)
    hard = hard.select(F.col("query_id").alias("anchor_id"), F.col("high").alias("positive_score"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return near.join(hard, ["anchor_id", "positive_score"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
