"""N-gram Jaccard join: link texts whose sets of word runs overlap by a given share.

The join is exact and never compares all pairs.

1. A text can only reach the threshold if that share of its runs occurs in other
   texts too. One exchange of hashes finds those runs and drops all other texts.
2. Texts left are grouped into bands by set size. In a band, the universe of runs is
   partitioned into segments by hash. Two sets that differ in at most H runs must
   agree in some segment but for one run at most, if there are more than H / 2
   segments. So each text indexes, per segment, its subset and the subset with
   each one run deleted.
3. A text looks up only the segments it needs: a subset covers a difference of 0,
   with its deletions 1. The allocation takes the cheapest ones, where the cost
   is how many texts can share a subset at most: the spread of its rarest run.
4. Candidates are verified by their exact intersection.

Links inside a component change nothing, so groups of near copies are joined first:
each set is verified against one other set that shares one of a few of its subsets.
The full index then gives only candidates from different components. Where many sets
share a subset and still lie in several components, they are compared block by block.
So no link is lost, and no task or table holds all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.components import components
from tallyspark.llm.exchange import LOW, MANY, shared_hashes
from tallyspark.llm.tables import documents, stored
from tallyspark.llm.textbytes import distinct_pairs, mix, shingle_hashes, slices, text_bytes

WIDTH = 5
PERCENT = 75
CROWD = 6  # sets on one subset beyond which one of each component is a candidate first
PILOTS = 8  # subsets of a set by which near copies are joined before the full search


def set_keys(texts: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """One 64-bit key per set of hashes; equal sets have equal keys, an empty set has 0."""
    size = np.bincount(texts, minlength=n)
    keys = np.zeros(n, np.uint64)
    first = np.searchsorted(texts, np.flatnonzero(size))
    if len(first):
        keys[size > 0] = mix(np.add.reduceat(mix(hashes + np.uint64(1)), first) + size[size > 0].astype(np.uint64)) | np.uint64(1)
    return keys.view(np.int64)


def _sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = text_bytes(column)
    hashes, texts = shingle_hashes(data, offsets, width)
    texts, hashes = distinct_pairs(texts, hashes)
    return set_keys(texts, hashes, len(column)), texts, hashes


def shingle_sets(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``n_shingles`` and the key of its set, ``set_key`` (0 without words)."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keys, texts, _ = _sets(batch.column("text"), width)
            sizes = np.bincount(texts, minlength=len(keys)).astype(np.int64)
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes), pa.array(keys)], names=["doc_id", "n_shingles", "set_key"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(measure, f"doc_id {kind}, n_shingles long, set_key long")


def _allocate(full: np.ndarray, deleted: np.ndarray, need: int) -> np.ndarray:
    """How much each segment covers (0, 1 or 2) so that the sum is at least ``need`` at low cost."""
    convex = deleted >= full
    first = np.where(convex, full, (full + deleted) / 2)
    second = np.where(convex, deleted, first)
    chosen = np.argsort(np.concatenate([first, second]), kind="stable")[: max(need, 0)]
    cover = np.bincount(chosen % len(full), minlength=len(full))
    return np.where((cover == 1) & ~convex, 2, cover)


def signatures(total: int, hashes: np.ndarray, spread: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Subset signatures of one set in its two size schemes, which of them it looks up, and its pilots.

    ``hashes`` are the members that other sets may hold, ``total`` counts all. Pilots are
    the smallest signatures of whole subsets with members, so similar sets tend to agree in one.
    """
    growth = 100 / percent
    band = int(np.floor(np.log(total) / np.log(growth) + 1e-9))
    share = (100 - percent) / (100 + percent)
    out, lookups, whole = [], [], []
    for scheme in (band, band - 1):
        top = growth ** (scheme + 1)
        segments = int(share * (top + top * growth)) * 5 // 8 + 1
        partner = min(total * growth, top * growth) if scheme == band else min(total, top)
        need = int(share * (total + partner) + 1e-6) - (total - len(hashes)) + 1
        salt = np.uint64((scheme + 7) * 0xA24BAED4963EE407 % 2**64)
        segment = (mix(hashes ^ salt) % np.uint64(segments)).astype(np.int64)
        order = np.argsort(segment, kind="stable")
        segment, member, rare = segment[order], mix(hashes[order] + np.uint64(3)), spread[order].astype(np.float64)
        size = np.bincount(segment, minlength=segments)
        held = size > 0
        first = np.concatenate([[0], np.cumsum(size)[:-1]])
        sums = np.zeros(segments, np.uint64)
        least, next_least = np.full(segments, 1e18), np.full(segments, 1e18)
        if len(member):
            sums[held] = np.add.reduceat(member, first[held])
            least[held] = np.minimum.reduceat(rare, first[held])
            others = np.where(rare == least[segment], 1e18, rare)
            next_least[held] = np.minimum.reduceat(others, first[held])
            ties = np.bincount(segment, rare == least[segment], minlength=segments) > 1
            next_least[ties] = least[ties]
        tag = mix(np.arange(segments, dtype=np.uint64) + salt)
        cover = _allocate(least, (size - 1) * least + next_least, min(need, 2 * segments))
        out += [mix(sums + tag), mix(sums[segment] - member + tag[segment])]
        lookups += [cover > 0, cover[segment] > 1]
        whole.append(out[-2][held])
    return np.concatenate(out), np.concatenate(lookups), np.sort(np.concatenate(whole))[:PILOTS]


def _matched(sets: DataFrame, percent: int, match: Callable[..., dict[str, np.ndarray]], schema: str, pilots: bool = False) -> DataFrame:
    """What ``match`` finds among the subsets of all ``sets``, or among their pilots only.

    It gets one range of signatures at a time: the entries in order of signature, label
    and owner, as (start of each signature, wanted, owners, labels).
    """
    buckets = 4 * int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = (np.arange(1, buckets, dtype=np.float64) / buckets * 2.0**64).astype(np.uint64)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "shared", 2 << 20, rows=30_000):
            parts = []
            rows = zip(batch.column("total").to_pylist(), batch.column("shared"), batch.column("spread"))
            for i, (total, shared, spread) in enumerate(rows):
                found, wanted, first = signatures(total, shared.values.to_numpy().astype(np.uint64), spread.values.to_numpy(), percent)
                if pilots:
                    # Mixed again, so that the smallest signatures spread over all buckets.
                    found, wanted = mix(first), np.ones(len(first), bool)
                parts.append((found >> LOW << LOW) | (np.uint64(i << 1) | wanted.astype(np.uint64)))
            entries = np.sort(np.concatenate(parts))
            rows_of = ((entries & MANY) >> np.uint64(1)).astype(np.int64)
            owners, labels = (batch.column(c).to_numpy()[rows_of] for c in ("owner", "label"))
            edges = np.concatenate([[0], np.searchsorted(entries, cuts), [len(entries)]])
            out = [(b, *(x[s:e].tobytes() for x in (entries, owners, labels))) for b, (s, e) in enumerate(zip(edges, edges[1:])) if e > s]
            yield pa.record_batch([pa.array(c) for c in zip(*out)], names=["bucket", "entries", "owners", "labels"])

    def read(table: pa.Table) -> pa.Table:
        kinds = {"entries": np.uint64, "owners": np.int64, "labels": np.int64}
        entries, owners, labels = (np.concatenate([np.frombuffer(x, t) for x in table.column(c).to_pylist()]) for c, t in kinds.items())
        order = np.lexsort((owners, labels, entries >> LOW))
        keys = (entries >> LOW)[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        return pa.table(match(first, (entries[order] & np.uint64(1)).astype(bool), owners[order], labels[order]))

    packed = sets.mapInArrow(pack, "bucket long, entries binary, owners binary, labels binary")
    return packed.groupBy("bucket").applyInArrow(read, schema)


def _first_candidates(sets: DataFrame, percent: int) -> DataFrame:
    """One pair (``a``, ``b``) at most for each set ``b``: with the smallest set that shares a pilot with it."""

    def match(first: np.ndarray, wanted: np.ndarray, owners: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        heads = owners[np.repeat(first, np.diff(np.append(first, len(owners))))]
        order = np.lexsort((heads, owners))
        heads, owners = heads[order], owners[order]
        least = np.concatenate([[True], owners[1:] != owners[:-1]]) & (heads != owners)
        return {"a": heads[least], "b": owners[least]}

    alone = sets.withColumn("label", F.col("owner"))
    return _matched(alone, percent, match, "a long, b long", pilots=True).groupBy("b").agg(F.min("a").alias("a"))


def _candidates(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) of sets with different labels (``label_a``, ``label_b``) that share a looked-up subset.

    Subsets with more than ``CROWD`` sets give one pair for each two labels that their
    first set and another one have; these are marked ``crowded``.
    """

    def match(first: np.ndarray, wanted: np.ndarray, owners: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        size = np.diff(np.append(first, len(owners)))
        useful = np.logical_or.reduceat(wanted, first) & (labels[first] != labels[first + size - 1])
        kept = np.repeat(useful, size)
        wanted, owners, labels, size = wanted[kept], owners[kept], labels[kept], size[useful]
        subset, head = np.repeat(np.arange(len(size)), size), np.repeat(np.cumsum(size) - size, size)
        crowd = np.repeat(size > CROWD, size)
        new = np.flatnonzero(crowd[1:] & (labels[1:] != labels[:-1]) & (subset[1:] == subset[:-1])) + 1
        new = new[np.unique(np.stack([labels[head[new]], labels[new]]), axis=1, return_index=True)[1]]
        left, right = [head[new]], [new]
        for step in range(1, CROWD):
            near = ~crowd[step:] & (subset[step:] == subset[:-step]) & (wanted[step:] | wanted[:-step]) & (labels[step:] != labels[:-step])
            left.append(np.flatnonzero(near))
            right.append(left[-1] + step)
        i, j = np.concatenate(left), np.concatenate(right)
        pairs = np.unique(np.stack([owners[i], owners[j], labels[i], labels[j], crowd[i]]), axis=1)
        return dict(zip(("a", "b", "label_a", "label_b"), pairs)) | {"crowded": pairs[4].astype(bool)}

    found = _matched(sets, percent, match, "a long, b long, label_a long, label_b long, crowded boolean")
    each = F.when(~F.col("crowded"), F.struct("a", "b")).alias("each")
    one = found.groupBy("label_a", "label_b", "crowded", each).agg(F.min(F.struct("a", "b")).alias("pair"))
    return one.select("pair.a", "pair.b", "label_a", "label_b", "crowded")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose exact Jaccard similarity reaches the threshold."""
    columns = pairs.columns
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("owner").alias(side), F.col("total").alias(f"n_{side}"), F.col("shared").alias(f"s_{side}")), side)
    both = F.size(F.array_intersect("s_a", "s_b"))
    return pairs.withColumn("both", both).where(100 * F.col("both") >= percent * (F.col("n_a") + F.col("n_b") - F.col("both"))).select(*columns)


def _renamed(frame: DataFrame, column: str, classes: DataFrame) -> DataFrame:
    """``frame`` with each value of ``column`` that is a node of ``classes`` replaced by its component."""
    names = classes.select(F.col("node").alias(column), F.col("component").alias("renamed"))
    return frame.join(names, column, "left").withColumn(column, F.coalesce("renamed", column)).drop("renamed")


def links_in_crowds(sets: DataFrame, percent: int) -> DataFrame:
    """Links between different ``label`` values inside each ``crowd``, as pairs of labels.

    A crowd is cut into blocks of bounded size. Each pair of blocks is one group, whose
    intersections come from a matrix product over the members both blocks hold.
    """
    size = F.ceil(F.greatest(F.count(F.lit(1)) / 1500, F.sum(F.size("shared")) / 1_000_000)).alias("blocks")
    crowds = sets.groupBy("crowd").agg(size, F.min("label").alias("least"), F.max("label").alias("most")).where("least != most").select("crowd", "blocks")
    block = F.pmod(F.xxhash64("owner"), F.col("blocks"))
    dealt = sets.join(crowds, "crowd").withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumn("left", F.least("block", "other")).withColumn("right", F.greatest("block", "other"))

    def compare(table: pa.Table) -> pa.Table:
        left, right = table.column("left")[0].as_py(), table.column("right")[0].as_py()
        sides = [_members(table.filter(pyarrow.compute.equal(table.column("block"), b))) for b in (left, right)]
        (n_a, label_a, row_a, hash_a), (n_b, label_b, row_b, hash_b) = sides
        universe = np.intersect1d(hash_a, hash_b)
        both = np.zeros((len(n_a), len(n_b)), np.float32)
        for start in range(0, len(universe), 4096):
            part = universe[start : start + 4096]
            grids = []
            for n, row, hashes in ((n_a, row_a, hash_a), (n_b, row_b, hash_b)):
                at = np.minimum(np.searchsorted(part, hashes), len(part) - 1)
                held = part[at] == hashes
                grid = np.zeros((len(n), len(part)), np.float32)
                grid[row[held], at[held]] = 1
                grids.append(grid)
            both += grids[0] @ grids[1].T
        linked = (100 + percent) * both >= percent * (n_a[:, None] + n_b[None, :])
        i, j = np.nonzero(linked & (label_a[:, None] != label_b[None, :]))
        pairs = np.unique(np.sort(np.stack([label_a[i], label_b[j]]), axis=0), axis=1)
        return pa.table({"a": pairs[0], "b": pairs[1]})

    return dealt.groupBy("crowd", "left", "right").applyInArrow(compare, "a long, b long")


def _members(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Set sizes and labels of a block, and its members with the row each is in."""
    shared = table.column("shared").combine_chunks()
    lengths = np.diff(shared.offsets.to_numpy())
    return table.column("total").to_numpy(), table.column("label").to_numpy(), np.repeat(np.arange(len(lengths)), lengths), shared.flatten().to_numpy()


def _shared_sets(docs: DataFrame, rows: DataFrame, width: int, percent: int) -> DataFrame:
    """Each distinct set (``owner``, ``total``) that can reach the threshold, with the members other sets hold too."""

    def hashes_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return _sets(batch.column("text"), width)

    copies = rows.groupBy(F.col("set_key").alias("owner")).agg(F.count(F.lit(1)).cast("int").alias("copies")).where("copies > 1")
    sets = shared_hashes(docs.select("text"), hashes_of, "text", percent / 100).dropDuplicates(["owner"])
    sets = sets.join(copies, "owner", "left").withColumn("copies", F.coalesce("copies", F.lit(1)))
    sets = sets.withColumn("shared", F.filter("shared", lambda _, i: F.col("spread")[i] > F.col("copies"))).withColumn("spread", F.filter("spread", lambda n: n > F.col("copies")))
    return sets.where(100 * F.size("shared") >= percent * F.col("total")).drop("copies")


def linked_sets(docs: DataFrame, rows: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Classes of similar texts: each ``set_key`` that may be linked with the key of its ``component``.

    ``rows`` is what ``shingle_sets`` gives for ``docs``.
    """
    sets = stored(_shared_sets(docs, rows, width, percent), "sets")
    copies = components(_verified(_first_candidates(sets, percent), sets, percent))
    labels = stored(_renamed(sets.select("owner", F.col("owner").alias("label")), "label", copies), "labels")
    found = stored(_candidates(sets.join(labels, "owner"), percent), "candidates")
    merged = components(_verified(found, sets, percent).select(F.col("label_a").alias("a"), F.col("label_b").alias("b")))
    labels = _renamed(labels, "label", merged)
    crowded = _renamed(_renamed(found.where("crowded").select(F.col("label_a").alias("a"), F.col("label_b").alias("b")), "a", merged), "b", merged)
    crowds = components(crowded)
    if not crowds.isEmpty():
        crowds = labels.join(crowds.select(F.col("node").alias("label"), F.col("component").alias("crowd")), "label")
        across = links_in_crowds(stored(sets.join(crowds, "owner"), "crowds"), percent)
        labels = _renamed(labels, "label", components(across))
    return labels.select(F.col("owner").alias("set_key"), F.col("label").alias("component"))


def similar_documents(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id it is linked with.

    Two texts link when ``100 * intersection >= percent * union`` of their sets of
    runs of ``width`` words (lower-cased A-Z, split at ASCII white space). A text with
    fewer words has its whole sequence as its only run. Null, empty and blank texts
    have no runs and link with nothing. Equal texts link. Repeated rows are kept, and a
    row without id takes no part in the choice of the smallest one.
    """
    rows = stored(shingle_sets(docs, width), "shingles")
    classes = linked_sets(docs, rows, width, percent)
    joined = rows.where("set_key != 0").join(classes, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    joined = stored(joined.select("doc_id", "n_shingles", "component"), "classes")
    least = joined.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    linked = joined.join(least, "component").select("doc_id", "n_shingles", "component_id")
    return linked.union(rows.where("set_key = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the smallest id among its near duplicates."""
    return similar_documents(documents(spark, data_dir))
