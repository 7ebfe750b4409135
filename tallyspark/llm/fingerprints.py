"""Similarity digests of documents from hashed byte triplets.

Near-equal texts get near-equal digests. Each text counts its byte triplets in
hashed buckets; the digest says for every bucket in which quartile of the text's
own counts it lies (two bits), after one byte for the length on a log scale. Two
digests are compared bucket by bucket, with a bounded difference.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.tables import documents
from tallyspark.llm.textbytes import slices, text_bytes

BUCKETS = 512
# Distances from a byte to the two others of its triplets.
TRIPLETS = [(1, 2), (1, 3), (2, 4), (3, 5)]
# Mean difference of two unrelated digests per bucket; more counts as this much.
UNRELATED = 1.25


def quartile_codes(texts: pa.Array) -> np.ndarray:
    """One row per text: the code of its length, then the quartile (0 to 3) of each bucket."""
    data, offsets = text_bytes(texts)
    n, lengths = len(offsets) - 1, np.diff(offsets)
    owner = np.repeat(np.arange(n, dtype=np.int64) * BUCKETS, lengths)
    ends = np.repeat(offsets[1:], lengths)
    at, wide = np.arange(len(data)), data.astype(np.uint32)
    counts = np.zeros(n * BUCKETS, np.int64)
    for k, (second, third) in enumerate(TRIPLETS):
        size = max(len(data) - third, 0)
        inside = at[:size] + third < ends[:size]
        mixed = (wide[:size] | (wide[second : second + size] << 8) | (wide[third : third + size] << 16)) * np.uint32(2654435761) + np.uint32(k * 374761393)
        mixed = (mixed ^ (mixed >> 15)) * np.uint32(2246822519)
        counts += np.bincount((owner[:size] + (mixed >> 23))[inside], minlength=n * BUCKETS)
    counts = counts.reshape(n, BUCKETS)
    ranked = np.sort(counts, axis=1)[:, [BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4]]
    quartiles = (counts[:, :, None] > ranked[:, None, :]).sum(axis=2)
    size_codes = np.minimum(np.round(8 * np.log2(lengths + 1)), 255)
    return np.concatenate([size_codes[:, None], quartiles], axis=1).astype(np.uint8)


def digests(codes: np.ndarray) -> list[str]:
    """The codes as lowercase hex text: two digits for the length, then four buckets a byte."""
    packed = (codes[:, 1:].reshape(len(codes), -1, 4) << np.array([6, 4, 2, 0], np.uint8)).sum(axis=2).astype(np.uint8)
    return [row.tobytes().hex() for row in np.concatenate([codes[:, :1], packed], axis=1)]


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """From 0 (unrelated) to 1 (equal digests), row by row."""
    apart = np.abs(a[:, 1:].astype(np.int16) - b[:, 1:]).sum(axis=1) / (UNRELATED * BUCKETS)
    length = np.abs(a[:, 0].astype(np.int16) - b[:, 0]) / 255
    return np.clip(1 - 0.95 * np.minimum(apart, 1) - 0.05 * length, 0, 1)


def _with_followers(docs: DataFrame) -> DataFrame:
    """``docs`` dealt into ranges of ids and sorted, each range ending with a copy of the row after it.

    Columns ``cell`` and ``follows`` say which range a row is in and whether it is such a copy.
    """
    cells = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    steps = [(i + 1) / cells for i in range(cells)]
    cuts = np.unique(np.array(docs.agg(F.percentile_approx("doc_id", steps, 100 * cells)).first()[0] or [0], np.int64))
    largest = docs.agg(F.max("doc_id")).first()[0]
    cuts = np.append(cuts[cuts < largest], largest) if largest is not None else cuts

    @F.arrow_udf("int")
    def cell(ids: pa.Array) -> pa.Array:
        return pa.array(np.minimum(np.searchsorted(cuts, ids.fill_null(int(cuts[0])).to_numpy(zero_copy_only=False)), len(cuts) - 1).astype(np.int32))

    rows = docs.select("doc_id", "text").withColumn("cell", cell("doc_id"))
    own = F.struct("cell", F.lit(False).alias("follows"))
    after = F.struct(((F.col("cell") + 1) % len(cuts)).cast("int").alias("cell"), F.lit(True).alias("follows"))
    last = F.element_at(F.lit(cuts.tolist()), F.col("cell") + 1) == F.col("doc_id")
    dealt = rows.withColumn("place", F.explode(F.when(last, F.array(own, after)).otherwise(F.array(own)))).select("doc_id", "text", "place.*")
    return dealt.repartition("cell").sortWithinPartitions("cell", "follows", F.desc_nulls_last("doc_id"), "text")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Digest every text of ``docs`` (``doc_id`` long, ``text``) and an edited form of it.

    The edited text has its last half (rounded down, in code points) replaced by as
    many code points of the next document, or all it has. Next means by descending
    ``doc_id``; the first follows the last, and rows without id come last.
    ``near_edited`` and ``near_next`` are the likeness of a text's digest to that of
    its edited form and of the next document. A null text counts as empty. Equal
    texts have equal digests. Rows that share an id are ordered by their text.
    """
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def digest(cells: list, ids: list, texts: list[str], follows: list[bool]) -> pa.RecordBatch:
        """Rows of one slice; the last one only serves as the next of the row before."""
        after = [t if c == d else "" for t, c, d in zip(texts[1:], cells[1:], cells)]
        edited = [t[: len(t) - len(t) // 2] + a[: len(t) // 2] for t, a in zip(texts, after)]
        codes, edited_codes = quartile_codes(pa.array(texts, pa.large_string())), quartile_codes(pa.array(edited, pa.large_string()))
        own = [not f for f in follows[:-1]]
        sha = [hashlib.sha256(t.encode()).hexdigest() for t in edited]
        columns = [pa.array(ids[:-1], pa.int64()), pa.array([len(t) for t in texts[:-1]], pa.int64()), sha, digests(codes[:-1]), digests(edited_codes)]
        columns += [likeness(codes[:-1], edited_codes), likeness(codes[:-1], codes[1:])]
        return pa.record_batch([pa.array(c) if not isinstance(c, pa.Array) else c for c in columns], names=names).filter(pa.array(own, pa.bool_()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[list, list, list, list] = ([], [], [], [])
        for batch in slices(batches):
            found = [batch.column(c).to_pylist() for c in ("cell", "doc_id", "text", "follows")]
            found[2] = [t or "" for t in found[2]]
            held = tuple(a + b for a, b in zip(held, found))
            if len(held[0]) > 1:
                yield digest(*held)
                held = tuple(a[-1:] for a in held)
        if held[0]:
            yield digest(held[0] + [None], held[1] + [None], held[2] + [""], held[3] + [True])

    kinds = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return _with_followers(docs).mapInArrow(run, kinds)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of all documents, with their likeness to an edited form and to the next document."""
    return compare_with_edits(documents(spark, data_dir))
