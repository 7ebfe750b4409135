"""Hashed n-gram indicators of texts, and labelled rows to learn from."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tallyspark.llm.textbytes import LOWER, SpanHasher, list_array, mix, slices, text_bytes

# Bytes are white space, part of a word (letters, digits, anything beyond ASCII) or a symbol.
KIND = np.full(256, 2, np.uint8)
KIND[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 0
KIND[list(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz") + list(range(128, 256))] = 1


def term_indicators(column: pa.Array, dims: int, pairs: bool = False, stems: tuple[int, ...] = (), lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, feature) pairs, ordered by text; a feature is a hashed term or pair of neighbours.

    Terms are runs of word bytes or of symbols. A term equal to the one before it
    gives one common feature as a pair, so repetition shows whatever the term.
    ``stems`` adds the first so many bytes of every longer word, for inflected forms.
    """
    data, offsets = text_bytes(column)
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    data = LOWER[data] if lower else data
    kind = KIND[data]
    new = np.ones(len(data), bool)
    new[1:] = kind[1:] != kind[:-1]
    new[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(data))
    term = kind[starts] > 0
    starts, ends = starts[term], ends[term]
    texts = np.searchsorted(offsets, starts, side="right") - 1
    hashes = SpanHasher(data)(starts, ends)
    for size in stems:
        long = (ends - starts > size) & (kind[starts] == 1)
        hashes = np.concatenate([hashes, mix(SpanHasher(data)(starts[long], starts[long] + size) + np.uint64(size))])
        texts = np.concatenate([texts, texts[: len(long)][long]])
    if pairs and len(hashes):
        next_to = texts[1:] == texts[:-1]
        joint = np.where(hashes[1:] == hashes[:-1], np.uint64(1), mix(hashes[:-1] * np.uint64(3) + hashes[1:]))
        hashes, texts = np.concatenate([hashes, joint[next_to]]), np.concatenate([texts, texts[1:][next_to]])
    found = np.unique(texts.astype(np.int64) * dims + (hashes % np.uint64(dims)).astype(np.int64))
    return found // dims, found % dims


def labelled_indicators(docs: DataFrame, labels: DataFrame, label: str, dims: int, limit: int, **terms) -> DataFrame:
    """``doc_id``, ``label`` and ``features`` of about ``limit`` documents with a label of 0 or 1 at most.

    They are chosen by a hash of their id before any text is read, so the choice does
    not depend on partitions or order, and the labels that go to all tasks stay few.
    ``terms`` are the options of ``term_indicators``. A document labelled more than
    once takes the larger label.
    """
    known = labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    share = min(1.0, limit / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < max(int(share * 1_000_000), 1))
    joined = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, features = term_indicators(batch.column("text"), dims, **terms)
            ends = np.concatenate([[0], np.cumsum(np.bincount(texts, minlength=batch.num_rows))])
            yield pa.record_batch([batch.column("doc_id"), batch.column("label"), list_array(features.astype(np.int32), ends)], names=["doc_id", "label", "features"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return joined.select("doc_id", "label", "text").mapInArrow(extract, f"doc_id {kind}, label int, features array<int>")


def class_counts(labels: np.ndarray, offsets: np.ndarray, features: np.ndarray, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """How many rows of each class hold each feature, and how many rows each class has."""
    per_feature = np.repeat(labels.astype(np.int8), np.diff(offsets))
    held = [np.bincount(features[per_feature == label], minlength=dims) for label in (0, 1)]
    return np.stack(held, axis=1).astype(float), np.bincount(labels, minlength=2).astype(float)


def contrast(held: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """By how many standard errors the share of each feature differs between the classes."""
    shares = held / np.maximum(rows, 1)
    common = held.sum(axis=1) / max(rows.sum(), 1)
    return (shares[:, 1] - shares[:, 0]) / np.sqrt(np.maximum(common * (1 - common), 1e-12) * (1 / np.maximum(rows, 1)).sum())


def fit_in_one_task(rows: DataFrame, fit: Callable[[np.ndarray, np.ndarray, np.ndarray], bytes]) -> bytes:
    """Run ``fit(labels, offsets, features)`` in one task over labelled rows of bounded number."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        features = table.column("features").combine_chunks()
        model = fit(table.column("label").to_numpy(), features.offsets.to_numpy().astype(np.int64), features.values.to_numpy().astype(np.int64))
        return pa.table({"model": pa.array([model], pa.binary())})

    found = rows.withColumn("_all", F.lit(0)).groupBy("_all").applyInArrow(run, "model binary").first()
    return fit(np.zeros(0, np.int64), np.zeros(1, np.int64), np.zeros(0, np.int64)) if found is None else bytes(found.model)


def score_texts(docs: DataFrame, score: Callable[[np.ndarray, np.ndarray, int], np.ndarray], dims: int, **terms) -> DataFrame:
    """``docs`` with a column ``score``, from the (row, feature) pairs of each slice of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, features = term_indicators(batch.column("text"), dims, **terms)
            scored = pa.array(score(rows, features, batch.num_rows).astype(np.float64))
            yield pa.RecordBatch.from_arrays([*batch.columns, scored], names=[*batch.schema.names, "score"])

    docs = docs.drop("score")
    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField("score", DoubleType())]))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, by their id, whose labels no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))
