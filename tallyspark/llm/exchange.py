"""Find the hashes that several owners share, without a row per hash.

Near-duplicate search asks one question again and again: which of an owner's
hashes (word runs, set signatures, line bands, text anchors) occur with another
owner too? Most occur once. Here each task packs the hashes of a slice of rows
into one sorted block per bucket, the buckets are matched in parallel, and only
what is shared travels back. A slice sends each hash once however many of its
rows hold it, so a hash that a third of all rows share stays a small part of its
bucket.

Blocks hold 48 bits of each hash beside a 16-bit row number. Two different
hashes that agree in these bits count as shared, which callers must allow for
(they verify what they find).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tallyspark.llm.textbytes import list_array, slices

OWN, FOUND = 0, 1
MANY = np.uint64(0xFFFF)  # in place of a row number: several rows of the slice hold the hash
LOW = np.uint64(16)

# What a packed slice or an answer looks like on its way.
PACKED = "bucket int, slice long, kind int, entries binary, counts binary, owners binary, totals binary"

HashesOf = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]


def shared_hashes(source: DataFrame, hashes_of: HashesOf, size_column: str, min_share: float = 0.0, slice_bytes: int = 8 << 20) -> DataFrame:
    """Per owner: ``total`` hashes, those ``shared`` with another row, and how many rows hold each (``spread``).

    ``hashes_of`` maps a batch to (owner per row as int64, row index per hash,
    hashes as uint64). Owners below ``min_share`` shared hashes, or with none, are
    left out. ``spread`` is at least 2. An owner on several rows gives several
    rows. Use a source whose row order is fixed, such as a table scan, so that a
    task that runs again packs the same slices. ``slice_bytes`` bounds the bytes of
    ``size_column`` in a slice.
    """
    buckets = 4 * int(source.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = (np.arange(1, buckets, dtype=np.float64) / buckets * 2.0**64).astype(np.uint64)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for number, batch in enumerate(slices(batches, size_column, slice_bytes)):
            name = (task << 24) + number
            owners, entries = _entries(batch, size_column, hashes_of)
            totals = np.bincount((entries & MANY).astype(np.int64), minlength=len(owners)).astype(np.uint32)
            first = _first_of_each(entries >> LOW)
            held = np.diff(np.append(first, len(entries))).astype(np.uint32)
            local = entries[np.repeat(held > 1, held)]
            sent = entries[first]
            sent[held > 1] |= MANY
            del entries, first  # a task should not hold them beside the packed blocks
            edges = np.concatenate([[0], np.searchsorted(sent, cuts), [len(sent)]])
            out = [(name % buckets, name, OWN, local.tobytes(), b"", owners.astype(np.int64).tobytes(), totals.tobytes())]
            for b in np.flatnonzero(np.diff(edges)):
                part = slice(edges[b], edges[b + 1])
                out.append((int(b), name, FOUND, sent[part].tobytes(), held[part][held[part] > 1].tobytes(), b"", b""))
            yield _batch(out)

    def match(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        out = [tuple(r.values()) for r in rows if r["kind"] == OWN]
        blocks = [r for r in rows if r["kind"] == FOUND]
        if blocks:
            parts = [np.frombuffer(r["entries"], np.uint64) for r in blocks]
            entries = np.concatenate(parts)
            held = np.ones(len(entries), np.int64)
            held[(entries & MANY) == MANY] = np.concatenate([np.frombuffer(r["counts"], np.uint32) for r in blocks])
            keys = entries >> LOW
            order = np.argsort(keys, kind="stable")
            ranked = keys[order]
            first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
            spread = np.empty(len(entries), np.int64)
            spread[order] = np.repeat(np.add.reduceat(held[order], first), np.diff(np.append(first, len(ranked))))
            start = 0
            for r, part in zip(blocks, parts):
                known = spread[start : start + len(part)]
                start += len(part)
                if (known > 1).any():
                    out.append((r["bucket"], r["slice"], FOUND, part[known > 1].tobytes(), known[known > 1].astype(np.uint32).tobytes(), b"", b""))
        return pa.Table.from_batches([_batch(out)])

    def unpack(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        own = next(r for r in rows if r["kind"] == OWN)
        owners, totals = np.frombuffer(own["owners"], np.int64), np.frombuffer(own["totals"], np.uint32)
        entries = np.concatenate([np.frombuffer(r["entries"], np.uint64) for r in rows if r["kind"] == FOUND] or [np.zeros(0, np.uint64)])
        spread = np.concatenate([np.frombuffer(r["counts"], np.uint32) for r in rows if r["kind"] == FOUND] or [np.zeros(0, np.uint32)])
        many = (entries & MANY) == MANY
        order = np.argsort(entries[many])
        local = np.frombuffer(own["entries"], np.uint64)
        at = order[np.searchsorted(entries[many][order], local | MANY)] if len(local) else np.zeros(0, np.int64)
        entries, spread = np.concatenate([entries[~many], local]), np.concatenate([spread[~many], spread[many][at]])
        index = (entries & MANY).astype(np.int64)
        order = np.lexsort((entries, index))
        found = np.bincount(index, minlength=len(owners))
        kept = (found > 0) & (found >= min_share * totals)
        order = order[kept[index[order]]]
        ends = np.concatenate([[0], np.cumsum(found[kept])])
        return pa.table(
            {
                "owner": owners[kept],
                "total": totals[kept].astype(np.int64),
                "shared": list_array((entries[order] >> LOW).astype(np.int64), ends),
                "spread": list_array(spread[order].astype(np.int32), ends),
            }
        )

    packed = source.mapInArrow(pack, PACKED)
    answered = packed.groupBy("bucket").applyInArrow(match, PACKED)
    return answered.groupBy("slice").applyInArrow(unpack, "owner long, total long, shared array<long>, spread array<int>")


def _entries(batch: pa.RecordBatch, size_column: str, hashes_of: HashesOf) -> tuple[np.ndarray, np.ndarray]:
    """Owners of a slice and its sorted (hash, row) entries, hashed a small piece at a time to bound memory."""
    owners, parts, start = [], [], 0
    for piece in slices([batch], size_column):
        own, rows, hashes = hashes_of(piece)
        owners.append(own)
        parts.append((hashes >> LOW << LOW) | (rows + start).astype(np.uint64))
        start += piece.num_rows
    entries = np.concatenate(parts)
    parts.clear()
    entries.sort()
    return np.concatenate(owners), entries[_first_of_each(entries)]


def _first_of_each(ranked: np.ndarray) -> np.ndarray:
    """Where each distinct value of a sorted array begins."""
    new = np.ones(len(ranked), bool)
    np.not_equal(ranked[1:], ranked[:-1], out=new[1:])
    return np.flatnonzero(new)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.binary()]
    names = ["bucket", "slice", "kind", "entries", "counts", "owners", "totals"]
    columns = list(zip(*rows)) or [[]] * len(kinds)
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)
