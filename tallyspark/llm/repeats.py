"""Remove every byte run that an earlier document holds already, exactly.

A run counts from ``WINDOW`` bytes on. Each window has an anchor: the place in it
whose next ``GRAM`` bytes hash lowest. Equal windows have equal anchors, so

1. one exchange of anchor hashes finds the places that other documents may share;
2. neighbouring windows with one shared anchor form a piece of text, and pieces
   meet by anchor. Equal pieces need one look only;
3. different pieces with one anchor are compared through a suffix array, built in
   two stages: suffixes smaller than their successor are sorted directly, the
   others follow from them in one scan over the buckets of first bytes. Windows
   whose common prefix with a neighbour spans the whole window are repeats.

Exact copies of a whole text are told by their checksum before all this.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.exchange import LOW, shared_hashes
from tallyspark.llm.tables import documents, stored
from tallyspark.llm.textbytes import SLICE_BYTES, SpanHasher, mix, slices, text_bytes

WINDOW = 50
GRAM = 16


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes of ``text`` (uint8), in order of their first ``depth`` bytes at least."""
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    wide = np.append(text.astype(np.int16), -1)
    step = np.sign(wide[1:] - wide[:-1])
    at = np.where(step != 0, np.arange(n), n)
    smaller = step[np.minimum.accumulate(at[::-1])[::-1]] > 0  # than the suffix that starts one later
    direct = np.flatnonzero(smaller)
    width = -(-depth // 8) * 8
    padded = np.concatenate([text, np.zeros(width, np.uint8)])
    keys = np.lib.stride_tricks.sliding_window_view(padded, width)[direct].view(">u8").astype(np.uint64)
    direct = direct[np.lexsort(keys.T[::-1])]
    ends = np.searchsorted(text[direct], np.arange(257))
    larger: list[list[np.ndarray]] = [[] for _ in range(256)]
    larger[text[-1]].append(np.array([n - 1]))
    out = []

    def induce(found: np.ndarray, byte: int) -> np.ndarray:
        """Put the predecessors that are larger into their buckets; those in this bucket come back."""
        before = found[found > 0] - 1
        before = before[~smaller[before]]
        first = text[before]
        order = np.argsort(first, kind="stable")
        bounds = np.searchsorted(first[order], np.arange(257))
        for other in np.flatnonzero(np.diff(bounds)):
            if other != byte:
                larger[other].append(before[order[bounds[other] : bounds[other + 1]]])
        return before[first == byte]

    for byte in range(256):
        found = np.concatenate(larger[byte]) if larger[byte] else np.zeros(0, np.int64)
        while len(found):
            out.append(found)
            found = induce(found, byte)
        found = direct[ends[byte] : ends[byte + 1]]
        if len(found):
            out.append(found)
            induce(found, byte)
    return np.concatenate(out)


def common_prefixes(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Length of the common prefix of each suffix and the one before it in ``order``, up to ``depth``."""
    view = np.lib.stride_tricks.sliding_window_view(np.concatenate([text, np.zeros(depth, np.uint8)]), depth)
    out = np.zeros(len(order), np.int64)
    for start in range(1, len(order), 1 << 16):
        rows = order[start - 1 : start + (1 << 16)]
        differ = view[rows[1:]] != view[rows[:-1]]
        out[start : start + len(differ)] = np.where(differ.any(axis=1), differ.argmax(axis=1), depth)
    return out


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one anchor: first and last window start, and the anchor's hash."""
    empty = np.zeros(0, np.int64)
    if len(data) < WINDOW:
        return empty, empty, np.zeros(0, np.uint64)
    starts = np.arange(len(data) - GRAM + 1)
    least, place = SpanHasher(data)(starts, starts + GRAM), starts.astype(np.int32)
    hashes, covered = least, 1
    while covered < WINDOW - GRAM + 1:
        shift = min(covered, WINDOW - GRAM + 1 - covered)
        later = least[shift:] < least[:-shift]
        least, place = np.where(later, least[shift:], least[:-shift]), np.where(later, place[shift:], place[:-shift])
        covered += shift
    inside = np.zeros(len(place), bool)
    fits = np.zeros(len(data) + 1, np.int64)
    long = np.diff(offsets) >= WINDOW
    np.add.at(fits, offsets[:-1][long], 1)
    np.add.at(fits, offsets[1:][long] - WINDOW + 1, -1)
    inside[:] = np.cumsum(fits)[: len(place)] > 0
    windows = np.flatnonzero(inside)
    if not len(windows):
        return empty, empty, np.zeros(0, np.uint64)
    new = np.concatenate([[True], (place[windows[1:]] != place[windows[:-1]]) | (windows[1:] != windows[:-1] + 1)])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(windows)) - 1
    return windows[first], windows[last], mix(hashes[place[windows[first]]])  # the lowest hashes, spread evenly again


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the runs that begin at ``starts``, one run after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _squeezed(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, compressed: texts are shuffled twice here, and this halves what that takes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=1).compress
        for batch in slices(batches):
            texts = [squeeze(t) for t in batch.column("text").cast(pa.binary()).fill_null(b"").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array(texts, pa.binary())], names=["doc_id", "text"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, text binary")


def _restored(column: pa.Array) -> pa.Array:
    restore = zstandard.ZstdDecompressor().decompress
    return pa.array([restore(t) for t in column.to_pylist()], pa.large_binary())


def _pieces(docs: DataFrame, shared: DataFrame) -> DataFrame:
    """Pieces of text around shared anchors, packed per bucket of anchors.

    Of equal pieces in a slice only one of the earliest document is sent there, with
    the places of its ``twins``, the same text again in that document. Those of later
    documents are repeats already and travel in blocks without anchors, spread over
    all buckets.
    """
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in slices(batches, size=SLICE_BYTES // 2):
            data, offsets = text_bytes(_restored(batch.column("text")))
            first, last, hashes = anchors(data, offsets)
            text = np.searchsorted(offsets, first, side="right") - 1
            known = batch.column("shared")
            wanted = np.sort(np.repeat(np.arange(batch.num_rows, dtype=np.uint64), np.diff(known.offsets.to_numpy())) << np.uint64(48) | known.flatten().to_numpy().astype(np.uint64))
            own = text.astype(np.uint64) << np.uint64(48) | hashes >> LOW
            found = wanted[np.minimum(np.searchsorted(wanted, own), len(wanted) - 1)] == own
            first, last, hashes, text = first[found], last[found], hashes[found], text[found]
            sizes = last - first + WINDOW
            held.append((hashes, batch.column("doc_id").to_numpy()[text], first - offsets[text], last - first, data[_spread(first, sizes)]))
            if sum(len(h[-1]) for h in held) > 4 * SLICE_BYTES:
                yield pack(held)
                held = []
        if held:
            yield pack(held)

    def pack(held: list[tuple]) -> pa.RecordBatch:
        hashes, docs_of, begin, span, texts = [np.concatenate(c) for c in zip(*held)]
        sizes = span + WINDOW
        at = np.cumsum(sizes) - sizes
        content = SpanHasher(texts)(at, at + sizes)
        order = np.lexsort((docs_of, content, hashes))
        new = np.ones(len(order), bool)
        new[1:] = (content[order][1:] != content[order][:-1]) | (hashes[order][1:] != hashes[order][:-1])
        earliest = docs_of[order][np.flatnonzero(new)][np.cumsum(new) - 1] if len(order) else docs_of
        twins = np.flatnonzero(~new & (docs_of[order] == earliest)) if len(order) else order
        twins, lead = order[twins], (np.cumsum(new) - 1)[twins]
        known_repeats, order = order[docs_of[order] > earliest], order[new]
        numbers, rows = (docs_of, begin.astype(np.int32), span.astype(np.uint8)), []
        if len(known_repeats):
            rows.append((int(content[known_repeats[0]] % np.uint64(buckets)), b"", *[c[known_repeats].tobytes() for c in numbers], b"", b"", b""))
        edges = np.searchsorted(hashes[order] // np.uint64(2**64 // buckets + 1), np.arange(buckets + 1))
        squeeze = zstandard.ZstdCompressor(level=1).compress
        for b in np.flatnonzero(np.diff(edges)):
            part = order[edges[b] : edges[b + 1]]
            low, high = np.searchsorted(lead, edges[b : b + 2])
            again = (lead[low:high] - edges[b]).astype(np.int32).tobytes(), numbers[1][twins[low:high]].tobytes()
            rows.append((int(b), *[c[part].tobytes() for c in (hashes, *numbers)], squeeze(texts[_spread(at[part], sizes[part])].tobytes()), *again))
        return pa.record_batch([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 8, [pa.int64()] + [pa.binary()] * 7)], names=["bucket", "anchors", "docs", "starts", "spans", "texts", "twins", "twin_starts"])

    kinds = "bucket long, anchors binary, docs binary, starts binary, spans binary, texts binary, twins binary, twin_starts binary"
    return _squeezed(docs).join(shared, "doc_id").select("doc_id", "text", "shared").mapInArrow(pick, kinds)


def _repeats(table: pa.Table) -> pa.Table:
    """Byte ranges (``doc_id``, ``start``, ``stop``) that an earlier document holds, from all pieces of a bucket."""
    done, left, restore, n = [], [], zstandard.ZstdDecompressor().decompress, 0
    for row in table.to_pylist():
        numbers = [np.frombuffer(row[name], kind).astype(np.int64) for name, kind in (("docs", np.int64), ("starts", np.int32), ("spans", np.uint8))]
        if row["anchors"]:
            twins, twin_starts = (np.frombuffer(row[name], np.int32).astype(np.int64) for name in ("twins", "twin_starts"))
            left.append((np.frombuffer(row["anchors"], np.uint64), *numbers, twins + n, twin_starts, restore(row["texts"])))
            n += len(numbers[0])
        else:
            done.append(np.stack([numbers[0], numbers[1], numbers[1] + numbers[2] + WINDOW]))
    if left:
        *columns, texts = zip(*left)
        hashes, docs, starts, spans, twins, twin_starts = [np.concatenate(c) for c in columns]
        text, sizes = np.frombuffer(b"".join(texts), np.uint8), spans + WINDOW
        at, order = np.cumsum(sizes) - sizes, np.argsort(hashes, kind="stable")
        held = np.bincount(twins, minlength=n)
        first = np.cumsum(held) - held
        # A few anchors at a time, so that memory does not grow with the bucket.
        new = np.concatenate([[True], hashes[order][1:] != hashes[order][:-1]])
        turn = (np.cumsum(sizes[order]) // SLICE_BYTES)[np.flatnonzero(new)[np.cumsum(new) - 1]]
        for part in np.split(order, np.flatnonzero(np.diff(turn)) + 1):
            again = np.repeat(np.arange(len(part)), held[part]), twin_starts[_spread(first[part], held[part])]
            done += _compare_pieces(hashes[part], docs[part], starts[part], spans[part], text[_spread(at[part], sizes[part])], *again)
    found = np.concatenate(done, axis=1)
    return pa.table({"doc_id": found[0], "start": found[1], "stop": found[2]})


def _compare_pieces(hashes: np.ndarray, docs: np.ndarray, starts: np.ndarray, spans: np.ndarray, text: np.ndarray, twins: np.ndarray, twin_starts: np.ndarray) -> list[np.ndarray]:
    """Ranges (document, start, stop) repeated among pieces; ``text`` holds the pieces one after another.

    The pieces numbered in ``twins`` stand at ``twin_starts`` in their document too.
    """
    at = np.cumsum(spans + WINDOW) - spans - WINDOW
    contents = SpanHasher(text)(at, at + spans + WINDOW)
    hashes, docs, spans, at, contents = (np.concatenate([c, c[twins]]) for c in (hashes, docs, spans, at, contents))
    starts = np.concatenate([starts, twin_starts])
    order = np.lexsort((contents, hashes))
    same = np.concatenate([[False], (contents[order][1:] == contents[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])])
    kind = np.cumsum(~same) - 1
    head = np.flatnonzero(~same)
    earliest = np.minimum.reduceat(docs[order], head)
    later = order[docs[order] > earliest[kind]]
    out = [np.stack([docs[later], starts[later], starts[later] + spans[later] + WINDOW])]

    lead = order[head]  # one piece of each content
    new = np.concatenate([[True], hashes[lead][1:] != hashes[lead][:-1]])
    group = np.cumsum(new) - 1
    mixed = np.flatnonzero(np.bincount(group)[group] > 1)
    if len(mixed):
        sizes = spans[lead[mixed]] + WINDOW
        begins = np.cumsum(sizes) - sizes
        joined = text[_spread(at[lead[mixed]], sizes)]
        piece = np.repeat(np.arange(len(mixed)), sizes)
        place = np.arange(len(joined)) - begins[piece]
        suffixes = suffix_array(joined, WINDOW)
        suffixes = suffixes[place[suffixes] <= spans[lead[mixed]][piece[suffixes]]]
        run = np.cumsum(common_prefixes(joined, suffixes, WINDOW) < WINDOW) - 1
        first_doc = np.minimum.reduceat(earliest[mixed][piece[suffixes]], np.flatnonzero(np.concatenate([[True], run[1:] != run[:-1]])))
        repeated = np.zeros(len(joined) + 1, bool)
        repeated[suffixes] = first_doc[run] < earliest[mixed][piece[suffixes]]
        # Every row with the earliest document of such a content loses these windows too.
        edge = np.flatnonzero(repeated[:-1] & ~np.concatenate([[False], repeated[:-2] & (piece[1:] == piece[:-1])]))
        stop = np.flatnonzero(repeated[:-1] & ~(repeated[1:] & np.append(piece[1:] == piece[:-1], False)))
        rows = order[docs[order] == earliest[kind]]
        kinds = kind[docs[order] == earliest[kind]]
        low, high = np.searchsorted(mixed[piece[edge]], kinds), np.searchsorted(mixed[piece[edge]], kinds, side="right")
        which = np.repeat(np.arange(len(rows)), high - low)
        hit = np.arange(len(which)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[which]
        out.append(np.stack([docs[rows][which], starts[rows][which] + place[edge[hit]], starts[rows][which] + place[stop[hit]] + WINDOW]))
    return out


def _copies(docs: DataFrame) -> DataFrame:
    """Documents with exact copies: ``doc_id``, ``size`` in bytes, how many ``copies`` with itself, and whether it is ``later`` than one."""
    sized = docs.select("doc_id", F.md5("text").alias("print"), F.octet_length("text").cast("long").alias("size"))
    prints = stored(sized.where(f"size >= {WINDOW}"), "prints")
    first = prints.groupBy("print").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return prints.join(first, "print").select("doc_id", "size", F.col("n").cast("int").alias("copies"), (F.col("doc_id") > F.col("first")).alias("later")).distinct()


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``ranges``: start and stop, in turn, of byte ranges that earlier documents hold.

    Ranges may overlap. Rows that share a ``doc_id`` (long) must be equal.
    """
    copies = stored(_copies(docs), "copies")

    def hashes_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data, offsets = text_bytes(batch.column("text"))
        first, _, hashes = anchors(data, offsets)
        return batch.column("doc_id").to_numpy(), np.searchsorted(offsets, first, side="right") - 1, hashes

    shared = shared_hashes(docs, hashes_of, "text").select(F.col("owner").alias("doc_id"), "shared", "spread")
    shared = shared.dropDuplicates(["doc_id"]).join(copies, "doc_id", "left").where("later is null or not later")
    others = F.filter("shared", lambda _, i: F.col("spread")[i] > F.coalesce("copies", F.lit(1)))
    shared = shared.select("doc_id", others.alias("shared")).where(F.size("shared") > 0)
    found = _pieces(docs, shared).groupBy("bucket").applyInArrow(_repeats, "doc_id long, start long, stop long")
    found = found.union(copies.where("later").select("doc_id", F.lit(0).cast("long"), "size"))
    return found.groupBy("doc_id").agg(F.flatten(F.collect_list(F.array("start", "stop"))).alias("ranges"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id`` long, ``text``): its bytes without those that an earlier document holds.

    Returns ``doc_id``, ``kept`` (binary: a cut can fall inside a character), ``n_bytes``,
    ``n_removed`` and ``n_spans``. A byte goes if a string of 50 bytes that covers it
    also starts in a document with a smaller id. A null text counts as empty. Rows
    without id keep their text. Rows that share an id must be equal; each then loses
    the same bytes.
    """
    ranges = repeated_ranges(docs.where("doc_id is not null").select("doc_id", "text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SLICE_BYTES // 2):
            data, offsets = text_bytes(_restored(batch.column("text")))
            depth = np.zeros(len(data) + 1, np.int64)
            found = batch.column("ranges")
            of = np.repeat(np.arange(batch.num_rows), np.diff(found.offsets.to_numpy()) if len(found) else 0)
            ends = found.flatten().to_numpy() + offsets[of]
            np.add.at(depth, ends[::2], 1)
            np.add.at(depth, ends[1::2], -1)
            gone = np.cumsum(depth)[:-1] > 0
            opens = gone & ~np.concatenate([[False], gone[:-1]])
            heads = offsets[:-1][offsets[:-1] < offsets[1:]]
            opens[heads] = gone[heads]
            totals, runs = (np.concatenate([[0], np.cumsum(x)])[offsets] for x in (gone, opens))
            kept = [data[s:e][~gone[s:e]].tobytes() for s, e in zip(offsets, offsets[1:])]
            yield pa.record_batch([batch.column("doc_id"), pa.array(kept, pa.binary()), pa.array(np.diff(offsets)), pa.array(np.diff(totals)), pa.array(np.diff(runs))], names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    joined = _squeezed(docs).join(ranges, "doc_id", "left").withColumn("ranges", F.coalesce("ranges", F.array().cast("array<long>")))
    return joined.mapInArrow(cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def exact_substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document once bytes repeated from earlier ones are removed."""
    kept = without_repeats(documents(spark, data_dir))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
