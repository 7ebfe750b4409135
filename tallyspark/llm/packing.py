"""Pack tokenized documents into sequences of fixed length with next to no padding.

A document is cut into full windows and a rest. The rests are packed by minimum
slack: for the longest rest left, a subset-sum search over the other lengths
finds the multiset that fills the window best. The search keeps the reachable
sums as the bits of one number per length and walks back through them to count
what was used. Only the number of pieces per length enters, so one found filling
serves many windows at once, and the plan stays small however many documents
there are.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tallyspark.llm.tables import documents, stored
from tallyspark.llm.textbytes import SPACE, SpanHasher, slices, text_bytes

CAPACITY = 1024
END = 0  # the id after each document

# How the vocabulary's texts are split before merging: contractions, words, numbers, symbols, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Texts that are one id each, whatever stands around them.
ADDED = {"<|endoftext|>": 50256}

# First bytes of white space beyond ASCII in UTF-8.
MAY_BE_SPACE = SPACE.copy()
MAY_BE_SPACE[[0xC2, 0xE1, 0xE2, 0xE3]] = True


class BatchEncoder:
    """Byte-pair ids of many texts, encoding each distinct word of them once."""

    def __init__(self, rank_file: str):
        import tiktoken

        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=ADDED)
        ranks |= {token.encode(): i for token, i in ADDED.items()}
        self.token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.token_bytes[list(ranks.values())] = [len(token) for token in ranks]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row and the n + 1 offsets of the texts in them.

        A space before anything but white space always begins a new token, so the
        texts are cut there and the distinct parts encoded as one text. Only a space
        before an added token may belong to the white space before it.
        """
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        cut = np.zeros(len(data), bool)
        cut[:-1] = (data[:-1] == 0x20) & ~MAY_BE_SPACE[data[1:]]
        cut[offsets[1:-1][offsets[1:-1] > 0] - 1] = False
        raw = data.tobytes()
        added = [found.start() for token in ADDED for found in re.finditer(re.escape(token.encode()), raw)]
        cut[[at - 1 for at in added if at]] = False
        encode = partial(self.encoding.encode, allowed_special="all") if added else self.encoding.encode_ordinary
        heads = np.unique(offsets[:-1][offsets[:-1] < offsets[1:]])
        begins = np.zeros(len(data), bool)
        begins[heads] = True
        starts = np.flatnonzero(cut | begins)
        ends = np.append(starts[1:], len(data))
        hashes = SpanHasher(data)(starts, ends)
        hashes[begins[starts] & ~cut[starts]] |= np.uint64(1)
        hashes[cut[starts]] &= ~np.uint64(1)
        order = np.argsort(hashes)
        new = np.concatenate([[True], hashes[order][1:] != hashes[order][:-1]])
        which = np.empty(len(starts), np.int64)
        which[order] = np.cumsum(new) - 1
        distinct = order[new]
        led = cut[starts[distinct]]
        parts = []
        joined = b"".join([raw[s:e] for s, e in zip(starts[distinct[led]].tolist(), ends[distinct[led]].tolist())])
        ids = np.array(encode(joined.decode()), np.uint32)
        edges = np.concatenate([[0], np.cumsum((ends - starts)[distinct[led]])])
        bounds = np.searchsorted(np.concatenate([[0], np.cumsum(self.token_bytes[ids])]), edges)
        first, count = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), np.int64)
        first[led], count[led] = bounds[:-1], np.diff(bounds)
        total = len(ids)
        for i in np.flatnonzero(~led):
            parts.append(encode(raw[starts[distinct[i]] : ends[distinct[i]]].decode()))
            first[i], count[i] = total, len(parts[-1])
            total += len(parts[-1])
        ids = np.concatenate([ids, *[np.array(p, np.uint32) for p in parts]])
        sizes = count[which]
        done = np.concatenate([[0], np.cumsum(sizes)])
        out = ids[np.arange(done[-1]) + np.repeat(first[which] - done[:-1], sizes)]
        return out, done[np.searchsorted(starts, offsets)]


def token_pieces(docs: DataFrame, rank_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize each text, add the end id and cut it into pieces of at most ``capacity`` ids.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``, as
    little-endian 32-bit numbers. A null or empty text is one piece with the end id.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BatchEncoder(rank_file)
        for batch in slices(batches):
            ids, offsets = encoder(batch.column("text"))
            ids = np.insert(ids, offsets[1:], END).astype("<u4")
            offsets = offsets + np.arange(len(offsets))
            tokens = np.diff(offsets)
            pieces = -(-tokens // capacity)
            doc = np.repeat(np.arange(len(tokens)), pieces)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
            length = np.minimum(tokens[doc] - start, capacity)
            bounds = np.append((offsets[doc] + start) * 4, len(ids) * 4).astype(np.int32)
            packed = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(bounds), pa.py_buffer(ids)])
            yield pa.record_batch([batch.column("doc_id").take(pa.array(doc)), pa.array(start), pa.array(length), pa.array(tokens[doc]), packed], names=["doc_id", "start", "length", "doc_tokens", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, start long, length long, doc_tokens long, ids binary")


def best_filling(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length fill ``room`` best, given how many there are."""
    reach, trail, everything = 1, [], (1 << (room + 1)) - 1
    for length in sorted(counts, reverse=True):
        if reach >> room & 1:
            break
        trail.append((length, reach))
        for _ in range(min(counts[length], room // length)):
            wider = (reach | reach << length) & everything
            if wider == reach:
                break
            reach = wider
    total, used = reach.bit_length() - 1, {}
    for length, before in reversed(trail):
        while not before >> total & 1:
            total -= length
            used[length] = used.get(length, 0) + 1
    return used


def plan_windows(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, dict[int, int]]]:
    """(how many windows, pieces of each length in each) so that all pieces are placed."""
    left, plan = {length: n for length, n in counts.items() if n}, []
    while left:
        longest = max(left)
        others = {length: n - (length == longest) for length, n in left.items() if length <= capacity - longest and n > (length == longest)}
        filling = best_filling(others, capacity - longest)
        filling[longest] = filling.get(longest, 0) + 1
        times = min(left[length] // n for length, n in filling.items())
        plan.append((times, filling))
        for length, n in filling.items():
            left[length] -= times * n
            if not left[length]:
                del left[length]
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (any columns and ``length``, from 1 to ``capacity``) with ``sequence_id`` and ``offset``.

    Pieces of one length are interchangeable, so each gets a number among those of
    its length, counted per task and then across tasks, and the plan turns that
    number into a place.
    """
    pieces = pieces.drop("sequence_id", "offset")
    order = StructType([*pieces.schema.fields, StructField("_task", IntegerType()), StructField("_turn", LongType())])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            length = batch.column(batch.schema.get_field_index("length")).to_numpy()
            turn = np.empty(len(length), np.int64)
            ranked = np.argsort(length, kind="stable")
            held = np.bincount(length, minlength=capacity + 1)
            turn[ranked] = np.arange(len(length)) - np.repeat(np.cumsum(held) - held, held) + seen[length[ranked]]
            seen += held
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(length), task, np.int32)), pa.array(turn)], names=order.names)

    numbered = stored(pieces.mapInArrow(number, order), "pieces")
    held = numbered.groupBy("_task", "length").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    held = stored(held.withColumn("_before", F.coalesce(before, F.lit(0))), "lengths")
    plan = plan_windows({r.length: r.n for r in held.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)

    places: dict[int, list[tuple[int, int, int, int]]] = {}
    placed, window = dict.fromkeys(range(capacity + 1), 0), 0
    for times, filling in plan:
        offset = 0
        for length, n in sorted(filling.items(), reverse=True):
            places.setdefault(length, []).append((placed[length], window, n, offset))
            placed[length] += times * n
            offset += n * length
        window += times
    tables = {length: np.array(rows, np.int64).T for length, rows in places.items()}
    result = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, turn = batch.column(batch.schema.get_field_index("length")).to_numpy(), batch.column(batch.num_columns - 1).to_numpy()
            sequence, offset = np.empty(len(length), np.int64), np.empty(len(length), np.int64)
            for one in np.unique(length):
                rows = np.flatnonzero(length == one)
                first, start, n, shift = tables[int(one)][:, np.searchsorted(tables[int(one)][0], turn[rows], side="right") - 1]
                sequence[rows] = start + (turn[rows] - first) // n
                offset[rows] = shift + (turn[rows] - first) % n * one
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence), pa.array(offset)], names=result.names)

    joined = numbered.join(held.drop("n"), ["_task", "length"]).select(*pieces.columns, (F.col("_turn") + F.col("_before")).alias("_turn"))
    return joined.mapInArrow(place, result)


def rank_file(folder: str | None = None) -> str:
    """The byte-pair ranks in a tokenizer folder, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1,024 ids, with a checksum of its ids."""
    pieces = token_pieces(documents(spark, data_dir), rank_file())
    pieces = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return pack_pieces(pieces).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
