"""Vectorized views of the texts in an Arrow batch: bytes, words and their hashes.

Everything here works on one bounded slice of rows inside a task; Spark decides
which rows a task gets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20  # text handled at a time in one task; a longer text is handled alone

_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20240229).integers(1 << 62, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

# Space, tab, line feed, vertical tab, form feed and carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and the n + 1 offsets between them; a null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    column = column.cast(pa.large_binary())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES, rows: int = 60_000) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces of about ``size`` bytes of one text or number-list column and at most ``rows`` rows."""
    for batch in batches:
        values = batch.column(batch.schema.get_field_index(column))
        if pa.types.is_list(values.type):
            offsets = values.offsets.to_numpy().astype(np.int64) * 8
        else:
            _, offsets = text_bytes(values)
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1
            end = min(max(end, start + 1), start + rows, batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers: dict[str, np.ndarray] = {}


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first n powers of the hash base (or of its inverse) modulo 2^64."""
    key = "inverse" if inverse else "base"
    known = _powers.get(key)
    if known is None or len(known) < n:
        factors = np.full(max(n, SLICE_BYTES + 1), _BASE_INVERSE if inverse else _BASE, np.uint64)
        factors[0] = 1
        known = _powers[key] = np.multiply.accumulate(factors)
    return known[:n]


class SpanHasher:
    """64-bit hashes of any spans of one byte string, from a single pass over it."""

    def __init__(self, data: np.ndarray):
        self.prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * powers(len(data)), out=self.prefix[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        total = (self.prefix[ends] - self.prefix[starts]) * powers(len(self.prefix), inverse=True)[starts]
        return mix(total + (ends - starts).astype(np.uint64))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs without white space; none crosses two texts."""
    inside = ~SPACE[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    opens[first] = inside[first]
    last = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    closes[last] = inside[last]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` lower-cased words, and the text each is in.

    A text with fewer words gives one hash of its whole sequence, one without words none.
    """
    data = LOWER[data]
    starts, ends = word_spans(data, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    words = SpanHasher(data)(starts, ends)
    owner = np.searchsorted(offsets, starts, side="right") - 1
    counts = np.bincount(owner, minlength=len(offsets) - 1)
    rolled, step = np.zeros(max(len(words) - width + 1, 0), np.uint64), np.uint64(0xD6E8FEB86659FD93)
    for k in range(width):
        rolled = rolled * step + words[k : k + len(rolled)]
    whole = owner[: len(rolled)] == owner[width - 1 :] if len(rolled) else np.zeros(0, bool)
    hashes, texts = mix(rolled[whole]), owner[: len(rolled)][whole]
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        first = np.searchsorted(owner, short)
        few = np.zeros(len(short), np.uint64)
        for k in range(width - 1):
            has = counts[short] > k
            few[has] = few[has] * step + words[first[has] + k]
        hashes = np.concatenate([hashes, mix(few + counts[short].astype(np.uint64))])
        texts = np.concatenate([texts, short])
    return hashes, texts


def distinct_pairs(texts: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each (text, hash) pair once, ordered by text and then by hash; hashes come back cut to their upper 48 bits.

    Text numbers must be below 65,536.
    """
    entries = np.sort((texts.astype(np.uint64) << np.uint64(48)) | (hashes >> np.uint64(16)))
    if len(entries):
        entries = entries[np.concatenate([[True], entries[1:] != entries[:-1]])]
    return (entries >> np.uint64(48)).astype(np.int64), entries << np.uint64(16)


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """An Arrow list column over ``values`` cut at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))
