"""Group the spelling variants of the words of a corpus.

A word is described by how often it holds each letter, as the bits of one number:
one bit for "at least one a", one for "at least two", and so on. One edit changes
few of them: an inserted letter sets at most one bit, a replaced letter clears at
most one and sets at most one. K-d trees split the words of one length by such
bits, so a range search skips every box that is further away. Only words whose
letter counts agree that closely are compared letter by letter.

The upper levels of the trees deal the words to tasks, and each task splits its
part further.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.tables import stored
from tallyspark.llm.textbytes import LOWER, slices, text_bytes

CELL = 32_768  # words of one length that a task holds, about
SAMPLE = 200_000  # words at most, chosen by hash, from which the upper splits are taken
LEAF = 48  # words that are not split further
PAIRS = 1 << 21  # pairs compared at a time

# Letters a to z, and those beyond ASCII in four groups.
CLASS = np.arange(256, dtype=np.int64) % 4 + 26
CLASS[ord("a") : ord("z") + 1] = np.arange(26)
# What the bits stand for: a class and how many letters of it a word holds at least.
BITS = [(c, least) for least in (1, 2) for c in range(30)] + [(CLASS[ord(c)], 3) for c in "aeio"]

Tree = int | tuple[np.uint64, "Tree", "Tree"]  # a cell, or a bit and the sides without and with it


def letter_runs(data: np.ndarray, offsets: np.ndarray, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends, in UTF-8 texts, of the maximal runs of A-Z, a-z and U+00C0 to U+00FF of ``least`` characters."""
    two = data == 0xC3  # first of the two bytes of each letter beyond ASCII
    inside = two.copy()
    inside[1:] |= two[:-1]
    inside |= (LOWER[data] >= ord("a")) & (LOWER[data] <= ord("z"))
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate([[False], inside[:-1]])))
    ends = np.flatnonzero(inside & (edge[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
    pairs = np.concatenate([[0], np.cumsum(two)])
    long = ends - starts - (pairs[ends] - pairs[starts]) >= least
    return starts[long], ends[long]


def count_words(docs: DataFrame, least: int = 7) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words of ``least`` letters or more.

    Words are the maximal runs of letters (see ``letter_runs``) with A-Z in lower
    case. A null text has none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=8 << 20):
            data, offsets = text_bytes(batch.column("text"))
            starts, ends = letter_runs(data, offsets, least)
            cuts = np.concatenate([np.stack([starts, ends], axis=1).ravel(), [len(data)]])
            parts = pa.Array.from_buffers(pa.large_binary(), 2 * len(starts), [None, pa.py_buffer(cuts), pa.py_buffer(LOWER[data])])
            held = parts.take(pa.array(np.arange(0, 2 * len(starts), 2))).value_counts()
            yield pa.record_batch([held.field(0).cast(pa.large_string()).cast(pa.string()), held.field(1)], names=["word", "n"])

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def letter_bits(letters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The bits of words whose Latin-1 letters lie in a row."""
    words = np.repeat(np.arange(len(lengths)), lengths)
    counts = np.bincount(words * 32 + CLASS[letters], minlength=32 * len(lengths)).reshape(-1, 32)
    bits = np.zeros(len(lengths), np.uint64)
    for i, (letter, least) in enumerate(BITS):
        bits |= (counts[:, letter] >= least).astype(np.uint64) << np.uint64(i)
    return bits


def _letters(words: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    texts = words.to_pylist()
    return np.frombuffer("".join(texts).encode("latin-1"), np.uint8), np.fromiter(map(len, texts), np.int64, len(texts))


def even_split(bits: np.ndarray) -> np.uint64 | None:
    """The bit that about half of the words have, or none if all words agree in every bit."""
    held = np.unpackbits(bits.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    best = int(np.abs(2 * held - len(bits)).argmin())
    return np.uint64(1 << best) if 0 < held[best] < len(bits) else None


def upper_tree(bits: np.ndarray, size: float, cells: Iterator[int]) -> Tree:
    """Splits of a sample until at most ``size`` of it lie in a cell."""
    bit = even_split(bits) if len(bits) > size else None
    if bit is None:
        return next(cells)
    return bit, upper_tree(bits[bits & bit == 0], size, cells), upper_tree(bits[bits & bit > 0], size, cells)


def reached(tree: Tree, bits: np.ndarray, rows: np.ndarray, loses: int, gains: int, lacks: np.uint64 = np.uint64(0), has: np.uint64 = np.uint64(0)) -> Iterator[tuple[int, np.ndarray]]:
    """The cells that can hold words with at most ``loses`` bits fewer and ``gains`` more, and the ``rows`` that reach them."""
    near = (np.bitwise_count(bits & lacks) <= loses) & (np.bitwise_count(~bits & has) <= gains)
    bits, rows = bits[near], rows[near]
    if not len(rows):
        return
    if isinstance(tree, int):
        yield tree, rows
        return
    bit, without, with_it = tree
    yield from reached(without, bits, rows, loses, gains, lacks | bit, has)
    yield from reached(with_it, bits, rows, loses, gains, lacks, has | bit)


def range_search(words: np.ndarray, queries: np.ndarray, loses: int, gains: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(word, query) numbers of all pairs whose bits are that close, in parts."""

    def search(inside: np.ndarray, asked: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        box, wanted = words[inside], queries[asked]
        asked = asked[(np.bitwise_count(wanted & ~np.bitwise_or.reduce(box)) <= loses) & (np.bitwise_count(~wanted & np.bitwise_and.reduce(box)) <= gains)]
        if not len(asked):
            return
        bit = even_split(box) if len(inside) > LEAF else None
        if bit is not None:
            yield from search(inside[box & bit == 0], asked)
            yield from search(inside[box & bit > 0], asked)
            return
        for first in range(0, len(inside), LEAF):
            part = inside[first : first + LEAF]
            for start in range(0, len(asked), PAIRS // LEAF):
                some = asked[start : start + PAIRS // LEAF]
                i, j = np.nonzero(np.bitwise_count(words[part][:, None] ^ queries[some]) <= loses + gains)
                yield part[i], some[j]

    if len(words):
        yield from search(np.arange(len(words)), np.arange(len(queries)))


def one_edit(words: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Whether each word, a row of letters, is its query with exactly one letter replaced or inserted."""
    length = queries.shape[1]
    if words.shape[1] == length:
        return np.count_nonzero(words != queries, axis=1) == 1
    ahead, behind = words[:, :length] != queries, words[:, 1:] != queries
    same_start = np.where(ahead.any(axis=1), ahead.argmax(axis=1), length)
    same_end = np.where(behind.any(axis=1), behind[:, ::-1].argmax(axis=1), length)
    return same_start + same_end >= length


def near_words(words: DataFrame) -> DataFrame:
    """What each word of ``words`` (``word``, ``n``) finds in each cell it reaches: ``word``, ``n_near``, ``form_n``, ``form``.

    ``n_near`` counts the words of the cell at one edit, and ``form`` is the one of
    largest n, ties going to the first in code-point order. Sums over the cells
    count every near word once. ``words`` must be a written table of distinct words.
    """
    sizes = {r.length: r.n for r in words.groupBy(F.length("word").alias("length")).agg(F.count(F.lit(1)).alias("n")).collect()}
    share = min(1.0, SAMPLE / max(sum(sizes.values()), 1))
    large = [length for length, n in sizes.items() if n > CELL]
    chosen = words.where(F.length("word").isin(large) & (F.pmod(F.xxhash64("word"), F.lit(1 << 30)) < int(share * (1 << 30)))).select("word").toArrow().column("word")
    letters, lengths = _letters(chosen)
    sample, cells = letter_bits(letters, lengths), iter(range(1 << 62))
    trees = {length: upper_tree(sample[lengths == length], CELL * share, cells) for length in sorted(sizes)}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters, lengths = _letters(batch.column("word"))
            bits = letter_bits(letters, lengths)
            for length in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == length)
                homes = {cell: home for cell, home in reached(trees[length], bits[rows], rows, 0, 0)}
                goes = [(cell, home, 0) for cell, home in homes.items()]
                goes += [(cell, np.setdiff1d(guests, homes.get(cell, rows[:0])), 1) for cell, guests in reached(trees[length], bits[rows], rows, 1, 1)]
                if length + 1 in trees:
                    goes += [(cell, guests, 2) for cell, guests in reached(trees[length + 1], bits[rows], rows, 0, 1)]
                for cell, guests, role in goes:
                    sent = batch.take(pa.array(guests))
                    yield pa.record_batch([pa.array(np.full(len(guests), cell)), pa.array(np.full(len(guests), role, np.int32)), *sent.columns], names=["cell", "role", "word", "n"])

    def search(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("role")  # words of the cell, guests of their length, shorter guests
        role, n = cell.column("role").to_numpy(), cell.column("n").to_numpy()
        letters, lengths = _letters(cell.column("word"))
        bits, starts = letter_bits(letters, lengths), np.cumsum(lengths) - lengths
        own, equal = np.searchsorted(role, 1), np.searchsorted(role, 2)
        finders, found = [], []
        for guests, loses in ((slice(0, equal), 1), (slice(equal, None), 0)):
            if own and len(role[guests]):
                theirs = letters[starts[guests][0] :][: lengths[guests].sum()].reshape(-1, lengths[guests][0])
                ours = letters[: starts[own - 1] + lengths[own - 1]].reshape(own, -1)
                for i, j in range_search(bits[:own], bits[guests], loses, 1):
                    close = one_edit(ours[i], theirs[j])
                    i, j = i[close], j[close] + guests.start
                    finders += [j] if loses else [i, j]
                    found += [i] if loses else [j, i]
        a, b = (np.concatenate([np.zeros(0, np.int64), *part]) for part in (finders, found))
        words = cell.column("word").combine_chunks()
        order = np.empty(len(n), np.int64)
        order[pa.compute.sort_indices(words).to_numpy()] = np.arange(len(n))
        ranked = np.lexsort((order[b], -n[b], a))
        a, b = a[ranked], b[ranked]
        first = np.flatnonzero(np.diff(a, prepend=-1))
        return pa.table([words.take(pa.array(a[first])), pa.array(np.diff(np.append(first, len(a)))), pa.array(n[b[first]]), words.take(pa.array(b[first]))], names=["word", "n_near", "form_n", "form"])

    dealt = words.select("word", "n").mapInArrow(deal, "cell long, role int, word string, n long")
    return dealt.groupBy("cell").applyInArrow(search, "word string, n_near long, form_n long, form string")


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where following ``form`` from word to word ends.

    Every round doubles the steps taken. Forms must not lead back to a word.
    """
    links = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(onward, "root", "left_semi").isEmpty():
            return links
        links = stored(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def group_spellings(words: DataFrame, ratio: int = 10) -> DataFrame:
    """The usual spelling of each word of ``words`` (``word``, ``n``).

    Two words are near if one letter inserted, deleted or replaced turns one into
    the other. ``form`` is the near word of largest n, the first in code-point order
    among equals, if it occurs at least ``ratio`` times as often (which must be more
    than once); ``form_n`` is its n. ``root`` is reached by following forms, and is
    the word itself if it has none. ``n_near`` counts the near words. Letters must be
    a-z or U+00C0 to U+00FF. Rows of one word are added up, null and empty words and
    other columns are left out.
    """
    words = stored(words.where("word != ''").groupBy("word").agg(F.sum("n").alias("n")), "words")
    best = F.struct((-F.col("form_n")).alias("less"), "form")
    found = near_words(words).select("word", F.lit(None).cast("long").alias("n"), "n_near", best.alias("best"))
    every = words.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast(found.schema["best"].dataType).alias("best"))
    merged = every.union(found).groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    usual = F.when(-F.col("best.less") >= ratio * F.col("n"), F.col("best"))
    merged = stored(merged.select("word", "n", "n_near", usual.alias("best")).select("word", "n", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n")), "forms")
    roots = follow_forms(merged.where("form is not null"))
    return merged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
