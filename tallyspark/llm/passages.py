"""Remove passages that near-repeat an earlier one, by MinHash over paragraphs.

A paragraph is cut at sentence ends, so a passage that was copied into the middle
of another paragraph still lines up with its source. Each part long enough to
tell is sketched by the minima of several hashes over its runs of five words, and
the minima are banded so that similar parts share a band with high probability.
Parts that share a band are verified by their exact Jaccard similarity and joined
into clusters; of each cluster only the earliest part stays. Parts too short to tell
alone, such as lines of a list or of a dialogue, are told by the words beside them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallyspark.llm.components import components
from tallyspark.llm.exchange import LOW, shared_hashes
from tallyspark.llm.jaccard_join import links_in_crowds
from tallyspark.llm.tables import documents, stored
from tallyspark.llm.textbytes import LOWER, SpanHasher, list_array, mix, shingle_hashes, slices, text_bytes, word_spans

WIDTH = 5
SIMILARITY = 0.75
MIN_WORDS = 8
CROWD = 6  # different parts in one band beyond which they are compared block by block


def tune_bands(similarity: float = SIMILARITY, recall: float = 0.99, noise: float = 0.1, noise_rate: float = 0.1) -> tuple[int, int]:
    """(bands, minima per band) with the fewest minima that still find ``recall`` of all pairs at ``similarity``.

    Pairs as unlike as ``noise`` may share a band at ``noise_rate`` at most.
    """
    fitting = [(b * r, b, r) for r in range(1, 9) for b in range(1, 65) if 1 - (1 - similarity**r) ** b >= recall and 1 - (1 - noise**r) ** b <= noise_rate]
    return min(fitting)[1:]


BANDS, ROWS = tune_bands()


def parts_of(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Offsets of the parts: texts are cut after line ends and after the space that follows a sentence end."""
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    cut[1:][data == 0x0A] = True
    cut[2:][np.isin(data[:-1], list(b".!?")) & (data[1:] == 0x20)] = True
    return np.flatnonzero(cut)


def sketch(column: pa.Array, min_words: int = MIN_WORDS) -> tuple[np.ndarray, ...]:
    """Of each part of ``min_words`` or more: its text, number in the text and key, the bands, and its runs with their part."""
    data, offsets = text_bytes(column)
    cuts = parts_of(data, offsets)
    starts, _ = word_spans(data, cuts)
    words = np.bincount(np.searchsorted(cuts, starts, side="right") - 1, minlength=len(cuts) - 1)
    hashes, owner = shingle_hashes(data, cuts, WIDTH)
    used = words[owner] >= min_words
    hashes, owner = hashes[used], owner[used]
    long = np.flatnonzero(words >= min_words)
    owner = np.searchsorted(long, owner)
    text = np.searchsorted(offsets, cuts[long], side="right") - 1
    number = long - np.searchsorted(cuts, offsets[text])
    if not len(long):
        return text, number, np.zeros(0, np.int64), np.zeros((0, BANDS), np.uint64), hashes, owner
    first = np.searchsorted(owner, np.arange(len(long)))
    bands = np.zeros((len(long), BANDS), np.uint64)
    for band in range(BANDS):
        for row in range(ROWS):
            seed = np.uint64((band * ROWS + row + 1) * 0x9E3779B97F4A7C15 % 2**64)
            bands[:, band] = mix(bands[:, band] * np.uint64(3) + np.minimum.reduceat(mix(hashes ^ seed), first) + np.uint64(band))
    keys = mix(np.add.reduceat(mix(hashes), first) + words[long].astype(np.uint64)).view(np.int64)
    return text, number, keys, bands, hashes, owner


def short_parts(column: pa.Array, min_words: int = MIN_WORDS) -> tuple[np.ndarray, ...]:
    """Of each part under ``min_words`` words: its text, number in the text, a key, and the long part ``beside`` it.

    A part comes twice: the key holds the ``min_words`` words from its start on, or those
    up to its end. ``beside`` is the number of the longer part that they reach into, or -1.
    """
    data, offsets = text_bytes(column)
    cuts, data = parts_of(data, offsets), LOWER[data]
    starts, ends = word_spans(data, cuts)
    part, text = np.searchsorted(cuts, starts, side="right") - 1, np.searchsorted(offsets, starts, side="right") - 1
    words = np.bincount(part, minlength=len(cuts) - 1)
    short = np.flatnonzero((words > 0) & (words < min_words))
    first = np.searchsorted(part, short)
    begin = np.concatenate([first, first + words[short] - min_words])
    side, short = np.repeat([0, 1], len(short)), np.tile(short, 2)
    fits = np.flatnonzero((begin >= 0) & (begin + min_words <= len(starts)))
    fits = fits[text[begin[fits]] == text[begin[fits] + min_words - 1]]
    begin, side, short = begin[fits], side[fits], short[fits]
    hashes, keys = SpanHasher(data)(starts, ends), side.astype(np.uint64) + np.uint64(1)
    for k in range(min_words):
        keys = mix(keys * np.uint64(3) + hashes[begin + k])
    text, other = text[begin], part[np.where(side == 0, begin + min_words - 1, begin)]
    head = np.searchsorted(cuts, offsets[text])
    return text, short - head, keys, np.where(words[other] < min_words, -1, other - head)


def _repeated_parts(docs: DataFrame) -> DataFrame:
    """Parts that share a band with another part, in any document: ``doc_id``, ``part``, ``key``, ``bands``, ``runs`` and ``beside``.

    Short parts are given by each key that occurs again. They have no bands and no runs.
    """

    def hashes_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        text, _, _, bands, _, _ = sketch(batch.column("text"))
        short, _, keys, _ = short_parts(batch.column("text"))
        return batch.column("doc_id").to_numpy(), np.concatenate([np.repeat(text, BANDS), short]), np.concatenate([bands.ravel(), keys])

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text, number, keys, bands, hashes, owner = sketch(batch.column("text"))
            shared = batch.column("shared")
            wanted = np.repeat(np.arange(batch.num_rows, dtype=np.uint64), np.diff(shared.offsets.to_numpy())) << np.uint64(48)
            wanted |= shared.flatten().to_numpy().astype(np.uint64)
            own = (text.astype(np.uint64) << np.uint64(48))[:, None] | (bands >> LOW)
            few, few_number, few_keys, beside = short_parts(batch.column("text"))
            few_own = few.astype(np.uint64) << np.uint64(48) | few_keys >> LOW
            ranked = np.sort(np.concatenate([own.ravel(), few_own]))
            wanted = np.concatenate([wanted, ranked[1:][ranked[1:] == ranked[:-1]]])
            chosen, short = np.flatnonzero(np.isin(own, wanted).any(axis=1)), np.flatnonzero(np.isin(few_own, wanted))
            keep = np.isin(owner, chosen)
            runs_of, runs = _distinct(np.searchsorted(chosen, owner[keep]), hashes[keep])
            ends = np.cumsum(np.bincount(runs_of + 1, minlength=len(chosen) + 1))
            none = np.zeros(len(short), np.int64)
            yield pa.record_batch(
                [
                    batch.column("doc_id").take(pa.array(np.concatenate([text[chosen], few[short]]))),
                    pa.array(np.concatenate([number[chosen], few_number[short]])),
                    pa.array(np.concatenate([keys[chosen], few_keys[short].view(np.int64)])),
                    list_array(bands[chosen].ravel().view(np.int64), np.concatenate([np.arange(len(chosen) + 1), none + len(chosen)]) * BANDS),
                    list_array(runs.view(np.int64), np.concatenate([ends, none + ends[-1]])),
                    pa.array(np.concatenate([none[:0], np.full(len(chosen), -1), beside[short]])),
                ],
                names=["doc_id", "part", "key", "bands", "runs", "beside"],
            )

    docs = docs.select("doc_id", "text").where("doc_id is not null")
    shared = shared_hashes(docs, hashes_of, "text").select(F.col("owner").alias("doc_id"), "shared").dropDuplicates(["doc_id"])
    return docs.join(shared, "doc_id", "left").mapInArrow(pick, "doc_id long, part long, key long, bands array<long>, runs array<long>, beside long")


def _distinct(texts: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each (part, run) pair once, ordered by part."""
    order = np.lexsort((hashes, texts))
    texts, hashes = texts[order], hashes[order] >> LOW << LOW
    new = np.ones(len(texts), bool)
    new[1:] = (texts[1:] != texts[:-1]) | (hashes[1:] != hashes[:-1])
    return texts[new], hashes[new]


def _links(parts: DataFrame, similarity: float) -> DataFrame:
    """Edges (``a``, ``b``) between keys, which connect all similar parts that share a band.

    In a large band all parts are compared with two of them first. Where that does
    not connect the band, its parts are compared block by block.
    """
    kinds = parts.where(F.size("bands") > 0).groupBy("key").agg(F.first("bands").alias("bands"), F.first("runs").alias("runs"))
    banded = stored(kinds.select("key", F.explode("bands").alias("band")), "bands")
    sizes = banded.groupBy("band").agg(F.min("key").alias("least"), F.max("key").alias("most"), F.count(F.lit(1)).alias("n")).where("n > 1")
    banded = stored(banded.join(sizes, "band"), "shared-bands")
    few, many = banded.where(F.col("n") <= CROWD), banded.where(F.col("n") > CROWD)
    pairs = few.select("band", F.col("key").alias("a")).join(few.select("band", F.col("key").alias("b")), "band").where("a < b").select("a", "b")
    hubs = many.select("key", F.explode(F.array("least", "most")).alias("hub")).where("key != hub")
    pairs = pairs.union(hubs.select(F.least("key", "hub"), F.greatest("key", "hub"))).distinct()
    for side in ("a", "b"):
        pairs = pairs.join(kinds.select(F.col("key").alias(side), F.col("runs").alias(f"runs_{side}")), side)
    both = F.size(F.array_intersect("runs_a", "runs_b"))
    alike = both >= similarity * (F.size("runs_a") + F.size("runs_b") - both)
    links = stored(pairs.where(alike).select("a", "b"), "alike")
    labels = components(links).select(F.col("node").alias("key"), F.col("component").alias("label"))
    labelled = stored(many.select("band", "key").join(labels, "key", "left").withColumn("label", F.coalesce("label", "key")), "labelled")
    split = labelled.groupBy("band").agg(F.min("label").alias("least"), F.max("label").alias("most")).where("least != most").select("band")
    crowds = labelled.join(split, "band").join(kinds.select("key", "runs"), "key")
    crowds = crowds.select(F.col("band").alias("crowd"), F.col("key").alias("owner"), "label", F.size("runs").cast("long").alias("total"), F.col("runs").alias("shared"))
    return links.union(stored(links_in_crowds(crowds, 100 * similarity), "crowd-links"))


def repeated_passages(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id`` and ``parts``: the numbers of the parts that near-repeat an earlier one.

    Earlier means in a document with a smaller id, or before it in the same one. A short
    part told by words of a longer one beside it goes only together with that one.
    """
    parts = stored(_repeated_parts(docs), "parts")
    clusters = components(_links(parts, similarity)).select(F.col("node").alias("key"), "component")
    placed = parts.select("doc_id", "part", "key", "beside").join(clusters, "key", "left").withColumn("component", F.coalesce("component", "key"))
    placed = stored(placed.select("component", "doc_id", "part", "beside"), "placed")
    first = placed.groupBy("component").agg(F.min(F.struct("doc_id", "part")).alias("first"))
    later = placed.join(first, "component").where(F.struct("doc_id", "part") != F.col("first"))
    sure, hanging = F.when(F.col("beside") < 0, F.col("part")), F.when(F.col("beside") >= 0, F.struct("part", "beside"))
    later = later.groupBy("doc_id").agg(F.collect_set(sure).alias("parts"), F.collect_set(hanging).alias("hanging"))
    along = F.transform(F.filter("hanging", lambda h: F.array_contains("parts", h["beside"])), lambda h: h["part"])
    return later.select("doc_id", F.array_union("parts", along).alias("parts"))


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with near-repeated passages cut out of ``text``, and ``n_removed``, how many parts went.

    Texts under ``MIN_WORDS`` words stay. A text that is all repeats becomes empty,
    its row stays. Null and empty texts and rows without ``doc_id`` (long) are left
    as they are. Rows that share an id lose the same parts.
    """
    docs = docs.drop("n_removed")
    names = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            column, parts = batch.column(names.index("text")), batch.column(len(names))
            data, offsets = text_bytes(column)
            cuts = parts_of(data, offsets)
            texts, removed = column.to_pylist(), np.zeros(len(column), np.int64)
            for i in np.flatnonzero(parts.is_valid().to_numpy(zero_copy_only=False)):
                first, last = np.searchsorted(cuts, offsets[i : i + 2])
                gone = np.zeros(last - first, bool)
                numbers = parts[int(i)].values.to_numpy()
                gone[numbers[numbers < len(gone)]] = True
                removed[i] = gone.sum()
                texts[i] = data[offsets[i] : offsets[i + 1]][~np.repeat(gone, np.diff(cuts[first : last + 1]))].tobytes().decode()
            columns = [pa.array(texts, pa.string()) if name == "text" else batch.column(k) for k, name in enumerate(names)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(removed)], names=[*names, "n_removed"])

    marked = docs.join(repeated_passages(docs).withColumnRenamed("parts", "_parts"), "doc_id", "left").select(*names, "_parts")
    return marked.mapInArrow(cut, StructType([*docs.schema.fields, StructField("n_removed", LongType())]))


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds already."""
    return without_repeated_passages(documents(spark, data_dir).select("doc_id", "text"))
