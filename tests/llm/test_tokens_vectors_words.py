"""Token counts, hard negatives and spelling variants against the tokenizer library and brute force.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyspark.llm import hard_negatives, spellings, token_counts
from tallyspark.llm.sentencepieces import model_path


@pytest.fixture(scope="module")
def library():
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=model_path())


PARTS = ["a", " ", "▁", "\n", "e", "the", "in", "er", "  ", "é", "漢字", "😀", "\0", "1", ".", "<s>", "</s>", "<0x0A>", "ing", " t", "----", "=" * 9, "́", "ß", "�"]


def test_token_counts_equal_the_library(library):
    some = random.Random(1)
    texts = [None, "", " ", "▁", *("".join(some.choices(PARTS, k=some.randrange(1, 60))) for _ in range(3000))]
    texts += ["a" * 50_000, "ab" * 20_000, "".join(some.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJ0123456789+/", k=30_000))]
    counter = token_counts.TokenCounter(model_path())
    want = [len(ids) for ids in library.encode([t or "" for t in texts], num_threads=1)]
    assert counter(pa.array(texts)).tolist() == want
    assert counter(pa.array(texts[::-1])).tolist() == want[::-1]  # now from the cache


def test_a_merge_that_makes_a_better_pair_goes_first():
    """Pieces are ranked so that joining x and y makes a pair that comes before the next x and y."""
    counter = token_counts.TokenCounter.__new__(token_counts.TokenCounter)
    names = ["x", "y", "xyx", "xy"]
    counter.size, counter.tokens = 5, np.ones(5, np.int64)
    counter.rank = np.array([9, 9, 1, 2, 9, token_counts.NEVER], np.int32)
    counter.symbol_of = np.zeros(0x110000, np.int32)
    counter.symbol_of[ord("y")] = 1
    joined = {0 * 5 + 1: 3, 3 * 5 + 0: 2}  # x y -> xy, xy x -> xyx
    counter.pairs, counter.merged = np.array(sorted(joined)), np.array([joined[k] for k in sorted(joined)], np.int32)
    counter.neighbours = np.array([0 * 5 + 1, 1 * 5 + 0])
    assert names[joined[15]] == "xyx"
    assert counter.count_sequences([b"xyxy", b"xy", b"xyxyxy", b"y"]).tolist() == [2, 1, 3, 1]


def test_token_counts_of_odd_rows(spark, library):
    rows = [(1, None, 5), (2, "", 5), (3, "Ein Satz. ", 5), (3, "Ein Satz. ", 5), (None, "é", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    got = sorted(map(tuple, token_counts.count_tokens(docs, model_path()).collect()), key=str)
    assert got == sorted([(i, len((t or "").encode()), len(library.encode(t or ""))) for i, t, _ in rows], key=str)
    assert token_counts.count_tokens(docs.limit(0), model_path()).count() == 0


def negatives_one_by_one(rows: dict[int, tuple[int, np.ndarray]], anchors: list[int]) -> set[tuple]:
    found = set()
    for a in anchors:
        label, query = rows[a]
        ranked = sorted((-int(v @ query), i) for i, (_, v) in rows.items() if i != a)
        for p, positive in [(i, -s) for s, i in ranked if rows[i][0] == label][:5]:
            fits = [(i, -s) for s, i in ranked if rows[i][0] != label and 80 * positive <= -100 * s <= 100 * positive][:5]
            found |= {(a, p, rank, i, positive, score) for rank, (i, score) in enumerate(fits, 1)}
    return found


@pytest.mark.parametrize("tile_values", [1 << 21, 2000])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, tile_values):
    monkeypatch.setattr(hard_negatives, "TILE_VALUES", tile_values)
    monkeypatch.setattr(hard_negatives, "QUERIES", 7)
    rng = np.random.default_rng(3)
    vectors = [rng.normal(size=8).round(1).tolist() for _ in range(700)] + [[0.5] * 8] * 300 + [[0.0] * 8] * 4
    rows = [(i, v, int(rng.integers(3))) for i, v in enumerate(vectors)]
    odd = [(2000, None, 1), (2010, [1.0, None] * 4, 1), (2020, [float("inf")] * 8, 1), (2030, [1.0] * 8, None), (None, [1.0] * 8, 1), rows[40]]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows + odd], "vec_id long, embedding array<float>, label int, rank string, tile int")
    got = [tuple(r) for r in hard_negatives.mine_hard_negatives(table, hard_negatives.F.col("vec_id") % 20 == 0).collect()]
    whole = {i: (label, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int)) for i, v, label in rows}
    assert len(got) == len(set(got)) and set(got) == negatives_one_by_one(whole, [i for i in whole if i % 20 == 0])


def test_hard_negatives_of_an_empty_table(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.mine_hard_negatives(none, hard_negatives.F.col("vec_id") > 0).count() == 0


def test_packed_leaves_are_smaller_than_those_by_id():
    vectors = np.random.default_rng(5).normal(size=(4096, 6))
    order = hard_negatives.packing_order(vectors)
    assert sorted(order) == list(range(4096))
    size = lambda rows: np.prod(np.ptp(rows.reshape(-1, 128, 6), axis=1)[:, :3], axis=1).mean()
    assert size(vectors[order][:, np.argsort(-vectors.var(axis=0))]) < size(vectors) / 4


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def spellings_one_by_one(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if one_edit_apart(v, w)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v), default=None) for w, vs in near.items()}
    form = {w: v if v and counts[v] >= 10 * counts[w] else None for w, v in best.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


@pytest.mark.parametrize("cell", [32_768, 40])
def test_spellings_equal_brute_force(spark, monkeypatch, cell):
    monkeypatch.setattr(spellings, "CELL", cell)
    some, counts = random.Random(2), {}
    for stem in ("amber", "éclair", "ßtraße", "ab" * 20):
        for _ in range(150):
            word = list(stem)
            for _ in range(some.randrange(4)):
                at = some.randrange(len(word))
                word[at : at + some.randrange(2)] = some.choices("abeérÿ", k=some.randrange(3))
            counts["".join(word) or "a"] = 10 ** some.randrange(6) + some.randrange(3)
    rows = [(w, n, "x") for w, n in counts.items()] + [(None, 5, "x"), ("", 5, "x")]
    got = [tuple(r) for r in spellings.group_spellings(spark.createDataFrame(rows, "word string, n long, root string")).collect()]
    assert len(got) == len(counts) and set(got) == spellings_one_by_one(counts)


def test_words_are_whole_letter_runs(spark):
    texts = [None, "", "x", "Übermaß überMASS 12abcdefg_hijklmno", "élève×ÉLÈVE", "naïveté́ naïveté", "a" * 70_000, "漢字abcdefg漢字", "abcdefg", "hijklmn"]
    want = Counter(w.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").coalesce(1)
    assert {r.word: r.n for r in spellings.count_words(docs, 7).collect()} == {w: n for w, n in want.items() if len(w) >= 7}
    assert spellings.group_spellings(spellings.count_words(docs.limit(0))).count() == 0
