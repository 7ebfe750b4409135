"""Text preparation operators against brute force, exact round trips and held-out labels.

All documents here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tallyspark.llm import components, fingerprints, jaccard_join, packing, passages, quality, repeats, sentencepieces, surrogates, toxicity, vector_search

WORDS = "amber birch cedar delta ember fjord grove heron islet jetty knoll larch maple north ocean pearl quill river stone tidal umber vivid willow xenon yacht zephyr".split()


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def changed(text: str, places: list[int]) -> str:
    words = text.split(" ")
    for i in places:
        words[i] = f"other{i}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Copies, near copies, shared passages, odd and empty texts."""
    base, passage = prose(1, 200), prose(2, 60)
    made = {1: base, 2: base, 3: changed(base, [50]), 4: changed(base, [50, 120]), 5: None, 6: "", 7: " \t\n ", 8: "amber birch", 9: "Amber  BIRCH"}
    made |= {10: f"{prose(3, 40)}. {passage}. {prose(4, 40)}.", 11: f"{prose(5, 30)}. {passage}. {prose(6, 30)}.", 12: "a" * 300, 13: "b" + "a" * 120, 14: "é漢字 " * 40}
    made |= {20 + i: changed(base, [i * 9, i * 9 + 90]) for i in range(12)} | {40 + i: prose(40 + i, 80) for i in range(10)}
    return made


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, source string").repartition(3).coalesce(3)


def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def test_near_duplicates_equal_brute_force(docs, texts):
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    found = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and 100 * len(a & b) >= 75 * len(a | b):
                    found[i] = found[j] = min(found[i], found[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(docs).collect()}
    assert got == {i: (len(sets[i]), found[i]) for i in sets}


def test_near_copies_around_the_threshold_equal_brute_force(spark):
    """Groups whose members are partly too far apart: some links only join groups that are otherwise complete."""
    rng, texts = random.Random(8), {}
    for group in range(3):
        base = prose(500 + group, 120)
        for i in range(45):
            texts[100 * group + i] = changed(base, [20 * k + rng.randrange(4) for k in rng.sample(range(6), rng.choice([1, 2, 2, 3]))])
    sets = {i: {tuple(t.split(" ")[k : k + 5]) for k in range(116)} for i, t in texts.items()}
    near = {i: [j for j, b in sets.items() if 100 * len(a & b) >= 75 * len(a | b)] for i, a in sets.items()}
    found = {i: i for i in sets}
    for _ in range(len(sets)):
        found = {i: min(found[j] for j in near[i]) for i in sets}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in jaccard_join.similar_documents(docs).collect()} == found


def test_components_of_paths_stars_and_loops(spark):
    path = random.Random(5).sample(range(100), 60)
    edges = [*zip(path, path[1:]), *((200, i) for i in range(201, 230)), (300, 300), (401, 400), (401, 400)]
    got = {r.node: r.component for r in components.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == dict.fromkeys(path, min(path)) | dict.fromkeys(range(200, 230), 200) | {400: 400, 401: 400}


def without_seen_bytes(texts: dict[int, str | None]) -> dict[int, bytes]:
    """What stays of each text, found string by string."""
    seen, want = set(), {}
    for i, text in sorted(texts.items()):
        raw = (text or "").encode()
        gone, own = bytearray(len(raw)), set()
        for p in range(len(raw) - 49):
            own.add(raw[p : p + 50])
            if raw[p : p + 50] in seen:
                gone[p : p + 50] = b"\1" * 50
        seen |= own
        want[i] = bytes(c for c, g in zip(raw, gone) if not g)
    return want


def test_repeated_bytes_equal_brute_force(docs, texts):
    assert {r.doc_id: bytes(r.kept) for r in repeats.without_repeats(docs).collect()} == without_seen_bytes(texts)


def test_self_repeats_go_when_their_source_is_in_another_task(spark):
    line = prose(7, 20)
    made = {1: f"{prose(8, 30)} {line} {prose(9, 30)}", 2: " ".join([line, prose(10, 20), line, prose(11, 20), line]), 3: "=" * 60, 4: "=" * 120 + prose(12, 20)}
    rows = spark.createDataFrame(list(made.items()), "doc_id long, text string")
    data, want = {i: np.frombuffer(t.encode(), np.uint8) for i, t in made.items()}, without_seen_bytes(made)
    shared = spark.createDataFrame([(i, sorted({int(h) >> 16 for h in repeats.anchors(d, np.array([0, len(d)]))[2]})) for i, d in data.items()], "doc_id long, shared array<long>")
    # Each document is cut into pieces on its own, as if it had a task to itself.
    pieces = [repeats._pieces(rows.where(f"doc_id = {i}"), shared) for i in made]
    found = pieces[0].union(pieces[1]).union(pieces[2]).union(pieces[3]).groupBy("bucket").applyInArrow(repeats._repeats, "doc_id long, start long, stop long").collect()
    for i, d in data.items():
        gone = np.zeros(len(d), bool)
        for r in found:
            if r.doc_id == i:
                gone[r.start : r.stop] = True
        assert d[~gone].tobytes() == want[i]


@pytest.mark.parametrize("letters", [1, 2, 5, 200])
def test_suffixes_are_in_order(letters):
    text = np.random.default_rng(letters).integers(0, letters, 700).astype(np.uint8)
    order, raw = repeats.suffix_array(text, 50), text.tobytes()
    assert sorted(order) == list(range(700))
    assert [raw[i : i + 50] for i in order] == sorted(raw[i : i + 50] for i in order)


def test_shared_passage_stays_once(docs, texts):
    got = {r.doc_id: r for r in passages.without_repeated_passages(docs).collect()}
    assert set(got) == set(texts)
    holding = [i for i, r in got.items() if prose(2, 60) in (r.text or "")]
    assert holding == [10]
    assert all(got[i].text == texts[i] for i in [5, 6, 7, 8, *range(40, 50)])


def test_passage_repeated_in_one_document_stays_once(spark):
    line, ends = prose(20, 30) + ".", [prose(21 + i, 20) + "." for i in range(3)]
    rows = spark.createDataFrame([(1, " ".join([line, ends[0], line, ends[1], line, ends[2]])), (2, prose(30, 40))], "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_removed) for r in passages.without_repeated_passages(rows).collect()}
    assert got == {1: (" ".join([line, *ends]), 2), 2: (prose(30, 40), 0)}


def test_repeated_short_lines_go_and_new_ones_stay(spark):
    verse = "".join(prose(50 + i, 3 + i % 3) + "\n" for i in range(14))
    long, close = prose(70, 20) + ". ", "Quite so. "
    made = {1: f"One.\n{verse}{prose(71, 12)}. {long}{close}{prose(72, 12)}.", 2: f"Two new words.\n{verse}{prose(73, 12)}. {long}{close}{prose(74, 12)}.", 3: f"Not yet. {long}Never. {prose(75, 9)}."}
    rows = spark.createDataFrame(list(made.items()), "doc_id long, text string")
    got = {r.doc_id: r.text for r in passages.without_repeated_passages(rows).collect()}
    assert got == {1: made[1], 2: f"Two new words.\n{prose(73, 12)}. {prose(74, 12)}.", 3: f"Not yet. Never. {prose(75, 9)}."}


@pytest.mark.parametrize("n", [4, 12])
def test_all_similar_parts_of_a_band_are_linked(spark, n):
    # Keys 1 and n are unlike all others, which come in similar twos.
    runs = {k: [1000 * (k // 2) + i for i in range(20)] + [k] for k in range(1, n + 1)}
    parts = spark.createDataFrame([(k, [7], r) for k, r in runs.items()], "key long, bands array<long>, runs array<long>")
    assert {(r.a, r.b) for r in passages._links(parts, 0.75).collect()} == {(k, k + 1) for k in range(2, n, 2)}


def test_pieces_round_trip_and_score_best(spark, docs, texts):
    path = sentencepieces.model_path()
    encoded = sentencepieces.encode_pieces(docs, path)
    assert all(r.restored for r in encoded.collect())
    decoded = {r.doc_id: r.text for r in sentencepieces.decode_pieces(encoded, path).collect()}
    assert decoded == {i: t or "" for i, t in texts.items()}
    model = sentencepieces.PieceEncoder(path)
    score = {i: s for s, i in model.pieces.values()}
    text = "".join(random.Random(3).choices("theraionds", k=400))
    best = [0.0] + [-1e18] * len(text)
    for end in range(1, len(text) + 1):
        best[end] = max(best[b] + model.pieces.get(text[b:end], (-1e18, 0))[0] for b in range(max(0, end - model.longest), end))
    assert sum(score[i] for i in model.segment(text)) == best[-1]
    words = sorted([*WORDS, "▁naïve", "▁漢字", "😀a", "\t", "▁", "a" * 40], key=len, reverse=True)
    assert model.segment_words(words) == [model.segment(word) for word in words]


def test_packing_places_every_id_once(docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack_pieces(packing.token_pieces(docs, packing.rank_file(), 64), 64).collect()
    for i, text in texts.items():
        pieces = sorted((r.start, r.length, bytes(r.ids)) for r in rows if r.doc_id == i)
        ids = np.frombuffer(b"".join(p[2] for p in pieces), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    taken: dict[int, list] = {}
    for r in rows:
        taken.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in taken.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64


def test_added_tokens_are_one_id():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder, mark, some = packing.BatchEncoder(packing.rank_file()), "<|endoftext|>", random.Random(3)
    texts = [mark, mark * 2, f"a{mark}", f"{mark}a", f"a  {mark}  b", f" {mark} ", None, ""]
    texts += ["".join(some.choices([mark, " ", "  ", "\n", "a cat", " dog", "'s", "<|endof", "text|>", "é"], k=9)) for _ in range(500)]
    ids, ends = encoder(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_terms_that_are_toxic_only_together_are_learned(spark):
    # Made-up texts: toxic if they hold both marks or neither, so neither mark tells anything by itself.
    some, made = random.Random(8), []
    for i in range(800):
        marks = [some.random() < 0.5 for _ in range(2)]
        made.append((i, " ".join(some.sample(WORDS, 8) + ["blixt"] * marks[0] + ["quorl"] * marks[1]), int(marks[0] == marks[1])))
    docs = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    model = toxicity.train_machine(docs, docs.select("doc_id", "toxic"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert sum((scores[i] >= 0.5) == toxic for i, _, toxic in made) > 0.9 * len(made)


def test_best_filling_is_closest():
    assert packing.best_filling({5: 2, 4: 1, 3: 1}, 12) == {5: 1, 4: 1, 3: 1}
    assert packing.best_filling({7: 3}, 20) == {7: 2}


def test_surrogates_keep_form_and_differ():
    key = b"test"
    numbers = {surrogates.surrogate("number", f"{i:03d}-55", key) for i in range(1000)}
    assert len(numbers) == 1000 and all(re.fullmatch(r"\d{3}-\d\d", n) for n in numbers)
    assert surrogates.surrogate("number", "555 123 4567", key).replace(" ", "-") == surrogates.surrogate("number", "555-123-4567", key)
    card = surrogates.surrogate("card", "4111111111111111", key)  # a well-known invented card number
    assert card != "4111111111111111" and surrogates._luhn(card[:-1]) == int(card[-1])


def test_surrogates_in_documents(spark):
    made = "Write to Ms Maria Lopez, maria@mail.example, or call +1 (212) 555-0199 from 10.1.2.3."  # made up for the test
    rows = spark.createDataFrame([(1, made, "a"), (2, made, "b"), (3, None, "c"), (4, "", "d"), (5, "Version 3.2 of 2024-01-02", "e")], "doc_id long, text string, _entities string")
    got = {r.doc_id: r.text for r in surrogates.with_surrogates(rows, b"test").collect()}
    assert got[1] == got[2] and got[3] is None and got[4] == "" and got[5] == "Version 3.2 of 2024-01-02"
    assert not any(part in got[1] for part in ("Maria", "Lopez", "maria@", "555-0199", "10.1.2.3"))


def test_later_mentions_of_a_name_get_its_surrogate():
    made = "Dr Anna Smith called. Smith said that Dr Smith and SMITH are one; Anna's desk is free."  # made up for the test
    found = [made[start:end] for start, end, kind in surrogates.find_entities(made) if kind == "name"]
    assert found == ["Anna", "Smith", "Smith", "Smith", "SMITH", "Anna"]
    assert surrogates.surrogate("name", "SMITH", b"test") == surrogates.surrogate("name", "Smith", b"test").upper()
    short = {a + b + "l" for a in "AEIOU" for b in "aeiou"}
    new = {name: surrogates.surrogate("name", name, b"test") for name in short}
    assert set(new.values()) == short and all(name != other for name, other in new.items())


def test_digests_follow_edits(docs, texts):
    got = {r.doc_id: r for r in fingerprints.compare_with_edits(docs).collect()}
    order = sorted(texts, reverse=True)
    for i, after in zip(order, order[1:] + order[:1]):
        text, other = texts[i] or "", texts[after] or ""
        edited = text[: len(text) - len(text) // 2] + other[: len(text) // 2]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert got[1].fingerprint == got[2].fingerprint and got[2].near_next == 1


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=6).round(1).tolist()) for i in range(300)] + [(300, None), (301, [1.0, None] * 3), (302, [float("nan")] * 6)]
    vectors = vector_search.quantized(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    whole = {i: np.floor(256 * np.array(v, np.float32).astype(float)) for i, v in rows[:300]}
    got = sorted((r.query_id, r.rank, r.vec_id, r.score) for r in vector_search.top_k(vectors.where("vec_id % 50 = 0"), vectors, 5).collect())
    want = [(q, k + 1, i, -s) for q in range(0, 300, 50) for k, (s, i) in enumerate(sorted((-int(whole[q] @ whole[i]), i) for i in whole if i != q)[:5])]
    assert got == want


def test_vector_search_meets_every_group_in_many_tasks(spark):
    """Ids in many ranges, and no task that happens to hold all groups."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    ids, before = range(0, 40_000, 400), spark.conf.get(setting)
    vectors = spark.createDataFrame([(i, [float(i % 7 - 3), float(i % 11)]) for i in ids], "vec_id long, vector array<double>")
    spark.conf.set(setting, "false")
    try:
        got = sorted((r.query_id, r.rank, r.vec_id, r.score) for r in vector_search.top_k(vectors.where("vec_id % 10000 = 0"), vectors, 5).collect())
    finally:
        spark.conf.set(setting, before)
    score = {(q, i): (q % 7 - 3) * (i % 7 - 3) + (q % 11) * (i % 11) for q in ids for i in ids}
    assert got == [(q, k + 1, i, -s) for q in range(0, 40_000, 10_000) for k, (s, i) in enumerate(sorted((-score[q, i], i) for i in ids if i != q)[:5])]


@pytest.mark.parametrize(("scores", "label"), [(quality.quality_scores, "quality"), (toxicity.toxicity_scores, "toxic")])
def test_classifiers_rank_held_out_labels(spark, data_root, scores, label):
    folder = f"{data_root}/sf0.1"
    labels = {r.doc_id: r[label] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = scores(spark, folder).collect()
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in rows)
    ranked = sorted((r.score, labels[r.doc_id]) for r in rows if r.held_out and labels.get(r.doc_id) is not None)
    ones = sum(y for _, y in ranked)
    area = (sum(k for k, (_, y) in enumerate(ranked) if y) - ones * (ones - 1) / 2) / (ones * (len(ranked) - ones))
    assert area > 0.95


def test_empty_tables(spark):
    none, path = empty(spark), sentencepieces.model_path()
    results = [
        jaccard_join.similar_documents(none), repeats.without_repeats(none), passages.without_repeated_passages(none), fingerprints.compare_with_edits(none),
        packing.pack_pieces(packing.token_pieces(none, packing.rank_file())), surrogates.with_surrogates(none, b"test"), sentencepieces.encode_pieces(none, path),
    ]
    assert [r.count() for r in results] == [0] * len(results)
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    for score, train in ((toxicity.score_toxicity, toxicity.train_machine), (quality.score_quality, quality.train_quality)):
        assert score(none, train(none, labels)).count() == 0
