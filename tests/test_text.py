import math

from tallyspark.functions.text import tokens
from tallyspark.operators import text
from tests.helpers import rows

# Lines and the tokens the single-space rule gives them.
TOKEN_CASES = [
    ("a b", ["a", "b"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a  ", ["a"]),
    ("", [""]),
    ("   ", []),
    ("a\tb\nc", ["a\tb\nc"]),
    ("a \t", ["a", "\t"]),
]


def test_tokens_follow_single_space_rule(spark):
    df = spark.createDataFrame([(s,) for s, _ in TOKEN_CASES] + [(None,)], "value string")
    got = {r.value: r.t for r in df.select("value", tokens("value").alias("t")).collect()}
    for line, expected in TOKEN_CASES:
        assert got[line] == expected, line
    assert got[None] is None


def test_tokenize_positions_and_blank_lines(spark):
    df = spark.createDataFrame([("a  b",), ("   ",), ("",), ("a  b",)], "value string")
    out = rows(text.tokenize(df))
    assert out == sorted(
        [("a  b", 0, "a"), ("a  b", 1, ""), ("a  b", 2, "b")] * 2 + [("", 0, "")], key=repr
    )


def test_word_frequencies_order(spark):
    df = spark.createDataFrame([("b a b",), ("c a b",), ("B",)], "value string")
    got = [tuple(r) for r in text.word_frequencies(df).collect()]
    assert got == [("b", 3), ("a", 2), ("B", 1), ("c", 1)]


def test_text_metrics_examples(spark):
    df = spark.createDataFrame(
        [
            ("a", "Happy happy day"),
            ("a", "not happy!"),
            ("b", "x x x x x"),
            ("b", "x x x"),
            ("c", ""),
            ("c", "   "),
            ("c", None),
            ("d", None),
        ],
        "key string, text string",
    )
    for parts in (1, 3):
        out = rows(text.text_metrics(df.repartition(parts), "key", "text"))
        assert out == [("a", 6, 2, 2.5), ("b", 1, 0, 4.0), ("c", 0, 0, 0.5)]


def test_text_metrics_counts_code_points_and_exact_keyword(spark):
    # Made-up report texts with an emoji, a zero-width space and punctuation.
    df = spark.createDataFrame(
        [("t", "\U0001F600 HAPPY happy, unhappy hap\u200bpy"), ("t", "Straße happy")],
        "teacher string, report string",
    )
    out = rows(text.text_metrics(df, "teacher", "report"))
    assert out == [("t", 7, 2, 3.5)]


def test_keyed_word_count_sums_to_token_count(spark):
    df = spark.createDataFrame([("f1", "a b"), ("f1", "a  "), ("f2", " a"), ("f2", None)], "k string, v string")
    out = rows(text.keyed_word_count(df, "k", "v"))
    assert out == sorted([("f1", "a", 2), ("f1", "b", 1), ("f2", "", 1), ("f2", "a", 1)], key=repr)


def test_approx_top_words_guarantees(spark):
    import random

    rnd = random.Random(3)
    vocab = [f"w{i}" for i in range(400)]
    weights = [1.0 / (i + 1) ** 1.1 for i in range(400)]
    lines = [" ".join(rnd.choices(vocab, weights, k=rnd.randint(1, 30))) for _ in range(3000)] + ["", "   ", "x  y"]
    df = spark.createDataFrame([(s,) for s in lines], "value string").repartition(7)
    support = 0.01
    exact = {r.word: r.n for r in text.word_count(df).collect()}
    total = sum(exact.values())
    est = {r.word: r.est_count for r in text.approx_top_words(df, "value", support).collect()}
    for w, c in exact.items():
        if c >= support * total:
            assert w in est
        if c < support * total / 2:
            assert w not in est
    for w, e in est.items():
        assert abs(e - exact[w]) <= support * total / 2


def test_words_of_every_key_weigh_nothing(spark):
    cards = [("a", "so happy"), ("a", "so so"), ("b", "so kind "), ("c", " so"), ("d", None), ("e", "   ")]
    got = {(r.k, r.word): (r.n, r.weight) for r in text.keyed_word_weights(spark.createDataFrame(cards, "k string, t string"), "k", "t").collect()}
    once = math.log(4 / 2)
    assert got == {("a", "so"): (3, 0.0), ("b", "so"): (1, 0.0), ("c", "so"): (1, 0.0), ("a", "happy"): (1, once), ("b", "kind"): (1, once), ("c", ""): (1, once)}
    assert text.keyed_word_weights(spark.createDataFrame(cards[4:], "k string, t string"), "k", "t").count() == 0
