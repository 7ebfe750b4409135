"""Word counts, tokens and per-key text metrics.

Tokens follow the single-space rule of :func:`tallyspark.functions.tokens`.
Counting is a hash aggregate with map-side partial aggregation, so a hot word
or a hot key never lands whole on one task before it is pre-combined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions.text import keyword_mentions, token_lengths, tokens
from tallyspark.session import ensure_checkpoint_dir


def tokenize(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """One row per token: the line, the token's 0-based position and the token."""
    return lines.select(
        F.col(text_col).alias("value"),
        F.posexplode(tokens(text_col)).alias("pos", "token"),
    )


def word_count(lines: DataFrame, text_col: str = "value", word_col: str = "word", count_col: str = "n") -> DataFrame:
    """Occurrences of every token over all lines, the empty token included."""
    words = lines.select(F.explode(tokens(text_col)).alias(word_col))
    return words.groupBy(word_col).agg(F.count(F.lit(1)).alias(count_col))


def word_frequencies(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """The whole vocabulary by descending count, ties by word in code-point order."""
    return word_count(lines, text_col).orderBy(F.desc("n"), F.asc("word"))


def keyed_word_count(df: DataFrame, key_col: str, text_col: str) -> DataFrame:
    """Per key, occurrences of every token over that key's texts; null texts skipped."""
    words = df.where(F.col(text_col).isNotNull()).select(
        F.col(key_col), F.explode(tokens(text_col)).alias("word")
    )
    return words.groupBy(key_col, "word").agg(F.count(F.lit(1)).alias("n"))


def keyed_word_weights(df: DataFrame, key_col: str, text_col: str) -> DataFrame:
    """Per key and token, its occurrences ``n`` and its ``weight``: how typical it is of that key.

    The weight is ``n * ln((K + 1) / (k + 1))``, where K keys have tokens at all and k of
    them use this one. So a token that every key uses weighs 0. Both counts come from
    the token counts, which are written once to the checkpoint folder.
    """
    ensure_checkpoint_dir(df.sparkSession)
    counts = keyed_word_count(df, key_col, text_col).checkpoint(eager=True)
    keys = counts.select(key_col).distinct().count()
    users = counts.groupBy("word").agg(F.count(F.lit(1)).alias("_keys"))
    weight = F.col("n") * F.log(F.lit(keys + 1.0) / (F.col("_keys") + 1))
    return counts.join(users, "word").select(key_col, "word", "n", weight.alias("weight"))


def text_metrics(df: DataFrame, key_col: str, text_col: str, keyword: str = "happy") -> DataFrame:
    """Per key: longest token length, keyword mentions and average tokens per text.

    ``longest_word`` counts code points and is 0 when a key has no tokens;
    ``mentions`` counts tokens equal to ``keyword`` after lower-casing;
    ``average_words`` is tokens divided by non-null texts. Null texts are skipped,
    so a key with only null texts gets no row. The aggregate is algebraic (max,
    sum, count), so partial aggregation makes it independent of partitioning.
    """
    w = tokens(text_col)
    per_text = df.where(F.col(text_col).isNotNull()).select(
        F.col(key_col),
        F.coalesce(F.array_max(token_lengths(w)), F.lit(0)).alias("_longest"),
        keyword_mentions(w, keyword).alias("_mentions"),
        F.size(w).alias("_words"),
    )
    return per_text.groupBy(key_col).agg(
        F.max("_longest").cast("bigint").alias("longest_word"),
        F.sum("_mentions").cast("bigint").alias("mentions"),
        F.avg("_words").cast("double").alias("average_words"),
    )


def _misra_gries_partition(capacity: int):
    """Per-partition frequent-items summary with at most ``capacity`` counters."""

    def reduce(counts: pd.Series) -> pd.Series:
        if len(counts) <= capacity:
            return counts
        counts = counts.sort_values(ascending=False, kind="stable")
        cut = counts.iloc[capacity]
        kept = counts.iloc[:capacity] - cut
        return kept[kept > 0]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            words = batch["word"]
            total += len(words)
            counts = words.value_counts(dropna=False)
            summary = reduce(summary.add(counts, fill_value=0).astype("int64"))
        out = pd.DataFrame({"word": summary.index.astype(object), "cnt": summary.values.astype("int64")})
        out["is_total"] = False
        tot = pd.DataFrame({"word": [None], "cnt": [total], "is_total": [True]})
        yield pd.concat([out, tot], ignore_index=True)

    return run


def approx_top_words(lines: DataFrame, text_col: str = "value", support: float = 0.001) -> DataFrame:
    """Frequent tokens with approximate counts, by mergeable Misra-Gries summaries.

    With ``k = ceil(2 / support)`` counters per summary, merged summaries
    underestimate each count by at most ``N / (k + 1) <= support * N / 2``
    (N = total tokens). Reporting estimates of at least ``support * N / 2``
    therefore finds every word of exact count ``>= support * N``, reports none
    below ``support * N / 2``, and each estimate is within ``support * N / 2``.
    Each partition ships at most k rows to the shuffle, whatever the vocabulary.
    """
    if not 0 < support < 1:
        raise ValueError("support must lie in (0, 1)")
    capacity = int(math.ceil(2.0 / support))
    words = lines.select(F.explode(tokens(text_col)).alias("word"))
    schema = T.StructType(
        [
            T.StructField("word", T.StringType()),
            T.StructField("cnt", T.LongType()),
            T.StructField("is_total", T.BooleanType()),
        ]
    )
    summaries = words.mapInPandas(_misra_gries_partition(capacity), schema)
    merged = summaries.groupBy("is_total", "word").agg(F.sum("cnt").alias("cnt")).cache()
    total = merged.where("is_total").agg(F.sum("cnt")).first()[0] or 0
    counters = merged.where(~F.col("is_total")).select("word", "cnt")
    # Merging summaries: add counters, then subtract the (k+1)-th largest and keep positives.
    # Only k + 1 counts reach the driver, a bound set by ``support`` alone.
    top = [r[0] for r in counters.orderBy(F.desc("cnt")).limit(capacity + 1).select("cnt").collect()]
    cut = top[capacity] if len(top) > capacity else 0
    threshold = total * support / 2.0
    return counters.select("word", (F.col("cnt") - F.lit(cut)).cast("bigint").alias("est_count")).where(
        F.col("est_count") >= F.lit(threshold)
    )
