"""Text jobs over the prose lines and report cards tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import text
from tallyspark.sources.files import read_table


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token of every prose line with its 0-based position."""
    return text.tokenize(read_table(spark, data_dir, "prose_lines"), "value")


def word_count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts over all prose lines, ordered by count then word."""
    return text.word_frequencies(read_table(spark, data_dir, "prose_lines").select("value"))


def word_count_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per source text file."""
    wc = text.keyed_word_count(read_table(spark, data_dir, "prose_lines"), "file_name", "value")
    return wc.select("file_name", "word", "n")


def teacher_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per teacher over all their report cards."""
    wc = text.keyed_word_count(read_table(spark, data_dir, "report_cards"), "teacher", "report")
    return wc.select("teacher", "word", "n")


def teacher_word_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word of each teacher's report cards, weighed by how typical it is of that teacher."""
    return text.keyed_word_weights(read_table(spark, data_dir, "report_cards"), "teacher", "report")


def report_card_metrics(spark: SparkSession, data_dir: str, keyword: str = "happy") -> DataFrame:
    """Per teacher: longest word, keyword mentions and average words per card."""
    return text.text_metrics(read_table(spark, data_dir, "report_cards"), "teacher", "report", keyword)


def approx_top_words(spark: SparkSession, data_dir: str, support: float = 0.001) -> DataFrame:
    """Frequent words of all prose lines with counts within ``support * N / 2``."""
    return text.approx_top_words(read_table(spark, data_dir, "prose_lines"), "value", support)


# DuckDB statements of what the text jobs return, used by the tests as oracles.
# Tokens by the single-space rule: "" is one empty token, only spaces give none,
# trailing empty tokens are dropped.
_TOKENS = "CASE WHEN {c} = '' THEN [''] WHEN rtrim({c}, ' ') = '' THEN [] ELSE string_split(rtrim({c}, ' '), ' ') END"

TOKENS_OF_LINES_SQL = f"""
SELECT value, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS token
FROM (SELECT value, {_TOKENS.format(c='value')} AS t FROM prose_lines)
"""

WORD_COUNTS_OF_LINES_SQL = f"""
SELECT word, count(*) AS n
FROM (SELECT unnest({_TOKENS.format(c='value')}) AS word FROM prose_lines)
GROUP BY word
"""

WORD_COUNTS_PER_FILE_SQL = f"""
SELECT file_name, word, count(*) AS n
FROM (SELECT file_name, unnest({_TOKENS.format(c='value')}) AS word FROM prose_lines)
GROUP BY file_name, word
"""

WORD_COUNTS_PER_TEACHER_SQL = f"""
SELECT teacher, word, count(*) AS n
FROM (SELECT teacher, unnest({_TOKENS.format(c='report')}) AS word FROM report_cards WHERE report IS NOT NULL)
GROUP BY teacher, word
"""

WORD_WEIGHTS_SQL = f"""
WITH counts AS ({WORD_COUNTS_PER_TEACHER_SQL})
SELECT teacher, word, n, n * ln(((SELECT count(DISTINCT teacher) FROM counts) + 1) / (count(*) OVER (PARTITION BY word) + 1)) AS weight
FROM counts
"""

REPORT_METRICS_SQL = f"""
SELECT teacher,
       CAST(max(coalesce(list_max(list_transform(w, lambda x: length(x))), 0)) AS BIGINT) AS longest_word,
       CAST(sum(len(list_filter(w, lambda x: lower(x) = 'happy'))) AS BIGINT) AS mentions,
       avg(len(w)) AS average_words
FROM (SELECT teacher, {_TOKENS.format(c='report')} AS w FROM report_cards WHERE report IS NOT NULL)
GROUP BY teacher
"""
