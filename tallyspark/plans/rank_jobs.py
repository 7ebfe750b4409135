"""Rank-statistic jobs over the score tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import ranks
from tallyspark.sources.files import read_table

SAMPLE_RANKS = (1, 3)


def column_rank_job(spark: SparkSession, data_dir: str, rank_list=SAMPLE_RANKS) -> DataFrame:
    """Exact k-th smallest values of every score-matrix column."""
    return ranks.column_ranks(read_table(spark, data_dir, "score_matrix"), rank_list)


def keyed_rank_job(spark: SparkSession, data_dir: str, rank_list=SAMPLE_RANKS) -> DataFrame:
    """Exact k-th smallest value per key of the keyed scores."""
    return ranks.keyed_ranks(read_table(spark, data_dir, "keyed_scores"), rank_list)


def weighted_rank_job(spark: SparkSession, data_dir: str, rank_list=SAMPLE_RANKS) -> DataFrame:
    """Exact k-th smallest value per key of the weighted score bins."""
    return ranks.weighted_ranks(read_table(spark, data_dir, "score_bins"), rank_list)


def unpivot_score_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-null cell of the score matrix as (col_index, value)."""
    return ranks.unpivot_columns(read_table(spark, data_dir, "score_matrix"))


def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed scores as a weighted histogram (key, value, weight)."""
    return ranks.value_histogram(read_table(spark, data_dir, "keyed_scores"))


def keyed_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact lower and upper median per key of the keyed scores."""
    return ranks.keyed_median(read_table(spark, data_dir, "keyed_scores"))


def column_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles of every score-matrix column."""
    return ranks.column_quartiles(read_table(spark, data_dir, "score_matrix"))


def approx_column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch quantiles of every score-matrix column, within 1e-4 of n in rank."""
    return ranks.approx_column_quantiles(read_table(spark, data_dir, "score_matrix"))


# DuckDB statements of the exact rank jobs, used by the tests as oracles.
# Adding 0.0 folds -0.0 into 0.0, which both engines treat as equal.
_CELLS = """
SELECT 0 AS col_index, _1 AS value FROM score_matrix WHERE _1 IS NOT NULL
UNION ALL SELECT 1, _2 FROM score_matrix WHERE _2 IS NOT NULL
UNION ALL SELECT 2, _3 FROM score_matrix WHERE _3 IS NOT NULL
UNION ALL SELECT 3, _4 FROM score_matrix WHERE _4 IS NOT NULL
"""

SCORE_CELLS_SQL = f"SELECT CAST(col_index AS INTEGER) AS col_index, value FROM ({_CELLS})"

COLUMN_RANKS_SQL = f"""
SELECT CAST(col_index AS INTEGER) AS col_index, CAST(rn AS BIGINT) AS rank, value + 0.0 AS value
FROM (SELECT col_index, value, row_number() OVER (PARTITION BY col_index ORDER BY value) AS rn FROM ({_CELLS}))
WHERE rn IN (1, 3)
"""

KEYED_RANKS_SQL = """
SELECT key, CAST(rn AS BIGINT) AS rank, value + 0.0 AS value
FROM (SELECT key, value, row_number() OVER (PARTITION BY key ORDER BY value) AS rn
      FROM keyed_scores WHERE value IS NOT NULL)
WHERE rn IN (1, 3)
"""

WEIGHTED_RANKS_SQL = """
WITH h AS (
  SELECT key, value + 0.0 AS value, sum(weight) AS w
  FROM score_bins WHERE value IS NOT NULL AND weight > 0
  GROUP BY key, value + 0.0
), c AS (
  SELECT key, value, w, sum(w) OVER (PARTITION BY key ORDER BY value ROWS UNBOUNDED PRECEDING) AS cum FROM h
)
SELECT key, CAST(r AS BIGINT) AS rank, value
FROM c JOIN (VALUES (1), (3)) t(r) ON cum - w < r AND r <= cum
"""

VALUE_HISTOGRAM_SQL = """
SELECT key, value + 0.0 AS value, count(*) AS weight
FROM keyed_scores WHERE value IS NOT NULL
GROUP BY key, value + 0.0
"""

KEYED_MEDIAN_SQL = """
WITH r AS (
  SELECT key, value + 0.0 AS value,
         row_number() OVER (PARTITION BY key ORDER BY value) AS rn,
         count(*) OVER (PARTITION BY key) AS n
  FROM keyed_scores WHERE value IS NOT NULL
)
SELECT key, n,
       max(value) FILTER (WHERE rn = CAST(ceil(n / 2) AS BIGINT)) AS median_low,
       max(value) FILTER (WHERE rn = n // 2 + 1) AS median_high
FROM r GROUP BY key, n
"""

COLUMN_QUARTILES_SQL = f"""
WITH r AS (
  SELECT col_index, value + 0.0 AS value,
         row_number() OVER (PARTITION BY col_index ORDER BY value) AS rn,
         count(*) OVER (PARTITION BY col_index) AS n
  FROM ({_CELLS})
)
SELECT CAST(col_index AS INTEGER) AS col_index, n,
       max(value) FILTER (WHERE rn = CAST(ceil(n / 4) AS BIGINT)) AS q1,
       max(value) FILTER (WHERE rn = CAST(ceil(n / 2) AS BIGINT)) AS q2,
       max(value) FILTER (WHERE rn = CAST(ceil(3 * n / 4) AS BIGINT)) AS q3
FROM r GROUP BY col_index, n
"""
