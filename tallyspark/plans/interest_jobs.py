"""Jobs over the interest JSON lines."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tallyspark.functions.jsonschema import INTEREST_SCHEMA
from tallyspark.operators import nested
from tallyspark.session import scratch_path
from tallyspark.sources.files import read_table

RANGE_START = "250305"
RANGE_END = "250310"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "interest_json").select("value")


def parse_json_keep_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with its parsed struct beside the raw text."""
    return nested.parse_json(_lines(spark, data_dir), INTEREST_SCHEMA)


def flatten_interests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per element of every valid record's interest array."""
    return nested.flatten_nested(nested.parse_json_valid(_lines(spark, data_dir), INTEREST_SCHEMA))


def interest_clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid record: its active interests in array order."""
    return nested.active_list(nested.parse_json_valid(_lines(spark, data_dir), INTEREST_SCHEMA))


def interest_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per id: distinct active interests, after a JSON encode/decode round trip of the records."""
    records = nested.parse_json_valid(_lines(spark, data_dir), INTEREST_SCHEMA)
    decoded = nested.roundtrip(records, INTEREST_SCHEMA)
    return nested.active_set(nested.flatten_nested(decoded))


def interest_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per interest name: elements naming it and distinct ids holding it active."""
    elements = nested.flatten_nested(nested.parse_json_valid(_lines(spark, data_dir), INTEREST_SCHEMA))
    return nested.interest_popularity(elements)


def interest_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of interests that ids hold together, and how strongly their holders overlap."""
    elements = nested.flatten_nested(nested.parse_json_valid(_lines(spark, data_dir), INTEREST_SCHEMA))
    return nested.interest_pairs(elements)


def interest_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five interests each id is most likely to share with ids like it."""
    return nested.recommend_interests(nested.flatten_nested(nested.parse_json_valid(_lines(spark, data_dir), INTEREST_SCHEMA)))


def interest_activity_in_range(spark: SparkSession, data_dir: str, start: str = RANGE_START, end: str = RANGE_END) -> DataFrame:
    """Interest elements with at least one time string inside the date range."""
    elements = nested.flatten_nested(nested.parse_json_valid(_lines(spark, data_dir), INTEREST_SCHEMA))
    return nested.interest_activity_in_range(elements, start, end)


def ingest_interests(spark: SparkSession, lines: DataFrame, table_path: str, rejects_path: str) -> DataFrame:
    """Write valid lines as a typed nested table and rejected lines aside; return the typed table.

    The parsed lines are kept (memory, then local disk) between the two writes,
    so each line is parsed once.
    """
    parsed = nested.parse_lines(lines, INTEREST_SCHEMA).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good, bad = nested.split_parsed(parsed)
        good.write.mode("overwrite").parquet(table_path)
        bad.write.mode("overwrite").parquet(rejects_path)
    finally:
        parsed.unpersist()
    return spark.read.parquet(table_path)


def interest_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the interest lines into a typed nested table in a fresh shared folder."""
    root = scratch_path(spark, "interest_ingest")
    return ingest_interests(spark, _lines(spark, data_dir), f"{root}/interests", f"{root}/rejected")


# DuckDB statements of what the interest jobs return, used by the tests as oracles.
# A line is valid when it is one JSON object whose id is a string, whose
# InterestInfos is an array of objects, and whose element fields have their
# declared types; every one of these may be absent or null.
_KIND = "coalesce(json_type({j}, '{p}'), 'NULL')"
_VALID_ELEMENT = (
    "json_type(e) = 'OBJECT'"
    f" AND {_KIND.format(j='e', p='$.interest')} IN ('VARCHAR', 'NULL')"
    f" AND {_KIND.format(j='e', p='$.isActive')} IN ('BOOLEAN', 'NULL')"
    f" AND ({_KIND.format(j='e', p='$.time')} = 'NULL' OR (json_type(e, '$.time') = 'ARRAY'"
    " AND coalesce(list_bool_and(list_transform(json_extract(e, '$.time[*]'), lambda t: json_type(t) IN ('VARCHAR', 'NULL'))), true)))"
)
_VALID_RECORDS = f"""
valid AS (
    SELECT value::JSON AS j FROM interest_json
    WHERE CASE WHEN json_valid(value)
        -- DuckDB's reader forgives a comma before a closing bracket; strict JSON does not.
        AND NOT regexp_matches(regexp_replace(value, '"(\\\\.|[^"\\\\])*"', 's', 'g'), ',\\s*[}}\\]]') THEN
        json_type(value) = 'OBJECT'
        AND {_KIND.format(j='value', p='$.id')} IN ('VARCHAR', 'NULL')
        AND ({_KIND.format(j='value', p='$.InterestInfos')} = 'NULL' OR (json_type(value, '$.InterestInfos') = 'ARRAY'
             AND coalesce(list_bool_and(list_transform(json_extract(value, '$.InterestInfos[*]'), lambda e: {_VALID_ELEMENT})), true)))
    ELSE false END
),
records AS (
    SELECT json_extract_string(j, '$.id') AS id,
           CASE WHEN json_type(j, '$.InterestInfos') = 'ARRAY' THEN json_extract(j, '$.InterestInfos[*]') END AS arr
    FROM valid
),
elements AS (
    SELECT id, pos, json_extract_string(e, '$.interest') AS interest,
           CASE WHEN json_type(e, '$.time') = 'ARRAY' THEN json_extract_string(e, '$.time[*]') END AS time,
           CASE WHEN json_type(e, '$.isActive') = 'BOOLEAN' THEN json_extract_string(e, '$.isActive') = 'true' END AS isActive
    FROM (SELECT id, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS pos, unnest(arr) AS e FROM records)
)
"""

FLAT_INTERESTS_SQL = f"""
WITH {_VALID_RECORDS}
SELECT id, pos, interest, time, isActive FROM elements
"""

ACTIVE_LISTS_SQL = f"""
WITH {_VALID_RECORDS}
SELECT id, CASE WHEN arr IS NOT NULL THEN array_to_string(list_transform(
           list_filter(arr, lambda e: json_type(e, '$.isActive') = 'BOOLEAN' AND json_extract_string(e, '$.isActive') = 'true'),
           lambda e: coalesce(json_extract_string(e, '$.interest'), 'null')), ',') END AS interest
FROM records
"""

ACTIVE_SETS_SQL = f"""
WITH {_VALID_RECORDS}
SELECT id, coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '') AS interest
FROM (SELECT id, CASE WHEN isActive THEN interest ELSE '' END AS item FROM elements)
GROUP BY id
"""

POPULARITY_SQL = f"""
WITH {_VALID_RECORDS}
SELECT interest, count(*) AS elements, count(DISTINCT CASE WHEN isActive THEN id END) AS active_ids
FROM elements WHERE interest IS NOT NULL
GROUP BY interest
"""

INTEREST_PAIRS_SQL = f"""
WITH {_VALID_RECORDS},
held AS (SELECT DISTINCT id, interest FROM elements WHERE isActive AND id IS NOT NULL AND interest IS NOT NULL),
holders AS (SELECT interest, count(*) AS ids FROM held GROUP BY interest),
pairs AS (
    SELECT a.interest AS interest_a, b.interest AS interest_b, count(*) AS both_ids
    FROM held a JOIN held b ON a.id = b.id AND a.interest < b.interest GROUP BY ALL
)
SELECT interest_a, interest_b, both_ids, both_ids / (a.ids + b.ids - both_ids) AS overlap
FROM pairs JOIN holders a ON a.interest = interest_a JOIN holders b ON b.interest = interest_b
"""

RECOMMENDATIONS_SQL = f"""
WITH {_VALID_RECORDS},
held AS (SELECT DISTINCT id, interest FROM elements WHERE isActive AND id IS NOT NULL AND interest IS NOT NULL),
pairs AS (SELECT a.interest AS a, b.interest AS b, count(*) AS both_ids FROM held a JOIN held b ON a.id = b.id AND a.interest != b.interest GROUP BY ALL),
scores AS (SELECT id, b AS interest, CAST(sum(both_ids) AS BIGINT) AS score FROM held JOIN pairs ON interest = a GROUP BY ALL),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY id ORDER BY score DESC, interest) AS INTEGER) AS position
    FROM scores ANTI JOIN held USING (id, interest)
)
SELECT id, position, interest, score FROM ranked WHERE position <= 5
"""

ACTIVITY_IN_RANGE_SQL = f"""
WITH {_VALID_RECORDS}
SELECT id, pos, interest, isActive, n_times
FROM (
    SELECT id, pos, interest, isActive, CAST(coalesce(len(list_filter(time, lambda t:
        regexp_full_match(t, '[0-9]{{6}}') AND try_strptime('20' || t, '%Y%m%d') IS NOT NULL
        AND t >= '{RANGE_START}' AND t <= '{RANGE_END}')), 0) AS INTEGER) AS n_times
    FROM elements
)
WHERE n_times > 0
"""
