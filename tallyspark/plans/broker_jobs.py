"""Jobs over records read from a message broker."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import records
from tallyspark.session import scratch_path
from tallyspark.sources.files import read_table


def ingest_broker_records(spark: SparkSession, raw: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Write valid readings to a typed table and invalid records to a quarantine table.

    Returns the quarantine as written. The parsed records are kept (memory, then
    local disk) between the two writes, so each raw record is read and parsed
    once; a lost executor's share is parsed again from the raw input.
    """
    parsed = records.parse_broker_records(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good, bad = records.split_parsed_records(parsed)
        good.write.mode("overwrite").parquet(table_path)
        bad.write.mode("overwrite").parquet(quarantine_path)
    finally:
        parsed.unpersist()
    return spark.read.parquet(quarantine_path)


def reading_ingest_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate broker records into a typed table and a quarantine in a fresh shared folder."""
    root = scratch_path(spark, "reading_ingest")
    return ingest_broker_records(spark, read_table(spark, data_dir, "topic_records"), f"{root}/readings", f"{root}/quarantine")


def topic_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest live record per key in each topic partition."""
    return records.compact_topic(read_table(spark, data_dir, "topic_records"))


# DuckDB statement of the compaction job, used by the tests as an oracle.
COMPACTED_TOPIC_SQL = """
SELECT topic, "partition", key, "offset", "timestamp", value
FROM topic_records WHERE key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) = 1
    AND value IS NOT NULL
"""

# A record holds a valid reading when its value is UTF-8 text of one JSON object
# whose fields, each possibly absent or null, have the reading types: integers
# for the times and the index, numbers for x, y, z, strings for the names.
_KIND = "coalesce(json_type(t, '$.{f}'), 'NULL')"
_READING_TYPES = " AND ".join(
    # DuckDB types a non-negative integer as UBIGINT; it must still fit a signed 64-bit integer.
    [
        f"({_KIND.format(f=f)} IN ('BIGINT', 'NULL') OR ({_KIND.format(f=f)} = 'UBIGINT'"
        f" AND TRY_CAST(json_extract(t, '$.{f}') AS BIGINT) IS NOT NULL))"
        for f in ("Arrival_Time", "Creation_Time", "Index")
    ]
    + [f"{_KIND.format(f=f)} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')" for f in ("x", "y", "z")]
    + [f"{_KIND.format(f=f)} IN ('VARCHAR', 'NULL')" for f in ("Device", "Model", "User", "gt")]
)
PARSED_RECORDS_CTE = f"""
decoded AS (
    SELECT topic, "partition", "offset", "timestamp", value, TRY(decode(value)) AS t FROM topic_records
),
parsed AS (
    SELECT *, coalesce(CASE WHEN json_valid(t)
        -- DuckDB's reader forgives a comma before a closing bracket; strict JSON does not.
        AND NOT regexp_matches(regexp_replace(t, '"(\\\\.|[^"\\\\])*"', 's', 'g'), ',\\s*[}}\\]]')
        THEN json_type(t) = 'OBJECT' AND {_READING_TYPES} END, false) AS is_valid
    FROM decoded
)
"""

QUARANTINE_SQL = f"""
WITH {PARSED_RECORDS_CTE}
SELECT topic, "partition", "offset", value FROM parsed WHERE NOT is_valid
"""
