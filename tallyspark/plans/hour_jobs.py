"""Jobs over rows whose time is stored as a ``yyMMddHH`` string."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import timeops
from tallyspark.operators.ranks import keyed_outliers
from tallyspark.sources.files import read_table

HOUR_START = "25030912"
HOUR_END = "25030913"


def hour_range_filter_job(spark: SparkSession, data_dir: str, start: str = HOUR_START, end: str = HOUR_END) -> DataFrame:
    """Hour records whose time lies between two hour bounds, both inclusive."""
    timeops.check_hour_bound(start)
    timeops.check_hour_bound(end)
    return timeops.filter_time_range(read_table(spark, data_dir, "hour_records"), start, end)


def hour_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour records whose time is missing or unparseable."""
    return timeops.quarantine_bad_hours(read_table(spark, data_dir, "hour_records"))


def hourly_sensor_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and hour: row count, total and maximum reading."""
    return timeops.hourly_sensor_rollup(read_table(spark, data_dir, "hour_records"))


def sensor_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour records whose reading lies far outside what their sensor usually reports."""
    found = keyed_outliers(read_table(spark, data_dir, "hour_records").select("rec_id", "sensor", "reading"), "sensor", "reading")
    return found.select("rec_id", "sensor", "reading", "low", "high")


def sensor_hour_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, every hour from the first to the last one, gaps filled with the last known mean."""
    return timeops.sensor_hour_series(read_table(spark, data_dir, "hour_records"))


# DuckDB statements of the hour-string jobs, used by the tests as oracles.
_VALID_HOUR = "(regexp_full_match(time, '[0-9]{8}') AND try_strptime('20' || time, '%Y%m%d%H') IS NOT NULL)"

HOUR_RANGE_SQL = f"""
SELECT * FROM hour_records
WHERE time IS NOT NULL AND {_VALID_HOUR} AND time BETWEEN '25030912' AND '25030913'
"""

BAD_HOUR_ROWS_SQL = f"""
SELECT * FROM hour_records WHERE time IS NULL OR NOT {_VALID_HOUR}
"""

SENSOR_HOURS_SQL = f"""
SELECT sensor, CAST(strptime('20' || time, '%Y%m%d%H') AS TIMESTAMP) AS hour,
       count(*) AS n, sum(reading) AS total, max(reading) AS max_reading
FROM hour_records WHERE time IS NOT NULL AND {_VALID_HOUR}
GROUP BY ALL
"""

SENSOR_SERIES_SQL = f"""
WITH hours AS (
    SELECT sensor, CAST(strptime('20' || time, '%Y%m%d%H') AS TIMESTAMP) AS hour, count(*) AS n, avg(reading) AS mean_reading
    FROM hour_records WHERE time IS NOT NULL AND {_VALID_HOUR} GROUP BY ALL
),
ends AS (SELECT sensor, min(hour) AS first, max(hour) AS last FROM hours GROUP BY sensor),
every AS (SELECT sensor, unnest(generate_series(first, last, INTERVAL 1 HOUR)) AS hour FROM ends)
SELECT sensor, hour, coalesce(n, 0) AS n, mean_reading,
       last_value(mean_reading IGNORE NULLS) OVER (PARTITION BY sensor ORDER BY hour) AS filled_reading
FROM every LEFT JOIN hours USING (sensor, hour)
"""

SENSOR_OUTLIERS_SQL = """
WITH ranked AS (
    SELECT sensor, reading, row_number() OVER (PARTITION BY sensor ORDER BY reading) AS r, count(*) OVER (PARTITION BY sensor) AS n
    FROM hour_records WHERE isfinite(reading)
),
quartiles AS (
    SELECT sensor, max(reading) FILTER (r = (n + 3) // 4) AS q1, max(reading) FILTER (r = (3 * n + 3) // 4) AS q3 FROM ranked GROUP BY sensor
),
limits AS (SELECT sensor, q1 - 1.5::DOUBLE * (q3 - q1) AS low, q3 + 1.5::DOUBLE * (q3 - q1) AS high FROM quartiles)
SELECT rec_id, sensor, reading, low, high FROM hour_records JOIN limits USING (sensor)
WHERE isfinite(reading) AND (reading < low OR reading > high)
"""
