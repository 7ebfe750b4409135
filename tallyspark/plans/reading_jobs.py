"""Jobs over the activity readings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import readings, timeops
from tallyspark.operators.nested import rows_to_json as _rows_to_json
from tallyspark.operators.records import shape_records
from tallyspark.sources.files import read_table

HOUR_START = "25030912"
HOUR_END = "25030913"
SESSION_GAP_MINUTES = 5
LATE_MINUTES = (1, 10, 60, 240)


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activity_readings")


def event_time_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with its event time from nanosecond creation times."""
    return timeops.with_event_time(_readings(spark, data_dir))


def reading_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per device sample."""
    return readings.dedup_readings(_readings(spark, data_dir))


def hourly_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, event hour and label: count and mean acceleration."""
    return readings.hourly_activity_rollup(_readings(spark, data_dir))


def label_mix_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each label in each user's readings."""
    return readings.label_mix_per_user(_readings(spark, data_dir))


def label_count_in_hour_range(spark: SparkSession, data_dir: str, start: str = HOUR_START, end: str = HOUR_END) -> DataFrame:
    """Readings per label whose event hour lies between two yyMMddHH bounds."""
    return timeops.label_count_in_hour_range(_readings(spark, data_dir), start, end)


def approx_distinct_devices_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct devices per 10-minute event-time window."""
    return readings.approx_distinct_devices_per_window(_readings(spark, data_dir))


def approx_magnitude_percentiles_per_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch percentiles of acceleration magnitude per label."""
    return readings.approx_magnitude_percentiles(_readings(spark, data_dir))


def rows_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading encoded as one JSON object without null fields."""
    return _rows_to_json(_readings(spark, data_dir))


def kafka_record_shaping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading shaped as a broker record keyed by device."""
    return shape_records(_readings(spark, data_dir), "Device")



def session_activity_per_device(spark: SparkSession, data_dir: str, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Per device, runs of readings with no gap longer than ``gap_minutes``: start, end and count."""
    return readings.device_sessions(_readings(spark, data_dir), gap_minutes)


def activity_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled feature rows per device and 10-minute window, one starting every 5 minutes."""
    return readings.window_features(_readings(spark, data_dir))


def reading_lateness_report(spark: SparkSession, data_dir: str, delays: tuple[int, ...] = LATE_MINUTES) -> DataFrame:
    """Per device, how many readings arrive later than each delay, to choose a watermark by."""
    return readings.reading_lateness(_readings(spark, data_dir), delays)


def activity_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device, the episodes of one unbroken activity: what, from when to when, over how many readings."""
    return readings.activity_episodes(_readings(spark, data_dir))


# DuckDB statements of the reading jobs, used by the tests as oracles.
_EVENT_TIME = "make_timestamp(Creation_Time // 1000)"

EVENT_TIMES_SQL = f"SELECT *, {_EVENT_TIME} AS event_time FROM activity_readings"

DISTINCT_READINGS_SQL = "SELECT DISTINCT * FROM activity_readings"

USER_HOUR_LABEL_SQL = f"""
SELECT User, date_trunc('hour', {_EVENT_TIME}) AS hour_start, gt, count(*) AS n,
       avg(x) AS mean_x, avg(y) AS mean_y, avg(z) AS mean_z
FROM (SELECT DISTINCT * FROM activity_readings)
GROUP BY ALL
"""

LABEL_SHARES_SQL = """
SELECT User, gt, n, n / sum(n) OVER (PARTITION BY User) AS share
FROM (SELECT User, gt, count(*) AS n FROM (SELECT DISTINCT * FROM activity_readings) GROUP BY ALL)
"""

LABELS_IN_HOURS_SQL = f"""
SELECT gt, count(*) AS n FROM activity_readings
WHERE date_trunc('hour', {_EVENT_TIME}) BETWEEN TIMESTAMP '2025-03-09 12:00:00' AND TIMESTAMP '2025-03-09 13:00:00'
GROUP BY gt
"""

DEVICE_SESSIONS_SQL = f"""
WITH times AS (
    SELECT Device, (Creation_Time - ((Creation_Time % 1000) + 1000) % 1000) // 1000 AS us
    FROM (SELECT DISTINCT Device, "Index", Creation_Time FROM activity_readings)
),
marked AS (
    SELECT Device, us, CASE WHEN us - lag(us) OVER (PARTITION BY Device ORDER BY us) <= {SESSION_GAP_MINUTES * 60_000_000}
                       THEN 0 ELSE 1 END AS new_session
    FROM times
),
numbered AS (
    SELECT Device, us, sum(new_session) OVER (PARTITION BY Device ORDER BY us ROWS UNBOUNDED PRECEDING) AS session
    FROM marked
)
SELECT Device, make_timestamp(min(us)) AS session_start, make_timestamp(max(us)) AS session_end, count(*) AS n
FROM numbered GROUP BY Device, session
"""

EPISODES_SQL = f"""
WITH samples AS (SELECT DISTINCT Device, "Index", Creation_Time, gt FROM activity_readings),
marked AS (
    SELECT *, CASE WHEN row_number() OVER w > 1 AND gt IS NOT DISTINCT FROM lag(gt) OVER w THEN 0 ELSE 1 END AS starts
    FROM samples WINDOW w AS (PARTITION BY Device ORDER BY Creation_Time, "Index")
),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY Device ORDER BY Creation_Time, "Index") AS episode FROM marked)
SELECT Device, arg_min("Index", (Creation_Time, "Index")) AS first_index, arg_max("Index", (Creation_Time, "Index")) AS last_index, gt,
       make_timestamp(min(Creation_Time) // 1000) AS start_time, make_timestamp(max(Creation_Time) // 1000) AS end_time, count(*) AS n
FROM numbered GROUP BY Device, episode, gt
"""

WINDOW_FEATURES_SQL = """
WITH samples AS (
    SELECT DISTINCT Device, "Index", (Creation_Time // 1000) // 300000000 AS pane, gt, x, y, z
    FROM activity_readings WHERE isfinite(x) AND isfinite(y) AND isfinite(z)
),
windows AS (SELECT *, pane AS w FROM samples UNION ALL SELECT *, pane - 1 FROM samples),
labels AS (SELECT Device, w, gt, count(*) AS votes FROM windows WHERE gt IS NOT NULL GROUP BY ALL),
chosen AS (SELECT DISTINCT ON (Device, w) Device, w, gt AS label FROM labels ORDER BY Device, w, votes DESC, gt)
SELECT Device, make_timestamp(w * 300000000) AS window_start, count(*) AS n, avg(x) AS mean_x, avg(y) AS mean_y, avg(z) AS mean_z,
       stddev_pop(x) AS sd_x, stddev_pop(y) AS sd_y, stddev_pop(z) AS sd_z, avg(sqrt(x * x + y * y + z * z)) AS mean_magnitude, any_value(label) AS label
FROM windows LEFT JOIN chosen USING (Device, w) GROUP BY Device, w
"""

LATENESS_SQL = f"""
WITH samples AS (SELECT DISTINCT Device, "Index", Arrival_Time, Creation_Time // 1000 AS us FROM activity_readings),
late AS (
    SELECT Device, coalesce(greatest(max(us) OVER (ORDER BY Arrival_Time RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - us, 0), 0) AS by_us
    FROM samples
)
SELECT Device, delay_minutes, count(*) AS readings, count(*) FILTER (by_us > delay_minutes * 60000000) AS late
FROM late, (SELECT unnest([{', '.join(map(str, LATE_MINUTES))}])::BIGINT AS delay_minutes) GROUP BY ALL
"""
