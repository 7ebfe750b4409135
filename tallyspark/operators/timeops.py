"""Time-range filters and roll-ups over ``yyMMddHH`` strings and epoch-nanosecond times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.timefmt import (
    MICROS_PER_HOUR,
    check_hour_bound,
    event_time_from_nanos,
    hour_bound_micros,
    parse_hour_string,
    utc_date,
)
from tallyspark.session import ensure_checkpoint_dir


def filter_time_range(df: DataFrame, start: str, end: str, time_col: str = "time") -> DataFrame:
    """Rows whose ``yyMMddHH`` time lies between ``start`` and ``end``, both inclusive.

    Bounds are checked before anything is read. Valid strings of this pattern
    sort in time order, so the range is also stated on the raw string, which
    Parquet can push down and use to skip row groups; the strict parse then
    drops malformed values that happen to sort inside the range.
    """
    check_hour_bound(start)
    check_hour_bound(end)
    c = F.col(time_col)
    return df.where((c >= F.lit(start)) & (c <= F.lit(end)) & parse_hour_string(c).isNotNull())


def quarantine_bad_hours(df: DataFrame, time_col: str = "time") -> DataFrame:
    """Rows whose ``yyMMddHH`` time is null or does not parse; every column unchanged."""
    return df.where(parse_hour_string(time_col).isNull())


def hourly_sensor_rollup(df: DataFrame, time_col: str = "time", sensor_col: str = "sensor", reading_col: str = "reading") -> DataFrame:
    """Per sensor and parsed hour: row count, sum and maximum of non-null readings."""
    hour = parse_hour_string(time_col)
    return (
        df.select(F.col(sensor_col).alias("sensor"), hour.alias("hour"), F.col(reading_col).alias("reading"))
        .where(F.col("hour").isNotNull())
        .groupBy("sensor", "hour")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("reading").alias("total"),
            F.max("reading").alias("max_reading"),
        )
    )


def sensor_hour_series(df: DataFrame, chunk_hours: int = 720) -> DataFrame:
    """Every hour from a sensor's first valid record to its last, gaps filled with the last known mean.

    ``df`` holds ``sensor``, ``time`` (``yyMMddHH``) and ``reading``. Returns ``sensor,
    hour, n, mean_reading, filled_reading``; an hour without records has n 0.

    Records are first summed up per hour, wherever they lie. The hours of a sensor are
    then handled in chunks of ``chunk_hours``. Each chunk hands on its first hour and
    its last known mean, and only these summaries are put in order per sensor. So
    filling the gaps of a long series is spread over many tasks.
    """
    if chunk_hours <= 0:
        raise ValueError("chunk_hours must be > 0")
    at = F.call_function("div", F.unix_micros(parse_hour_string("time")), F.lit(MICROS_PER_HOUR))
    hours = (
        df.select("sensor", at.alias("_h"), "reading").where("_h IS NOT NULL")
        .groupBy("sensor", F.call_function("div", "_h", F.lit(chunk_hours)).alias("_chunk"), "_h")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("reading").alias("mean_reading"))
    )
    # Both the chunks and their summaries come from here, so the hours are written once.
    ensure_checkpoint_dir(df.sparkSession)
    hours = hours.checkpoint(eager=True)
    in_order = Window.partitionBy("sensor").orderBy("_chunk")
    chunks = (
        hours.groupBy("sensor", "_chunk")
        .agg(F.min("_h").alias("_first"), F.max(F.when(F.col("mean_reading").isNotNull(), F.struct("_h", "mean_reading"))).alias("_known"))
        .select(
            "sensor", "_chunk", F.lead("_first").over(in_order).alias("_next_chunk"),
            F.last("_known.mean_reading", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1)).alias("_carried"),
        )
    )
    in_chunk = Window.partitionBy("sensor", "_chunk").orderBy("_h")
    known = F.last("mean_reading", ignorenulls=True).over(in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    until = hours.withColumn("_known", known).withColumn("_next", F.lead("_h").over(in_chunk)).join(chunks, ["sensor", "_chunk"])
    last = F.coalesce("_next", "_next_chunk", F.col("_h") + 1) - 1
    series = until.select("*", F.explode(F.sequence("_h", last)).alias("_hour"))
    recorded = F.col("_hour") == F.col("_h")
    return series.select(
        "sensor",
        F.timestamp_micros(F.col("_hour") * MICROS_PER_HOUR).alias("hour"),
        F.when(recorded, F.col("n")).otherwise(0).alias("n"),
        F.when(recorded, F.col("mean_reading")).alias("mean_reading"),
        F.coalesce("_known", "_carried").alias("filled_reading"),
    )


def with_event_time(df: DataFrame, nanos_col: str = "Creation_Time", out_col: str = "event_time") -> DataFrame:
    """Every column plus ``event_time`` from epoch nanoseconds, floor-divided to microseconds."""
    return df.withColumn(out_col, event_time_from_nanos(nanos_col))


def with_event_date(df: DataFrame, time_col: str = "event_time", out_col: str = "event_date") -> DataFrame:
    """Every column plus the UTC date of ``time_col``."""
    return df.withColumn(out_col, utc_date(time_col))


def label_count_in_hour_range(readings: DataFrame, start: str, end: str, nanos_col: str = "Creation_Time", label_col: str = "gt") -> DataFrame:
    """Count readings per label whose event hour lies in [start, end], bounds as ``yyMMddHH``.

    The hour range becomes an exact half-open range of epoch nanoseconds,
    ``[start, end + 1 h)``, on the raw column, so Parquet skips row groups.
    """
    lo = hour_bound_micros(start) * 1000
    hi = (hour_bound_micros(end) + MICROS_PER_HOUR) * 1000
    c = F.col(nanos_col)
    return (
        readings.where((c >= F.lit(lo)) & (c < F.lit(hi)))
        .groupBy(F.col(label_col).alias("gt"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
