import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tallyspark.functions.timefmt import event_time_from_nanos, hour_start, utc_date
from tallyspark.operators import timeops
from tests.helpers import rows

HOURS = ["19031310", "19031312", "19031313", "19031315", "junk", "19023012", "19031324", "1904230", None, " 1903131", "1903l312"]


def test_hour_range_example(spark):
    df = spark.createDataFrame([(i, h) for i, h in enumerate(HOURS)], "rec_id long, time string")
    out = [r.time for r in timeops.filter_time_range(df, "19031312", "19031313").orderBy("time").collect()]
    assert out == ["19031312", "19031313"]
    wide = timeops.filter_time_range(df, "00010100", "99123123").count()
    assert wide == 4


def test_bad_bounds_raise_before_reading():
    with pytest.raises(ValueError):
        timeops.filter_time_range(None, "19031312", "1903131x")
    with pytest.raises(ValueError):
        timeops.filter_time_range(None, "19022912", "19031313")


def test_quarantine_partitions_rows(spark):
    df = spark.createDataFrame([(i, h) for i, h in enumerate(HOURS)], "rec_id long, time string")
    bad = {r.rec_id for r in timeops.quarantine_bad_hours(df).collect()}
    assert bad == {4, 5, 6, 7, 8, 9, 10}


def test_event_time_cuts_sub_microseconds(spark):
    df = spark.createDataFrame([(1424686799999999999,), (-1,), (0,)], "ns long")
    out = df.select(event_time_from_nanos("ns").alias("t")).collect()
    assert out[0].t == dt.datetime(2015, 2, 23, 10, 19, 59, 999999)
    assert out[1].t == dt.datetime(1969, 12, 31, 23, 59, 59, 999999)


def test_hour_and_date_are_utc_even_in_other_zones(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(1741564799999999999,)], "ns long")
        r = df.select(F.unix_micros(hour_start(event_time_from_nanos("ns"))).alias("h"), utc_date(event_time_from_nanos("ns")).alias("d")).first()
        assert r.h == 1741561200 * 1_000_000
        assert r.d == dt.date(2025, 3, 9)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_hourly_rollup_and_label_range(spark):
    df = spark.createDataFrame([("s", "25030912", 1.0), ("s", "25030912", None), ("s", "2503091", 5.0), ("t", "25030913", None)], "sensor string, time string, reading double")
    out = rows(timeops.hourly_sensor_rollup(df))
    assert out == [("s", dt.datetime(2025, 3, 9, 12), 2, 1.0, 1.0), ("t", dt.datetime(2025, 3, 9, 13), 1, None, None)]
    base = 1741521600 * 10**9
    r = spark.createDataFrame(
        [(base - 1, "a"), (base, "a"), (base + 2 * 3600 * 10**9 - 1, None), (base + 2 * 3600 * 10**9, "a")], "Creation_Time long, gt string"
    )
    assert rows(timeops.label_count_in_hour_range(r, "25030912", "25030913")) == sorted([("a", 1), (None, 1)], key=repr)


@pytest.mark.parametrize("chunk_hours", [1, 5, 720])
def test_series_has_no_gaps_and_carries_the_last_mean(spark, chunk_hours):
    some, start = random.Random(chunk_hours), dt.datetime(2024, 12, 30)
    # Made-up records over several weeks, with hours that hold no number and times that do not parse.
    made = [(s, some.choice([0, 1, 2, 30, 500]) * some.randrange(3) + 3 * s, some.choice([None, None, 1.0, 2.5])) for s in range(3) for _ in range(12)]
    records = [(f"s{s}", (start + dt.timedelta(hours=h)).strftime("%y%m%d%H"), v) for s, h, v in made]
    df = spark.createDataFrame([*records, ("s0", "25022912", 9.0), ("s9", None, 9.0)], "sensor string, time string, reading double")
    want = []
    for s in range(3):
        hours, last = {h for n, h, _ in made if n == s}, None
        for h in range(min(hours), max(hours) + 1):
            here = [v for n, at, v in made if (n, at) == (s, h)]
            known = [v for v in here if v is not None]
            mean = sum(known) / len(known) if known else None
            last = last if mean is None else mean
            want.append((f"s{s}", start + dt.timedelta(hours=h), len(here), mean, last))
    assert rows(timeops.sensor_hour_series(df, chunk_hours)) == rows(want)
    assert timeops.sensor_hour_series(df.limit(0)).count() == 0
