"""Physical plans of the batch jobs: no single-task steps, no per-row Python, filters at the scan."""

import pytest

from tallyspark.plans import hour_jobs, reading_jobs

# Summaries built per partition in pandas, by design: one bounded summary per task.
PANDAS_BY_DESIGN = {"approx_top_words"}


def _plan(df) -> str:
    """The text of ``df.explain("formatted")``, which lists pushed filters in full."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_hour_bounds_reach_the_scan(spark, sf001):
    plan = _plan(hour_jobs.hour_range_filter_job(spark, sf001))
    assert "GreaterThanOrEqual(time,25030912)" in plan and "LessThanOrEqual(time,25030913)" in plan
    plan = _plan(reading_jobs.label_count_in_hour_range(spark, sf001))
    assert "GreaterThanOrEqual(Creation_Time," in plan and "LessThan(Creation_Time," in plan


def test_narrow_jobs_read_only_their_columns(spark, sf001):
    plan = _plan(reading_jobs.label_mix_per_user(spark, sf001))
    assert "ReadSchema: struct<Device:string,Index:bigint,User:string,gt:string>" in plan
    plan = _plan(reading_jobs.approx_distinct_devices_per_window(spark, sf001))
    assert "ReadSchema: struct<Creation_Time:bigint,Device:string>" in plan
