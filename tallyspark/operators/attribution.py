"""Credit events to the latest earlier event of the same user."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EVENT_COLUMNS = ["event_id", "user_id", "value", "ts"]
HOUR = ["user_id", "event_date", "event_hour"]


def click_and_purchase_events(purchases: DataFrame, clicks: DataFrame) -> DataFrame:
    """Both tables or streams as one, with ``is_click`` and ``event_date``; rows without user or time are left out."""
    both = purchases.select(*EVENT_COLUMNS, F.lit(False).alias("is_click")).union(clicks.select(*EVENT_COLUMNS, F.lit(True)))
    return both.where("user_id IS NOT NULL AND ts IS NOT NULL").withColumn("event_date", F.to_date("ts"))


def credit_latest_click(events: DataFrame, days: int = 7) -> DataFrame:
    """Each purchase with ``click_id``: the user's latest click that is not after it and at most ``days`` days before.

    ``events`` is what :func:`click_and_purchase_events` gives. Of clicks at the same time
    the one of greatest ``event_id`` counts. Repeated purchases each keep their row.

    Events are ordered within one hour of a user only. What the hours before hand on is one
    click per hour, so a user with a large share of all events is spread over many tasks.
    """
    click = F.when(F.col("is_click"), F.struct("ts", "event_id"))
    events = events.withColumn("event_hour", F.hour("ts"))
    earlier = Window.partitionBy("user_id").orderBy("event_date", "event_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = events.groupBy(*HOUR).agg(F.max(click).alias("last")).select(*HOUR, F.max("last").over(earlier).alias("before"))
    so_far = F.max(click).over(Window.partitionBy(*HOUR).orderBy("ts"))
    latest = events.withColumn("latest", so_far).where(~F.col("is_click")).join(hours, HOUR).withColumn("latest", F.coalesce("latest", "before"))
    recent = F.col("latest.ts") >= F.col("ts") - F.expr(f"INTERVAL '{24 * days}' HOUR")
    return latest.select(*EVENT_COLUMNS, F.when(recent, F.col("latest.event_id")).alias("click_id"), "event_date")
